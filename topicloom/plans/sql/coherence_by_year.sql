WITH {{word_lists}},
dated AS (SELECT doc_id, word, tabled_year FROM presence JOIN corpus USING (doc_id)),
scores AS (
    SELECT list_id, a.tabled_year, ln((count(b.doc_id) + 1) / count(*)) AS score
    FROM list_pairs JOIN dated a ON a.word = word_a LEFT JOIN dated b ON b.word = word_b AND b.doc_id = a.doc_id
    GROUP BY list_id, a.tabled_year, rank_a, rank_b
)
SELECT list_id, tabled_year, count(DISTINCT doc_id) AS n_docs, count(score)::INT AS n_pairs,
       coalesce(sum(score), 0) AS coherence
FROM (
    SELECT DISTINCT list_id, tabled_year FROM topic_lists, corpus
    UNION ALL BY NAME
    SELECT list_id, tabled_year, doc_id FROM list_words JOIN dated USING (word)
    UNION ALL BY NAME
    SELECT * FROM scores
)
GROUP BY list_id, tabled_year
