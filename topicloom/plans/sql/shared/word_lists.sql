{{motion_terms}},
list_words AS (
    SELECT list_id, word, row_number() OVER (PARTITION BY list_id ORDER BY min(place))::INT AS rank
    FROM (SELECT list_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM topic_lists)
    WHERE word IS NOT NULL
    GROUP BY list_id, word
),
list_pairs AS (
    SELECT list_id, a.rank AS rank_a, b.rank AS rank_b, a.word AS word_a, b.word AS word_b
    FROM list_words a JOIN list_words b USING (list_id)
    WHERE a.rank < b.rank
),
presence AS (SELECT DISTINCT doc_id, term AS word FROM terms WHERE term IN (SELECT word FROM list_words)),
pair_scores AS (
    SELECT list_id, rank_a, rank_b, word_a, word_b, count(a.doc_id) AS doc_freq, count(b.doc_id) AS co_doc_freq,
           ln((co_doc_freq + 1) / nullif(doc_freq, 0)) AS score
    FROM list_pairs
    LEFT JOIN presence a ON a.word = word_a
    LEFT JOIN presence b ON b.word = word_b AND b.doc_id = a.doc_id
    GROUP BY list_id, rank_a, rank_b, word_a, word_b
)
