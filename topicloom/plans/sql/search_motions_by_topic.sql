WITH RECURSIVE {{motion_mixes}},
query_words AS (
    SELECT DISTINCT list_id, term_id FROM (SELECT list_id, unnest(words) AS term FROM topic_lists) JOIN run_vocab USING (term)
),
smoothed AS (
    SELECT doc_id, term_id, any_value(n_known) AS n_known, sum(share * p) AS p
    FROM mixes JOIN emission USING (topic)
    WHERE term_id IN (SELECT term_id FROM query_words)
    GROUP BY doc_id, term_id
),
scores AS (
    SELECT list_id, doc_id, count(n)::INT AS n_matched, sum(ln((coalesce(n, 0) + 1000 * p) / (n_known + 1000))) AS score
    FROM query_words
    JOIN smoothed USING (term_id)
    LEFT JOIN (SELECT doc_id, term_id, count(*) AS n FROM known GROUP BY ALL) USING (doc_id, term_id)
    GROUP BY list_id, doc_id
),
gaps AS (SELECT *, lag(score, 1, score) OVER (PARTITION BY list_id ORDER BY score DESC) - score AS gap FROM scores),
levels AS (SELECT *, count_if(gap > 1e-9) OVER (PARTITION BY list_id ORDER BY score DESC) AS level FROM gaps)
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY level, doc_id)::INT AS rank,
       doc_id, n_matched, score
FROM levels
QUALIFY rank <= 20
