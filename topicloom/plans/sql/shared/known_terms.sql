{{motion_terms}},
{{saved_counts}},
emission AS (
    SELECT topic, term_id, (coalesce(n, 0) + 0.1::DOUBLE) / (total + 0.1::DOUBLE * (SELECT count(*) FROM run_vocab)) AS p
    FROM (SELECT topic, total, term_id FROM topic_sizes, run_vocab) LEFT JOIN topic_terms USING (topic, term_id)
),
known AS (
    SELECT doc_id, term_id, row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1 AS place
    FROM terms JOIN run_vocab USING (term)
)
