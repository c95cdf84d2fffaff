WITH {{saved_counts}},
choices AS (
    SELECT run_doc_id, pos, term_id, sizes.topic, total, sizes.topic = tokens.topic AS is_current
    FROM run_tokens tokens, topic_sizes sizes
),
weights AS (
    SELECT run_doc_id, pos, topic, is_current,
           (coalesce(doc_topics.n, 0) - is_current::INT + 0.1::DOUBLE)
           * (coalesce(topic_terms.n, 0) - is_current::INT + 0.1::DOUBLE)
           / (total - is_current::INT + 0.1::DOUBLE * (SELECT count(*) FROM run_vocab)) AS weight
    FROM choices LEFT JOIN doc_topics USING (run_doc_id, topic) LEFT JOIN topic_terms USING (term_id, topic)
)
SELECT run_doc_id, pos, topic, weight / sum(weight) OVER (PARTITION BY run_doc_id, pos) AS p, is_current FROM weights
