WITH RECURSIVE {{saved_counts}},
iterations (step, run_doc_id, term_id, topic, n, expected) AS (
    SELECT 0, run_doc_id, term_id, topics.topic, count(*), count_if(topics.topic = run_tokens.topic)::DOUBLE
    FROM run_tokens, topics
    GROUP BY run_doc_id, term_id, topics.topic
    UNION ALL
    SELECT step + 1, run_doc_id, term_id, topic, n, n * weight / sum(weight) OVER (PARTITION BY run_doc_id, term_id)
    FROM (
        SELECT *,
               (sum(expected) OVER (PARTITION BY run_doc_id, topic) + 5)
               * (sum(expected) OVER (PARTITION BY term_id, topic) + 0.1)
               / (sum(expected) OVER (PARTITION BY topic) + 0.1 * (SELECT count(*) FROM run_vocab)) AS weight
        FROM iterations
        WHERE step < 20
    )
)
SELECT topic, term_id, term, sum(expected) AS weight
FROM iterations JOIN run_vocab USING (term_id)
WHERE step = 20
GROUP BY ALL
