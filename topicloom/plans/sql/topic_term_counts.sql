WITH {{saved_counts}}
SELECT topic, term_id, term, n, (n + 0.1::DOUBLE) / (total + 0.1::DOUBLE * (SELECT count(*) FROM run_vocab)) AS probability
FROM topic_terms JOIN topic_sizes USING (topic)
