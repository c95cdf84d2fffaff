WITH {{saved_counts}}
SELECT run_doc_id, topic, coalesce(n, 0) AS n, coalesce(n, 0) / n_tokens AS share
FROM (SELECT * FROM doc_lengths, topics) LEFT JOIN doc_topics USING (run_doc_id, topic)
