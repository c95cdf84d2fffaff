WITH {{saved_counts}},
probabilities AS (
    SELECT run_doc_id,
           sum((coalesce(doc_topics.n, 0) + 0.1::DOUBLE) / (n_tokens + 1)
               * (coalesce(topic_terms.n, 0) + 0.1::DOUBLE)
               / (total + 0.1::DOUBLE * (SELECT count(*) FROM run_vocab))) AS p
    FROM (SELECT run_doc_id, pos, term_id, topic_sizes.* FROM run_tokens, topic_sizes)
    JOIN doc_lengths USING (run_doc_id)
    LEFT JOIN doc_topics USING (run_doc_id, topic)
    LEFT JOIN topic_terms USING (topic, term_id)
    GROUP BY run_doc_id, pos
)
SELECT run_doc_id, count(*) AS n_tokens, sum(ln(p)) AS log_likelihood, exp(-avg(ln(p))) AS perplexity
FROM probabilities
GROUP BY run_doc_id
