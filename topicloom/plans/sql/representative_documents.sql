WITH {{saved_counts}}
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY share DESC, run_doc_id)::INT AS rank,
       run_doc_id, n, n_tokens, share
FROM (SELECT *, (10 * n + 1) / (10 * n_tokens + 10) AS share FROM doc_topics JOIN doc_lengths USING (run_doc_id))
QUALIFY rank <= 10
