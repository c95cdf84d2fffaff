WITH {{vocabulary}},
total AS (SELECT count(DISTINCT doc_id) AS n_motions FROM terms)
SELECT term, n, n_docs, n_docs / n_motions AS doc_share, term IN (SELECT word FROM stop_words) AS is_stop_word
FROM ranked_terms, total
WHERE 5 * n_docs >= n_motions OR term IN (SELECT word FROM stop_words)
