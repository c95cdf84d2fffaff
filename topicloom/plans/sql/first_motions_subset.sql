WITH {{vocabulary}}
SELECT doc_id, term_ids, n_tokens FROM bags ORDER BY doc_id LIMIT 3000
