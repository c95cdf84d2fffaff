WITH {{vocabulary}}
SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS new_id, n_tokens FROM bags
