WITH {{vocabulary}}
SELECT doc_id, term_ids, n_tokens FROM bags
