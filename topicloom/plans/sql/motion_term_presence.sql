WITH {{vocabulary}}
SELECT DISTINCT doc_id, term_id FROM encoded
