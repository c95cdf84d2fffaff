WITH {{motion_terms}}
SELECT doc_id, pos, token, term FROM terms
