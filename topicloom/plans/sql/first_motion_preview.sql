WITH {{vocabulary}}
SELECT doc_id, text,
       (SELECT coalesce(list(term ORDER BY pos), []) FROM terms WHERE terms.doc_id = lowest.doc_id) AS terms,
       (SELECT coalesce(list(term_id ORDER BY pos), []) FROM encoded WHERE encoded.doc_id = lowest.doc_id) AS term_ids
FROM (SELECT doc_id, text FROM motions ORDER BY doc_id LIMIT 1) lowest
