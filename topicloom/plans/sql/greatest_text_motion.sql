SELECT doc_id, text FROM motions WHERE text IS NOT NULL ORDER BY text DESC, doc_id LIMIT 1
