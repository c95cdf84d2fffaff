WITH {{vocabulary}}
SELECT doc_id, (SELECT count(*)::INT FROM vocabulary) AS vocab_size,
       list(term_id ORDER BY term_id) AS term_ids, list(n ORDER BY term_id) AS counts
FROM (SELECT doc_id, term_id, count(*)::INT AS n FROM encoded GROUP BY ALL)
GROUP BY doc_id
