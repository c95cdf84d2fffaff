WITH {{vocabulary}}
(SELECT 'head' AS side, term_id, term, n FROM vocabulary ORDER BY term_id LIMIT 20)
UNION ALL
(SELECT 'tail', term_id, term, n FROM vocabulary ORDER BY term_id DESC LIMIT 20)
