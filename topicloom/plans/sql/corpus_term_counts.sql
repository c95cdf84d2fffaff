WITH {{motion_terms}}
SELECT term, count(*) AS n FROM terms GROUP BY term
