WITH {{motion_terms}}
SELECT doc_id, term, n, n / max(n) OVER (PARTITION BY doc_id) AS weight
FROM (SELECT doc_id, term, count(*) AS n FROM terms GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, term) <= 5000
