WITH {{motion_terms}}
SELECT token, term AS lemma, count(*) AS n FROM terms GROUP BY ALL
