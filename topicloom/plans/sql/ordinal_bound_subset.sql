WITH {{vocabulary}},
ordinals AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS ordinal FROM motions)
SELECT doc_id, ordinal, term_id, count(*) AS n
FROM ordinals JOIN encoded USING (doc_id)
WHERE ordinal < 4500
GROUP BY ALL
