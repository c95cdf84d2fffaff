WITH {{extraction}},
merged AS (
    SELECT path, doc_id, coalesce(revised.text, saved.text) AS text, sponsor_id, tabled_at,
           CASE WHEN doc_id IS NULL THEN 'inserted'
                WHEN revised.text IS NOT NULL AND revised.text IS DISTINCT FROM saved.text THEN 'updated'
                ELSE 'kept' END AS action
    FROM motions saved FULL JOIN (SELECT * FROM current_files WHERE rule <> 'none') revised USING (path)
)
SELECT * REPLACE (
    coalesce(doc_id, coalesce(max(doc_id) OVER (), -1) + row_number() OVER (PARTITION BY action ORDER BY path)) AS doc_id
)
FROM merged
