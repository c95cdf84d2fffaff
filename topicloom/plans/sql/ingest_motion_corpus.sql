WITH {{extraction}}
SELECT row_number() OVER (ORDER BY path) - 1 AS doc_id, path, rule, text
FROM current_files
WHERE rule <> 'none'
