WITH {{extraction}},
corpus AS (SELECT delivery_id AS doc_id, text FROM current_files),
{{terms}}
SELECT term, count(*) AS n, count(DISTINCT doc_id) AS n_files FROM terms GROUP BY term
