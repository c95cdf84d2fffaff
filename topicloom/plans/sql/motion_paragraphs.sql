WITH {{extraction}}
SELECT path, line_no, regexp_extract(line, '^(<p s:margin-bottom=|<CONTENT>|<p s:margin-left=)') AS marker,
       replace(regexp_replace(line, '<[^>]+>', '', 'g'), chr(160), '') AS text
FROM (SELECT path, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM current_files)
WHERE marker <> ''
