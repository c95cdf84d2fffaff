-- One row per delivery in extracted, and per current file in current_files.
file_lines AS (
    SELECT *, regexp_split_to_array(raw, '\r\n|\r|\n') AS lines
    FROM (SELECT DISTINCT * FROM motion_files)
),
marked AS (
    SELECT *, array_to_string(lines, '') AS whole,
           [line FOR line IN lines IF regexp_matches(line, '^(<p s:margin-bottom=|<CONTENT>|<p s:margin-left=)')] AS kept
    FROM file_lines
),
bodies AS (
    SELECT *,
           CASE WHEN len(kept) > 0 THEN 'lines'
                WHEN strpos(whole, '<CORPUS>') > 1 THEN 'after'
                WHEN strpos(whole, '<p s:margin-left=') > 0 THEN 'start_at'
                ELSE 'none' END AS rule,
           CASE rule WHEN 'after' THEN strpos(whole, '<CORPUS>') + length('<CORPUS>')
                     WHEN 'start_at' THEN strpos(whole, '<p s:margin-left=')
                     WHEN 'lines' THEN 1 END AS body_start,
           substr(if(rule = 'lines', array_to_string(kept, ''), whole), body_start) AS body
    FROM marked
),
extracted AS (SELECT *, replace(regexp_replace(body, '<[^>]+>', '', 'g'), chr(160), '') AS text FROM bodies),
current_files AS (
    SELECT *
    FROM extracted
    WHERE ends_with(path, '.xml') AND NOT contains(path, '/')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, delivery_id DESC) = 1
)
