-- A line feed, which no line can hold, marks each place where something was deleted.
WITH {{extraction}},
pieces AS (
    SELECT path, place, line, body_start - (sum(length(line)) OVER (PARTITION BY path ORDER BY place) - length(line)) AS start
    FROM (
        SELECT path, body_start, unnest(used) AS line, generate_subscripts(used, 1) AS place
        FROM (SELECT *, if(rule = 'lines', kept, lines) AS used FROM current_files WHERE rule <> 'none')
    )
),
seamed AS (
    SELECT path, string_agg(substr(line, greatest(start, 1)::BIGINT), chr(10) ORDER BY place) AS joined,
           replace(regexp_replace(joined, '<\n*[^>\n][^>]*>', chr(10), 'g'), chr(160), chr(10)) AS text
    FROM pieces
    GROUP BY path
),
runs AS (SELECT path, unnest(regexp_extract_all(text, '[A-Za-z]+(?:\n+[A-Za-z]+)*')) AS run FROM seamed)
SELECT lower(replace(run, chr(10), '')) AS token,
       count(*) FILTER (contains(run, chr(10))) AS n_fused,
       count(DISTINCT path) FILTER (contains(run, chr(10))) AS n_files,
       count(*) AS n_total
FROM runs
GROUP BY token
HAVING n_fused > 0
