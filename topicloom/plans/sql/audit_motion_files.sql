WITH {{extraction}},
copies AS (SELECT delivery_id, row_number() OVER (PARTITION BY delivery_id) AS nth FROM motion_files)
SELECT CASE WHEN nth > 1 THEN 'repeat'
            WHEN contains(path, '/') THEN 'nested'
            WHEN NOT ends_with(path, '.xml') THEN 'not_xml'
            WHEN delivery_id NOT IN (SELECT delivery_id FROM current_files) THEN 'superseded'
            WHEN raw IS NULL THEN 'unreadable'
            WHEN rule = 'none' THEN 'no_marker'
            WHEN text = '' THEN 'empty_text'
            ELSE rule END AS outcome,
       count(*) AS n_rows, count(DISTINCT path) AS n_paths, coalesce(sum(strlen(raw)), 0)::BIGINT AS n_bytes
FROM copies JOIN extracted USING (delivery_id)
GROUP BY outcome
