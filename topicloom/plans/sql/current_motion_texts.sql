WITH {{extraction}}
SELECT path, delivery_id, rule, text FROM current_files
