WITH {{extraction}}
SELECT delivery_id, path, rule, text FROM extracted
