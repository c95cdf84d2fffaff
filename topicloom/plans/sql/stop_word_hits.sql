WITH {{motion_terms}},
listed AS (SELECT word, bool_or(list_name = 'domain') AS is_domain FROM stop_words GROUP BY word)
SELECT word, is_domain, count(doc_id) AS n_tokens, count(DISTINCT doc_id) AS n_docs
FROM listed LEFT JOIN raw_tokens ON token = word
GROUP BY ALL
