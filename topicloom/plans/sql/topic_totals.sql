WITH {{saved_counts}},
leaders AS (SELECT first(topic ORDER BY n DESC, topic) AS leader FROM doc_topics GROUP BY run_doc_id)
SELECT topic, count(term_id) AS n, count(term_id) / (SELECT nullif(count(*), 0) FROM run_tokens) AS share,
       count(DISTINCT term_id) AS n_terms, count(DISTINCT run_doc_id) AS n_docs,
       (SELECT count(*) FROM leaders WHERE leader = topic) AS n_docs_led
FROM topics LEFT JOIN run_tokens USING (topic)
GROUP BY topic
