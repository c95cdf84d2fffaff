topics AS (SELECT range::INT AS topic FROM range(10)),
topic_terms AS (
    SELECT topic, term_id, term, count(*) AS n
    FROM run_tokens JOIN run_vocab USING (term_id)
    GROUP BY ALL
),
doc_topics AS (SELECT run_doc_id, topic, count(*) AS n FROM run_tokens GROUP BY ALL),
doc_lengths AS (SELECT run_doc_id, count(*) AS n_tokens FROM run_tokens GROUP BY ALL),
topic_sizes AS (SELECT topic, count(term_id) AS total FROM topics LEFT JOIN run_tokens USING (topic) GROUP BY ALL),
top_terms AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, term_id)::INT AS rank
    FROM topic_terms
    QUALIFY rank <= 10
)
