WITH {{vocabulary}},
sizes (size_limit) AS (VALUES (1000), (5000), (10000), (20000)),
cells AS (SELECT doc_id, term_id, n, count(*) AS in_doc FROM terms JOIN ranked_terms USING (term) GROUP BY ALL)
SELECT size_limit, count(DISTINCT term_id)::INT AS vocab_size, min(n) AS min_count,
       coalesce(sum(in_doc), 0)::BIGINT AS n_tokens,
       sum(in_doc) / (SELECT count(*) FROM terms) AS coverage,
       count(DISTINCT doc_id) AS n_docs, count(doc_id) AS n_cells
FROM sizes LEFT JOIN cells ON term_id < size_limit
GROUP BY size_limit
