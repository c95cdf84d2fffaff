WITH {{motion_terms}},
counts AS (
    SELECT tabled_year, term, term NOT IN (SELECT term FROM run_vocab) AS is_new, count(*) AS n
    FROM terms JOIN corpus USING (doc_id)
    GROUP BY tabled_year, term
)
SELECT tabled_year, sum(n)::BIGINT AS n_terms, sum(if(is_new, n, 0))::BIGINT AS n_unknown,
       n_unknown / n_terms AS unknown_share, count(*) FILTER (is_new) AS n_distinct_unknown,
       coalesce(list(term ORDER BY n DESC, term) FILTER (is_new), [])[:10] AS top_unknown
FROM counts
GROUP BY tabled_year
