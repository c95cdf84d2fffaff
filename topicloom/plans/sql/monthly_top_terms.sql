WITH {{motion_terms}},
counts AS (
    SELECT date_trunc('month', tabled_utc)::DATE AS month_start, term, count(*) AS n, count(DISTINCT doc_id) AS n_docs
    FROM terms JOIN corpus USING (doc_id)
    WHERE tabled_at IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, row_number() OVER (PARTITION BY month_start ORDER BY n DESC, term)::INT AS rank, term, n, n_docs
FROM counts
QUALIFY rank <= 10
