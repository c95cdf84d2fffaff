WITH {{saved_counts}}
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY n * n / n_total DESC, term_id)::INT AS rank,
       term, n, n_total, n * n / n_total AS score
FROM (SELECT *, sum(n) OVER (PARTITION BY term_id)::BIGINT AS n_total FROM topic_terms)
QUALIFY rank <= 10
