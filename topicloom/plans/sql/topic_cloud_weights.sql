WITH {{saved_counts}}
SELECT topic, term, 1::DOUBLE AS flat_weight, n / max(n) OVER (PARTITION BY topic) AS scaled_weight FROM top_terms
