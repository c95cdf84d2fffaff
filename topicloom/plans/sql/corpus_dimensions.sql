WITH {{vocabulary}}
SELECT (SELECT count(*) FROM motions) AS n_motions,
       (SELECT count(*) FROM raw_tokens) AS n_raw_tokens,
       (SELECT count(*) FROM terms) AS n_terms,
       (SELECT count(*) FROM ranked_terms) AS n_distinct_terms,
       (SELECT count(*)::INT FROM vocabulary) AS vocab_size,
       (SELECT count(*) FROM bags) AS n_docs,
       (SELECT count(*) FROM encoded) AS n_tokens
