WITH {{vocabulary}}
SELECT term_id, term, n, n_docs FROM vocabulary
