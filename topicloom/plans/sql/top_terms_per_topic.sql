WITH {{saved_counts}}
SELECT topic, rank, term_id, term, n AS weight FROM top_terms
