WITH {{saved_counts}}
SELECT topic, 'Topic #' || topic || ' : ' || string_agg(term, ' ' ORDER BY rank) AS label FROM top_terms GROUP BY topic
