WITH {{saved_counts}},
presence AS (SELECT DISTINCT run_doc_id, term_id FROM run_tokens),
pair_scores AS (
    SELECT a.topic, ln((count(y.run_doc_id) + 1) / count(*)) AS score
    FROM top_terms a
    JOIN top_terms b ON a.topic = b.topic AND a.rank < b.rank
    JOIN presence x ON x.term_id = a.term_id
    LEFT JOIN presence y ON y.term_id = b.term_id AND y.run_doc_id = x.run_doc_id
    GROUP BY a.topic, a.rank, b.rank
)
SELECT topic, '(' || topic || ', [' || string_agg('''' || term || '''', ', ' ORDER BY rank) || '])' AS topics_line,
       'Topic #' || topic AS score_label,
       (SELECT coalesce(sum(score), 0) FROM pair_scores WHERE pair_scores.topic = top_terms.topic) AS coherence
FROM top_terms
GROUP BY topic
