WITH {{word_lists}},
vocabulary AS (SELECT term FROM terms GROUP BY term ORDER BY count(*) DESC, term LIMIT 5000),
stored AS (FROM pair_scores WHERE word_a IN (FROM vocabulary) AND word_b IN (FROM vocabulary))
SELECT list_id, count(score)::INT AS n_pairs, coalesce(sum(score), 0) AS coherence
FROM topic_lists LEFT JOIN stored USING (list_id)
GROUP BY list_id
