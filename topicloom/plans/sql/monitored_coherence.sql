WITH {{word_lists}}
SELECT list_id, (SELECT count(*) FROM motions) AS n_motions, count(score)::INT AS n_pairs,
       coalesce(sum(score), 0) AS coherence
FROM topic_lists LEFT JOIN pair_scores USING (list_id)
GROUP BY list_id
