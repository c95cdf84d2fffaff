WITH RECURSIVE {{motion_mixes}},
leaders AS (
    SELECT doc_id, n_known, min(topic) AS topic, arg_min(share, topic) AS share
    FROM (SELECT * FROM mixes QUALIFY share >= max(share) OVER (PARTITION BY doc_id) - 1e-9)
    GROUP BY doc_id, n_known
)
SELECT doc_id, coalesce(n_known, 0) AS n_known, topic, share FROM motions LEFT JOIN leaders USING (doc_id)
