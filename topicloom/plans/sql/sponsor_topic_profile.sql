WITH RECURSIVE {{motion_mixes}}
SELECT sponsor_id, topic, count(*) AS n_docs, avg(share) AS mean_share, avg(share) / any_value(overall) AS lift
FROM (SELECT *, avg(share) OVER (PARTITION BY topic) AS overall FROM mixes) JOIN corpus USING (doc_id)
GROUP BY sponsor_id, topic
