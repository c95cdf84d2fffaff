WITH RECURSIVE {{motion_mixes}},
yearly AS (
    SELECT tabled_year, topic, count(*) AS n_docs, avg(share) AS mean_share
    FROM mixes JOIN corpus USING (doc_id)
    GROUP BY ALL
)
SELECT this.*, earlier.mean_share AS previous_share
FROM yearly this LEFT JOIN yearly earlier ON earlier.topic = this.topic AND earlier.tabled_year = this.tabled_year - 1
