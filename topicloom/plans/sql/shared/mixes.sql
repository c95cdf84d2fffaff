-- From evidence(doc_id, term_id) to mixes(doc_id, topic, n_known, share), by twenty updates.
cells AS MATERIALIZED (
    SELECT doc_id, term_id, topic, p, count(*) AS n FROM evidence JOIN emission USING (term_id) GROUP BY ALL
),
updates (step, doc_id, topic, n_known, share) AS (
    SELECT 0, doc_id, topic, sum(n)::INT, 0.1::DOUBLE FROM cells GROUP BY doc_id, topic
    UNION ALL
    SELECT step + 1, doc_id, topic, n_known, (0.1 + sum(part)) / (n_known + 1)
    FROM (
        SELECT *, n * share * p / sum(share * p) OVER (PARTITION BY doc_id, term_id) AS part
        FROM updates JOIN cells USING (doc_id, topic)
        WHERE step < 20
    )
    GROUP BY step, doc_id, topic, n_known
),
mixes AS (SELECT doc_id, topic, n_known, share FROM updates WHERE step = 20)
