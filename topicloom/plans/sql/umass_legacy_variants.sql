WITH {{word_lists}},
quirky AS (
    SELECT list_id, rank_a, rank_b, doc_freq,
           if(word_b = (SELECT term FROM terms GROUP BY term ORDER BY count(*) DESC, term LIMIT 1), doc_freq, co_doc_freq) AS together
    FROM pair_scores
),
running AS (
    SELECT *,
           (SELECT sum(together) FROM quirky q WHERE q.list_id = p.list_id AND q.rank_a = p.rank_a AND q.rank_b <= p.rank_b) AS above,
           (SELECT sum(doc_freq) FROM quirky q WHERE q.list_id = p.list_id AND q.rank_a <= p.rank_a AND q.rank_b = q.rank_a + 1) AS below
    FROM quirky p
)
SELECT list_id,
       coalesce(sum(ln((together + 1) / nullif(doc_freq, 0))), 0) AS sentinel,
       coalesce(sum(ln((above + 1) / nullif(below, 0))), 0) AS cumulative
FROM topic_lists LEFT JOIN running USING (list_id)
GROUP BY list_id
