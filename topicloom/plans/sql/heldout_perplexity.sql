WITH RECURSIVE {{known_terms}},
evidence AS (SELECT * FROM known WHERE place % 2 = 0),
{{mixes}},
scored AS (
    SELECT doc_id, ln(sum(share * p)) AS score
    FROM known JOIN emission USING (term_id) JOIN mixes USING (doc_id, topic)
    WHERE place % 2 = 1
    GROUP BY doc_id, place
)
SELECT tabled_year, count(DISTINCT doc_id) AS n_docs, count(*) AS n_scored, exp(-avg(score)) AS perplexity
FROM scored JOIN corpus USING (doc_id)
GROUP BY tabled_year
