WITH corpus AS (FROM documents),
{{terms}},
runs AS (
    SELECT list(term) OVER (PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run FROM terms
),
sequences AS (
    SELECT run[:size] AS words, count(*) AS n
    FROM (SELECT run, generate_subscripts(run, 1) AS size FROM runs)
    GROUP BY words
),
cuts AS (SELECT *, unnest(range(1, len(words))) AS cut FROM sequences)
SELECT array_to_string(cuts.words, ' ') AS phrase, len(cuts.words)::INT AS n_terms, cuts.n,
       max((cuts.n - a.n * b.n / (SELECT count(*) FROM terms)) / sqrt(cuts.n)) AS score
FROM cuts
JOIN sequences a ON a.words = cuts.words[:cut]
JOIN sequences b ON b.words = cuts.words[cut + 1:]
GROUP BY cuts.words, cuts.n
HAVING score >= 4
