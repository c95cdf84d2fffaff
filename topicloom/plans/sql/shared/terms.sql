-- From corpus(doc_id, text) to terms(doc_id, pos, token, term).
raw_tokens AS (
    SELECT doc_id, generate_subscripts(runs, 1) AS place, lower(unnest(runs)) AS token
    FROM (SELECT doc_id, regexp_extract_all(text, '[A-Za-z]+') AS runs FROM corpus)
),
kept_tokens AS (
    SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY place) - 1)::INT AS pos, token
    FROM raw_tokens
    WHERE length(token) >= 3 AND token NOT IN (SELECT word FROM stop_words)
),
distinct_tokens AS (SELECT DISTINCT token FROM kept_tokens),
endings (plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
           ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
),
candidates AS (
    SELECT token, token AS candidate FROM distinct_tokens
    UNION ALL
    SELECT token, lemma FROM distinct_tokens JOIN noun_exceptions ON form = token
    UNION ALL
    SELECT token, left(token, length(token) - length(plural)) || singular
    FROM distinct_tokens JOIN endings ON ends_with(token, plural)
    WHERE token NOT IN (SELECT form FROM noun_exceptions)
),
lemmas AS (
    SELECT token, first(lemma ORDER BY length(lemma), lemma) AS lemma
    FROM candidates JOIN noun_lexicon ON lemma = candidate
    GROUP BY token
),
terms AS (
    SELECT doc_id, pos, token, coalesce(lemma, token) AS term
    FROM kept_tokens LEFT JOIN lemmas USING (token)
)
