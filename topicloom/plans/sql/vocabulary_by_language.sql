WITH tokens AS (SELECT lang, unnest(regexp_extract_all(text, '\p{L}{3,}')) AS run FROM documents),
-- DuckDB lower-cases one character at a time, so the two rules that need more are spelled out.
lowered AS (
    SELECT lang,
           lower(regexp_replace(
               replace(run, chr(304), 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}]\p{M}?)Σ(\p{Lo}|$)', '\1ς\2', 'g'
           )) AS term
    FROM tokens
)
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, term) - 1)::INT AS term_id, term, count(*) AS n
FROM lowered
GROUP BY lang, term
QUALIFY term_id < 5000
