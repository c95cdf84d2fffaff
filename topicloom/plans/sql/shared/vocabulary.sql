{{motion_terms}},
ranked_terms AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_id,
           term, count(*) AS n, count(DISTINCT doc_id) AS n_docs
    FROM terms
    GROUP BY term
),
vocabulary AS (SELECT * FROM ranked_terms WHERE term_id < 5000),
encoded AS (SELECT doc_id, pos, term_id FROM terms JOIN vocabulary USING (term)),
bags AS (
    SELECT doc_id, list(term_id ORDER BY pos) AS term_ids, count(*)::INT AS n_tokens
    FROM encoded
    GROUP BY doc_id
)
