WITH {{word_lists}},
vocabulary AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_id, term
    FROM terms
    GROUP BY term
    QUALIFY term_id < 5000
)
SELECT list_id, rank, word, term_id FROM list_words LEFT JOIN vocabulary ON term = word
