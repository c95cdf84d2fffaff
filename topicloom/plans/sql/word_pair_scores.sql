WITH {{word_lists}}
SELECT * FROM pair_scores
