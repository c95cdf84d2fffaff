WITH {{word_lists}}
SELECT list_id, rank, word, count(doc_id) AS doc_freq FROM list_words LEFT JOIN presence USING (word) GROUP BY ALL
