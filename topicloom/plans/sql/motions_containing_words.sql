WITH {{word_lists}}
SELECT list_id, doc_id, if(list_size > 1, bool_or(rank = 2), NULL) AS has_second, count(*)::INT AS n_words
FROM (SELECT *, count(*) OVER (PARTITION BY list_id) AS list_size FROM list_words) JOIN presence USING (word)
GROUP BY list_id, list_size, doc_id
HAVING min(rank) = 1
