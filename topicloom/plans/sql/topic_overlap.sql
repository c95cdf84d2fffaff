WITH {{saved_counts}},
norms AS (SELECT topic, sqrt(sum(n * n)) AS norm FROM topic_terms GROUP BY topic),
held AS (SELECT run_doc_id, topic FROM doc_topics JOIN doc_lengths USING (run_doc_id) WHERE 5 * n >= n_tokens)
SELECT a.topic AS topic_a, b.topic AS topic_b,
       (SELECT coalesce(sum(x.n * y.n), 0) FROM topic_terms x JOIN topic_terms y USING (term_id)
        WHERE x.topic = a.topic AND y.topic = b.topic) / (a.norm * b.norm) AS cosine,
       (SELECT count(*)::INT FROM top_terms x JOIN top_terms y USING (term_id)
        WHERE x.topic = a.topic AND y.topic = b.topic) AS shared_top_terms,
       (SELECT count(*) FROM held x JOIN held y USING (run_doc_id)
        WHERE x.topic = a.topic AND y.topic = b.topic) AS shared_docs
FROM norms a JOIN norms b ON a.topic < b.topic
