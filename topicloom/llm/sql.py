"""DuckDB SQL reference implementations of selected queries, written for readability rather than speed."""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM kept
), cells AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT lang, source FROM texts)
    JOIN lang_shares USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) USING (lang, source, term)
), shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM cells
), distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), pairs AS (
    SELECT lang, source, item
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN (SELECT DISTINCT lang, source AS item FROM texts) USING (lang)
    WHERE source <> item
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
"""

BENCHMARK_SEARCH = r"""
WITH texts AS (
    SELECT row_number() OVER () AS number, *
    FROM (SELECT true AS is_item, item_id, text FROM benchmark
          UNION ALL BY NAME
          SELECT false AS is_item, doc_id, text FROM documents)
), occurrences AS (
    SELECT * EXCLUDE (text), unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT number AS doc, doc_id, term, count(*) AS tf FROM occurrences WHERE NOT is_item GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc) AS n_documents, sum(tf) AS n_terms FROM postings
), weighted AS (
    SELECT doc, doc_id, term, tf,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
           (75 + 25 * sum(tf) OVER (PARTITION BY doc) * n_documents // n_terms)::BIGINT AS m
    FROM postings, corpus
), scores AS (
    SELECT number, item_id, doc, weighted.doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM occurrences JOIN weighted USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY number ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc, place, word, count(passage) OVER (PARTITION BY passage) AS copies FROM windows
), judged AS (
    SELECT *, max(copies) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) > 1 AS removed FROM counted
), cleaned AS (
    SELECT doc, count_if(removed) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM judged
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0)::BIGINT AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN cleaned USING (doc)
"""
