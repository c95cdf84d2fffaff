"""Coherence scores for word lists, based on word co-occurrence.

Co-occurrence is counted over *contexts*: documents for UMass, sliding windows for NPMI. Contexts
are grouped into blocks of 64, and each word gets one bitmask per block, so a bitwise AND gives the
contexts containing both words. All lists are scored together, and group sizes do not grow with the corpus.

Occurrences are ``(doc_id, term)`` rows. Filter them to the listed words first, with
``WordLists.codebook`` or ``WordLists.keep_listed``, to avoid shuffling other terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, explode, expr, lit, when

from topicloom.operators.lexicon import Codebook, Lexicon
from topicloom.operators.terms import explode_tokens, tokenize_and_filter
from topicloom.operators.word_lists import WordLists
from topicloom.runtime.sizing import skew_safe_join
from topicloom.runtime.storage import checkpoint

# Sentinel rank meaning "any word in the list". Real ranks start at 1.
ANY_RANK = 0
# Sentinel term present in every window, so its count is the total number of windows.
_EVERYWHERE = ""
_IS_PAIR = "word_a IS NOT NULL"


def document_frequencies(occurrences: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return ``(list_id, rank, word, doc_freq)``: the number of documents containing each listed word."""
    counts = (
        _build_document_bitmasks(occurrences)
        .groupBy("term")
        .agg(expr("sum(bit_count(mask)) AS n"))
    )
    with_counts = word_lists.ranked().join(counts, "term", "left")
    return with_counts.selectExpr(
        "list_id", "rank", "term AS word", "coalesce(n, 0) AS doc_freq"
    )


def documents_with_first_word(
    occurrences: DataFrame, word_lists: WordLists
) -> DataFrame:
    """Return ``(list_id, doc_id, has_second, n_words)`` for documents containing a list's first word."""
    doc_terms = occurrences.select("doc_id", "term").distinct()
    list_sizes = word_lists.cleaned().selectExpr("list_id", "size(words) AS list_size")
    matched_docs = (
        word_lists.match(doc_terms)
        .groupBy("list_id", "doc_id")
        .agg(
            expr("min(rank) AS best"),
            expr("bool_or(rank = 2) AS second"),
            expr("int(count(*)) AS n_words"),
        )
        .filter("best = 1")
    )
    return skew_safe_join(
        matched_docs, list_sizes, "list_id", "inner", broadcast=word_lists.is_small
    ).selectExpr(
        "list_id", "doc_id", "if(list_size > 1, second, NULL) AS has_second", "n_words"
    )


def _build_document_bitmasks(
    occurrences: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    blocks = occurrences.groupBy(
        "term", *group_cols, expr("shiftright(doc_id, 6) AS block")
    )
    return blocks.agg(expr("bit_or(shiftleft(1L, int(doc_id & 63))) AS mask"))


def _count_overlaps(
    blocks: DataFrame, keys: Sequence[str], word_field: str
) -> DataFrame:
    """Count the contexts shared by each word pair per ``keys``, from sorted ``held`` arrays of (word, mask)."""
    return (
        blocks.selectExpr(*keys, "held", "posexplode_outer(held) AS (place, a)")
        .selectExpr(*keys, "a", "explode(slice(held, place + 1, size(held))) AS b")
        .filter("(a.mask & b.mask) != 0")
        .groupBy(
            *keys,
            expr(f"a.{word_field} AS {word_field}_a"),
            expr(f"b.{word_field} AS {word_field}_b"),
        )
        .agg(expr("sum(bit_count(a.mask & b.mask)) AS n"))
    )


def count_shared_documents(
    occurrences: DataFrame,
    word_lists: WordLists,
    group_cols: Sequence[str] = (),
    with_any: bool = False,
) -> DataFrame:
    """Return ``(list_id, *group_cols, rank_a, rank_b, n)``: co-document counts from ``(doc_id, term)`` rows.

    Only co-occurring pairs appear, with ``rank_a <= rank_b``; equal ranks give a word's document frequency.
    Counts are additive across disjoint sets of documents. ``with_any`` also includes pairs with ``ANY_RANK``.
    """
    masks_sql = "sort_array(collect_list(struct(rank, mask)))"
    if with_any:
        masks_sql = f"array_prepend({masks_sql}, struct({ANY_RANK} AS rank, bit_or(mask) AS mask))"
    blocks = word_lists.match(
        _build_document_bitmasks(occurrences, group_cols)
    ).groupBy("list_id", *group_cols, "block")
    return _count_overlaps(
        blocks.agg(expr(f"{masks_sql} AS held")), ["list_id", *group_cols], "rank"
    )


def _build_pair_table(
    counts: DataFrame, word_lists: WordLists, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return every word pair per list, with its count ``n`` and its earlier word's document frequency ``n_a``.

    Pair rows have a non-null ``word_a``. Each list also gets an ``ANY_RANK`` placeholder row, so that
    no list is dropped. The output is partitioned by list, so scoring needs no further shuffle.
    """
    keys = ["list_id", *group_cols]
    placeholder_rows = word_lists.table.selectExpr(
        *keys, f"{ANY_RANK} AS rank_a", f"{ANY_RANK} AS rank_b"
    )
    return (
        counts.unionByName(word_lists.pairs(), allowMissingColumns=True)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .repartition(*keys)
        .groupBy(*keys, "rank_a", "rank_b")
        .agg(
            expr("max(word_a) AS word_a"),
            expr("max(word_b) AS word_b"),
            expr("coalesce(sum(n), 0) AS n"),
        )
        .selectExpr(
            "*",
            f"sum(if(rank_a = rank_b, n, 0)) OVER (PARTITION BY {', '.join(keys)}, rank_a) AS n_a",
        )
    )


def pair_score_sql(co_doc_freq: str, doc_freq: str) -> str:
    """Build SQL for a pair's UMass score (Mimno et al., 2011), which is null if the earlier word never occurs."""
    return f"ln(try_divide({co_doc_freq} + 1, {doc_freq}))"


def _sum_pair_scores(co_doc_freq: str, doc_freq: str, alias: str) -> Column:
    return expr(
        f"coalesce(sum({pair_score_sql(co_doc_freq, doc_freq)}) FILTER (WHERE {_IS_PAIR}), 0) AS {alias}"
    )


def score_pairs(counts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add ``doc_freq``, ``co_doc_freq`` and ``score`` to ``word_lists.pairs()``, from ``count_shared_documents``."""
    pairs = _build_pair_table(counts, word_lists).filter(_IS_PAIR)
    return pairs.selectExpr(
        "* EXCEPT (n, n_a)",
        "n_a AS doc_freq",
        "n AS co_doc_freq",
        f"{pair_score_sql('n', 'n_a')} AS score",
    )


def _umass_aggregates() -> list[Column]:
    return [
        expr(f"int(count_if({_IS_PAIR} AND n_a > 0)) AS n_pairs"),
        _sum_pair_scores("n", "n_a", "coherence"),
    ]


def umass(counts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return ``(list_id, n_pairs, coherence)``: the sum of each list's pair scores. Higher is better."""
    return (
        _build_pair_table(counts, word_lists)
        .groupBy("list_id")
        .agg(*_umass_aggregates())
    )


def umass_by(
    occurrences: DataFrame,
    word_lists: WordLists,
    group_col: str,
    group_values: Sequence[int | None],
) -> DataFrame:
    """Return ``(list_id, group_col, n_docs, n_pairs, coherence)`` for every list and each of ``group_values``."""
    counts = count_shared_documents(occurrences, word_lists, [group_col], with_any=True)
    lists_by_group = WordLists(
        word_lists.table.withColumn(
            group_col, explode(lit(list(group_values)).cast("array<int>"))
        ),
        False,
    )
    n_docs = expr(f"sum(if(rank_b = {ANY_RANK}, n, 0)) AS n_docs")
    return (
        _build_pair_table(counts, lists_by_group, [group_col])
        .groupBy("list_id", group_col)
        .agg(n_docs, *_umass_aggregates())
    )


def legacy_umass(
    counts: DataFrame, word_lists: WordLists, most_frequent_term: str | int | None
) -> DataFrame:
    """Return ``(list_id, sentinel, cumulative)``: two incorrect UMass variants, kept to compare with older reports.

    ``sentinel`` treats the corpus's most frequent term as present in every document whenever it is the
    later word of a pair. ``cumulative`` does the same and also never resets its counters between words.
    """
    co_doc_freq = when(col("word_b") == lit(most_frequent_term), col("n_a")).otherwise(
        col("n")
    )
    return (
        _build_pair_table(counts, word_lists)
        .withColumn("together", co_doc_freq)
        .selectExpr(
            "*",
            f"sum(if({_IS_PAIR}, together, 0)) OVER (PARTITION BY list_id, rank_a ORDER BY rank_b) AS together_so_far",
            f"sum(if({_IS_PAIR}, n_a, 0)) OVER (PARTITION BY list_id, rank_b ORDER BY rank_a) AS alone_so_far",
        )
        .groupBy("list_id")
        .agg(
            _sum_pair_scores("together", "n_a", "sentinel"),
            _sum_pair_scores("together_so_far", "alone_so_far", "cumulative"),
        )
    )


def _count_shared_windows(
    documents: DataFrame, codebook: Codebook, width: int
) -> DataFrame:
    """Return ``(term_a, term_b, n)``: the number of windows containing both terms, with ``term_a <= term_b``.

    Windows are never materialized: each occurrence sets the range of bits for the windows that cover it.
    A block of 64 windows spans few positions, so it contains few terms regardless of how many are listed.
    """
    start_mask_sql = "shiftleft(-1L, greatest(first - 64 * block, 0))"
    end_mask_sql = "shiftrightunsigned(-1L, greatest(64 * block + 63 - last, 0))"
    sentinel_row = documents.sparkSession.range(1, numPartitions=1).select(
        lit(_EVERYWHERE), lit(_EVERYWHERE)
    )
    extended_codebook = Codebook(
        codebook.table.select("token", "term").union(sentinel_row), codebook.is_small
    )
    last_window_sql = "if(pos = 0, windows, least(pos, windows)) - 1"
    blocks = (
        extended_codebook.translate(
            explode_tokens(
                documents.withColumn("tokens", array_prepend("tokens", _EVERYWHERE))
            )
        )
        .selectExpr(
            "doc_id",
            "term",
            f"greatest(pos - {width}, 0) AS first",
            f"{last_window_sql} AS last",
        )
        .filter("first <= last")
        .selectExpr(
            "*", "explode(sequence(shiftright(first, 6), shiftright(last, 6))) AS block"
        )
        .groupBy("doc_id", "block", "term")
        .agg(expr(f"bit_or({start_mask_sql} & {end_mask_sql}) AS mask"))
        .groupBy("doc_id", "block")
        .agg(expr("sort_array(collect_list(struct(term, mask))) AS held"))
    )
    return _count_overlaps(blocks, [], "term")


def npmi(
    corpus: DataFrame, lexicon: Lexicon, word_lists: WordLists, width: int = 10
) -> DataFrame:
    """Return ``(list_id, n_pairs, npmi)``: mean normalized pointwise mutual information (Bouma, 2009).

    A window is ``width`` consecutive terms, or the whole document if it is shorter.
    """
    documents = tokenize_and_filter(
        corpus.select("doc_id", "text"), lexicon
    ).selectExpr(
        "*",
        f"if(size(tokens) = 0, 0, greatest(size(tokens) - {width - 1}, 1)) AS windows",
    )
    counts = checkpoint(
        _count_shared_windows(documents, word_lists.codebook(lexicon), width)
    )
    marginal_counts = counts.filter("term_a = term_b").select("term_a", "n")
    score_sql = """
        CASE WHEN n IS NULL THEN -1
             WHEN n = total THEN 1
             ELSE ln((n / total) / ((n_a / total) * (n_b / total))) / -ln(n / total) END"""
    scores = (
        word_lists.pairs()
        .selectExpr(
            "list_id",
            "least(word_a, word_b) AS term_a",
            "greatest(word_a, word_b) AS term_b",
        )
        .join(counts, ["term_a", "term_b"], "left")
        .join(marginal_counts.toDF("term_a", "n_a"), "term_a", "left")
        .join(marginal_counts.toDF("term_b", "n_b"), "term_b", "left")
        .withColumn(
            "total",
            marginal_counts.filter(col("term_a") == _EVERYWHERE)
            .select(F.sum("n"))
            .scalar(),
        )
        .selectExpr("list_id", f"{score_sql} AS score")
    )
    return word_lists.summarize(scores, "avg(score) AS npmi")
