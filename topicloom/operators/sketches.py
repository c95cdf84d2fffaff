"""Approximate statistics from bounded-size sketches, for corpora where exact counting is too expensive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from topicloom.operators.coherence import pair_score_sql
from topicloom.operators.lexicon import Lexicon
from topicloom.operators.terms import tokenize_and_filter, occurrences
from topicloom.operators.word_lists import WordLists
from topicloom.runtime.iteration import Batches

COUNTERS = 100_000
# 2^14 entries give both HLL and theta sketches a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14
PERCENTILE_ACCURACY = 10_000


def frequent_terms(terms: DataFrame, n_counters: int = COUNTERS) -> DataFrame:
    """Return approximate ``(term, n)`` counts using one Misra-Gries summary per task (Agarwal et al., 2012).

    For N input rows, counts are never overestimated and are underestimated by at most ``N / n_counters``.
    Per-task memory and shuffle size do not grow with the number of distinct terms.
    """

    def summarize_partition(batches: Batches) -> Batches:
        summary = pa.schema(
            {"term": pa.string(), "n": pa.int64(), "credit": pa.int64()}
        ).empty_table()
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch["term"].cast(pa.string()))
            n_buffered += batch.num_rows
            if n_buffered >= 10 * n_counters:
                summary = _update_summary(summary, buffer, n_counters)
                buffer = []
                n_buffered = 0
        yield from _update_summary(summary, buffer, n_counters).select(
            ["term", "n"]
        ).to_batches()

    summaries = terms.select("term").mapInArrow(
        summarize_partition, "term string, n bigint"
    )
    return summaries.groupBy("term").agg(expr("sum(n) AS n"))


def _update_summary(
    summary: pa.Table, terms: list[pa.Array], n_counters: int
) -> pa.Table:
    """Merge terms into a summary. ``credit`` is the Misra-Gries counter; ``n`` is the count since insertion."""
    values, counts = pc.value_counts(pa.chunked_array(terms, pa.string())).flatten()
    combined = pa.concat_tables(
        [summary, pa.table({"term": values, "n": counts, "credit": counts})]
    )
    sums = combined.group_by("term", use_threads=False).aggregate(
        [("n", "sum"), ("credit", "sum")]
    )
    credit = sums["credit_sum"].to_numpy()
    if len(credit) > n_counters:
        order = np.argpartition(-credit, n_counters)
        sums = sums.take(order[:n_counters])
        credit = credit[order[:n_counters]] - credit[order[n_counters]]
    return pa.table({"term": sums["term"], "n": sums["n_sum"], "credit": credit})


def corpus_profile(corpus: DataFrame, lexicon: Lexicon, group_col: str) -> DataFrame:
    """Return ``(group_col, n_docs, n_terms, distinct_terms, length_p50, length_p99)`` per group, plus an 'all' row.

    ``group_col`` must be a non-null string column. ``n_docs`` and ``n_terms`` are exact; the rest are approximate.
    """
    texts = corpus.select("doc_id", "text", group_col)
    rollup_sql = f"explode(array({group_col}, 'all')) AS {group_col}"
    # The placeholder ensures that the 'all' row exists even for an empty corpus.
    placeholder = corpus.sparkSession.range(1, numPartitions=1).selectExpr(
        f"'all' AS {group_col}", "int(NULL) AS length"
    )
    length_stats = (
        tokenize_and_filter(texts, lexicon)
        .selectExpr(rollup_sql, "size(tokens) AS length")
        .unionByName(placeholder)
        .groupBy(group_col)
        .agg(
            expr("count(length) AS n_docs"),
            expr("coalesce(sum(length), 0) AS n_terms"),
            expr(
                f"percentile_approx(length, array(0.5, 0.99), {PERCENTILE_ACCURACY}) AS lengths"
            ),
        )
    )
    distinct_counts = (
        occurrences(texts, lexicon)
        .groupBy(group_col)
        .agg(expr(f"hll_sketch_agg(term, {SKETCH_LOG_SIZE}) AS sketch"))
        .selectExpr(rollup_sql, "sketch")
        .groupBy(group_col)
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"))
    )
    return length_stats.join(distinct_counts, group_col, "left").selectExpr(
        group_col,
        "n_docs",
        "n_terms",
        "coalesce(estimate, 0) AS distinct_terms",
        "lengths[0] AS length_p50",
        "lengths[1] AS length_p99",
    )


def document_sketches(terms: DataFrame) -> DataFrame:
    """Aggregate ``(doc_id, term)`` rows into ``(term, sketch)``, a theta sketch of each term's document ids."""
    return terms.groupBy("term").agg(
        expr(f"theta_sketch_agg(doc_id, {SKETCH_LOG_SIZE}) AS sketch")
    )


def estimate_pairs(sketches: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add ``doc_freq``, ``co_doc_freq`` and ``score`` to ``word_lists.pairs()``, estimated from ``document_sketches``."""
    term_sketches = word_lists.keep_listed(sketches)
    pairs = word_lists.pairs()
    doc_freq_sql = "coalesce(theta_sketch_estimate(sketch_a), 0)"
    co_doc_freq_sql = (
        "coalesce(theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)), 0)"
    )
    return (
        pairs.join(
            term_sketches.selectExpr("term AS word_a", "sketch AS sketch_a"),
            "word_a",
            "left",
        )
        .join(
            term_sketches.selectExpr("term AS word_b", "sketch AS sketch_b"),
            "word_b",
            "left",
        )
        .selectExpr(
            *pairs.columns,
            f"{doc_freq_sql} AS doc_freq",
            f"least({co_doc_freq_sql}, {doc_freq_sql}) AS co_doc_freq",
        )
        .withColumn("score", expr(pair_score_sql("co_doc_freq", "doc_freq")))
    )
