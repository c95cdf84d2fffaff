"""Corpus statistics: size before and after preprocessing, vocabulary coverage and vocabulary drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from topicloom.functions.arrays import collect_ordered
from topicloom.functions.text import ASCII_LETTER
from topicloom.operators.lexicon import Lexicon
from topicloom.operators.ranking import top_per_group
from topicloom.operators.terms import coded_occurrences, term_counts, term_frequencies
from topicloom.operators.vocabulary import (
    VOCABULARY_SIZE,
    Vocabulary,
    vocabulary_from_counts,
)
from topicloom.runtime.sizing import repartition_if_small
from topicloom.runtime.storage import checkpoint


def _union_summaries(*summaries: DataFrame) -> DataFrame:
    """Union partial summaries by column name for aggregation, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )


def dimensions(
    corpus: DataFrame, lexicon: Lexicon, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return one row of ``(n_texts, n_raw_tokens, n_terms, n_distinct_terms, vocab_size, n_docs, n_tokens)``."""
    texts = corpus.select("doc_id", "text")
    counts = checkpoint(term_counts(texts, lexicon))
    encoded = coded_occurrences(
        texts, vocabulary_from_counts(counts, vocab_size).codebook(lexicon)
    )
    partial_totals = _union_summaries(
        repartition_if_small(texts, "doc_id").selectExpr(
            "count(*) AS n_texts",
            f"sum(regexp_count(text, '{ASCII_LETTER}+')) AS n_raw_tokens",
        ),
        counts.selectExpr(
            "sum(n) AS n_terms",
            "count(*) AS n_distinct_terms",
            f"least(count(*), {vocab_size}) AS vocab_size",
        ),
        encoded.selectExpr("count(DISTINCT doc_id) AS n_docs", "count(*) AS n_tokens"),
    )
    totals = partial_totals.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in partial_totals.columns)
    )
    return totals.withColumn("vocab_size", expr("int(vocab_size)"))


def coverage(
    corpus: DataFrame, lexicon: Lexicon, vocab_sizes: Sequence[int]
) -> DataFrame:
    """Return ``(size_limit, vocab_size, min_count, n_tokens, coverage, n_docs, n_cells)`` per vocabulary size.

    Smaller vocabularies are prefixes of the largest, so two passes are enough for all sizes: a document
    is covered by every vocabulary that includes its lowest term id.
    """
    texts = corpus.select("doc_id", "text")
    frequencies = checkpoint(term_frequencies(texts, lexicon))
    largest_vocab = vocabulary_from_counts(frequencies, max(vocab_sizes))
    encoded = coded_occurrences(texts, largest_vocab.codebook(lexicon))
    explode_sizes_sql = (
        f"explode(array({', '.join(map(str, vocab_sizes))})) AS size_limit"
    )
    min_term_ids = encoded.groupBy("doc_id").agg(expr("min(term_id) AS term_id"))
    covered = (
        _union_summaries(largest_vocab.entries, min_term_ids)
        .selectExpr("*", explode_sizes_sql)
        .filter("term_id < size_limit")
    )
    return (
        _union_summaries(
            covered,
            corpus.sparkSession.range(1, numPartitions=1).selectExpr(explode_sizes_sql),
        )
        .groupBy("size_limit")
        .agg(
            expr("int(count(n)) AS vocab_size"),
            expr("min(n) AS min_count"),
            expr("coalesce(sum(n), 0) AS n_tokens"),
            expr("count(doc_id) AS n_docs"),
            expr("coalesce(sum(n_docs), 0) AS n_cells"),
        )
        .withColumn(
            "coverage", col("n_tokens") / frequencies.selectExpr("sum(n)").scalar()
        )
        .select(
            "size_limit",
            "vocab_size",
            "min_count",
            "n_tokens",
            "coverage",
            "n_docs",
            "n_cells",
        )
    )


def drift(
    corpus: DataFrame,
    lexicon: Lexicon,
    vocabulary: Vocabulary,
    group_col: str,
    top_n: int = 10,
) -> DataFrame:
    """Compute out-of-vocabulary statistics per group.

    Returns ``(group_col, n_terms, n_unknown, unknown_share, n_distinct_unknown, top_unknown)``.
    """
    counts = term_counts(
        corpus.select("doc_id", "text", group_col), lexicon, [group_col]
    )
    flagged = checkpoint(
        vocabulary.encode(counts, "left").selectExpr(
            group_col, "term", "n", "term_id IS NULL AS unknown"
        )
    )
    totals = flagged.groupBy(group_col).agg(
        expr("sum(n) AS n_terms"),
        expr("sum(if(unknown, n, 0)) AS n_unknown"),
        expr("sum(if(unknown, n, 0)) / sum(n) AS unknown_share"),
        expr("count_if(unknown) AS n_distinct_unknown"),
    )
    top_unknown = (
        top_per_group(flagged.filter("unknown"), group_col, "n DESC, term", top_n)
        .groupBy(expr(f"{group_col} AS of_group"))
        .agg(collect_ordered("term", "rank").alias("terms"))
    )
    return totals.join(
        top_unknown, expr(f"{group_col} <=> of_group"), "left"
    ).selectExpr(*totals.columns, "coalesce(terms, array()) AS top_unknown")
