"""Approximate queries that accept a bounded error in exchange for bounded memory use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.jobs.publishing import write_sketches
from topicloom.operators import sketches
from topicloom.operators.terms import occurrences
from topicloom.operators.vocabulary import vocabulary_from_counts
from topicloom.runtime.storage import new_scratch_path
from topicloom.sources.tables import (
    read_lexicon,
    read_motion_texts,
    read_motions_by_year,
    read_word_lists,
)


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate vocabulary in bounded memory, for corpora with too many distinct terms to count exactly."""
    terms_df = occurrences(
        read_motion_texts(spark, data_dir), read_lexicon(spark, data_dir)
    )
    return vocabulary_from_counts(
        sketches.frequent_terms(terms_df)
    ).entries.withColumnRenamed("n", "n_estimate")


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts and motion lengths, per year and overall, to size a training run cheaply."""
    period_expr = "coalesce(string(tabled_year), 'unknown') AS period"
    motions_df = read_motions_by_year(spark, data_dir).selectExpr("*", period_expr)
    profile_df = sketches.corpus_profile(
        motions_df, read_lexicon(spark, data_dir), "period"
    )
    return profile_df.withColumnRenamed("n_docs", "n_motions")


def approx_pair_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate co-occurrence counts for coherence from stored per-word sketches, so new pairs need no corpus scan."""
    motions_df = read_motion_texts(spark, data_dir)
    lexicon = read_lexicon(spark, data_dir)
    word_sketches = write_sketches(
        motions_df, lexicon, new_scratch_path(spark, "word-sketches")
    )
    return sketches.estimate_pairs(word_sketches, read_word_lists(spark, data_dir))
