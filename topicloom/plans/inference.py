"""Queries that apply the saved model to the motions, which were not part of its training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import corpus_stats, inference
from topicloom.operators.search import search_documents
from topicloom.sources.tables import (
    read_lexicon,
    read_motion_texts,
    read_motions_by_year,
    read_saved_run,
    read_table,
    read_word_lists,
)


def _infer_topic_mixes(motions: DataFrame, data_dir: str) -> DataFrame:
    spark = motions.sparkSession
    return inference.infer_mixes(
        motions, read_lexicon(spark, data_dir), read_saved_run(spark, data_dir).model
    )


def infer_motion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each motion's topic distribution from the saved model, without retraining."""
    shares_df = inference.explode_shares(
        _infer_topic_mixes(read_motion_texts(spark, data_dir), data_dir)
    )
    return shares_df.selectExpr("doc_id", "topic", "n_tokens AS n_known", "share")


def topic_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly prevalence of each topic in the saved model."""
    return inference.topic_trends(
        _infer_topic_mixes(read_motions_by_year(spark, data_dir), data_dir),
        "tabled_year",
    )


def sponsor_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the topic distribution of each sponsor's motions with that of the whole corpus."""
    motions_df = read_table(spark, data_dir, "motions").select(
        "doc_id", "text", "sponsor_id"
    )
    return inference.topic_profiles(
        _infer_topic_mixes(motions_df, data_dir), "sponsor_id"
    )


def heldout_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's held-out perplexity per year, predicting one half of each motion from the other."""
    motions_df = read_motions_by_year(spark, data_dir)
    model = read_saved_run(spark, data_dir).model
    return inference.heldout_perplexity(
        motions_df, read_lexicon(spark, data_dir), model, "tabled_year"
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each year's out-of-vocabulary rate and terms for the saved model, to help decide when to retrain."""
    motions_df = read_motions_by_year(spark, data_dir)
    vocabulary = read_saved_run(spark, data_dir).vocabulary
    return corpus_stats.drift(
        motions_df, read_lexicon(spark, data_dir), vocabulary, "tabled_year"
    )


def search_motions_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 motions for each word list, including those that cover its topic in different words."""
    motions_df = read_motion_texts(spark, data_dir)
    model = read_saved_run(spark, data_dir).model
    return search_documents(
        motions_df,
        read_lexicon(spark, data_dir),
        model,
        read_word_lists(spark, data_dir),
    )
