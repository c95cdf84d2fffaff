"""Queries that run a streaming job until all available input is processed, then return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.runtime.storage import new_scratch_path
from topicloom.streaming import catalog


def stream_ingest_motions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a plain-text corpus as new and revised motion files arrive."""
    return catalog.corpus(
        spark, data_dir, new_scratch_path(spark, "live-corpus")
    ).catch_up()


def stream_revised_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain term counts as files are revised, retracting the counts of each superseded version."""
    return catalog.term_counts(
        spark, data_dir, new_scratch_path(spark, "live-counts")
    ).catch_up()


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the 5,000-term vocabulary as motions arrive."""
    return catalog.vocabulary(
        spark, data_dir, new_scratch_path(spark, "live-vocabulary")
    ).catch_up()


def stream_monthly_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten terms per month as motions arrive, including late-arriving data."""
    return catalog.monthly_terms(
        spark, data_dir, new_scratch_path(spark, "live-months")
    ).catch_up()


def stream_coherence_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the coherence scores of the monitored topics as the corpus grows."""
    return catalog.coherence(
        spark, data_dir, new_scratch_path(spark, "live-coherence")
    ).catch_up()


def stream_topic_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each incoming motion with its dominant topic under the saved model."""
    return catalog.tags(
        spark, data_dir, new_scratch_path(spark, "live-tags")
    ).catch_up()


def stream_topic_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train the saved model on incoming motions and return its topic-term weights."""
    return catalog.model(
        spark, data_dir, new_scratch_path(spark, "live-model")
    ).catch_up()
