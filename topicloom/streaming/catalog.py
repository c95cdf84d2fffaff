"""Factory functions that pair each streaming job with its input source."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.models import read_trained_model
from topicloom.sources.tables import (
    read_run_lexicon,
    read_lexicon,
    read_word_lists,
    stream_table,
)
from topicloom.sources.xml_folder import stream_xml_folder
from topicloom.streaming.counts import CoherenceMonitor, LiveVocabulary, MonthlyTopTerms
from topicloom.streaming.files import CorpusIngest, FolderIngest, IncrementalTermCounts
from topicloom.streaming.models import ModelUpdater, TopicTagger
from topicloom.streaming.state import StreamJob


class WiredJob(NamedTuple):
    """A job that stores its state under a target directory, paired with its input stream."""

    job: StreamJob
    stream: DataFrame

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        return self.job.catch_up(self.stream)


def folder(spark: SparkSession, drop_folder: str, target: str) -> WiredJob:
    """Build a ``FolderIngest`` pipeline over a directory of XML files."""
    return WiredJob(
        FolderIngest(spark, target),
        stream_xml_folder(spark, drop_folder, f"{target}/ledger"),
    )


def corpus(spark: SparkSession, data_dir: str, target: str) -> WiredJob:
    """Build a ``CorpusIngest`` pipeline over the ``motion_files`` table."""
    return WiredJob(
        CorpusIngest(spark, target), stream_table(spark, data_dir, "motion_files")
    )


def term_counts(spark: SparkSession, data_dir: str, target: str) -> WiredJob:
    """Build an ``IncrementalTermCounts`` pipeline over the ``motion_files`` table."""
    job = IncrementalTermCounts(spark, target, read_lexicon(spark, data_dir))
    return WiredJob(job, stream_table(spark, data_dir, "motion_files"))


def vocabulary(spark: SparkSession, data_dir: str, target: str) -> WiredJob:
    """Build a ``LiveVocabulary`` pipeline over the ``motions`` table."""
    job = LiveVocabulary(spark, target, read_lexicon(spark, data_dir))
    return WiredJob(job, stream_table(spark, data_dir, "motions"))


def monthly_terms(spark: SparkSession, data_dir: str, target: str) -> WiredJob:
    """Build a ``MonthlyTopTerms`` pipeline over the ``motions`` table."""
    job = MonthlyTopTerms(spark, target, read_lexicon(spark, data_dir))
    return WiredJob(job, stream_table(spark, data_dir, "motions"))


def coherence(spark: SparkSession, data_dir: str, target: str) -> WiredJob:
    """Build a ``CoherenceMonitor`` pipeline that scores the candidate topics against the ``motions`` table."""
    job = CoherenceMonitor(
        spark, target, read_lexicon(spark, data_dir), read_word_lists(spark, data_dir)
    )
    return WiredJob(job, stream_table(spark, data_dir, "motions"))


def tags(
    spark: SparkSession, data_dir: str, target: str, run: str | None = None
) -> WiredJob:
    """Build a ``TopicTagger`` pipeline over ``motions``, using the model saved in ``run`` (default: ``data_dir``)."""
    job = TopicTagger(
        spark, target, *_load_run_artifacts(spark, data_dir, run or data_dir)
    )
    return WiredJob(job, stream_table(spark, data_dir, "motions"))


def model(
    spark: SparkSession, data_dir: str, target: str, run: str | None = None
) -> WiredJob:
    """Build a ``ModelUpdater`` pipeline over ``motions``, starting from the model in ``run`` (default: ``data_dir``)."""
    job = ModelUpdater(
        spark, target, *_load_run_artifacts(spark, data_dir, run or data_dir)
    )
    return WiredJob(job, stream_table(spark, data_dir, "motions"))


def _load_run_artifacts(spark: SparkSession, data_dir: str, run: str) -> tuple:
    """Load a run's lexicon, model and priors, falling back to the lexicon in ``data_dir`` if the run has none."""
    return read_run_lexicon(spark, run) or read_lexicon(
        spark, data_dir
    ), *read_trained_model(spark, run)


STREAMS: dict[str, Callable[..., WiredJob]] = {
    factory.__name__: factory
    for factory in (
        folder,
        corpus,
        term_counts,
        vocabulary,
        monthly_terms,
        coherence,
        tags,
        model,
    )
}
