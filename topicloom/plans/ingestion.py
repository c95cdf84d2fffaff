"""Queries that convert delivered files and HTML pages to plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.markup import strip_markup
from topicloom.jobs import ingest
from topicloom.operators import extraction, word_splitting
from topicloom.operators.deliveries import current_files, distinct_deliveries
from topicloom.runtime.sizing import repartition_if_small
from topicloom.runtime.storage import new_scratch_path, stored
from topicloom.sources.tables import read_motion_texts, read_table, get_table_path


def ingest_motion_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest XML files and save them as a plain-text corpus with document IDs."""
    return ingest.ingest(
        spark,
        get_table_path(data_dir, "motion_files"),
        new_scratch_path(spark, "ingest"),
    )


def merge_revised_motions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised files into a copy of the corpus, preserving existing document IDs."""
    corpus_path = get_table_path(data_dir, "motions")
    deliveries_path = get_table_path(data_dir, "motion_files")
    merged_df = ingest.merge(
        spark, corpus_path, deliveries_path, new_scratch_path(spark, "merge")
    )
    return merged_df.select(
        "path", "doc_id", "text", "sponsor_id", "tabled_at", "action"
    )


def audit_motion_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each delivery is skipped during ingestion, or which extraction rule it matches."""
    return ingest.audit(
        spark,
        get_table_path(data_dir, "motion_files"),
        new_scratch_path(spark, "rejects"),
    )


def extract_motion_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the body text and matching extraction rule for every delivery, including superseded ones."""
    deliveries_df = read_table(spark, data_dir, "motion_files").select(
        "delivery_id", "path", "raw"
    )
    return extraction.extract_text(distinct_deliveries(deliveries_df))


def motion_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the marked body lines from the latest version of each file as separate plain-text paragraphs."""
    return extraction.paragraphs(
        current_files(read_table(spark, data_dir, "motion_files"))
    )


def fused_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fused words created when extraction removes line breaks, tags and non-breaking spaces."""
    return extraction.fused_words(
        current_files(read_table(spark, data_dir, "motion_files"))
    )


def split_fused_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split fused words into their most likely parts and validate against word boundaries in the source files."""
    return word_splitting.check_splits(
        read_motion_texts(spark, data_dir), _load_fused_tokens(spark, data_dir)
    )


def fused_split_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word-splitting precision and recall by number of parts, to assess whether a corpus is safe to repair."""
    fused_tokens_df = _load_fused_tokens(spark, data_dir)
    checked_splits_df = word_splitting.check_splits(
        read_motion_texts(spark, data_dir), fused_tokens_df
    )
    return word_splitting.split_accuracy(checked_splits_df, fused_tokens_df)


def _load_fused_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(
        extraction.seamed_tokens(
            current_files(read_table(spark, data_dir, "motion_files"))
        ),
        "seams",
    )


def strip_page_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip each page's tags in two ways: by removing them, and by substituting spaces to preserve word boundaries."""
    return repartition_if_small(read_table(spark, data_dir, "pages"), "page_id").select(
        "page_id",
        strip_markup("html").alias("text"),
        strip_markup("html", spaced=True).alias("spaced_text"),
    )
