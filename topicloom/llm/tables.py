"""Readers for the input tables of the corpus preparation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from topicloom.runtime.sizing import fits_broadcast
from topicloom.sources.tables import get_table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the corpus, including ``doc_id`` and ``text``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` columns of the corpus."""
    return read_documents(spark, data_dir).select("doc_id", "text")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items ``(item_id, text)`` that must be excluded from the training data."""
    return spark.read.parquet(get_table_path(data_dir, "benchmark"))


def join_labels(documents: DataFrame, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label_col`` for labelled documents. Conflicting labels resolve to 1."""
    raw_labels = documents.sparkSession.read.parquet(get_table_path(data_dir, "labels"))
    labels = (
        raw_labels.groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias(label_col))
        .dropna()
    )
    return documents.select("doc_id", "text").join(
        broadcast(labels) if fits_broadcast(raw_labels) else labels, "doc_id"
    )
