"""Read and write the Parquet tables in a data directory, using explicit schemas for reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.dates import utc_year
from topicloom.kernels.gibbs import Chain
from topicloom.operators.lexicon import Lexicon, StoredLexicon, load_lexicon
from topicloom.operators.saved_run import SavedRun
from topicloom.operators.vocabulary import Vocabulary
from topicloom.operators.word_lists import WordLists
from topicloom.runtime.sizing import fits_broadcast
from topicloom.runtime.storage import exists, read_settings
from topicloom.sources.versions import get_latest_version_path

SCHEMAS = {
    "motions": "doc_id bigint, path string, text string, sponsor_id bigint, tabled_at timestamp, saved_at timestamp",
    "motion_files": "delivery_id bigint, path string, raw string, modified_at timestamp, received_at timestamp",
    "run_tokens": "run_doc_id bigint, pos int, term_id bigint, topic int",
    "run_vocab": "term_id bigint, term string",
    "stop_words": "word string, list_name string",
    "noun_lexicon": "lemma string",
    "noun_exceptions": "form string, lemma string",
    "topic_lists": "list_id bigint, words array<string>",
    "documents": "doc_id bigint, text string, lang string",
    "pages": "page_id bigint, html string",
}
CORPUS_SCHEMA = "doc_id bigint, text string"
LEXICON_TABLES = ("stop_words", "noun_lexicon", "noun_exceptions")
REWRITES_SCHEMA = "token string, term string"
SETTINGS_FILE = "settings.json"

# Sampler configuration and completed sweep count assumed for a saved state that has no settings file.
SAVED_CHAIN = Chain(topics=10, alpha=0.1, beta=0.1)
SAVED_SWEEPS = 20


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in a data directory. It may be a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables declared in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the document IDs and texts of any saved corpus."""
    return spark.read.schema(CORPUS_SCHEMA).parquet(path)


def read_motion_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document IDs and texts of the motions in a data directory."""
    return read_corpus(spark, get_table_path(data_dir, "motions"))


def read_motions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read motion IDs and texts with ``tabled_year``, the UTC year in which each motion was tabled."""
    return read_table(spark, data_dir, "motions").select(
        "doc_id", "text", utc_year("tabled_at").alias("tabled_year")
    )


def has_lexicon(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the directory contains the stop word table and both noun tables."""
    return all(
        exists(spark, get_table_path(data_dir, table_name))
        for table_name in LEXICON_TABLES
    )


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load a lexicon from the stop word and noun tables in a data directory."""
    return load_lexicon(
        *(read_table(spark, data_dir, table_name) for table_name in LEXICON_TABLES)
    )


def read_run_lexicon(spark: SparkSession, run_dir: str) -> Lexicon | None:
    """Read the lexicon a run was trained with, or return ``None`` if it started from a state without one."""
    state_dir = get_latest_version_path(spark, run_dir)
    if not exists(spark, path := get_table_path(state_dir, "noun_rewrites")):
        return None
    return StoredLexicon(
        read_table(spark, state_dir, "stop_words"),
        spark.read.schema(REWRITES_SCHEMA).parquet(path),
    )


def write_lexicon(lexicon: Lexicon, output_dir: str) -> None:
    """Write the tables ``read_run_lexicon`` loads, so new texts are preprocessed like the training texts."""
    lexicon.stop_words.write.parquet(get_table_path(output_dir, "stop_words"))
    lexicon.rewrites.write.parquet(get_table_path(output_dir, "noun_rewrites"))


def read_word_lists(spark: SparkSession, data_dir: str) -> WordLists:
    """Read the candidate topic word lists from a data directory."""
    lists_df = read_table(spark, data_dir, "topic_lists")
    return WordLists(lists_df, fits_broadcast(lists_df))


def read_saved_run(spark: SparkSession, data_dir: str) -> SavedRun:
    """Read the sampler state in a data directory, or the latest state of a run saved by this library."""
    data_dir = get_latest_version_path(spark, data_dir)
    settings = read_settings(spark, f"{data_dir}/{SETTINGS_FILE}")
    chain, sweeps = (
        (Chain(**settings["chain"]), settings["sweep"])
        if settings
        else (SAVED_CHAIN, SAVED_SWEEPS)
    )
    tokens_df = read_table(spark, data_dir, "run_tokens").withColumnRenamed(
        "run_doc_id", "doc_id"
    )
    vocab_df = read_table(spark, data_dir, "run_vocab")
    return SavedRun(
        tokens_df, Vocabulary(vocab_df, fits_broadcast(vocab_df)), chain, sweeps
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the existing and newly arriving Parquet files of a table declared in ``SCHEMAS``."""
    # By default Spark ignores files that are more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # A streaming source path must be a directory or a glob, and a glob also matches a single-file table.
    return reader.parquet(get_table_path(data_dir, f"{{{table_name}}}"))
