"""Queries that run each operator with its production parameters on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from topicloom.llm.backoff import stupid_backoff_scores
from topicloom.llm.decontamination import find_contamination
from topicloom.llm.divergence import audit_sources
from topicloom.llm.frames import sanitize_text
from topicloom.llm.jaccard import near_duplicate_groups
from topicloom.llm.language import fit_language_models, identify_language
from topicloom.llm.lexical_search import search_documents
from topicloom.llm.line_templates import find_template_lines
from topicloom.llm.packing import tokenize_into_pieces, pack_pieces
from topicloom.llm.quality import assess_quality, fit_quality_model
from topicloom.llm.tables import join_labels, read_benchmark, read_documents, read_texts
from topicloom.llm.token_counts import count_tokens
from topicloom.llm.tokenizer_files import tokenizer_path
from topicloom.llm.toxicity import fit_toxicity_model, score_toxicity

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
REPEAT_WORDS = 35


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality, using the documents labelled as high quality as the trusted set."""
    texts = read_texts(spark, data_dir)
    trusted_df = join_labels(texts, data_dir, "quality").filter("quality = 1")
    return assess_quality(texts, fit_quality_model(texts, trusted_df)).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions, training on 75% of the corpus."""
    models = fit_language_models(
        read_documents(spark, data_dir).filter(~_in_fold(2, of=4))
    )
    return identify_language(read_texts(spark, data_dir), models).select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        col("best_language").alias("lang_pred"),
        "score",
        (col("language") != col("best_language")).alias("rejected"),
        "cross_entropy",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model trained on all other documents."""
    return stupid_backoff_scores(read_texts(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, matched items and longest match."""
    return find_contamination(
        read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on 80% of the labelled documents."""
    texts = read_texts(spark, data_dir)
    model = fit_toxicity_model(
        join_labels(texts.filter(~_in_fold(0, of=5)), data_dir, "toxic")
    )
    return score_toxicity(texts, model).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return near_duplicate_groups(read_texts(spark, data_dir), words=4, threshold=0.85)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 1,024-token context window."""
    counts = count_tokens(
        read_texts(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template appears in five or more distinct texts."""
    cleaned = find_template_lines(read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        size("dropped").cast("bigint").alias("n_dropped_lines"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_texts(spark, data_dir), tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise source divergence within each language, and each source's top 200 overrepresented terms."""
    return audit_sources(read_documents(spark, data_dir))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return search_documents(
        read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``of`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
