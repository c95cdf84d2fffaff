"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous
stage and ``sf_dir`` is the data directory containing ``documents``, ``labels`` and ``benchmark``.
Every stage except the last returns the columns of ``documents``.

No stage truncates long texts, and empty input produces empty output. Extra columns may be nullable
and have any name: the filter stages pass them through unchanged, and packing ignores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from topicloom.llm.decontamination import drop_contaminated
from topicloom.llm.jaccard import drop_near_duplicates
from topicloom.llm.line_templates import TemplateRules, drop_template_lines
from topicloom.llm.packing import tokenize_into_pieces, pack_pieces
from topicloom.llm.quality import drop_low_quality, fit_quality_model
from topicloom.llm.queries import PACKING_TOKENIZER
from topicloom.llm.tables import join_labels, read_benchmark, read_documents
from topicloom.llm.tokenizer_files import tokenizer_path
from topicloom.runtime.storage import ScratchWorkspace, new_scratch_path

# Well below the 80% deduplication threshold: near-duplicates can match transitively, and this similarity is estimated.
NEAR_DUPLICATE_THRESHOLD = 0.6


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or do not resemble those labelled high quality.

    Null and empty texts fail the minimum word count and are dropped. Duplicate rows get the same
    result, and a null label is treated as unlabelled.
    """
    high_quality_df = join_labels(docs, sf_dir, "quality").filter("quality = 1")
    return drop_low_quality(docs, fit_quality_model(docs, high_quality_df))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, and drop documents left empty.

    Near-duplicates of that first document also keep the lines, so the next stage can deduplicate
    them intact; otherwise they would survive it as fragments. "First" is ordered by id (nulls last),
    then by text hash. Null and empty texts pass through unchanged. Duplicate rows are counted once
    and all retained.
    """
    cleaned_df = drop_template_lines(
        docs, TemplateRules(keep_first=True, near_copies=NEAR_DUPLICATE_THRESHOLD)
    )
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Two documents are linked if their five-word shingles have a Jaccard similarity of at least 80%.
    Null ids sort last, and ties are broken by text hash. Null and empty texts never match and are
    retained. Rows with the same id and text are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item.

    Null and empty texts never match, in either table. Each row is evaluated independently of its id.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack all tokens into sequences of length 2,048.

    Returns ``(doc_id, piece, start, length, ids, sequence_id, offset)``. A null or empty text yields
    only its end token, and only texts longer than a sequence are split. Pieces of equal length are
    placed in hash order. Duplicate rows and rows with null ids are each packed separately.
    """
    return pack_pieces(tokenize_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    *filter_stages, (last_stage_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    output_path = new_scratch_path(spark, last_stage_name)
    with ScratchWorkspace(spark, "pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output_path, compression="zstd")
    return spark.read.parquet(output_path)
