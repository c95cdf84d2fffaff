"""Publish outputs for downstream use: model reports and precomputed counts for topic scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import assignments, cooccurrence, topics
from topicloom.operators.coherence import count_shared_documents, umass
from topicloom.operators.lexicon import Lexicon
from topicloom.operators.model import EncodedCorpus
from topicloom.operators.saved_run import SavedRun
from topicloom.operators.sketches import document_sketches
from topicloom.operators.terms import occurrences
from topicloom.operators.vocabulary import Vocabulary
from topicloom.operators.word_lists import WordLists
from topicloom.runtime.sizing import fits_broadcast
from topicloom.runtime.storage import checkpoint, new_folder
from topicloom.sources.reports import (
    read_reports,
    refuse_existing_reports,
    write_reports,
)

PAIRS_SCHEMA = "term_a int, term_b int, n_docs bigint"
TERMS_SCHEMA = "term_id int, term string, doc_freq bigint"
SKETCHES_SCHEMA = "term string, sketch binary"


def publish_reports(run: SavedRun, topics_dir: str, scores_dir: str) -> DataFrame:
    """Score a saved run's topics on its training documents, write both reports, and read them back."""
    spark = run.tokens.sparkSession
    refuse_existing_reports(spark, topics_dir, scores_dir)
    top_terms = checkpoint(
        topics.term_lists(
            topics.top_terms(assignments.topic_terms(run.tokens), run.vocabulary)
        )
    )
    word_lists = WordLists(
        top_terms.selectExpr("topic AS list_id", "term_ids AS words"), is_small=True
    )
    top_term_tokens = word_lists.keep_listed(
        run.tokens.selectExpr("doc_id", "term_id AS term")
    )
    scores = umass(count_shared_documents(top_term_tokens, word_lists), word_lists)
    scored_topics = checkpoint(
        top_terms.join(scores.withColumnRenamed("list_id", "topic"), "topic")
    )
    write_reports(scored_topics, topics_dir, scores_dir)
    return read_reports(spark, topics_dir, scores_dir)


def write_cooccurrence(corpus: EncodedCorpus, output_dir: str) -> None:
    """Write document co-occurrence counts for all vocabulary pairs, and each term's document frequency."""
    spark = corpus.bags.sparkSession
    with new_folder(spark, output_dir) as staging_dir:
        cooccurrence.pair_counts(corpus).write.parquet(f"{staging_dir}/pairs")
        cooccurrence.document_counts(corpus).write.parquet(f"{staging_dir}/terms")


def read_cooccurrence(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, Vocabulary]:
    """Read the pair counts and vocabulary written by ``write_cooccurrence``."""
    terms = spark.read.schema(TERMS_SCHEMA).parquet(f"{input_dir}/terms")
    return spark.read.schema(PAIRS_SCHEMA).parquet(f"{input_dir}/pairs"), Vocabulary(
        terms, fits_broadcast(terms)
    )


def write_sketches(corpus: DataFrame, lexicon: Lexicon, output_dir: str) -> DataFrame:
    """Write a bounded-size sketch of the documents containing each term, and return the written table."""
    spark = corpus.sparkSession
    with new_folder(spark, output_dir) as staging_dir:
        document_sketches(occurrences(corpus, lexicon)).write.parquet(staging_dir)
    return spark.read.schema(SKETCHES_SCHEMA).parquet(output_dir)
