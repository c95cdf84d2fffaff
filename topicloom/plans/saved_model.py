"""Queries that inspect the saved Gibbs sampler state or resume training from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.jobs.publishing import publish_reports
from topicloom.jobs.training import resume
from topicloom.operators import assignments, saved_run, topics
from topicloom.operators.likelihood import counts_from_tokens, document_fit
from topicloom.operators.neighbours import nearest_documents
from topicloom.operators.priors import estimate_priors
from topicloom.operators.sharded import Layout
from topicloom.runtime.storage import new_scratch_path
from topicloom.sources.tables import read_saved_run


def _rename_to_run_doc_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("doc_id", "run_doc_id")


def doc_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document-topic matrix, with each topic's share of each document."""
    run = read_saved_run(spark, data_dir)
    return _rename_to_run_doc_id(
        assignments.document_topics(run.tokens, run.chain.topics).drop("n_tokens")
    )


def topic_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic-term matrix, with term strings and smoothed probabilities."""
    run = read_saved_run(spark, data_dir)
    topic_terms_df = topics.term_probabilities(
        assignments.topic_terms(run.tokens), run.vocabulary, run.chain.priors[1]
    )
    return topic_terms_df.withColumnRenamed("weight", "n")


def topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens, terms and documents in each topic."""
    run = read_saved_run(spark, data_dir)
    return assignments.topic_totals(run.tokens, run.chain.topics)


def token_topic_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's conditional topic distribution, excluding the token itself from the counts."""
    run = read_saved_run(spark, data_dir)
    return _rename_to_run_doc_id(
        assignments.token_conditionals(
            run.tokens, run.chain, run.vocabulary.entries.count()
        )
    )


def saved_document_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well the saved state fits each training document, to find outliers that no topic mixture explains."""
    run = read_saved_run(spark, data_dir)
    layout = Layout.fitting(
        run.vocabulary.entries.count(), run.tokens.count(), run.chain.topics
    )
    topic_terms_df = assignments.topic_terms(run.tokens)
    return _rename_to_run_doc_id(
        document_fit(counts_from_tokens(run.tokens), topic_terms_df, layout, run.chain)
    )


def gibbs_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's topic assignment before and after one more Gibbs sweep."""
    return _rename_to_run_doc_id(saved_run.sweep_once(read_saved_run(spark, data_dir)))


def resume_gibbs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the saved run's remaining Gibbs sweeps, saving the sampler state periodically."""
    return _rename_to_run_doc_id(
        resume(read_saved_run(spark, data_dir), new_scratch_path(spark, "resumed-run"))
    )


def em_refine_saved_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start 20 EM iterations from the saved counts and return topic-term weights, excluding unused terms."""
    return (
        saved_run.refine_by_em(read_saved_run(spark, data_dir))
        .without_unused_terms()
        .topic_terms(spark)
    )


def estimate_topic_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the document-topic prior of each topic from the saved state."""
    run = read_saved_run(spark, data_dir)
    return estimate_priors(run.tokens, run.chain.topics)


def top_terms_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms for each topic."""
    run = read_saved_run(spark, data_dir)
    return topics.top_terms(assignments.topic_terms(run.tokens), run.vocabulary)


def topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-line, human-readable label for each topic."""
    return topics.labels(top_terms_per_topic(spark, data_dir))


def topic_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both uniform and model-based word cloud weights for each topic."""
    return topics.cloud_weights(top_terms_per_topic(spark, data_dir))


def distinctive_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's most distinctive terms, so that terms common to all topics do not dominate."""
    run = read_saved_run(spark, data_dir)
    return topics.distinctive_terms(assignments.topic_terms(run.tokens), run.vocabulary)


def representative_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most representative documents for each topic."""
    run = read_saved_run(spark, data_dir)
    return _rename_to_run_doc_id(
        assignments.representative_documents(run.tokens, run.chain)
    )


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise topic similarity over terms and documents, to identify redundant topics."""
    run = read_saved_run(spark, data_dir)
    return topics.topic_overlap(run.tokens, run.chain.topics)


def similar_documents_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's five nearest neighbours by topic distribution."""
    run = read_saved_run(spark, data_dir)
    return _rename_to_run_doc_id(
        nearest_documents(
            assignments.topic_histograms(run.tokens, ["doc_id"], run.chain.topics)
        )
    )


def publish_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved model's topics and coherence scores as two text reports and read them back."""
    reports_dir = new_scratch_path(spark, "saved-reports")
    return publish_reports(
        read_saved_run(spark, data_dir),
        f"{reports_dir}/topics",
        f"{reports_dir}/scores",
    )
