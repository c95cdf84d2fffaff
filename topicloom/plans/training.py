"""Queries for topic model training and model selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from topicloom.functions.arrays import collect_ordered
from topicloom.jobs import ingest, refresh, training
from topicloom.jobs.large_model import (
    LARGE_VOCABULARY_SIZE,
    read_large_run,
    train_large_model,
)
from topicloom.jobs.runs import read_mixes
from topicloom.kernels.gibbs import Chain
from topicloom.operators import (
    assignments,
    em,
    evaluation,
    gibbs,
    guided,
    inference,
    online,
    sharded,
)
from topicloom.operators.lexicon import Codebook
from topicloom.operators.model import PRIOR, SEED, TOPICS, EncodedCorpus, encode_corpus
from topicloom.operators.segments import chunk_corpus, collect_tokens, segment_corpus
from topicloom.operators.terms import recode
from topicloom.operators.vocabulary import VOCABULARY_SIZE
from topicloom.plans.preprocessing import bag_of_words
from topicloom.runtime.storage import checkpoint, new_scratch_path
from topicloom.sources.models import read_model_rows, read_trained_model, write_model
from topicloom.sources.tables import (
    SAVED_SWEEPS,
    read_corpus,
    read_run_lexicon,
    read_lexicon,
    read_motion_texts,
    read_motions_by_year,
    read_saved_run,
    read_word_lists,
    get_table_path,
)
from topicloom.sources.versions import get_latest_version_path

TOPIC_COUNTS = (5, 10, 20)
DOCUMENT_PRIORS = (0.1, 1.0)
TOPIC_PRIORS = (0.01, 0.1)
STABILITY_RUNS = 3


def _encoded(
    spark: SparkSession,
    data_dir: str,
    table: str = "motions",
    size: int = VOCABULARY_SIZE,
) -> EncodedCorpus:
    return encode_corpus(
        read_corpus(spark, get_table_path(data_dir, table)),
        read_lexicon(spark, data_dir),
        size,
    )


def _fit_and_score_chains(
    spark: SparkSession, data_dir: str, chains: Sequence[Chain]
) -> DataFrame:
    corpus = _encoded(spark, data_dir)
    return evaluation.score_models(corpus, gibbs.fit_gibbs(corpus, chains))


def _value_for_model(values: Sequence[float], name: str) -> Column:
    return lit(list(values))[col("model")].alias(name)


def gibbs_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics to the motions by Gibbs sampling and write the topic and coherence reports."""
    reports_dir = new_scratch_path(spark, "gibbs-reports")
    return training.gibbs_job(
        spark,
        get_table_path(data_dir, "motions"),
        f"{reports_dir}/topics",
        f"{reports_dir}/scores",
    )


def em_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics to the motions by expectation-maximization (EM) and write the topic and coherence reports."""
    reports_dir = new_scratch_path(spark, "em-reports")
    return training.em_job(
        spark,
        get_table_path(data_dir, "motions"),
        f"{reports_dir}/topics",
        f"{reports_dir}/scores",
    )


def mllib_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``em_topic_job`` with Spark ML's optimizer, to cross-check this library's implementation."""
    reports_dir = new_scratch_path(spark, "mllib-reports")
    corpus_path = get_table_path(data_dir, "motions")
    return training.em_job(
        spark,
        corpus_path,
        f"{reports_dir}/topics",
        f"{reports_dir}/scores",
        fit=em.fit_em_mllib,
    )


def files_to_scored_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw XML files to scored Gibbs and EM topics, using a shared vocabulary."""
    deliveries_path = get_table_path(data_dir, "motion_files")
    return training.study(
        spark,
        deliveries_path,
        new_scratch_path(spark, "study"),
        read_lexicon(spark, data_dir),
    )


def train_and_keep_gibbs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and resume a Gibbs run, then read back each motion's tokens, topic distribution, tag and label."""
    corpus_path = get_table_path(data_dir, "motions")
    run_path = new_scratch_path(spark, "gibbs-run")
    training.train_gibbs_run(
        spark, corpus_path, run_path, sweeps=SAVED_SWEEPS, save_interval=SAVED_SWEEPS
    )
    summary_df = training.train_gibbs_run(
        spark, corpus_path, run_path, save_interval=SAVED_SWEEPS
    )

    # Collecting tokens per motion is safe because each array is bounded by the size of its source text.
    tokens_df = collect_tokens(
        read_saved_run(spark, run_path).tokens, ["doc_id"], ["term_id", "topic"]
    )
    tokens_df = tokens_df.selectExpr(
        "doc_id", "CAST(term_id AS array<int>) AS term_ids", "topic AS topics"
    )
    shares_df = (
        read_mixes(spark, run_path)
        .groupBy("doc_id")
        .agg(collect_ordered("share", "topic").alias("shares"))
    )
    model, priors = read_trained_model(spark, run_path)
    tags_df = inference.dominant_topics(
        read_corpus(spark, corpus_path),
        read_run_lexicon(spark, run_path),
        model,
        *priors,
    )
    motions_df = tokens_df.join(shares_df, "doc_id").join(tags_df, "doc_id")
    # The summary has one row per topic, so it is small enough to broadcast.
    return motions_df.join(broadcast(summary_df), "topic", "left").selectExpr(
        "doc_id",
        "term_ids",
        "topics",
        "shares",
        "topic AS tag",
        "label",
        "cloud_weights",
        "coherence",
    )


def train_and_publish_em_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an EM model, then read back each topic's term weights, prevalence and label."""
    run_path = new_scratch_path(spark, "em-run")
    summary_df = training.train_em_model(
        spark, get_table_path(data_dir, "motions"), run_path
    )

    topic_terms_df = read_model_rows(
        spark, f"{get_latest_version_path(spark, run_path)}/model"
    )
    weights_df = topic_terms_df.groupBy("topic").agg(
        collect_ordered("weight", "term_id").alias("weights")
    )
    doc_topics_df = read_mixes(spark, run_path).selectExpr(
        "*", "row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, topic) AS rank"
    )
    prevalence_df = doc_topics_df.groupBy("topic").agg(
        expr("sum(n) AS mix_total"), expr("count_if(rank = 1) AS n_docs_led")
    )
    return weights_df.join(prevalence_df, "topic").join(
        summary_df.drop("terms"), "topic", "left"
    )


def thousand_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score and save a 1,000-topic model over 20,000 terms, then read back each motion's topics."""
    run_path = new_scratch_path(spark, "large-run")
    summary_df = train_large_model(spark, get_table_path(data_dir, "motions"), run_path)
    run = read_large_run(spark, run_path)

    motions_df = sharded.with_lead_topic(run.documents).withColumnRenamed(
        "term_ids", "tokens"
    )
    id_to_term = Codebook(
        run.vocabulary.entries.selectExpr("term_id AS token", "term"),
        run.vocabulary.is_small,
    )
    # The summary has one row per topic, so it is small enough to broadcast.
    lead_topics_df = broadcast(
        summary_df.selectExpr("topic AS lead_topic", "terms AS lead_terms", "coherence")
    )
    enriched_df = recode(motions_df, id_to_term, "term", "terms").join(
        lead_topics_df, "lead_topic"
    )
    return enriched_df.select(
        "doc_id", "terms", "topics", "lead_topic", "lead_terms", "coherence"
    )


def phrase_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score ten topics on the ``documents`` table, treating phrases learned from it as terms."""
    run_path = new_scratch_path(spark, "phrase-topics")
    summary_df = training.phrase_job(
        spark, get_table_path(data_dir, "documents"), run_path
    )
    topic_terms_df = read_model_rows(spark, f"{run_path}/model").join(
        summary_df, "topic", "left"
    )
    return topic_terms_df.selectExpr(
        "topic",
        "term",
        "n",
        "bigint(weight) AS weight",
        "coalesce(coherence, 0) AS coherence",
    )


def learn_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score a hierarchical Dirichlet process (HDP) model, which infers the number of topics in one run."""
    run_path = new_scratch_path(spark, "learned-topics")
    summary_df = training.hdp_job(spark, get_table_path(data_dir, "motions"), run_path)
    topic_terms_df = read_model_rows(spark, f"{run_path}/model").selectExpr(
        "topic", "term_id", "bigint(weight) AS n"
    )
    topics_df = topic_terms_df.groupBy("topic").agg(
        expr("sum(n) AS n_tokens"), collect_ordered("n", "term_id").alias("weights")
    )
    return topics_df.join(summary_df.select("topic", "terms", "coherence"), "topic")


def refresh_run_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a Gibbs run, upsert the delivered files into its corpus, and refresh the run."""
    corpus_path = get_table_path(data_dir, "motions")
    base_dir = new_scratch_path(spark, "refresh")
    initial_run_path = f"{base_dir}/first"
    merged_path = f"{base_dir}/corpus"
    refreshed_run_path = f"{base_dir}/second"
    training.train_gibbs_run(
        spark, corpus_path, initial_run_path, save_interval=gibbs.SWEEPS
    )
    motions_df = ingest.merge(
        spark, corpus_path, get_table_path(data_dir, "motion_files"), merged_path
    )
    refresh.refresh_run(
        spark,
        initial_run_path,
        f"{get_latest_version_path(spark, merged_path)}/corpus",
        refreshed_run_path,
        save_interval=refresh.REFRESH_SWEEPS,
    )
    assignments_df = collect_tokens(
        read_saved_run(spark, refreshed_run_path).tokens, ["doc_id"], ["topic"]
    )
    refreshed_df = motions_df.join(
        refresh.read_carried(spark, refreshed_run_path), "doc_id"
    ).join(assignments_df, "doc_id")
    return refreshed_df.selectExpr(
        "path", "action", "term_ids", "old_topics", "topic AS topics"
    )


def discover_new_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the saved model with two new topics while keeping its existing topics frozen."""
    saved_model = read_saved_run(spark, data_dir).model
    extended_model = guided.extend_model(
        saved_model, read_motion_texts(spark, data_dir), read_lexicon(spark, data_dir)
    )
    return extended_model.topic_terms(spark).drop("term_id")


def grow_seeded_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit topics seeded with the analysts' word lists, to find additional terms related to each list."""
    return guided.fit_seeded_topics(
        _encoded(spark, data_dir), read_word_lists(spark, data_dir)
    )


def init_topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the Gibbs sampler state by assigning each token a uniformly random topic."""
    return gibbs.initial_assignments(bag_of_words(spark, data_dir))


def gibbs_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model fit and topic reassignments per sweep, to check whether 50 sweeps are enough to converge."""
    return gibbs.convergence_trace(_encoded(spark, data_dir))


def gibbs_motion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Gibbs model on the full corpus and return each motion's topic distribution."""
    with gibbs.start_sampler(chunk_corpus(_encoded(spark, data_dir))) as sampler:
        sampler.run_until(gibbs.SWEEPS)
        doc_topics_df = checkpoint(
            assignments.document_topics(sampler.assignments(), TOPICS)
        )
    return doc_topics_df.withColumn("n_tokens", expr("int(n_tokens)"))


def large_vocabulary_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Gibbs model with a 20,000-term vocabulary and return its full topic-term counts."""
    (model,) = gibbs.fit_gibbs(_encoded(spark, data_dir, size=LARGE_VOCABULARY_SIZE))
    return model.topic_terms(spark).drop("term_id")


def em_topic_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an EM model, save it for reuse, and read back its full topic-term matrix."""
    model_path = new_scratch_path(spark, "em-model")
    write_model(spark, em.fit_em(_encoded(spark, data_dir)), model_path)
    return read_model_rows(spark, model_path).withColumn(
        "term_id", expr("int(term_id)")
    )


def em_motion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an EM model on the full corpus and return each motion's topic distribution."""
    with em.start_em(segment_corpus(_encoded(spark, data_dir))) as trainer:
        trainer.run(em.ITERATIONS)
        doc_topics_df = checkpoint(trainer.document_topics().drop("n"))
    return doc_topics_df.withColumn("n_tokens", expr("int(n_tokens)"))


def online_document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score ten topics on the ``documents`` table in mini-batches, for when full passes are too expensive."""
    corpus = _encoded(spark, data_dir, "documents")
    smoothed_prob_expr = (
        f"(weight + {PRIOR}D) / (total + {PRIOR}D * {corpus.terms.num_rows})"
    )
    return evaluation.score_models(corpus, [online.fit_online(corpus)]).selectExpr(
        "topic",
        "terms",
        f"transform(weights, weight -> {smoothed_prob_expr}) AS probabilities",
        "coherence",
        f"{corpus.bags.count()}L AS n_docs",
    )


def evolving_yearly_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics that stay aligned across years while their terms and weights evolve."""
    corpus = encode_corpus(
        read_motions_by_year(spark, data_dir), read_lexicon(spark, data_dir)
    )
    yearly_models = online.fit_by_period(
        corpus, "tabled_year", online.fit_online(corpus)
    )
    return evaluation.describe_periods(spark, yearly_models, "tabled_year")


def topic_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the number of topics by comparing the coherence of Gibbs models with 5, 10 and 20 topics."""
    scores_df = _fit_and_score_chains(
        spark, data_dir, [Chain(num_topics) for num_topics in TOPIC_COUNTS]
    )
    return evaluation.mark_best_model(scores_df).select(
        _value_for_model(TOPIC_COUNTS, "k"),
        "topic",
        "terms",
        "coherence",
        "mean_coherence",
        "is_best",
    )


def prior_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the Gibbs sampler's alpha and beta priors, comparing models by coherence."""
    chains = [
        Chain(alpha=alpha, beta=beta)
        for alpha in DOCUMENT_PRIORS
        for beta in TOPIC_PRIORS
    ]
    return evaluation.mark_best_model(
        _fit_and_score_chains(spark, data_dir, chains)
    ).select(
        expr("model + 1 AS setting"),
        _value_for_model([chain.alpha for chain in chains], "alpha"),
        _value_for_model([chain.beta for chain in chains], "beta"),
        "topic",
        "terms",
        "coherence",
        "is_best",
    )


def topic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's stability across random seeds, to distinguish real topics from sampling noise."""
    scores_df = _fit_and_score_chains(
        spark,
        data_dir,
        [Chain(seed=SEED + run_idx) for run_idx in range(STABILITY_RUNS)],
    )
    return evaluation.add_stability(scores_df, STABILITY_RUNS).selectExpr(
        "model + 1 AS run", "topic", "terms", "coherence", "stability"
    )


def compare_gibbs_em_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match Gibbs and EM topics by shared top terms and score both with the same coherence measure."""
    corpus = _encoded(spark, data_dir)
    scores_df = evaluation.score_models(corpus, training.fit_gibbs_and_em(corpus))
    return evaluation.pair_topics(scores_df, TOPICS).selectExpr(
        "first.topic AS gibbs_topic",
        "second.topic AS em_topic",
        "first.terms AS gibbs_terms",
        "second.terms AS em_terms",
        "n_shared",
        "first.coherence AS gibbs_coherence",
        "second.coherence AS em_coherence",
    )
