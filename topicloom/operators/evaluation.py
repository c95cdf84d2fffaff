"""Score fitted models against their corpus and compare them with each other."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, expr, lit

from topicloom.functions.dates import previous_period_value
from topicloom.kernels.matching import solve_assignment
from topicloom.operators.coherence import legacy_umass, count_shared_documents, umass
from topicloom.operators.model import TOP_TERMS, EncodedCorpus, TopicModel
from topicloom.operators.topics import LABEL
from topicloom.operators.vocabulary import term_presence
from topicloom.operators.word_lists import WordLists
from topicloom.runtime.storage import checkpoint

# UMass coherence, plus the two incorrect legacy variants used in older reports.
MEASURES = ("umass", "sentinel", "cumulative")


def describe_models(
    spark: SparkSession, models: Sequence[TopicModel], top_n: int = TOP_TERMS
) -> DataFrame:
    """Return ``(model, topic, term_ids, terms, weights, total)``: each topic's top terms and total weight.

    ``model`` is the zero-based index into ``models``.
    """
    schema = pa.schema(
        {
            "model": pa.int32(),
            "topic": pa.int32(),
            "term_ids": pa.list_(pa.int64()),
            "terms": pa.list_(pa.string()),
            "weights": pa.list_(pa.float64()),
            "total": pa.float64(),
        }
    )
    rows = [
        {
            "model": index,
            "topic": topic,
            "term_ids": model.terms["term_id"].take(term_indices).to_pylist(),
            "terms": model.terms["term"].take(term_indices).to_pylist(),
            "weights": model.weights[topic, term_indices].tolist(),
            "total": float(model.weights[topic].sum()),
        }
        for index, model in enumerate(models)
        for topic, term_indices in enumerate(model.heaviest(top_n))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def score_models(
    corpus: EncodedCorpus,
    models: Sequence[TopicModel],
    measure: str = "umass",
    top_n: int = TOP_TERMS,
) -> DataFrame:
    """Return ``describe_models`` output with each topic's ``coherence``, computed in one pass over the corpus.

    ``measure`` is one of ``MEASURES``.
    """
    return score_topics(
        describe_models(corpus.bags.sparkSession, models, top_n),
        term_presence(corpus.bags),
        measure,
    )


def score_topics(
    model_topics: DataFrame, occurrences: DataFrame, measure: str = "umass"
) -> DataFrame:
    """Add each topic's ``coherence`` to ``describe_models`` output, using ``(doc_id, term_id)`` occurrences."""
    topics = model_topics.selectExpr(
        "*", "shiftleft(bigint(model), 32) + topic AS list_id"
    )
    word_lists = WordLists(
        topics.selectExpr("list_id", "term_ids AS words"), is_small=True
    )
    counts = count_shared_documents(
        word_lists.keep_listed(occurrences.selectExpr("doc_id", "term_id AS term")),
        word_lists,
    )
    if measure == "umass":
        scores = umass(counts, word_lists)
    else:
        scores = legacy_umass(
            counts, word_lists, most_frequent_term=0
        ).withColumnRenamed(measure, "coherence")
    return checkpoint(
        topics.join(scores, "list_id").select(*model_topics.columns, "coherence")
    )


def summarize_topics(scored_topics: DataFrame) -> DataFrame:
    """Return ``(topic, terms, label, cloud_weights, coherence)`` for each non-empty scored topic."""
    cloud_weights_sql = (
        "transform(weights, weight -> weight / weights[0]) AS cloud_weights"
    )
    return scored_topics.filter("size(terms) > 0").selectExpr(
        "topic", "terms", f"{LABEL} AS label", cloud_weights_sql, "coherence"
    )


def mark_best_model(scored_topics: DataFrame) -> DataFrame:
    """Add each model's ``mean_coherence`` and flag the highest with ``is_best``. Ties go to the lowest index."""
    with_means = scored_topics.selectExpr(
        "*", "avg(coherence) OVER (PARTITION BY model) AS mean_coherence"
    )
    best_model = with_means.selectExpr(
        "min_by(model, struct(-mean_coherence, model))"
    ).scalar()
    return with_means.withColumn("is_best", col("model") == best_model)


def shared_terms(model_topics: DataFrame) -> DataFrame:
    """Compute the top-term overlap between topics of different models.

    Returns ``(model, topic, other_model, other_topic, n_shared, jaccard)`` for topics with any term in common.
    """
    terms = model_topics.selectExpr(
        "model", "topic", "size(terms) AS size", "explode(terms) AS term"
    )
    other_terms = terms.toDF("other_model", "other_topic", "other_size", "term")
    return (
        terms.join(other_terms, "term")
        .filter("model != other_model")
        .groupBy("model", "topic", "other_model", "other_topic")
        .agg(
            expr("int(count(*)) AS n_shared"),
            expr("count(*) / (max(size + other_size) - count(*)) AS jaccard"),
        )
    )


def add_stability(model_topics: DataFrame, n_models: int) -> DataFrame:
    """Add ``stability``: the topic's best Jaccard similarity in each other model, averaged over those models."""
    stability_scores = (
        shared_terms(model_topics)
        .groupBy("model", "topic", "other_model")
        .agg(expr("max(jaccard) AS best"))
        .groupBy("model", "topic")
        .agg(expr(f"sum(best) / {n_models - 1} AS stability"))
    )
    return model_topics.join(stability_scores, ["model", "topic"], "left").fillna(
        0.0, ["stability"]
    )


def pair_topics(model_topics: DataFrame, n_topics: int) -> DataFrame:
    """Match the topics of models 0 and 1 one-to-one, maximizing the total number of shared top terms.

    Returns ``(first, second, n_shared)``, where ``first`` and ``second`` are structs of the input columns.
    """
    overlap_matrix = np.zeros((n_topics, n_topics), np.int32)
    # Safe to collect: there is at most one row per pair of topics.
    for row in shared_terms(model_topics).filter("model = 0").collect():
        overlap_matrix[row.topic, row.other_topic] = row.n_shared
    topic_ids = np.arange(n_topics)
    matched_ids = solve_assignment(overlap_matrix)
    matches = pa.table(
        {
            "own": topic_ids,
            "partner": matched_ids,
            "n_shared": overlap_matrix[topic_ids, matched_ids],
        }
    )
    return (
        model_topics.sparkSession.createDataFrame(matches)
        .join(
            model_topics.filter("model = 0").selectExpr(
                "topic AS own", "struct(*) AS first"
            ),
            "own",
        )
        .join(
            model_topics.filter("model = 1").selectExpr(
                "topic AS partner", "struct(*) AS second"
            ),
            "partner",
        )
        .select("first", "second", "n_shared")
    )


def describe_periods(
    spark: SparkSession, models: dict[int | None, TopicModel], period_col: str
) -> DataFrame:
    """Return ``(period_col, topic, share, terms, probabilities, new_terms)``, given one model per period number.

    ``share`` is the topic's fraction of the period's tokens. ``new_terms`` lists its top terms that were
    not among its top terms in the immediately preceding period, or is null if that period is missing.
    """
    periods = lit(list(models)).cast("array<int>")
    return (
        describe_models(spark, list(models.values()))
        .withColumn(period_col, periods[col("model")])
        .selectExpr(
            period_col,
            "topic",
            "total / sum(total) OVER (PARTITION BY model) AS share",
            "terms",
            "transform(weights, weight -> weight / total) AS probabilities",
        )
        .withColumn(
            "new_terms",
            array_except("terms", previous_period_value("terms", period_col, "topic")),
        )
    )
