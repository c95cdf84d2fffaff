"""Topic inference for unseen documents using a fitted model.

Documents are independent under a fixed model, so all updates of a document's topic mixture run in
a single pass within its partition.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from topicloom.functions.arrays import argmax_with_tolerance
from topicloom.functions.dates import previous_period_value
from topicloom.kernels import ragged
from topicloom.kernels.mixture import BLOCK_TOKENS, CellBlock
from topicloom.operators.lexicon import Lexicon
from topicloom.operators.model import PRIOR, TopicModel
from topicloom.operators.terms import DerivedColumn
from topicloom.operators.vocabulary import bag_of_words
from topicloom.runtime.iteration import Batches

UPDATES = 20
TIE_TOLERANCE = 1e-9


def _apply_model(
    bags: DataFrame,
    model: TopicModel,
    beta: float,
    compute: Callable[[pa.RecordBatch, np.ndarray], pa.Array],
    output_column: str,
    kind: DataType,
) -> DataFrame:
    """Replace the array columns of ``bags`` with the result of ``compute(batch, emission probabilities)``."""
    emission = model.shared_emission(bags.sparkSession, beta)
    passthrough_fields = [
        field for field in bags.schema if not isinstance(field.dataType, ArrayType)
    ]
    passthrough_columns = [field.name for field in passthrough_fields]

    def process_partition(batches: Batches) -> Batches:
        for batch in ragged.rebatch_by_values(batches, "term_ids", BLOCK_TOKENS):
            yield batch.select(passthrough_columns).append_column(
                output_column, compute(batch, emission.value)
            )

    return bags.mapInArrow(
        process_partition,
        StructType([*passthrough_fields, StructField(output_column, kind)]),
    )


def infer_mixes(
    corpus: DataFrame,
    lexicon: Lexicon,
    model: TopicModel,
    alpha: float = PRIOR,
    beta: float = PRIOR,
) -> DataFrame:
    """Replace ``text`` with the in-vocabulary ``n_tokens`` and topic ``shares``.

    Documents with no in-vocabulary terms are dropped.
    """
    emission = model.shared_emission(corpus.sparkSession, beta)

    def infer_shares(term_ids: pa.ListArray) -> pa.Array:
        batches = ragged.rebatch_by_values(
            [pa.record_batch({"term_ids": term_ids})], "term_ids", BLOCK_TOKENS
        )
        blocks = (CellBlock.from_bags(batch["term_ids"]) for batch in batches)
        block_shares = [
            block.infer(emission.value.take(block.terms, axis=1), alpha, UPDATES)
            for block in blocks
        ]
        return ragged.to_arrow(np.hstack(block_shares).T)

    # Infer inside bag_of_words: a separate Python operator would double the Python workers on every executor.
    bags = bag_of_words(
        corpus,
        model.codebook(lexicon),
        DerivedColumn("shares", ArrayType(DoubleType()), infer_shares),
    )
    return bags.select(
        *(
            field.name
            for field in bags.schema
            if not isinstance(field.dataType, ArrayType)
        ),
        "shares",
    )


def explode_shares(mixtures: DataFrame) -> DataFrame:
    """Explode ``shares`` into one row per ``(topic, share)``."""
    return mixtures.selectExpr(
        "* EXCEPT (shares)", "posexplode(shares) AS (topic, share)"
    )


def dominant_topics(
    corpus: DataFrame,
    lexicon: Lexicon,
    model: TopicModel,
    alpha: float = PRIOR,
    beta: float = PRIOR,
) -> DataFrame:
    """Return the dominant topic of every document as ``(doc_id, n_known, topic, share)``.

    ``topic`` and ``share`` are null for documents with no in-vocabulary terms.
    """
    texts = corpus.select("doc_id", "text")
    mixtures = infer_mixes(texts, lexicon, model, alpha, beta)
    with_top_topic = mixtures.withColumn(
        "topic", argmax_with_tolerance("shares", TIE_TOLERANCE)
    )
    top_topics = with_top_topic.selectExpr(
        "doc_id", "n_tokens", "topic", "shares[topic] AS share"
    )
    return texts.join(top_topics, "doc_id", "left").selectExpr(
        "doc_id", "coalesce(n_tokens, 0) AS n_known", "topic", "share"
    )


def mean_shares(mixtures: DataFrame, group_column: str) -> DataFrame:
    """Return ``(group_column, topic, n_docs, mean_share)``. Null keys form their own group."""
    grouped = explode_shares(mixtures).groupBy(group_column, "topic")
    return grouped.agg(expr("count(*) AS n_docs"), expr("avg(share) AS mean_share"))


def topic_trends(mixtures: DataFrame, period_column: str) -> DataFrame:
    """Return ``mean_shares`` by numeric period, with ``previous_share`` from the immediately prior period, if any."""
    return mean_shares(mixtures, period_column).withColumn(
        "previous_share", previous_period_value("mean_share", period_column, "topic")
    )


def topic_profiles(mixtures: DataFrame, group_column: str) -> DataFrame:
    """Return ``mean_shares`` with each group's ``lift`` over the topic's mean share across all documents."""
    group_shares = mean_shares(mixtures, group_column)
    overall_shares = group_shares.groupBy("topic").agg(
        expr("sum(n_docs * mean_share) / sum(n_docs) AS overall")
    )
    # Safe to broadcast: one row per topic.
    return group_shares.join(broadcast(overall_shares), "topic").selectExpr(
        *group_shares.columns, "mean_share / overall AS lift"
    )


def heldout_perplexity(
    corpus: DataFrame,
    lexicon: Lexicon,
    model: TopicModel,
    group_column: str,
    alpha: float = PRIOR,
    beta: float = PRIOR,
) -> DataFrame:
    """Return ``(group_column, n_docs, n_scored, perplexity)`` using document completion (Wallach et al., 2009).

    In-vocabulary tokens at even positions are used to infer the topic mixture; those at odd positions are scored.
    """

    def score_held_out(batch: pa.RecordBatch, emission: np.ndarray) -> pa.Array:
        observed = CellBlock.from_bags(batch["term_ids"])
        held_out = CellBlock.from_bags(batch["held_out"])
        shares = observed.infer(emission.take(observed.terms, axis=1), alpha, UPDATES)
        return pa.array(
            held_out.log_likelihood(shares, emission.take(held_out.terms, axis=1))
        )

    split_bags = (
        bag_of_words(
            corpus.select("doc_id", "text", group_column), model.codebook(lexicon)
        )
        .filter("n_tokens >= 2")
        .selectExpr(
            group_column,
            "n_tokens div 2 AS n_scored",
            "filter(term_ids, (term, place) -> place % 2 = 1) AS held_out",
            "filter(term_ids, (term, place) -> place % 2 = 0) AS term_ids",
        )
    )
    return (
        _apply_model(split_bags, model, beta, score_held_out, "fit", DoubleType())
        .groupBy(group_column)
        .agg(
            expr("count(*) AS n_docs"),
            expr("sum(n_scored) AS n_scored"),
            expr("sum(fit) AS fit"),
        )
        .selectExpr(
            group_column, "n_docs", "n_scored", "exp(-fit / n_scored) AS perplexity"
        )
    )
