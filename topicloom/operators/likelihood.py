"""Per-document log-likelihood under a topic model too large to fit in the memory of one process.

Each task pairs one term shard with one block of documents. It loads the shard's counts first, then
streams through the documents' topic mixtures and their terms in that shard. A task therefore holds
only one shard and one batch in memory, regardless of term frequency or block size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from topicloom.functions.arrays import run_length_encode
from topicloom.kernels import ragged
from topicloom.kernels.gibbs import Chain
from topicloom.kernels.likelihood import ShardModel, SparseRows
from topicloom.operators.sharded import Layout
from topicloom.runtime.iteration import Batches
from topicloom.runtime.sizing import get_total_cores

_TERM_COUNTS_TYPE = "array<struct<id: bigint, n: bigint>>"
_TOPIC_COUNTS_TYPE = "array<struct<id: int, n: double>>"


def document_fit(
    documents: DataFrame, counts: DataFrame, layout: Layout, chain: Chain
) -> DataFrame:
    """Return ``(doc_id, n_tokens, log_likelihood, perplexity)`` for every non-empty document.

    ``documents`` come from ``counts_from_lists`` or ``counts_from_tokens``, and ``counts`` are the model's
    ``(topic, term_id, weight)`` rows. A term without counts gets its probability from the prior alone.
    The result is exact and depends on ``layout`` only through the number of terms.
    """
    n_shards = layout.shards
    n_blocks = max(layout.rings, get_total_cores(documents.sparkSession) // n_shards)
    last_task = n_blocks * n_shards - 1

    def shard_sql(term_id: str) -> str:
        return f"pmod(hash(bigint({term_id})), {n_shards})"

    by_topic = expr(
        f"CAST(collect_list(struct(topic, weight)) AS {_TOPIC_COUNTS_TYPE}) AS by_topic"
    )
    term_counts = (
        counts.repartition(n_shards, "term_id").groupBy("term_id").agg(by_topic)
    )
    term_counts = term_counts.selectExpr(
        "*",
        f"explode(sequence({shard_sql('term_id')}, {last_task}, {n_shards})) AS task",
    )
    topic_totals = (
        counts.groupBy("topic").agg(expr("sum(weight) AS weight")).agg(by_topic)
    )
    topic_totals = topic_totals.selectExpr(
        "*", f"explode(sequence(0, {last_task})) AS task"
    )
    doc_shards_sql = (
        f"array_distinct(transform(by_term, term -> {shard_sql('term.id')}))"
    )
    doc_parts = documents.selectExpr(
        "doc_id", "by_term", "by_topic", f"explode({doc_shards_sql}) AS shard"
    ).selectExpr(
        f"pmod(hash(doc_id), {n_blocks}) * {n_shards} + shard AS task",
        "doc_id",
        f"filter(by_term, term -> {shard_sql('term.id')} = shard) AS by_term",
        "by_topic",
    )
    model_rows = term_counts.unionByName(topic_totals, allowMissingColumns=True)
    score_partition = partial(
        _score_document_parts, n_terms=layout.n_terms, chain=chain
    )
    return (
        doc_parts.unionByName(model_rows, allowMissingColumns=True)
        .repartitionById(last_task + 1, "task")
        .sortWithinPartitions(col("by_term").isNotNull())
        .mapInArrow(
            score_partition, "doc_id bigint, n_tokens bigint, log_likelihood double"
        )
        .groupBy("doc_id")
        .agg(
            expr("sum(n_tokens) AS n_tokens"),
            expr("sum(log_likelihood) AS log_likelihood"),
        )
        .selectExpr("*", "exp(-log_likelihood / n_tokens) AS perplexity")
    )


def counts_from_lists(documents: DataFrame) -> DataFrame:
    """Build ``(doc_id, by_term, by_topic)`` from the ``term_ids`` to score and the ``topics`` defining the mixture."""
    for input_column, output_column, data_type in (
        ("term_ids", "by_term", _TERM_COUNTS_TYPE),
        ("topics", "by_topic", _TOPIC_COUNTS_TYPE),
    ):
        value_counts = expr(f"CAST(arrays_zip({input_column}, counts) AS {data_type})")
        documents = (
            run_length_encode(documents, input_column)
            .withColumn(output_column, value_counts)
            .drop(input_column, "counts")
        )
    return documents.select("doc_id", "by_term", "by_topic")


def counts_from_tokens(tokens: DataFrame) -> DataFrame:
    """Build ``(doc_id, by_term, by_topic)`` from ``(doc_id, term_id, topic)`` rows, counting before collecting."""

    def collect_counts(key: str, output_column: str, data_type: str) -> DataFrame:
        counts = tokens.groupBy("doc_id", key).agg(expr("count(*) AS n"))
        return counts.groupBy("doc_id").agg(
            expr(
                f"CAST(collect_list(struct({key}, n)) AS {data_type}) AS {output_column}"
            )
        )

    return collect_counts("term_id", "by_term", _TERM_COUNTS_TYPE).join(
        collect_counts("topic", "by_topic", _TOPIC_COUNTS_TYPE), "doc_id"
    )


def overall_fit(doc_scores: DataFrame) -> DataFrame:
    """Aggregate ``document_fit`` output to one ``(n_docs, n_tokens, perplexity)`` row.

    ``perplexity`` is null if there are no tokens.
    """
    perplexity_sql = "exp(-sum(log_likelihood) / sum(n_tokens)) AS perplexity"
    return doc_scores.selectExpr(
        "count(*) AS n_docs", "coalesce(sum(n_tokens), 0) AS n_tokens", perplexity_sql
    )


def _score_document_parts(batches: Batches, n_terms: int, chain: Chain) -> Batches:
    """Buffer the model rows, which are sorted first in the partition, then score the document parts that follow."""
    model, model_batches = None, []
    for batch in batches:
        if model is None:
            model_batches.append(batch.filter(batch["by_term"].is_null()))
        doc_parts = batch.filter(batch["by_term"].is_valid())
        if doc_parts.num_rows:
            model = model or _build_shard_model(
                pa.concat_batches(model_batches), n_terms, chain
            )
            model_batches.clear()
            term_counts = _to_sparse_rows(doc_parts["by_term"])
            n_tokens = np.add.reduceat(
                term_counts.values, ragged.start_offsets(term_counts.sizes)
            )
            scores = model.log_likelihoods(
                term_counts, _to_sparse_rows(doc_parts["by_topic"])
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_parts["doc_id"],
                    "n_tokens": n_tokens,
                    "log_likelihood": scores,
                }
            )


def _build_shard_model(
    model_rows: pa.RecordBatch, n_terms: int, chain: Chain
) -> ShardModel:
    term_rows = model_rows.filter(model_rows["term_id"].is_valid()).sort_by("term_id")
    sparse_totals = _to_sparse_rows(
        model_rows.filter(model_rows["term_id"].is_null())["by_topic"]
    )
    topic_totals = np.bincount(
        sparse_totals.columns, sparse_totals.values, chain.topics
    )
    return ShardModel(
        term_rows["term_id"].to_numpy(),
        _to_sparse_rows(term_rows["by_topic"]),
        topic_totals,
        n_terms,
        chain,
    )


def _to_sparse_rows(list_array: pa.ListArray) -> SparseRows:
    ids, values = (field.to_numpy() for field in list_array.flatten().flatten())
    return SparseRows(
        ids, values, list_array.value_lengths().to_numpy().astype(np.int64)
    )
