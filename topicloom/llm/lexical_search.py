"""Exact top-k BM25 search over an inverted index whose posting lists are split into blocks of similar documents.

The corpus is indexed in place, in shards of a few thousand documents, and is never shuffled.
A probe of each query's rarest posting lists gives a lower bound on its top-k scores. All shards
then use that bound as a shared threshold, and prune every block whose summary scores below it.

Queries are processed in bounded batches, each with its own corpus scan, and the index contains
only the batch's terms. Terms are runs of letters, digits and non-ASCII characters, after lowercasing A-Z.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from topicloom.kernels import ragged
from topicloom.llm.frames import Fields, arrow_schema, map_blocks, sanitize_text
from topicloom.llm.kernels.arrays import lengths_to_bounds
from topicloom.llm.kernels.posting_blocks import (
    BLOCK_TYPE,
    BlockedIndex,
    Coordinates,
    Queries,
    build_blocks,
)
from topicloom.llm.kernels.words import ALPHANUMERIC, split_words
from topicloom.operators.ranking import top_per_group
from topicloom.runtime.iteration import Batches
from topicloom.runtime.sizing import repartition_if_small
from topicloom.runtime.storage import ScratchWorkspace, checkpoint
from topicloom.sources.versions import read_parquet_dirs

logger = logging.getLogger(__name__)

TOP_DOCUMENTS = 20
# A query batch is flushed at this many distinct terms, or this many terms summed over its queries.
BATCH_VOCABULARY = 16_384
BATCH_TERMS = 65_536
# Per-shard limits on the number of documents and of term-document matrix cells.
SHARD_DOCUMENTS = 4_096
SHARD_CELLS = 1 << 24
PROBED_LISTS = 4

# BM25 parameters k1 = 1.2 and b = 0.25, scaled by 10 and 100 respectively.
_K1, _B = 12, 25
_TERM_VECTOR_SCHEMA = (
    "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
)
_SHARD_SCHEMA = f"doc_ids array<bigint>, blocks array<{BLOCK_TYPE}>"
_HIT_SCHEMA = "query bigint, doc_id bigint, score bigint"


@dataclass
class _QueryBatch:
    """A batch of tokenized queries: ids (``numbers``), ``terms`` as indices into ``vocabulary``, and term ``counts``."""

    vocabulary: dict[str, int] = field(default_factory=dict)
    numbers: list[int] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    terms: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)

    def add(self, query_id: int, text: str) -> None:
        words = split_words(pa.array([text]), ALPHANUMERIC, fold_case=True)
        if len(words.ids):
            self.numbers.append(query_id)
            self.lengths.append(len(words.vocabulary))
            self.terms += [
                self.vocabulary.setdefault(term, len(self.vocabulary))
                for term in words.vocabulary.tolist()
            ]
            self.counts += np.bincount(words.ids).tolist()


@dataclass(frozen=True)
class _SearchPlan:
    """A query batch prepared for executors. ``by_rarity`` maps term ids to rarity ranks, or -1 for non-scoring terms."""

    numbers: list[int]
    by_rarity: np.ndarray
    queries: Queries
    coordinates: Coordinates


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = TOP_DOCUMENTS,
    *,
    batch_vocabulary: int = BATCH_VOCABULARY,
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for the top ``k`` positive-scoring documents per ``(item_id, text)``.

    Let N be the number of documents with at least one term, L their total term count, and ``df`` a
    term's document frequency. Each query term, including repeats, adds
    ``w * (10^9 tf div (1000 tf + 12 m))`` to the score of a document of n terms with term frequency
    ``tf``, where ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` and ``m = 75 + 25 n N div L``.

    Ranks start at 1, and ties are broken by ascending ``doc_id``, nulls last. Null and empty texts
    match nothing, and texts are never truncated. Each row is a separate document or query, regardless
    of its id. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("A search returns at least one document per query")
    spark = documents.sparkSession
    texts = repartition_if_small(
        documents.select(col("doc_id").cast("bigint"), sanitize_text())
    )
    with ScratchWorkspace(spark, "search") as workspace:
        query_id = monotonically_increasing_id().alias("query")
        keyed_queries = workspace.save(
            queries.select(query_id, "item_id", sanitize_text())
        )
        result_paths = []
        for batch in _batch_queries(keyed_queries, batch_vocabulary):
            with ScratchWorkspace(spark, "index") as index_workspace:
                if (
                    hits := _search_batch(texts, batch, k, index_workspace)
                ) is not None:
                    result_paths.append(workspace.new_path())
                    hits.write.parquet(result_paths[-1])
        ranked = read_parquet_dirs(
            spark, result_paths, f"{_HIT_SCHEMA}, rank int"
        ).join(keyed_queries.select("query", "item_id"), "query")
        return checkpoint(ranked.select("item_id", "rank", "doc_id", "score"))


def _batch_queries(queries: DataFrame, batch_vocabulary: int) -> Iterator[_QueryBatch]:
    batch = _QueryBatch()
    for query_id, text in queries.select("query", "text").toLocalIterator():
        batch.add(query_id, text)
        if len(batch.vocabulary) >= batch_vocabulary or len(batch.terms) >= BATCH_TERMS:
            yield batch
            batch = _QueryBatch()
    if batch.numbers:
        yield batch


def _search_batch(
    texts: DataFrame, batch: _QueryBatch, k: int, workspace: ScratchWorkspace
) -> DataFrame | None:
    """Return the ranked hits for a query batch, or None if none of its terms can contribute to a score."""
    vectors = workspace.save(_build_term_vectors(texts, batch))
    n_documents, n_terms = vectors.selectExpr("count(*)", "sum(n_terms)").first()
    # Safe to collect: at most one row per term in the batch.
    doc_freqs = (
        vectors.selectExpr("explode(terms) AS term").groupBy("term").count().toArrow()
    )
    plan = _build_search_plan(
        batch,
        doc_freqs.sort_by([("count", "ascending"), ("term", "ascending")]),
        n_documents,
    )
    if plan is None:
        return None
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(plan)
    length_norm = expr(
        f"{100 - _B} + CAST({_B} * n_terms AS decimal(18, 0)) * {n_documents} div {n_terms}"
    )
    shards = workspace.save(
        _build_inverted_index(
            vectors.filter("size(terms) > 0").withColumn("damping", length_norm),
            broadcast_plan,
        )
    )

    probe_hits = _get_top_hits(shards, broadcast_plan, k, {}, workspace, PROBED_LISTS)
    # Safe to collect: at most one row per query in the batch.
    thresholds = dict(
        probe_hits.filter(col("rank") == k).select("query", "score").collect()
    )
    return _get_top_hits(shards, broadcast_plan, k, thresholds, workspace)


def _build_term_vectors(texts: DataFrame, batch: _QueryBatch) -> DataFrame:
    """Return the length of each document with at least one term, and its ``counts`` of the batch's ``terms``."""
    vocabulary = texts.sparkSession.sparkContext.broadcast(
        pa.array(list(batch.vocabulary), pa.large_string())
    )

    def count_terms(blocks: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        for block in blocks:
            words = split_words(block["text"], ALPHANUMERIC, fold_case=True)
            terms = (
                pc.index_in(words.vocabulary, vocabulary.value)
                .fill_null(-1)
                .to_numpy()[words.ids]
            )
            doc_term_keys, counts = np.unique(
                (ragged.parent_indices(words.counts) << 32 | terms)[terms >= 0],
                return_counts=True,
            )
            has_terms = words.counts > 0
            lengths = np.bincount(doc_term_keys >> 32, minlength=block.num_rows)[
                has_terms
            ]
            yield {
                "doc_id": block["doc_id"].filter(has_terms),
                "n_terms": words.counts[has_terms],
                "terms": ragged.to_list_array(doc_term_keys.astype(np.int32), lengths),
                "counts": ragged.to_list_array(counts.astype(np.int32), lengths),
            }

    return map_blocks(texts, count_terms, _TERM_VECTOR_SCHEMA)


def _build_search_plan(
    batch: _QueryBatch, doc_freqs: pa.Table, n_documents: int
) -> _SearchPlan | None:
    """Build a search plan with IDF term weights. ``doc_freqs`` must be sorted by ascending document frequency."""
    ratios = (
        (2 * n_documents + 2) / (2 * doc_freq + 1)
        for doc_freq in doc_freqs["count"].to_pylist()
    )
    weights = np.array(
        [weight for ratio in ratios if (weight := math.floor(1000 * math.log(ratio)))],
        np.int64,
    )
    if not len(weights):
        return None
    by_rarity = np.full(len(batch.vocabulary), -1)
    by_rarity[doc_freqs["term"].to_numpy()[: len(weights)]] = np.arange(len(weights))

    terms = by_rarity[batch.terms]
    query_indices = ragged.parent_indices(np.array(batch.lengths))
    order = np.lexsort((terms, query_indices))
    order = order[terms[order] >= 0]
    bounds = lengths_to_bounds(
        np.bincount(query_indices[order], minlength=len(batch.numbers))
    )
    queries = Queries(
        terms[order], weights[terms[order]] * np.array(batch.counts)[order], bounds
    )
    return _SearchPlan(batch.numbers, by_rarity, queries, Coordinates(queries, weights))


def _build_inverted_index(
    vectors: DataFrame, plan: Broadcast[_SearchPlan]
) -> DataFrame:
    """Return one row per shard, with ascending ``doc_ids`` and posting ``blocks`` whose members index into them."""
    n_terms = len(plan.value.coordinates.term_weights)
    docs_per_shard = max(1, min(SHARD_DOCUMENTS, SHARD_CELLS // n_terms))
    schema = arrow_schema(_SHARD_SCHEMA)

    def build_shards(batches: Batches) -> Batches:
        impact_buffer = np.empty(n_terms * docs_per_shard, np.int32)
        for shard in ragged.rebatch_by_rows(batches, docs_per_shard):
            shard = shard.sort_by("doc_id")
            (terms, lengths), counts = (
                ragged.from_arrow(shard["terms"]),
                shard["counts"].flatten().to_numpy(),
            )
            terms = plan.value.by_rarity[terms]
            doc_indices = ragged.parent_indices(lengths)
            counts = counts.astype(np.int64)
            tf_scores = (
                10**9
                * counts
                // (1000 * counts + _K1 * shard["damping"].to_numpy()[doc_indices])
            )
            is_scoring = (terms >= 0) & (tf_scores > 0)
            if is_scoring.any():
                impacts = impact_buffer[: n_terms * shard.num_rows].reshape(n_terms, -1)
                impacts.fill(0)
                impacts[terms[is_scoring], doc_indices[is_scoring]] = tf_scores[
                    is_scoring
                ]
                columns = shard["doc_id"], build_blocks(impacts, plan.value.coordinates)
                yield pa.record_batch(
                    [ragged.to_list_array(column, [len(column)]) for column in columns],
                    schema,
                )

    return vectors.mapInArrow(build_shards, _SHARD_SCHEMA)


def _get_top_hits(
    shards: DataFrame,
    plan: Broadcast[_SearchPlan],
    k: int,
    thresholds: dict[int, int],
    workspace: ScratchWorkspace,
    max_lists: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` hits at or above its score threshold.

    Only the ``max_lists`` rarest posting lists are searched, or all of them if it is None.
    """
    sc = shards.sparkSession.sparkContext
    schema = arrow_schema(_HIT_SCHEMA)
    blocks_read = sc.accumulator(0)
    blocks_skipped = sc.accumulator(0)

    def search_shards(batches: Batches) -> Batches:
        queries = plan.value.queries
        query_ids = plan.value.numbers
        for doc_ids, blocks in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            index = BlockedIndex(blocks.values, len(doc_ids), plan.value.coordinates)
            doc_indices, scores = zip(
                *(
                    index.search(
                        queries.terms[start:end],
                        queries.weights[start:end],
                        k,
                        thresholds.get(query_id, 1),
                        max_lists,
                    )
                    for query_id, (start, end) in zip(
                        query_ids, pairwise(queries.bounds)
                    )
                )
            )
            blocks_read.add(int(index.work["read"]))
            blocks_skipped.add(int(index.work["skipped"]))
            hit_doc_ids = doc_ids.values.take(np.concatenate(doc_indices))
            yield pa.record_batch(
                [
                    np.repeat(query_ids, [*map(len, scores)]),
                    hit_doc_ids,
                    np.concatenate(scores),
                ],
                schema,
            )

    hits = workspace.save(
        top_per_group(
            shards.mapInArrow(search_shards, _HIT_SCHEMA),
            "query",
            "score DESC, doc_id NULLS LAST",
            k,
        )
    )
    logger.info(
        "Read %d blocks and skipped %d by their summaries",
        blocks_read.value,
        blocks_skipped.value,
    )
    return hits
