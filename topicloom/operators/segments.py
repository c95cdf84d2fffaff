"""Split documents into bounded-size segments for training. Segmentation does not affect results.

A typical document is a single segment. Long documents are handled differently by each trainer:

- The sampler must visit tokens in order, so a long document becomes *chunks* that one task processes sequentially.
- Expectation-maximization (EM) is order-independent, so a long document is *split* across all tasks. Its
  topic counts are summed and broadcast with the model's after every iteration.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from topicloom.operators.model import EncodedCorpus
from topicloom.runtime.iteration import Batches
from topicloom.runtime.sizing import (
    collect_bounded,
    get_total_cores,
    choose_partition_count,
)
from topicloom.runtime.storage import checkpoint

CHUNK_TOKENS = 32_768
# Short segments distribute evenly across tasks.
SPLIT_TOKENS = 512
# Split only the longest documents to bound the broadcast size. Any document left unsplit by this limit
# contains less than 1/MAX_SPLIT_DOCUMENTS of the corpus.
MAX_SPLIT_DOCUMENTS = 20_000
MAX_TOKENS_PER_TASK = 32_000_000
BUCKETS_PER_TASK = 8


@dataclass(frozen=True, eq=False)
class Segments:
    """A segmented corpus: ``rows`` of ``(doc_id, segment, term_ids, ...)`` with ``n_tokens`` tokens in total.

    ``segment`` is the segment's start position, and term ids range from 0 to ``n_terms - 1``.
    For the sampler, rows include ``is_chunk``, and ``documents`` contains ``(doc_id, n_tokens, is_chunk)``.
    For EM, rows include ``split_id``: a zero-based index over the ``n_split`` split
    documents, or -1 for unsplit documents.
    """

    rows: DataFrame
    n_tokens: int
    n_terms: int
    n_split: int = 0
    documents: DataFrame | None = None


def training_tasks(df: DataFrame, n_tokens: int, min_tokens: int) -> int:
    """Return the partition count for ``n_tokens`` tokens, given that ``min_tokens`` justify a task's overhead.

    A count above the number of cores is rounded up to a multiple of it. Otherwise most cores would be
    idle during the last wave of every iteration.
    """
    n_tasks = choose_partition_count(
        df.sparkSession,
        n_tokens,
        fewest_items=min_tokens,
        most_items=MAX_TOKENS_PER_TASK,
    )
    wave_size = min(n_tasks, get_total_cores(df.sparkSession))
    return math.ceil(n_tasks / wave_size) * wave_size


def random_topic_sql(n_topics: int, seed: int, pos: str) -> str:
    """Return SQL for a uniformly random topic, determined by the seed, ``doc_id`` and token position."""
    return f"int(pmod(xxhash64(bigint({seed}), doc_id, bigint({pos})), {n_topics}))"


def random_topics(n_topics: int, seed: int) -> Column:
    """Return an array column that applies ``random_topic_sql`` to each token of a segment."""
    return expr(
        f"transform(term_ids, (term, place) -> {random_topic_sql(n_topics, seed, 'segment + place')})"
    )


def chunk_corpus(corpus: EncodedCorpus, chunk_tokens: int = CHUNK_TOKENS) -> Segments:
    """Chunk an encoded corpus for the sampler."""
    documents = corpus.bags.withColumn("is_chunk", col("n_tokens") > chunk_tokens)
    rows = documents.selectExpr("doc_id", "is_chunk", _slices_sql(chunk_tokens))
    return Segments(rows, corpus.n_tokens, corpus.terms.num_rows, documents=documents)


def chunk_token_rows(
    tokens: DataFrame, n_terms: int, n_tokens: int, chunk_tokens: int = CHUNK_TOKENS
) -> Segments:
    """Group ``(doc_id, pos, term_id, topic)`` rows into sampler chunks with ``positions`` and ``topics`` arrays."""
    segmented = tokens.withColumn("segment", expr(_segment_start_sql(chunk_tokens)))
    is_chunk = expr("min(segment) < max(segment) AS is_chunk")
    documents = checkpoint(
        segmented.groupBy("doc_id").agg(expr("count(*) AS n_tokens"), is_chunk)
    )
    chunked = documents.filter("is_chunk").drop("n_tokens")
    rows = (
        _collect_segment_arrays(segmented, "doc_id", "segment")
        .join(chunked, "doc_id", "left")
        .fillna(False, ["is_chunk"])
    )
    return Segments(rows, n_tokens, n_terms, documents=documents)


def partition_documents(
    chunks: DataFrame, documents: DataFrame, n_tasks: int
) -> tuple[DataFrame, bool]:
    """Partition the sampler's rows by document, balancing token counts across tasks.

    Documents are hashed into a few buckets per task, and each bucket, largest first, is assigned to the
    least loaded task. Returns the partitioned rows and whether any document is chunked.
    """
    bucket = expr(f"pmod(xxhash64(doc_id), {n_tasks * BUCKETS_PER_TASK}) AS lot")
    sizes = documents.groupBy(bucket).agg(
        expr("sum(n_tokens) AS n"), expr("bool_or(is_chunk) AS has_chunks")
    )
    buckets = collect_bounded(
        sizes, n_tasks * BUCKETS_PER_TASK, "The list of lots"
    ).sort_by([("n", "descending")])
    loads = [(0, task) for task in range(n_tasks)]
    task_ids = []
    for n in buckets["n"].to_pylist():
        task_ids.append(heapq.heapreplace(loads, (loads[0][0] + n, loads[0][1]))[1])
    assignments = chunks.sparkSession.createDataFrame(
        pa.table({"lot": buckets["lot"], "task": pa.array(task_ids, pa.int32())})
    )
    partitioned = (
        chunks.select("*", bucket)
        .join(broadcast(assignments), "lot", "left")
        .repartitionById(n_tasks, "task")
    )
    return partitioned.drop("lot", "task"), any(buckets["has_chunks"].to_pylist())


def segment_corpus(
    corpus: EncodedCorpus, split_threshold: int = CHUNK_TOKENS
) -> Segments:
    """Segment an encoded corpus for EM."""
    bags, n_split = _with_split_ids(corpus.bags, corpus.bags, split_threshold)
    length_sql = f"if(split_id < 0, n_tokens, {min(SPLIT_TOKENS, split_threshold)})"
    rows = bags.selectExpr("doc_id", "split_id", _slices_sql(length_sql))
    return Segments(rows, corpus.n_tokens, corpus.terms.num_rows, n_split)


def segment_token_rows(
    tokens: DataFrame, n_terms: int, n_tokens: int, split_threshold: int = CHUNK_TOKENS
) -> Segments:
    """Group ``(doc_id, pos, term_id, topic)`` rows into EM segments with a ``topics`` array."""
    lengths = tokens.groupBy("doc_id").agg(expr("count(*) AS n_tokens"))
    tagged, n_split = _with_split_ids(tokens, lengths, split_threshold)
    start = expr(
        f"if(split_id < 0, 0, {_segment_start_sql(min(SPLIT_TOKENS, split_threshold))})"
    )
    rows = _collect_segment_arrays(
        tagged.withColumn("segment", start), "doc_id", "segment", "split_id"
    )
    return Segments(rows, n_tokens, n_terms, n_split)


def collect_tokens(
    tokens: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and collect ``pos`` and ``value_cols`` into arrays ordered by ``pos``.

    Groups must be bounded in size. Consecutive rows that are already in order are packed into arrays
    before the shuffle, so only groups made up of several such runs need sorting.
    """
    array_cols = ["pos", *value_cols]

    def pack_runs(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            prev_rows, next_rows = batch[:-1], batch[1:]
            same_group = (pc.equal(prev_rows[key], next_rows[key]) for key in keys)
            same_run = reduce(
                pc.and_, same_group, pc.less(prev_rows["pos"], next_rows["pos"])
            ).fill_null(False)
            offsets = np.flatnonzero(
                np.concatenate(
                    [[True], ~same_run.to_numpy(zero_copy_only=False), [True]]
                )
            )
            runs = {
                name: pa.ListArray.from_arrays(offsets, batch[name])
                for name in array_cols
            }
            yield pa.record_batch(
                {key: batch[key].take(offsets[:-1]) for key in keys} | runs
            )

    schema = tokens.select(
        *keys, *(array(name).alias(name) for name in array_cols)
    ).schema.toNullable()
    runs = tokens.select(*keys, *array_cols).mapInArrow(pack_runs, schema)
    groups = (
        runs.repartition(*keys)
        .groupBy(*keys)
        .agg(collect_list(struct(*array_cols)).alias("runs"))
    )
    merged = sort_array(
        arrays_zip(*(flatten(f"runs.{name}").alias(name) for name in array_cols))
    )
    groups = groups.withColumn("merged", when(size("runs") > 1, merged))
    return groups.selectExpr(
        *keys,
        *(f"coalesce(merged.{name}, runs[0].{name}) AS {name}" for name in array_cols),
    )


def _slices_sql(length: int | str) -> str:
    segment_sql = (
        f"struct(start AS segment, slice(term_ids, start + 1, {length}) AS term_ids)"
    )
    return f"inline(transform(sequence(0, n_tokens - 1, {length}), start -> {segment_sql}))"


def _segment_start_sql(length: int) -> str:
    return f"bigint(pos) - pmod(pos, {length})"


def _collect_segment_arrays(tokens: DataFrame, *keys: str) -> DataFrame:
    collected = collect_tokens(tokens, keys, ["term_id", "topic"])
    return collected.selectExpr(
        *keys, "term_id AS term_ids", "pos AS positions", "topic AS topics"
    )


def _with_split_ids(
    df: DataFrame, lengths: DataFrame, split_threshold: int
) -> tuple[DataFrame, int]:
    long_docs = lengths.select("doc_id", "n_tokens").filter(
        f"n_tokens > {split_threshold}"
    )
    split_docs = (
        long_docs.orderBy(desc("n_tokens"), "doc_id")
        .limit(MAX_SPLIT_DOCUMENTS)
        .toArrow()
        .select(["doc_id"])
    )
    if not split_docs.num_rows:
        return df.withColumn("split_id", lit(-1)), 0
    split_ids = split_docs.append_column(
        "split_id", [np.arange(split_docs.num_rows, dtype=np.int32)]
    )
    joined = df.join(
        broadcast(df.sparkSession.createDataFrame(split_ids)), "doc_id", "left"
    )
    return joined.fillna(-1, ["split_id"]), split_docs.num_rows
