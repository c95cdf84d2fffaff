"""Pack documents into training sequences by best-fit decreasing, splitting only those longer than one sequence.

The three steps are ``tokenize_into_pieces``, ``pack_pieces`` and ``assemble_sequences``. Token ids are
serialized as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
)

from topicloom.kernels import ragged
from topicloom.llm.frames import (
    Fields,
    map_blocks,
    row_hash,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from topicloom.llm.kernels.arrays import lengths_to_bounds, segment_sums
from topicloom.llm.kernels.best_fit import BestFitPacker, Placement
from topicloom.llm.kernels.memo import MemoizedFunction
from topicloom.llm.kernels.pretokens import StagedTokenizer
from topicloom.llm.tokenizer_files import broadcast_tokenizer
from topicloom.runtime.sizing import (
    collect_bounded,
    get_shuffle_partitions,
    repartition_if_small,
)
from topicloom.runtime.storage import stored

SEQUENCE_TOKENS = 2048
TOKENS_PER_TASK = 8_000_000

_BLOCK_BYTES = 2 << 20
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. Token ids match the ``tokenizers`` library without
    added special tokens. A null or empty text yields one piece containing only ``eos_id``. Rows with
    null or duplicate ids each get their own pieces. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def tokenize_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        staged_tokenizer = StagedTokenizer(tokenizer.value)
        encode = MemoizedFunction(staged_tokenizer.encode, pa.list_(pa.uint32()))
        for block in blocks:
            fragments = staged_tokenizer.fragments(block["text"])
            ids, tokens_per_fragment = ragged.from_arrow(
                encode(fragments.vocabulary).take(fragments.ids)
            )
            tokens_per_text = segment_sums(tokens_per_fragment, fragments.bounds)
            ids = np.insert(ids, np.cumsum(tokens_per_text), eos_id).astype(
                "<u4", copy=False
            )
            n_pieces = tokens_per_text // capacity + 1
            text_indices = ragged.parent_indices(n_pieces)
            piece_indices = ragged.places(n_pieces)
            lengths = np.minimum(
                tokens_per_text[text_indices] + 1 - piece_indices * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(lengths_to_bounds(lengths) * ids.itemsize),
                pa.py_buffer(ids),
            ]
            yield {
                "doc_id": block["doc_id"].take(text_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
            }

    texts = repartition_if_small(
        documents.select(col("doc_id").cast("bigint"), sanitize_text())
    )
    return map_blocks(texts, tokenize_blocks, _PIECE_SCHEMA, _BLOCK_BYTES)


def pack_pieces(pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` for rows with a ``length`` from 1 to ``capacity``.

    The result matches a single global best-fit decreasing run, at any scale. Planning needs only the
    histogram of piece lengths, which has at most ``capacity`` entries. Each piece is then assigned a
    position from its rank among pieces of the same length, using built-in SQL functions.

    Equal lengths are ranked by a hash of the row, so the result does not depend on the partitioning.
    Sequences are numbered from 0, offsets are contiguous from 0, and duplicate rows are each placed.
    Columns of any type are passed through. Null lengths are rejected, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    wrapped = wrap_rows(pieces)
    size = coalesce(col("row.length").cast("int"), lit(0)).alias("size")
    saved = stored(
        wrapped.select("row", size, row_hash(wrapped).alias("order")), "pieces"
    )
    histogram = collect_bounded(
        saved.groupBy("size").count(), capacity, "The histogram of lengths"
    )
    counts = dict(zip(*histogram.to_pydict().values()))

    # Rank within hash slices so each task's sort stays bounded even when the lengths are skewed.
    n_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil(sum(size * n for size, n in counts.items()) / TOKENS_PER_TASK),
    )
    sliced = saved.withColumn(
        "slice", shiftright("order", 64 - (4 * n_partitions).bit_length())
    )
    rank_offset = (
        "sum(count) OVER (PARTITION BY size ORDER BY slice) - count AS earlier"
    )
    slice_offsets = (
        sliced.groupBy("size", "slice").count().selectExpr("size", "slice", rank_offset)
    )
    ranked = sliced.repartition(n_partitions, "size", "slice").join(
        slice_offsets.hint("merge"), ["size", "slice"]
    )
    ranked = ranked.selectExpr(
        "*",
        "earlier + row_number() OVER (PARTITION BY size, slice ORDER BY order) - 1 AS rank",
    )

    # Safe to broadcast: at most one row per length and bin range, and each length adds at most two ranges.
    plan = broadcast(spark.createDataFrame(_best_fit_decreasing(counts, capacity)))
    placed = ranked.join(
        plan,
        expr(
            "size = item_size AND rank - first_rank BETWEEN 0 AND n_bins * per_bin - 1"
        ),
    )
    sequence_id = expr("first_bin + (rank - first_rank) div per_bin")
    return unwrap_rows(
        placed,
        sequence_id=sequence_id,
        offset=expr("offset + (rank - first_rank) % per_bin * size"),
    )


def _best_fit_decreasing(counts: dict[int, int], capacity: int) -> pa.Table:
    """Return the bin placements for each ``item_size``. Each row covers a range of items starting at ``first_rank``."""
    packer, rows = BestFitPacker(capacity), []
    for size in sorted(counts, reverse=True):
        first_rank = 0
        for placement in packer.place(size, counts[size]):
            rows.append(
                {"item_size": size, "first_rank": first_rank, **placement._asdict()}
            )
            first_rank += placement.n_bins * placement.per_bin
    column_names = "item_size", "first_rank", *Placement._fields
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(column_names, pa.int64()))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, offsets)`` with each sequence's tokens and document start offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
