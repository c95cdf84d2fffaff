"""Build hash-partitioned tables of corpus-wide n-gram counts and join them back to each occurrence.

This is a group-by and an equi-join on the n-gram's 64-bit hash. One row per occurrence would
shuffle several times the corpus size, so the relations use a packed columnar layout instead:

- ``blocks``: a few megabytes of documents per row, as hashed words
- exploded n-grams ``(block, bucket, keys, counts)``: one block's distinct n-grams in one bucket
- the count table ``(bucket, keys, counts)``: the corpus's n-grams in one bucket
- their join ``(block, bucket, counts)``

The leading bits of a hash are its bucket and the next 48 are its key. The bucket count scales with
the corpus, so the collision rate stays at about four n-grams per billion. N-grams are pre-aggregated
within each block, but a common one is still emitted by every block. When this can skew a bucket,
its rows get a ``salt``: they are aggregated in two stages, and each salt is joined separately.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, length, monotonically_increasing_id

from topicloom.llm.frames import (
    Fields,
    arrow_schema,
    document_key,
    map_blocks,
    sanitize_text,
)
from topicloom.llm.kernels.arrays import (
    lengths_to_bounds,
    find_sorted,
    pack,
    run_start_mask,
    unpack,
)
from topicloom.llm.kernels.words import NON_SPACE, hash_strings, split_words, utf8_bytes
from topicloom.runtime.sizing import (
    fits_broadcast,
    skew_safe_join,
    get_shuffle_partitions,
    repartition_if_small,
)
from topicloom.runtime.storage import ScratchWorkspace, stored

NGRAMS_PER_BUCKET = 1 << 20
# A bucket with more exploded n-grams than this is considered skewed.
GROUP_NGRAMS = 2 * NGRAMS_PER_BUCKET
# Byte widths of a key, a per-block count, and a corpus-wide count.
_KEY, _COUNT, _TOTAL = 6, 4, 6

_BLOCK_SCHEMA = (
    "identities array<struct<doc_id: bigint, text_hash: bigint>>, n_words bigint, "
    "lengths binary, vocabulary binary, ids binary"
)
_EXPLODED_SCHEMA = "block bigint, bucket bigint, keys binary, counts binary"
_COUNT_TABLE_SCHEMA = "bucket bigint, keys binary, counts binary"
_JOINED_SCHEMA = "block bigint, bucket bigint, counts binary"


@dataclass(frozen=True)
class Block:
    """Documents as hashed words. Document ``i`` has key ``identities[i]`` and words ``words[bounds[i]:bounds[i + 1]]``."""

    identities: pa.StructArray
    words: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class HashedCorpus:
    """A corpus tokenized once and saved in blocks. Its count tables have ``2 ** bucket_bits`` buckets."""

    blocks: DataFrame
    n_blocks: int
    n_words: int
    bucket_bits: int


def hash_corpus(documents: DataFrame, workspace: ScratchWorkspace) -> HashedCorpus:
    """Lowercase A-Z, split each full text on ASCII whitespace, and save the hashed words in blocks."""

    def encode_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        for block in blocks:
            words = split_words(block["text"], NON_SPACE, fold_case=True)
            yield {
                "identities": pa.ListArray.from_arrays(
                    [0, block.num_rows], block["identity"]
                ),
                "n_words": [len(words.ids)],
                "lengths": [pack(words.counts)],
                "vocabulary": [pack(hash_strings(words.vocabulary))],
                "ids": [pack(words.ids)],
            }

    encoded = map_blocks(
        repartition_if_small(documents.select(document_key(), sanitize_text())),
        encode_blocks,
        _BLOCK_SCHEMA,
    )
    blocks = workspace.save(encoded.withColumn("block", monotonically_increasing_id()))
    n_blocks, n_words = blocks.selectExpr(
        "count(*)", "coalesce(sum(n_words), 0)"
    ).first()
    n_buckets = max(
        4 * get_shuffle_partitions(documents.sparkSession),
        math.ceil(n_words / NGRAMS_PER_BUCKET),
    )
    return HashedCorpus(blocks, n_blocks, n_words, math.ceil(math.log2(n_buckets)))


def explode_ngrams(
    corpus: HashedCorpus, hash_ngrams: Callable[[Block], np.ndarray], bucket_bits: int
) -> DataFrame:
    """Count the hashes from ``hash_ngrams(block)`` within each block and partition them into buckets."""
    schema = arrow_schema(_EXPLODED_SCHEMA)

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                hashes, counts = np.unique(
                    hash_ngrams(_block(batch, row)), return_counts=True
                )
                buckets = hashes >> (64 - bucket_bits)
                keys = (hashes << bucket_bits) >> (64 - 8 * _KEY)
                run_starts = np.flatnonzero(run_start_mask(buckets))
                bounds = np.append(run_starts, len(hashes))
                packed_columns = _to_binary(keys, bounds, _KEY), _to_binary(
                    counts, bounds, _COUNT
                )
                yield pa.record_batch(
                    [
                        np.full(len(run_starts), block_id),
                        buckets[run_starts].view(np.int64),
                        *packed_columns,
                    ],
                    schema,
                )

    exploded = corpus.blocks.mapInArrow(explode_blocks, _EXPLODED_SCHEMA)
    may_be_skewed = corpus.n_blocks + (corpus.n_words >> bucket_bits) > GROUP_NGRAMS
    return _salt_skewed_buckets(exploded) if may_be_skewed else exploded


def _salt_skewed_buckets(exploded: DataFrame) -> DataFrame:
    """Add a ``salt`` column that spreads each skewed bucket's blocks across groups and is 0 for all other buckets."""
    salt_counts = exploded.groupBy("bucket").agg(
        ceil(F.sum(length("keys")) / (_KEY * GROUP_NGRAMS)).alias("groups")
    )
    skewed_buckets = stored(salt_counts.filter("groups > 1"), "overfull-buckets")
    joined = skew_safe_join(
        exploded,
        skewed_buckets,
        "bucket",
        "left",
        broadcast=fits_broadcast(skewed_buckets),
    )
    return joined.selectExpr(
        "* EXCEPT (groups)", "pmod(xxhash64(block), coalesce(groups, 1)) AS salt"
    )


def build_count_table(exploded: DataFrame, min_count: int = 1) -> DataFrame:
    """Sum the exploded n-gram counts by bucket and key, keeping n-grams that occur at least ``min_count`` times."""
    if "salt" not in exploded.columns:
        return _sum_by_key(exploded.groupBy("bucket"), _COUNT, min_count)
    subtotals = _sum_by_key(exploded.groupBy("bucket", "salt"), _COUNT, min_count=1)
    return _sum_by_key(subtotals.groupBy("bucket"), _TOTAL, min_count)


def _sum_by_key(grouped: GroupedData, count_width: int, min_count: int) -> DataFrame:
    schema = arrow_schema(_COUNT_TABLE_SCHEMA)

    def sum_counts(rows: pa.Table) -> pa.Table:
        (keys, _), (counts, _) = _from_binary(rows["keys"], _KEY), _from_binary(
            rows["counts"], count_width
        )
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        totals = np.add.reduceat(counts[order], run_starts)
        is_frequent = totals >= min_count
        bounds = np.array([0, is_frequent.sum()])
        packed_columns = _to_binary(
            keys[order[run_starts[is_frequent]]], bounds, _KEY
        ), _to_binary(totals[is_frequent], bounds, _TOTAL)
        return pa.table([rows["bucket"][:1], *packed_columns], schema)

    return grouped.applyInArrow(sum_counts, _COUNT_TABLE_SCHEMA)


def join_counts(exploded: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left-join exploded n-grams to a count table with the same bucketing. Unmatched n-grams get a count of 0."""
    schema = arrow_schema(_JOINED_SCHEMA)

    def join_bucket(ngrams: pa.Table, bucket_counts: pa.Table) -> pa.Table:
        (table_keys, _), (totals, _) = _from_binary(
            bucket_counts["keys"], _KEY
        ), _from_binary(bucket_counts["counts"], _TOTAL)
        lookup_keys, bounds = _from_binary(ngrams["keys"], _KEY)
        counts = np.append(totals, 0)[find_sorted(table_keys, lookup_keys)]
        return pa.table(
            [ngrams["block"], ngrams["bucket"], _to_binary(counts, bounds, _TOTAL)],
            schema,
        )

    join_keys = ["bucket"]
    if "salt" in exploded.columns:
        join_keys.append("salt")
        replicated = count_table.join(exploded.select(join_keys).distinct(), "bucket")
        # Re-alias the columns so Spark can disambiguate the salt on each side of the cogroup.
        count_table = replicated.toDF(*replicated.columns)
    return (
        exploded.groupBy(join_keys)
        .cogroup(count_table.groupBy(join_keys))
        .applyInArrow(join_bucket, _JOINED_SCHEMA)
    )


def apply_per_block(
    corpus: HashedCorpus,
    joined: DataFrame,
    func: Callable[[Block, pa.Table], Fields],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its rows in ``joined``, and return the combined output."""
    output_schema = arrow_schema(schema)

    def process_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return pa.table(func(_block(block, 0), counts), output_schema)

    return (
        corpus.blocks.groupBy("block")
        .cogroup(joined.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def get_corpus_counts(joined: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each distinct n-gram in one block's joined rows, ordered by hash."""
    return _from_binary(joined.sort_by("bucket")["counts"], _TOTAL)[0]


def _block(rows: pa.Table | pa.RecordBatch, row: int) -> Block:
    lengths, vocabulary, ids = (
        unpack(rows[name][row].as_py()) for name in ("lengths", "vocabulary", "ids")
    )
    return Block(
        rows["identities"][row].values,
        vocabulary[ids.view(np.int64)],
        lengths_to_bounds(lengths),
    )


def _to_binary(values: np.ndarray, bounds: np.ndarray, width: int) -> pa.BinaryArray:
    """Pack each list of 64-bit integers into one binary value, keeping the low ``width`` bytes of each integer."""
    data = values.view([("low", f"V{width}"), ("high", f"V{8 - width}")])[
        "low"
    ].tobytes()
    buffers = [
        None,
        pa.py_buffer((bounds * width).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _from_binary(packed: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = utf8_bytes(packed.cast(pa.large_binary()).combine_chunks())
    strided_view = np.ndarray(len(data) // width, "<i8", data + bytes(8), strides=width)
    return strided_view & ((1 << 8 * width) - 1), bounds // width
