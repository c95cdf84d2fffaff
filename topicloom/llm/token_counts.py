"""Count tokens without materializing token ids by encoding each distinct pre-token in the corpus once.

A lookup table of piece counts is joined to each document's pre-token frequencies and summed.
Pre-tokens follow Zipf's law, so the join is split to avoid skew. A bounded number of the most
frequent ones are broadcast and joined map-side. Only the long tail is shuffled, and it contains
no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from topicloom.kernels import ragged
from topicloom.llm.frames import Fields, map_blocks, sanitize_text
from topicloom.llm.kernels.arrays import segment_sums
from topicloom.llm.kernels.memo import MemoizedFunction
from topicloom.llm.kernels.pretokens import StagedTokenizer
from topicloom.llm.tokenizer_files import broadcast_tokenizer
from topicloom.runtime.sizing import collect_bounded, repartition_if_small
from topicloom.runtime.storage import ScratchWorkspace, checkpoint

# Together these limit the size of the broadcast side of the join.
FREQUENT_PRE_TOKENS = 100_000
MAX_FREQUENT_PRE_TOKEN_BYTES = 64

_FREQUENCY_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, rare array<struct<pre_token: string, n: bigint>>"


def count_tokens(
    documents: DataFrame, tokenizer_file: str, *, frequent: int = FREQUENT_PRE_TOKENS
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each row, with counts that match the ``tokenizers`` library.

    No special tokens are added; one that appears literally in a text counts as a single token. Null
    text is treated as empty. Rows with null or duplicate ids are counted independently, and other
    columns are ignored. ``frequent`` caps the number of broadcast pre-tokens and does not affect results.
    """
    spark = documents.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_file)
    texts = repartition_if_small(
        documents.select(col("doc_id").cast("bigint"), sanitize_text())
    )
    with ScratchWorkspace(spark, "token-counts") as workspace:
        piece_counts = workspace.save(_count_pre_token_pieces(texts, tokenizer_bc))
        frequencies = _count_tokens_and_collect_rare(
            texts,
            tokenizer_bc,
            spark.sparkContext.broadcast(
                _get_most_frequent_pre_tokens(piece_counts, frequent)
            ),
        )
        doc_counts = workspace.save(
            frequencies.withColumn("row_id", monotonically_increasing_id())
        )

        rare_pre_tokens = doc_counts.select("row_id", inline("rare")).join(
            piece_counts.drop("n").hint("shuffle_hash"), "pre_token"
        )
        rare_counts = rare_pre_tokens.groupBy("row_id").agg(
            F.sum(col("n") * col("n_pieces")).alias("rest")
        )
        total_tokens = (col("n_tokens") + coalesce("rest", lit(0))).alias("n_tokens")
        return checkpoint(
            doc_counts.join(rare_counts, "row_id", "left").select(
                "doc_id", "n_bytes", total_tokens
            )
        )


def _pre_tokenize_blocks(
    blocks: Iterator[pa.RecordBatch], tokenizer_json: str
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(block, distinct pre-tokens, dictionary index per occurrence, occurrence count per text)``."""
    tokenizer = StagedTokenizer(tokenizer_json)
    pre_tokenize = MemoizedFunction(tokenizer.pre_tokens, pa.list_(pa.string()))
    for block in blocks:
        fragments = tokenizer.fragments(block["text"])
        pre_token_lists = pre_tokenize(fragments.vocabulary)
        encoded = pre_token_lists.flatten().dictionary_encode()
        occurrences = pa.ListArray.from_arrays(
            pre_token_lists.offsets, encoded.indices
        ).take(fragments.ids)
        indices, lengths = ragged.from_arrow(occurrences)
        yield block, encoded.dictionary, indices, segment_sums(
            lengths, fragments.bounds
        )


def _count_pre_token_pieces(
    texts: DataFrame, tokenizer_bc: Broadcast[str]
) -> DataFrame:
    """Return ``(pre_token, n, n_pieces)`` for each distinct pre-token, where ``n`` is its corpus frequency."""

    def count_occurrences(blocks: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        for _, pre_tokens, indices, _ in _pre_tokenize_blocks(
            blocks, tokenizer_bc.value
        ):
            yield {
                "pre_token": pre_tokens,
                "n": np.bincount(indices, minlength=len(pre_tokens)),
            }

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = StagedTokenizer(tokenizer_bc.value)
        for batch in batches:
            counts = map(
                tokenizer.count, batch["pre_token"].to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("n_pieces", pa.array(counts, pa.int64()))

    partial_counts = map_blocks(
        texts.select("text"), count_occurrences, "pre_token string, n bigint"
    )
    totals = partial_counts.groupBy("pre_token").agg(F.sum("n").alias("n"))
    return totals.mapInArrow(
        count_pieces, "pre_token string, n bigint, n_pieces bigint"
    )


def _get_most_frequent_pre_tokens(piece_counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short pre-tokens, using a histogram cutoff to avoid a sort."""
    short_pre_tokens = piece_counts.filter(
        octet_length("pre_token") <= MAX_FREQUENT_PRE_TOKEN_BYTES
    )
    binned = short_pre_tokens.withColumn("level", floor(16 * log2("n")))
    histogram = (
        binned.groupBy("level").count().toArrow().sort_by([("level", "descending")])
    )
    top_bins = (
        histogram["level"]
        .filter(np.cumsum(histogram["count"].to_numpy()) <= limit)
        .to_pylist()
    )
    frequent_df = binned.filter(col("level").isin(top_bins)).select(
        "pre_token", "n_pieces"
    )
    return collect_bounded(frequent_df, limit, "The list of frequent pre-tokens")


def _count_tokens_and_collect_rare(
    texts: DataFrame, tokenizer_bc: Broadcast[str], frequent_bc: Broadcast[pa.Table]
) -> DataFrame:
    """Count each document's tokens for pre-tokens in ``frequent_bc``; return the others' frequencies in ``rare``."""

    def join_frequent(blocks: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        lookup = frequent_bc.value
        for block, pre_tokens, indices, counts_per_text in _pre_tokenize_blocks(
            blocks, tokenizer_bc.value
        ):
            pair_keys, counts = np.unique(
                ragged.parent_indices(counts_per_text) << 32 | indices,
                return_counts=True,
            )
            text_idx = pair_keys >> 32
            pre_token_idx = pair_keys & 0xFFFFFFFF
            n_pieces = (
                lookup["n_pieces"]
                .take(pc.index_in(pre_tokens, lookup["pre_token"]))
                .fill_null(-1)
                .to_numpy()[pre_token_idx]
            )
            is_rare = n_pieces < 0
            text_range = np.arange(block.num_rows + 1)
            rare_entries = pa.StructArray.from_arrays(
                [pre_tokens.take(pre_token_idx[is_rare]), counts[is_rare]],
                ["pre_token", "n"],
            )
            yield {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]),
                "n_tokens": segment_sums(
                    np.where(is_rare, 0, counts * n_pieces),
                    np.searchsorted(text_idx, text_range),
                ),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(text_idx[is_rare], text_range), rare_entries
                ),
            }

    return map_blocks(texts, join_frequent, _FREQUENCY_SCHEMA)
