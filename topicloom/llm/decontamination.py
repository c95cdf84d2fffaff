"""Detect and remove training documents that overlap a benchmark, using suffix arrays.

Each task builds a word-level suffix array per shard of a few megabytes and binary-searches it for
every suffix of every benchmark item. The benchmark is broadcast in
blocks of bounded size, with one pass over the corpus per block. Only the matches are kept between passes.

Words are runs of digits, a-z and non-ASCII characters, after lowercasing A-Z.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from topicloom.llm.frames import (
    Fields,
    map_text_column,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from topicloom.llm.kernels.suffix_array import Shard
from topicloom.llm.kernels.words import ALPHANUMERIC, split_words
from topicloom.llm.passes import apply_in_broadcast_passes
from topicloom.runtime.sizing import repartition_if_small

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"
_MATCHES_TYPE = (
    "array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each row's overlap with the benchmark items ``(item_id, text)``.

    These columns replace any existing ones with the same names:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by any match
    - ``matches``: the longest verbatim match with each item, as ``(start, length, item_id, item_start)``
      with zero-based word offsets; ties go to the earliest. A match spans at least ``window`` words,
      or the entire item if it is shorter.
    - ``longest_match``: the maximum match length, or 0
    - ``item_ids``: the distinct ids of the matched items, sorted as strings

    Null and empty texts have no words and match nothing, on either side. An item with a null id can
    match but is excluded from ``item_ids``. Items are deduplicated; duplicate documents each keep their row.
    Texts are never truncated. An empty benchmark matches nothing, and empty input produces no rows.
    """
    results = _match_benchmark(documents, benchmark, window, block_bytes)
    return unwrap_rows(
        results,
        n_words=col("n_words"),
        n_hit=_count_covered_words(col("spans")),
        matches=col("matches"),
        longest_match=coalesce(array_max("matches.length"), lit(0)),
        item_ids=sort_array(array_distinct(array_compact("matches.item_id"))),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, with their columns unchanged."""
    return unwrap_rows(
        _match_benchmark(documents, benchmark, window, block_bytes).filter(
            size("matches") == 0
        )
    )


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return the wrapped documents with ``n_words`` and sorted ``spans`` and ``matches`` from all benchmark blocks."""
    if window < 1:
        raise ValueError("A window has at least one word")
    items = benchmark.select(col("item_id").cast("string"), sanitize_text()).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))

    def load_block(block: int) -> pa.Table:
        return items.filter(block_id == block).toArrow()

    results = apply_in_broadcast_passes(
        wrap_rows(repartition_if_small(documents)),
        n_blocks,
        load_block,
        lambda block: _search(block, window),
    )
    array_cols = (
        sort_array(flatten(f"passes.{name}")).alias(name)
        for name in ("spans", "matches")
    )
    return results.select("row", col("passes.n_words")[0].alias("n_words"), *array_cols)


def _search(items: Broadcast[pa.Table], window: int) -> Column:
    def init_task() -> Callable[[pa.Array], Fields]:
        item_ids = items.value["item_id"].combine_chunks()
        item_words = split_words(
            items.value["text"].combine_chunks(), ALPHANUMERIC, fold_case=True
        )

        def search_shard(texts: pa.Array) -> Fields:
            words = split_words(texts, ALPHANUMERIC, fold_case=True)
            merged_spans, longest_matches = Shard(words).matches(item_words, window)
            text_idx, start, length = merged_spans.T
            spans = _group_by_text(text_idx, len(texts), start=start, length=length)
            text_idx, start, length, item_idx, item_start = longest_matches.T
            match_fields = {
                "start": start,
                "length": length,
                "item_id": item_ids.take(item_idx),
                "item_start": item_start,
            }
            return {
                "n_words": words.counts,
                "spans": spans,
                "matches": _group_by_text(text_idx, len(texts), **match_fields),
            }

        return search_shard

    schema = f"n_words bigint, spans {_SPANS_TYPE}, matches {_MATCHES_TYPE}"
    return map_text_column(
        init_task, schema, column="row.text", block_bytes=SHARD_BYTES
    )


def _group_by_text(
    text: np.ndarray, n_texts: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group rows into one list of structs per text. Rows must be sorted by the text index ``text``."""
    rows = pa.StructArray.from_arrays(fields.values(), fields.keys())
    return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(n_texts + 1)), rows)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start offset."""

    def make_state(max_end: Column, covered: Column) -> Column:
        return struct(
            max_end.cast("bigint").alias("reach"),
            covered.cast("bigint").alias("covered"),
        )

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["start"] + match["length"])
        return make_state(
            max_end, acc["covered"] + max_end - greatest(acc["reach"], match["start"])
        )

    return aggregate(matches, make_state(lit(0), lit(0)), merge_match)["covered"]
