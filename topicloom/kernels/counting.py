"""Map-side aggregation of ``(key, n)`` rows within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

MOST_HELD_ROWS = 400_000


def sum_by_key(counts: pa.Table) -> pa.Table:
    """Sum ``n`` grouped by the first column, returning one row per key."""
    key = counts.column_names[0]
    totals = counts.group_by(key, use_threads=False).aggregate([("n", "sum")])
    return pa.table({key: totals[key], "n": totals["n_sum"]})


def partial_counts(arrays: Iterable[pa.Array], key: str) -> Iterator[pa.RecordBatch]:
    """Yield partial ``(key, n)`` value counts using bounded memory. A key may appear in multiple rows."""
    buffer, buffered_rows = [], 0
    for values in arrays:
        buffer.append(pa.table(values.value_counts().flatten(), [key, "n"]))
        buffered_rows += len(buffer[-1])
        if buffered_rows > MOST_HELD_ROWS:
            totals = sum_by_key(pa.concat_tables(buffer))
            buffer, buffered_rows = [totals], len(totals)
            if 2 * buffered_rows > MOST_HELD_ROWS:
                yield from totals.to_batches()
                buffer, buffered_rows = [], 0
    if buffered_rows:
        yield from sum_by_key(pa.concat_tables(buffer)).to_batches()
