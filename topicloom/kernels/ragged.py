"""Utilities for ragged arrays, stored as a flat array of values and an array of list lengths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def from_arrow(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list column without nulls to ``(values, lengths)``."""
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()).astype(
        np.int64
    )


def to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build an Arrow list column from values and lengths. This is the inverse of ``from_arrow``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths, dtype=np.int64)), values
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array of values."""
    return np.cumsum(lengths) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each value's index within its own list."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def iter_slices(count: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` values, covering ``count`` values in total."""
    return (slice(start, start + size) for start in range(0, count, size))


def crosstab(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix counting the occurrences of each ``(row, column)`` pair."""
    flat_idx = np.multiply(rows, shape[1], dtype=np.int64)
    flat_idx += columns
    return np.bincount(flat_idx, minlength=shape[0] * shape[1]).reshape(shape)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique values, inverse and counts of small non-negative integers, like ``np.unique`` with no sort."""
    counts = np.bincount(values)
    unique_values = np.flatnonzero(counts)
    return (
        unique_values,
        (np.cumsum(counts > 0) - 1).take(values),
        counts[unique_values],
    )


def downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def rebatch_by_values(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that the lists in ``column`` total about ``target_size`` values per batch."""
    pending: list[pa.RecordBatch] = []
    remaining = target_size
    for batch in batches:
        offsets = batch[column].offsets.to_numpy().astype(np.int64)
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)),
                batch.num_rows,
            )
            pending.append(batch.slice(start, end - start))
            remaining -= offsets[end] - offsets[start]
            start = end
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], target_size
    if pending:
        yield pa.concat_batches(pending)


def split_by_text_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most about ``max_bytes`` of text in ``column``, which must have no nulls."""
    for batch in batches:
        bucket_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // max_bytes
        for start, count in zip(
            *np.unique(bucket_ids, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, count)


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that every batch except the last has exactly ``batch_size`` rows."""
    pending: list[pa.RecordBatch] = []
    remaining = batch_size
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.concat_batches([*pending, batch[:remaining]])
            pending = []
            batch = batch[remaining:]
            remaining = batch_size
        if batch.num_rows:
            pending.append(batch)
            remaining -= batch.num_rows
    if pending:
        yield pa.concat_batches(pending)
