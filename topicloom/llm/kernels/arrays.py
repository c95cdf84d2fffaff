"""Hashing, run detection and compact serialization for flat arrays.

Ragged arrays are stored as flat values plus ``bounds`` offsets, where segment ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from topicloom.kernels import ragged

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64) + HASH_BASE
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to ``bounds`` offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for empty segments."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = bounds[1:] > bounds[:-1]
    if non_empty.any():
        totals[non_empty] = np.add.reduceat(
            values, bounds[:-1][non_empty], dtype=totals.dtype
        )
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(starts, ends)`` of the maximal runs of true values, split at segment boundaries."""
    padded = np.pad(mask, 1)
    edges = padded[1:] != padded[:-1]
    edges[bounds] = True
    return np.flatnonzero(edges & padded[1:]), np.flatnonzero(edges & padded[:-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on wide integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_values``, or ``len(sorted_values)`` if it is not found."""
    if not len(sorted_values):
        return np.zeros(len(queries), np.int64)
    indices = np.searchsorted(sorted_values, queries)
    indices[sorted_values.take(indices, mode="clip") != queries] = len(sorted_values)
    return indices


def window_hashes(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each sliding window of ``width`` values within a single segment."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = values[:n_windows].astype(np.uint64)
    for shift in range(1, width):
        hashes *= HASH_BASE
        hashes += values[shift : shift + n_windows]
    tail_lengths = np.minimum(np.diff(bounds), width - 1)
    is_valid_start = np.ones(len(values), bool)
    is_valid_start[
        np.repeat(bounds[1:] - tail_lengths, tail_lengths) + ragged.places(tail_lengths)
    ] = False
    return np.flatnonzero(is_valid_start), hashes[is_valid_start[:n_windows]]


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers to bytes. Bytes are grouped by significance so small values compress well."""
    downcast_values = ragged.downcast(values)
    byte_planes = downcast_values.view(np.uint8).reshape(-1, downcast_values.itemsize).T
    return bytes([downcast_values.itemsize]) + zstandard.compress(
        byte_planes.tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into unsigned 64-bit integers."""
    width = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    return (
        np.stack(byte_planes, axis=1)
        .view(f"u{width}")
        .ravel()
        .astype(np.uint64, copy=False)
    )
