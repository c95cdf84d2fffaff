"""Split a block of texts into words without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.kernels import ragged
from topicloom.llm.kernels.arrays import (
    HASH_BASE,
    lengths_to_bounds,
    splitmix64,
    segment_sums,
)

BLOCK_BYTES = 4 << 20

# Lookup tables that map each byte to a class. A word is a run of bytes of the same nonzero class.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
WORDS_AND_MARKS = bytes(
    is_non_space + is_alnum for is_non_space, is_alnum in zip(NON_SPACE, ALPHANUMERIC)
)
LINES = bytes(byte != ord("\n") for byte in range(256))


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts. Text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    vocabulary: pa.LargeStringArray
    bounds: np.ndarray
    byte_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across blocks."""
        return hash_strings(self.vocabulary)[self.ids]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices, each ending with the text that reaches ``block_bytes``. Texts are never split."""
    bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = min(int(np.searchsorted(bounds, bounds[start] + block_bytes)), len(texts))
        yield slice(start, end)
        start = end


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets. The input must not contain nulls."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def split_words(
    texts: pa.Array, class_table: bytes, *, fold_case: bool = False
) -> Words:
    """Split each text into words using a byte class lookup table. ``fold_case`` lowercases A-Z only."""
    data, byte_bounds = utf8_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    split_mask = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=split_mask[1:-1])
    return split_at_boundaries(
        data.lower() if fold_case else data, byte_bounds, split_mask, byte_classes
    )


def split_at_boundaries(
    data: bytes,
    byte_bounds: np.ndarray,
    split_mask: np.ndarray,
    byte_classes: np.ndarray | None = None,
) -> Words:
    """Split ``data`` before each byte set in ``split_mask``, dropping segments whose first byte has class 0."""
    split_mask[byte_bounds] = True
    offsets = np.flatnonzero(split_mask)
    starts = offsets[:-1]
    segments = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    if byte_classes is not None:
        is_word = byte_classes[starts] != 0
        segments = segments.filter(is_word)
        starts = starts[is_word]
    encoded = segments.dictionary_encode()
    return Words(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, byte_bounds),
        starts,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, computed in 8-byte chunks."""
    data, bounds = utf8_bytes(strings)
    lengths = np.diff(bounds)
    n_chunks = (lengths + 7) // 8
    string_index = ragged.parent_indices(n_chunks)
    chunk_index = ragged.places(n_chunks)
    sliding_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    excess_bits = 8 * np.maximum(
        8 * (chunk_index + 1) - lengths[string_index], 0
    ).astype(np.uint64)
    chunks = sliding_windows[bounds[string_index] + 8 * chunk_index] << excess_bits
    chunk_hashes = splitmix64(chunks + chunk_index.astype(np.uint64) * HASH_BASE)
    return splitmix64(
        segment_sums(chunk_hashes.view(np.int64), lengths_to_bounds(n_chunks)) + lengths
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the strings and their offsets. The input must not contain nulls."""
    points = np.frombuffer(utf8_bytes(texts)[0].decode().encode("utf-32-le"), np.uint32)
    return points, lengths_to_bounds(pc.utf8_length(texts).to_numpy())
