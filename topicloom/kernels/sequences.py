"""Term n-grams for a batch of documents, with a fixed-size Bloom filter to select which ones to materialize."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.kernels import ragged
from topicloom.kernels.gibbs import splitmix64

_LOWERCASE_TABLE = bytes(
    byte | 0x20 if bytes([byte]).isalpha() else 0 for byte in range(256)
)


class TermSequences:
    """Texts split on single spaces and flattened into one ``terms`` array.

    ``left`` holds the number of terms from each position to the end of its text, inclusive.
    """

    def __init__(self, texts: pa.StringArray) -> None:
        non_empty = pc.binary_length(texts).to_numpy() > 0
        term_lists = pc.split_pattern(texts.filter(non_empty), " ")
        self.terms = term_lists.flatten()
        self.lengths = np.zeros(len(texts), np.int64)
        self.lengths[non_empty] = pc.list_value_length(term_lists)
        self.left = np.repeat(np.cumsum(self.lengths), self.lengths) - np.arange(
            len(self.terms)
        )
        self._hashes = [_prefix_suffix_hashes(self.terms)]

    def hashes(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram at each position; undefined where fewer than ``length`` terms remain."""
        while len(self._hashes) < length:
            self._hashes.append(
                splitmix64(self._hashes[-1])
                ^ np.roll(self._hashes[0], -len(self._hashes))
            )
        return self._hashes[length - 1]

    def whole_hashes(self) -> np.ndarray:
        """Return the hash of each text's full term sequence, in no particular order."""
        starts = ragged.start_offsets(self.lengths)
        return np.concatenate(
            [self.hashes(n)[starts[self.lengths == n]] for n in np.unique(self.lengths)]
        )

    def places(self, words: np.ndarray, length: int) -> np.ndarray:
        """Return the start positions of n-grams of ``length`` terms that the Bloom filter ``words`` may contain."""
        return np.flatnonzero(
            (self.left >= length) & bloom_might_contain(words, self.hashes(length))
        )

    def spell(self, positions: np.ndarray, length: int) -> pa.StringArray:
        """Return the ``length`` terms starting at each position, joined by single spaces."""
        return pc.binary_join_element_wise(
            *(self.terms.take(positions + offset) for offset in range(length)), " "
        )


def tokenize_letters(texts: pa.StringArray, min_length: int) -> pa.ListArray:
    """Tokenize each text into lowercase runs of at least ``min_length`` ASCII letters. Texts must not be null."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    letters = data[bounds[0] : bounds[-1]].to_pybytes().translate(_LOWERCASE_TABLE)
    bounds = bounds - bounds[0]
    is_letter = np.frombuffer(letters, np.uint8) > 0
    is_boundary = np.diff(is_letter, prepend=False, append=False)
    is_boundary[bounds] = True
    run_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    runs = pa.StringArray.from_buffers(
        len(run_offsets) - 1, pa.py_buffer(run_offsets), pa.py_buffer(letters)
    )
    is_token = is_letter[run_offsets[:-1]] & (np.diff(run_offsets) >= min_length)
    return pa.ListArray.from_arrays(
        np.searchsorted(run_offsets[:-1][is_token], bounds), runs.filter(is_token)
    )


def normalize_texts(
    texts: pa.StringArray, min_length: int, rewrites: pa.Table
) -> pa.StringArray:
    """Tokenize each text with ``tokenize_letters``, apply ``rewrites`` and join the terms with single spaces.

    ``rewrites`` maps a ``token`` to a ``term``. The first matching row applies, and a null ``term`` drops the token.
    """
    token_lists = tokenize_letters(texts, min_length)
    tokens = token_lists.flatten().dictionary_encode()
    rule_idx = pc.index_in(tokens.dictionary, rewrites["token"])
    rewritten = pc.if_else(
        rule_idx.is_valid(),
        rewrites["term"].take(rule_idx).combine_chunks(),
        tokens.dictionary,
    )
    terms = rewritten.take(tokens.indices)
    valid_idx = np.flatnonzero(terms.is_valid().to_numpy(zero_copy_only=False))
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.searchsorted(valid_idx, token_lists.offsets), terms.drop_null()
        ),
        " ",
    )


def bloom_filter_bits(
    hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and two-bit mask in a blocked Bloom filter (Putze et al. 2007)."""
    one = np.uint64(1)
    word_idx = (hashes >> 32) * n_words >> 32
    mask = one << (hashes & 63) | one << (hashes >> 6 & 63)
    return word_idx.view(np.int64), mask.view(np.int64)


def bloom_might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in the Bloom filter. There are no false negatives."""
    word_idx, mask = bloom_filter_bits(hashes, len(words))
    return words[word_idx] & mask == mask


def _prefix_suffix_hashes(terms: pa.StringArray) -> np.ndarray:
    """Hash the first and last eight bytes of each term, which is sufficient for a Bloom filter."""
    if not len(terms):
        return np.empty(0, np.uint64)
    _, offsets, data = terms.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(terms) + 1, 4 * terms.offset).astype(
        np.int64
    )
    byte_windows = np.ndarray(
        len(data) + 1, "<u8", data.to_pybytes() + bytes(8), strides=1
    )
    excess_bits = (8 * np.maximum(8 - np.diff(bounds), 0)).view(np.uint64)
    prefix, suffix = (
        byte_windows[pos] << excess_bits
        for pos in (bounds[:-1], np.maximum(bounds[1:] - 8, bounds[:-1]))
    )
    return splitmix64(splitmix64(prefix) + suffix)
