"""Character n-gram extraction and scoring with language models stored as sorted hash arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from topicloom.llm.kernels.arrays import (
    HASH_BASE,
    lengths_to_bounds,
    factorize,
    find_sorted,
    segment_sums,
    window_hashes,
)
from topicloom.llm.kernels.words import code_points

SPACE = ord(" ")
# Every model backs off from unigrams to the same uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16

# Sorted string hashes, each string's discounted probability as an n-gram, and its backoff weight as a
# context. The last two arrays have one extra entry for unseen strings.
HashArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


class CharacterNgrams:
    """The n-gram ending at each character, after lowercasing and collapsing runs of non-letters to one space.

    The n-grams of text ``i`` are ``spellings[ids[bounds[i]:bounds[i + 1]]]``. Texts without letters have none.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        symbols, lengths = _normalize(texts)
        self.bounds = lengths_to_bounds(lengths)
        padded = np.insert(symbols, np.repeat(self.bounds[:-1], order - 1), SPACE)
        starts, hashes = window_hashes(
            padded, lengths_to_bounds(lengths + order - 1), order
        )
        unique_hashes, self.ids = factorize(hashes)
        start_by_id = np.empty(len(unique_hashes), np.int64)
        start_by_id[self.ids] = starts
        self.spellings = padded[start_by_id[:, None] + np.arange(order)]

    def strings(self) -> pa.Array:
        """Return the distinct n-grams as strings."""
        return pa.array(
            self.spellings.view(f"U{self.spellings.shape[1]}").ravel(), pa.string()
        )

    def cross_entropies(self, models: Sequence[HashArrays]) -> np.ndarray:
        """Return the bits per character of each text (rows) under each interpolated model (columns)."""
        order = self.spellings.shape[1]
        # Row k holds the hashes of the last k + 1 characters, and row order + k holds their context hashes.
        query_hashes = np.concatenate(
            [_suffix_hashes(self.spellings)[1:], _suffix_hashes(self.spellings[:, :-1])]
        )
        unique_hashes, inverse = factorize(query_hashes.ravel())
        sort_order = np.argsort(unique_hashes)
        unique_hashes = unique_hashes[sort_order]
        inverse = np.argsort(sort_order)[inverse].reshape(query_hashes.shape)

        bits = np.zeros((len(self.bounds) - 1, len(models)))
        for model_idx, (hashes, discounted_probs, backoff_weights) in enumerate(models):
            entry_idx = find_sorted(hashes, unique_hashes)
            discounted_probs = discounted_probs[entry_idx]
            backoff_weights = backoff_weights[entry_idx]
            probability = np.full(len(self.spellings), 1 / ALPHABET_SIZE)
            for context_len in range(order):
                probability = (
                    discounted_probs[inverse[context_len]]
                    + backoff_weights[inverse[order + context_len]] * probability
                )
            bits[:, model_idx] = segment_sums(
                (-np.log2(probability))[self.ids], self.bounds
            )
        return bits / np.maximum(np.diff(self.bounds), 1)[:, None]


def build_hash_arrays(ngrams: pa.Array, discounted_probs: np.ndarray) -> HashArrays:
    """Build a model from n-grams of all orders and their discounted conditional probabilities."""
    codepoints, bounds = code_points(ngrams)
    ngram_hashes, context_hashes = np.zeros((2, len(ngrams)), np.uint64)
    for position in range(int(np.diff(bounds).max(initial=0))):
        has_char = np.diff(bounds) > position
        context_hashes[has_char] = ngram_hashes[has_char]
        ngram_hashes[has_char] = (
            ngram_hashes[has_char] * HASH_BASE
            + codepoints[bounds[:-1][has_char] + position]
        )
    hashes, inverse = np.unique(
        np.concatenate([ngram_hashes, context_hashes]), return_inverse=True
    )
    ngram_probs, context_mass = (
        np.bincount(indices, discounted_probs, len(hashes) + 1)
        for indices in np.split(inverse, 2)
    )
    return hashes, ngram_probs, 1 - context_mass


def _suffix_hashes(ngram_chars: np.ndarray) -> np.ndarray:
    """Return a matrix whose row ``k`` holds the hash of the last ``k`` characters of each n-gram."""
    powers = HASH_BASE ** np.arange(ngram_chars.shape[1], dtype=np.uint64)
    return np.cumulative_sum(
        ngram_chars[:, ::-1].T * powers[:, None], axis=0, include_initial=True
    )


def _normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points of all texts, each text terminated by a space, and the per-text lengths."""
    codepoints, bounds = code_points(texts)
    counts = np.bincount(codepoints)
    symbol_map = np.full(len(counts), SPACE, np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for codepoint in np.flatnonzero(counts):
        category = unicodedata.category(chr(codepoint))[0]
        if category in "LM":
            symbol_map[codepoint], is_letter[codepoint] = (
                ord(chr(codepoint).lower()[0]),
                category == "L",
            )

    symbols = np.insert(symbol_map[codepoints], bounds[1:], SPACE)
    padded_bounds = bounds + np.arange(len(bounds))
    keep_mask = symbols != SPACE
    keep_mask[1:] |= symbols[:-1] != SPACE
    keep_mask &= np.repeat(
        segment_sums(is_letter[codepoints], bounds) > 0, np.diff(padded_bounds)
    )
    return symbols[keep_mask], segment_sums(keep_mask, padded_bounds)
