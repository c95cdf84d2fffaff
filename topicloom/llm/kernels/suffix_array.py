"""A word-level suffix array for exact passage matching over one shard of documents."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow.compute as pc

from topicloom.kernels import ragged
from topicloom.llm.kernels.arrays import run_start_mask, find_runs
from topicloom.llm.kernels.words import Words


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order. Symbols must be in ``range(len(text))`` and the last must be unique.

    Uses prefix doubling (Larsson and Sadakane 2007): each pass sorts only the suffixes that are still tied.
    """
    size = len(text)
    order = np.arange(size)
    rank = text.astype(np.int64)
    tied, prefix_length = np.arange(size), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length *= 2
    return order


class Shard:
    """A suffix array over concatenated documents, each ending in a unique sentinel so matches cannot span documents."""

    def __init__(self, words: Words) -> None:
        n_documents = len(words.counts)
        self._vocabulary = words.vocabulary
        self._bounds = words.bounds + np.arange(n_documents + 1)
        self._text = np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + np.arange(n_documents)
        )
        self._suffixes = build_suffix_array(self._text)

    def matches(self, items: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted rows of merged spans ``(document, start, length)`` and longest matches ``(..., item, item_start)``.

        A match is at least ``window`` words, or an entire item if it is shorter. Only the longest match per document
        and item is kept (the earliest on ties), so memory does not grow when a document repeats text shared by the items.
        """
        query = (
            pc.index_in(items.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[items.ids]
        )
        item_ids = ragged.parent_indices(items.counts)
        item_offsets = ragged.places(items.counts)
        min_lengths = np.minimum(items.counts, window)[item_ids]
        remaining = items.counts[item_ids] - item_offsets
        query_starts, low, high = self._search(
            query, np.flatnonzero(remaining >= min_lengths), min_lengths
        )

        # Scan each item backwards, so a match extends the next suffix's match at the next position by one word.
        matched_by = np.full(len(self._text), -1)
        lengths = np.zeros(len(self._text), np.int64)
        match_ends = np.zeros(len(self._text), np.int64)
        longest_matches = [np.empty((0, 4), np.int64)]
        for _, ranges in groupby(
            zip(query_starts[::-1], low[::-1], high[::-1]),
            key=lambda entry: item_ids[entry[0]],
        ):
            item_matches = longest_matches[0]
            for suffix, range_start, range_end in ranges:
                positions = self._suffixes[range_start:range_end]
                extends_match = (matched_by[positions + 1] == suffix + 1) & (
                    remaining[suffix] > 1
                )
                lengths[positions] = np.where(
                    extends_match, lengths[positions + 1] + 1, min_lengths[suffix]
                )
                matched_by[positions] = suffix
                match_starts = (
                    positions[self._text[positions - 1] != query[suffix - 1]]
                    if item_offsets[suffix]
                    else positions
                )
                if len(match_starts):
                    match_ends[match_starts] = np.maximum(
                        match_ends[match_starts], match_starts + lengths[match_starts]
                    )
                    new_matches = [
                        self._document(match_starts),
                        match_starts,
                        lengths[match_starts],
                        np.full(len(match_starts), suffix),
                    ]
                    item_matches = _longest_match_per_document(
                        np.concatenate([np.column_stack(new_matches), item_matches])
                    )
            longest_matches.append(item_matches)

        starts, ends = find_runs(
            np.maximum.accumulate(match_ends) > np.arange(len(match_ends)), self._bounds
        )
        span_columns = [
            self._document(starts),
            starts - self._bounds[self._document(starts)],
            ends - starts,
        ]
        rows = np.concatenate(longest_matches)
        document, positions, length, suffix = rows[np.lexsort(rows.T[::-1])].T
        match_columns = [
            document,
            positions - self._bounds[document],
            length,
            item_ids[suffix],
            item_offsets[suffix],
        ]
        return np.column_stack(span_columns), np.column_stack(match_columns)

    def _document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, positions, side="right") - 1

    def _search(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query suffixes whose first ``min_lengths`` words occur in the shard, with their suffix array ranges."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self._text))
        for depth in range(int(min_lengths.max(initial=0))):
            active = np.flatnonzero(min_lengths[starts] > depth)
            word = query[starts[active] + depth]
            low[active] = self._lower_bound(low[active], high[active], depth, word)
            high[active] = self._lower_bound(low[active], high[active], depth, word + 1)
            has_match = low < high
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
        return starts, low, high

    def _lower_bound(
        self, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose word at ``depth`` is at least ``word``, by vectorized binary search."""
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = self._text[self._suffixes[middle] + depth] < word[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low


def _longest_match_per_document(rows: np.ndarray) -> np.ndarray:
    """Keep the longest ``(document, start, length, ...)`` row per document, breaking ties by start, then row order."""
    rows = rows[np.lexsort([rows[:, 1], -rows[:, 2], rows[:, 0]])]
    return rows[run_start_mask(rows[:, 0])]
