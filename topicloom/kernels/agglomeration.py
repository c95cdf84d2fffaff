"""Agglomerative merging of terms into phrases, most significant pair first (El-Kishky et al. 2014)."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

import numpy as np

from topicloom.kernels import ragged

# Scores within this tolerance of the maximum count as ties.
TOLERANCE = 1e-9
# Documents still unfinished after this many rounds fall back to sequential merging, which gives the same result.
MAX_MERGE_ROUNDS = 256

Pair = tuple[int, int, int]


def find_unit_starts(
    lengths: np.ndarray,
    positions: np.ndarray,
    n_splits: np.ndarray,
    scores: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the terms that start a unit (word or phrase) in concatenated documents of the given ``lengths``.

    Phrase ``i`` starts at term ``positions[i]``, and the next ``n_splits[i]`` entries of ``scores`` score its splits.
    Equivalent to applying ``find_merged_positions`` to each document.
    """
    doc_indices = ragged.parent_indices(lengths)
    score_offsets = ragged.start_offsets(n_splits)
    if not len(positions):
        return np.ones(len(doc_indices), bool)
    merger = _BatchMerger(doc_indices, positions, n_splits, scores, threshold)
    for _ in range(MAX_MERGE_ROUNDS):
        if not merger.merge_leaders():
            break

    is_unit_start = merger.opens()
    unfinished_docs = np.unique(doc_indices[merger.waiting()])
    is_unit_start[np.isin(doc_indices, unfinished_docs)] = True
    phrases_by_doc: dict[int, dict[tuple[int, int], list[float]]] = {}
    fallback_indices = np.flatnonzero(np.isin(doc_indices[positions], unfinished_docs))
    for doc, start, offset, n in zip(
        *(
            array[fallback_indices].tolist()
            for array in (doc_indices[positions], positions, score_offsets, n_splits)
        )
    ):
        phrases_by_doc.setdefault(doc, {})[start, start + n + 1] = scores[
            offset : offset + n
        ].tolist()
    for phrases in phrases_by_doc.values():
        is_unit_start[[*find_merged_positions(phrases, threshold)]] = False
    return is_unit_start


class _BatchMerger:
    """Vectorized merger that, in each round, merges every pair of units whose score is a local maximum.

    A merged unit cannot outgrow the longest phrase containing it, so pairs more than ``_reach`` apart never
    compete for a unit. Documents are separated by that much padding. Long runs of equal scores advance by
    only one pair per round, and a pair that is outscored by less than the tolerance blocks its neighbours.
    """

    def __init__(
        self,
        doc_indices: np.ndarray,
        positions: np.ndarray,
        n_splits: np.ndarray,
        scores: np.ndarray,
        threshold: float,
    ) -> None:
        self._longest = int(n_splits.max()) + 1
        self._reach = 2 * self._longest - 3
        self._slots = np.arange(len(doc_indices)) + (doc_indices + 1) * self._reach
        size = self._slots[-1] + self._reach + 2
        self._scores = np.where(scores >= threshold, scores, -np.inf)
        self._first_score = np.full((self._longest + 2, size), -1, np.int32)
        self._first_score[n_splits + 1, self._slots[positions]] = ragged.start_offsets(
            n_splits
        )
        # For each split between units: the left unit's start, the right unit's end, and their merge score.
        self._start = np.arange(size) - 1
        self._end = np.arange(size) + 1
        self._score = np.full(size, -np.inf)
        self._opens = np.ones(size, bool)
        self._standing = np.empty(0, np.int64)
        self._rescore(self._slots[positions[n_splits == 1]] + 1)

    def merge_leaders(self) -> bool:
        splits = self._standing
        for distance in range(1, self._reach + 1):
            scores = self._score[splits]
            splits = splits[
                (self._score[splits - distance] < scores - TOLERANCE)
                & (self._score[splits + distance] <= scores)
            ]
        starts = self._start[splits]
        ends = self._end[splits]
        self._opens[splits], self._score[splits] = False, -np.inf
        self._end[starts], self._start[ends] = ends, starts
        self._rescore(np.concatenate([starts, ends]))
        return len(splits) > 0

    def opens(self) -> np.ndarray:
        return self._opens[self._slots]

    def waiting(self) -> np.ndarray:
        return self._score[self._slots] > -np.inf

    def _rescore(self, splits: np.ndarray) -> None:
        starts = self._start[splits]
        candidates = np.append(
            self._standing, np.unique(splits[self._score[splits] == -np.inf])
        )
        offsets = self._first_score[
            np.minimum(self._end[splits] - starts, self._longest + 1), starts
        ]
        self._score[splits] = np.where(
            offsets >= 0,
            self._scores.take(offsets + splits - starts - 1, mode="clip"),
            -np.inf,
        )
        self._standing = candidates[self._score[candidates] > -np.inf]


def find_merged_positions(
    phrases: Mapping[tuple[int, int], Sequence[float]], threshold: float
) -> set[int]:
    """Return the positions of terms that are merged into the same unit as the preceding term.

    ``phrases[start, end]`` holds the score of each two-way split of that range, from left to right.
    Greedily merges the best adjacent pair (leftmost on ties) until no pair scores at least ``threshold``.
    """
    merged: set[int] = set()
    end_by_start: dict[int, int] = {}
    start_by_end: dict[int, int] = {}
    # Keep one heap of ``(start, split, end)`` per distinct score to avoid scanning every occurrence of a phrase.
    heaps_by_score: dict[float, list[Pair]] = {}
    sorted_scores: list[float] = []

    def push_candidate(start: int, split: int, end: int) -> None:
        if (start, end) in phrases and (
            score := phrases[start, end][split - start - 1]
        ) >= threshold:
            if score not in heaps_by_score:
                insort(sorted_scores, score)
            heappush(heaps_by_score.setdefault(score, []), (start, split, end))

    def is_valid(start: int, split: int, end: int) -> bool:
        return (
            start not in merged
            and end_by_start.get(start, start + 1) == split
            and end_by_start.get(split, split + 1) == end
        )

    def peek_leftmost(score: float) -> list[Pair]:
        heap = heaps_by_score[score]
        while heap and not is_valid(*heap[0]):
            heappop(heap)
        return heap[:1]

    for start, end in phrases:
        if end - start == 2:
            push_candidate(start, start + 1, end)
    while sorted_scores:
        if not peek_leftmost(sorted_scores[-1]):
            del heaps_by_score[sorted_scores.pop()]
            continue
        tied_scores = sorted_scores[
            bisect_left(sorted_scores, sorted_scores[-1] - TOLERANCE) :
        ]
        start, split, end = min(
            pair for score in tied_scores for pair in peek_leftmost(score)
        )
        merged.add(split)
        end_by_start[start], start_by_end[end] = end, start
        push_candidate(start_by_end.get(start, start - 1), start, end)
        push_candidate(start, end, end_by_start.get(end, end + 1))
    return merged
