"""Set-similarity self-join over a bounded batch of sets, using dual traversal of a signature tree.

Each leaf is one set's bitmap, with one bit per token that occurs in at least two sets of the batch.
An inner node stores the OR of its children's bitmaps and the range of their set sizes. The number of
bits two nodes share is an upper bound on the overlap of any two sets below them, and for leaves it
is the exact overlap.

A leaf may instead be a short *hashed* signature, in which several tokens can collide on one bit. The
bound then accounts for collisions, so there are no false negatives but may be a few false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from topicloom.kernels import ragged
from topicloom.llm.kernels.arrays import factorize, splitmix64

FAN_OUT = 4
MAX_WORDS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one tree level. The children of node ``i`` start at index ``FAN_OUT * i`` in the level below."""

    bitmaps: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray
    most_tokens: np.ndarray
    most_hidden: np.ndarray

    def parents(self) -> TreeLevel:
        group_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.least_size, group_starts),
            np.maximum.reduceat(self.greatest_size, group_starts),
            np.maximum.reduceat(self.most_tokens, group_starts),
            np.maximum.reduceat(self.most_hidden, group_starts),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the node pairs whose upper bound on Jaccard similarity meets the threshold."""
        overlap = _count_bits(
            self.bitmaps.take(left, axis=0) & self.bitmaps.take(right, axis=0)
        )
        overlap += np.minimum(self.most_hidden[left], self.most_hidden[right])
        for limit in (self.most_tokens, self.greatest_size):
            overlap = np.minimum(overlap, np.minimum(limit[left], limit[right]))
        union = (
            np.maximum(self.least_size[left], overlap)
            + np.maximum(self.least_size[right], overlap)
            - overlap
        )
        return overlap * threshold.denominator >= union * threshold.numerator


def link_similar_sets(
    tokens: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Merge the labels of all sets whose Jaccard similarity meets the threshold, keeping the smallest label.

    Set ``i`` has ``sizes[i]`` tokens in total. Its slice of ``tokens``, of length ``lengths[i]``, holds those
    that may also occur in another set. Node pairs whose sets are all in one component are skipped, so a
    cluster of near-duplicates costs about one comparison per member rather than one per pair.
    """
    bitmaps = _build_bitmaps(tokens, lengths)
    return link_signatures(bitmaps, _count_bits(bitmaps), sizes, labels, threshold)


def hashed_signatures(
    tokens: np.ndarray, lengths: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the concatenated hashed signatures of the sets. Signature ``i`` has ``widths[i]`` 64-bit words."""
    set_ids = ragged.parent_indices(lengths)
    bit = splitmix64(tokens) % (64 * widths[set_ids]).astype(np.uint64)
    words = np.zeros(widths.sum(), np.uint64)
    np.bitwise_or.at(
        words,
        ragged.start_offsets(widths)[set_ids] + (bit >> 6).view(np.int64),
        np.uint64(1) << (bit & 63),
    )
    return words


def link_signatures(
    bitmaps: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Like ``link_similar_sets``, given one bitmap per set built from ``lengths`` tokens. Exact if no tokens collide."""
    order = np.lexsort([sizes - lengths, sizes])
    bitmaps, lengths = bitmaps[order], lengths[order]
    levels = [
        TreeLevel(
            bitmaps, sizes[order], sizes[order], lengths, lengths - _count_bits(bitmaps)
        )
    ]
    while len(levels[-1].bitmaps) > FAN_OUT:
        levels.append(levels[-1].parents())

    unique_labels, component_ids = np.unique(labels[order], return_inverse=True)
    batch_size = max(1, min(MAX_WORDS_PER_STEP // bitmaps.shape[1], 4 * len(sizes)))
    stack = [
        (
            len(levels) - 1,
            *_children(np.zeros(1, int), np.zeros(1, int), len(levels[-1].bitmaps)),
        )
    ]
    while stack:
        height, left, right = stack.pop()
        if len(left) > batch_size:
            stack.append((height, left[batch_size:], right[batch_size:]))
        left, right = _filter_unconnected_pairs(
            left[:batch_size], right[:batch_size], component_ids, FAN_OUT**height
        )
        is_candidate = levels[height].may_link(left, right, threshold)
        left = left[is_candidate]
        right = right[is_candidate]
        if height and len(left):
            stack.append(
                (height - 1, *_children(left, right, len(levels[height - 1].bitmaps)))
            )
        elif len(left):
            component_ids = _merge_components(component_ids, left, right)

    merged_labels = np.empty_like(labels)
    merged_labels[order] = unique_labels[component_ids]
    return merged_labels


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _build_bitmaps(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    _, ids = factorize(tokens)
    is_shared = np.bincount(ids) > 1
    shared_mask = is_shared[ids]
    bit = (np.cumsum(is_shared) - 1)[ids[shared_mask]]
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(lengths) * width, np.uint64)
    np.add.at(
        bitmaps,
        ragged.parent_indices(lengths)[shared_mask] * width + (bit >> 6),
        np.uint64(1) << (bit & 63).view(np.uint64),
    )
    return bitmaps.reshape(-1, width)


def _children(
    left: np.ndarray, right: np.ndarray, n_children: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand node pairs into unordered child pairs, sorted so one child is compared with all others first and links them early."""
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left = (left[:, None] * FAN_OUT + left_offsets).ravel()
    right = (right[:, None] * FAN_OUT + right_offsets).ravel()
    is_valid = (left <= right) & (right < n_children)
    return np.divmod(np.sort((left * n_children + right)[is_valid]), n_children)


def _filter_unconnected_pairs(
    left: np.ndarray, right: np.ndarray, component_ids: np.ndarray, leaves_per_node: int
) -> tuple[np.ndarray, ...]:
    """Return the node pairs whose leaves are not all in the same connected component."""
    node_starts = np.arange(0, len(component_ids), leaves_per_node)
    min_ids = np.minimum.reduceat(component_ids, node_starts)
    max_ids = np.maximum.reduceat(component_ids, node_starts)
    is_unconnected = (min_ids[left] != max_ids[right]) | (
        max_ids[left] != min_ids[right]
    )
    return left[is_unconnected], right[is_unconnected]


def _merge_components(
    component_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (component_ids[left] != component_ids[right]).any():
        endpoints = component_ids[left], component_ids[right]
        parent = np.arange(len(component_ids))
        np.minimum.at(parent, np.maximum(*endpoints), np.minimum(*endpoints))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        component_ids = parent[component_ids]
    return component_ids
