"""Exact nearest neighbour search over unit vectors, using a k-d tree to prune distant regions.

The last coordinate of every point is a negligible tie-breaker that lets the tree split duplicate points.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

LEAF_SIZE = 256
# A region is searched only if it could improve on the current neighbours' similarity by more than this.
SIMILARITY_TOLERANCE = 1e-10

# A leaf ID, or (axis, split value, subtree at or below the split, subtree above it).
Tree = int | tuple


def build_tree(points: np.ndarray, leaf_size: int, min_leaf_size: int) -> Tree:
    """Build a k-d tree, splitting nodes larger than ``leaf_size`` if both children get at least ``min_leaf_size``."""
    leaf_ids = count()

    def build_node(node_points: np.ndarray) -> Tree:
        if len(node_points) > leaf_size:
            for axis in np.argsort(-node_points.var(axis=0)).tolist():
                split = float(node_points[:, axis].mean())
                is_above = node_points[:, axis] > split
                if min_leaf_size <= is_above.sum() <= len(node_points) - min_leaf_size:
                    return (
                        axis,
                        split,
                        build_node(node_points[~is_above]),
                        build_node(node_points[is_above]),
                    )
        return next(leaf_ids)

    return build_node(points)


def count_leaves(tree: Tree) -> int:
    """Return the number of leaves, relying on leaf IDs running from 0 in left-to-right order."""
    return tree + 1 if isinstance(tree, int) else count_leaves(tree[-1])


def assign_to_leaves(
    tree: Tree, points: np.ndarray, rows: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty leaf's ID with the row indices of the points it contains."""
    rows = np.arange(len(points)) if rows is None else rows
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    axis, split, left, right = tree
    is_above = points[rows, axis] > split
    yield from assign_to_leaves(left, points, rows[~is_above])
    yield from assign_to_leaves(right, points, rows[is_above])


def _may_exceed_threshold(
    squared_distances: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Check whether similarity can exceed each threshold; for unit vectors it is ``1 - squared_distance / 2``."""
    return 1 - squared_distances / 2 > thresholds + SIMILARITY_TOLERANCE


def find_candidate_leaves(
    tree: Tree, points: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(leaf, rows, squared distances)`` for points outside a leaf that may exceed their threshold in it.

    ``thresholds`` is read lazily, so raising it during iteration prunes the remaining leaves.
    """

    def visit(
        node: Tree,
        rows: np.ndarray,
        in_node: np.ndarray,
        distance: np.ndarray,
        bounds: dict,
    ):
        if isinstance(node, int):
            if not in_node.all():
                yield node, rows[~in_node], distance[~in_node]
            return
        axis, split, left, right = node
        values = points[rows, axis]
        low, high = bounds.get(axis, (-np.inf, np.inf))
        off_axis_distance = distance - (values - values.clip(low, high)) ** 2
        for child, interval, inside in (
            (left, (low, split), values <= split),
            (right, (split, high), values > split),
        ):
            child_distance = off_axis_distance + (values - values.clip(*interval)) ** 2
            mask = _may_exceed_threshold(child_distance, thresholds[rows])
            if mask.any():
                yield from visit(
                    child,
                    rows[mask],
                    (in_node & inside)[mask],
                    child_distance[mask],
                    {**bounds, axis: interval},
                )

    return visit(
        tree,
        np.arange(len(points)),
        np.ones(len(points), bool),
        np.zeros(len(points)),
        {},
    )


def find_closest_leaves(
    tree: Tree, points: np.ndarray, thresholds: np.ndarray, max_leaves: int | None
) -> tuple[np.ndarray, ...]:
    """Return ``(rows, leaves)`` for each point's ``max_leaves`` closest candidate leaves, or all of them if None."""
    if max_leaves is None:
        pairs = [
            (rows, np.full(len(rows), leaf, np.int32))
            for leaf, rows, _ in find_candidate_leaves(tree, points, thresholds)
        ]
        return tuple(map(np.concatenate, zip(np.empty((2, 0), np.int32), *pairs)))
    thresholds = thresholds.copy()
    leaves = np.full((len(points), max_leaves), -1, np.int32)
    distances = np.full((len(points), max_leaves), np.inf)
    for leaf, rows, distance in find_candidate_leaves(tree, points, thresholds):
        farthest = distances[rows].argmax(axis=1)
        leaves[rows, farthest], distances[rows, farthest] = leaf, distance
        thresholds[rows] = np.maximum(
            thresholds[rows], 1 - distances[rows].max(axis=1) / 2
        )
    return np.nonzero(leaves >= 0)[0], leaves[leaves >= 0]


def find_nearest_neighbours(
    queries: np.ndarray,
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(rows, similarities)`` for each query's top ``k`` points above its threshold, excluding self-matches.

    Unfilled slots have row -1 and the query's threshold as their similarity.
    """
    thresholds = thresholds.copy()
    best_rows = np.full((len(queries), k), -1)
    best_scores = np.repeat(thresholds[:, None], k, axis=1)
    tree = build_tree(points, LEAF_SIZE, k + 1)
    rows_by_leaf = dict(assign_to_leaves(tree, points))

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        candidates = rows_by_leaf[leaf]
        query_vectors = queries[rows, :-1]
        leaf_vectors = points[candidates, :-1]
        # Prune by the points' bounding box, which is often much smaller than the leaf, especially with duplicates.
        deltas = query_vectors - query_vectors.clip(
            leaf_vectors.min(axis=0), leaf_vectors.max(axis=0)
        )
        mask = _may_exceed_threshold(
            np.einsum("ij,ij->i", deltas, deltas), thresholds[rows]
        )
        rows = rows[mask]
        similarities = query_vectors[mask] @ leaf_vectors.T
        similarities[query_ids[rows, None] == point_ids[candidates]] = -np.inf
        improved = similarities.max(axis=1) > thresholds[rows]
        rows = rows[improved]
        merged_scores = np.hstack([best_scores[rows], similarities[improved]])
        merged_rows = np.hstack(
            [best_rows[rows], np.broadcast_to(candidates, (len(rows), len(candidates)))]
        )
        top_k = np.argpartition(merged_scores, -k, axis=1)[:, -k:]
        best_scores[rows], best_rows[rows] = np.take_along_axis(
            merged_scores, top_k, 1
        ), np.take_along_axis(merged_rows, top_k, 1)
        thresholds[rows] = best_scores[rows].min(axis=1)

    for traversal in (
        assign_to_leaves(tree, queries),
        find_candidate_leaves(tree, queries, thresholds),
    ):
        for leaf, rows, *_ in traversal:
            search_leaf(leaf, rows)
    return best_rows, best_scores
