"""Viterbi decoding over a word lattice (Viterbi 1967)."""

from __future__ import annotations

import math
from collections.abc import Iterable

# Paths within this tolerance of the best score are treated as ties.
TOLERANCE = 1e-9


def find_best_path(
    size: int, edges: Iterable[tuple[int, int, float]]
) -> tuple[list[int], float] | None:
    """Return the positions and total score of the best path from 0 to ``size`` over ``(start, end, score)`` edges.

    Ties are broken by the longest first edge, then the longest second, and so on. Returns None if there is no path.
    """
    sorted_edges = sorted(edges, key=lambda edge: (edge[0], -edge[1]))
    best_score_from = [-math.inf] * size + [0.0]
    for start, end, score in reversed(sorted_edges):
        best_score_from[start] = max(
            best_score_from[start], score + best_score_from[end]
        )
    if best_score_from[0] == -math.inf:
        return None

    path, total, slack = [0], 0.0, TOLERANCE
    for start, end, score in sorted_edges:
        if (
            start == path[-1]
            and (loss := best_score_from[start] - (score + best_score_from[end]))
            <= slack
        ):
            path.append(end)
            total, slack = total + score, slack - loss
    return path, total
