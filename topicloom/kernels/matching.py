"""One-to-one matching of two equally sized sets of topics using the Hungarian algorithm (Kuhn, 1955)."""

from __future__ import annotations

import numpy as np


def solve_assignment(gains: np.ndarray) -> np.ndarray:
    """Return the column assigned to each row of a square matrix in the matching that maximizes total gain."""
    size = len(gains)
    slack = (gains.max(initial=0) - gains).astype(float)
    column_to_row = np.full(size, -1)
    row_to_column = np.full(size, -1)
    for start_row in range(size):
        # Extend shortest alternating paths from the new row until one reaches an unmatched column.
        distance = slack[start_row].copy()
        predecessor = np.full(size, start_row)
        visited = np.zeros(size, bool)
        while (
            column_to_row[column := np.where(visited, np.inf, distance).argmin()] >= 0
        ):
            visited[column] = True
            new_distance = distance[column] + slack[column_to_row[column]]
            is_shorter = ~visited & (new_distance < distance)
            distance[is_shorter], predecessor[is_shorter] = (
                new_distance[is_shorter],
                column_to_row[column],
            )

        # Update the slack so that it stays non-negative and is zero along that path, then augment the matching.
        delta = distance[column] - distance[visited]
        slack[start_row] -= distance[column]
        slack[column_to_row[visited]] -= delta[:, None]
        slack[:, visited] += delta
        while column >= 0:
            row = column_to_row[column] = predecessor[column]
            row_to_column[row], column = column, row_to_column[row]
    return row_to_column
