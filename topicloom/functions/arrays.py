"""Helpers for array columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def collect_ordered(value: str, order: str) -> Column:
    """Aggregate a group's values into an array sorted by ``order``. The group size must be bounded."""
    return expr(f"sort_array(collect_list(struct({order}, {value} AS value))).value")


def run_length_encode(df: DataFrame, column: str) -> DataFrame:
    """Replace an array column with its distinct values in ascending order and add their ``counts``."""
    # Sorting groups equal values into runs, so each count is the difference between consecutive run end offsets.
    run_ends = "array_compact(transform(ordered, (value, at) -> if(value <=> get(ordered, at + 1), NULL, at + 1)))"
    return (
        df.selectExpr(f"* EXCEPT ({column})", f"sort_array({column}) AS ordered")
        .selectExpr("*", f"{run_ends} AS ends")
        .selectExpr(
            "* EXCEPT (ordered, ends)",
            f"array_distinct(ordered) AS {column}",
            "transform(ends, (stop, run) -> stop - if(run = 0, 0, ends[run - 1])) AS counts",
        )
    )


def argmax_with_tolerance(values: str, tolerance: float = 0.0) -> Column:
    """Return the first zero-based index whose value is within ``tolerance`` of the array's maximum."""
    is_near_max = (
        f"transform({values}, value -> value >= array_max({values}) - {tolerance}D)"
    )
    return expr(f"int(array_position({is_near_max}, true) - 1)")
