"""Rank and number rows without sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from topicloom.runtime.sizing import get_shuffle_partitions
from topicloom.runtime.storage import checkpoint

MOST_ROWS_IN_ONE_TASK = 100_000
# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


def first_rows(
    df: DataFrame, order: Sequence[str], limit: int, index_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by the ascending SQL expressions ``order``, numbered from 0 in ``index_col``."""
    sort_key = f"struct({', '.join(order)}) AS sort_key"
    if limit > MOST_ROWS_IN_ONE_TASK:
        numbered = number_rows(
            df.selectExpr("*", sort_key), ["sort_key"], index_col
        ).filter(f"{index_col} < {limit}")
        return numbered.selectExpr(f"int({index_col}) AS {index_col}", *df.columns)
    entry_expr = f"struct({sort_key}, struct(*) AS fields)"
    top_rows = (
        df.orderBy(*map(expr, order))
        .limit(limit)
        .selectExpr(f"sort_array(collect_list({entry_expr})) AS entries")
    )
    return top_rows.selectExpr(
        f"posexplode(entries.fields) AS ({index_col}, fields)"
    ).selectExpr(index_col, "fields.*")


def top_per_group(
    df: DataFrame, partition_by: str, order: str, limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows by the SQL sort ``order``, with a 1-based ``rank``.

    For small limits, Spark applies a window group limit before the shuffle. For larger ones it does
    not, so the limit is first applied to salted subgroups. Either way, no task sorts a whole group.
    """
    if limit >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_key = (
            f"{partition_by}, pmod(hash(*), {get_shuffle_partitions(df.sparkSession)})"
        )
        df = _rank_and_limit(df, salted_key, order, limit).drop("rank")
    return _rank_and_limit(df, partition_by, order, limit)


def _rank_and_limit(
    df: DataFrame, partition_by: str, order: str, limit: int
) -> DataFrame:
    rank_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS rank"
    )
    return df.selectExpr("*", rank_expr).filter(f"rank <= {limit}")


def number_rows(
    df: DataFrame, keys: Sequence[str], index_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``index_col``, ordered by ``keys``, which must be unique.

    Each range partition is numbered in its own task and offset by the row count of the preceding
    partitions. Range bounds are sampled, so the partitions are checkpointed before they are counted.
    """
    partitioned = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    with_ids = checkpoint(
        partitioned.withColumn("_place", monotonically_increasing_id())
    )
    with_ids = with_ids.withColumn("_range", shiftright("_place", _ROW_OFFSET_BITS))

    # Only one value per partition is collected to the driver and broadcast.
    partition_sizes = dict(sorted(with_ids.groupBy("_range").count().collect()))
    partition_starts = list(accumulate(partition_sizes.values(), initial=start))[:-1]
    offsets = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_range": pa.array(list(partition_sizes), pa.int64()),
                "_first": pa.array(partition_starts, pa.int64()),
            }
        )
    )
    with_offsets = with_ids.join(broadcast(offsets), "_range")
    return with_offsets.selectExpr(
        *df.columns, f"_first + (_place & {2**_ROW_OFFSET_BITS - 1}) AS {index_col}"
    )
