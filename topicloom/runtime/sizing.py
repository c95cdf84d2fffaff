"""Size-based selection of partition counts and join strategies."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

BROADCAST_BYTES = 10 << 20
BROADCAST_ROWS = 1_000_000
SPREAD_BYTES_PER_CORE = 16 << 20
MAX_PERIODS = 100_000
SIEVE_WORDS = 1_000_000
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Unknown sizes are reported as very large."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(*tables: DataFrame) -> bool:
    """Return whether the materialized tables' combined size is within the broadcast threshold."""
    return sum(estimated_bytes(table) for table in tables) <= BROADCAST_BYTES


def _is_small_input(rows: DataFrame) -> bool:
    return (
        estimated_bytes(rows)
        < get_total_cores(rows.sparkSession) * SPREAD_BYTES_PER_CORE
    )


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores. A large input has enough splits and is not shuffled."""
    return (
        rows.repartition(get_total_cores(rows.sparkSession), *keys)
        if _is_small_input(rows)
        else rows
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless the session already sets a limit. Does not affect results.

    Spark's default limit is so high that a Python worker's memory would grow with its partition size.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def choose_partition_count(
    spark: SparkSession, items: int, *, fewest_items: int, most_items: int
) -> int:
    """Return a partition count of one per core, adjusted if partitions would be too small or too large."""
    return max(
        2,
        min(get_total_cores(spark), items // fewest_items),
        math.ceil(items / most_items),
    )


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str, *, broadcast: bool
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table without sending a hot key to a single task.

    Uses a broadcast join if the caller has determined that the table is small, and a salted join otherwise.
    """
    if broadcast:
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, struct(*rows.columns), how)


def matches(
    rows: DataFrame, lookup_df: DataFrame, key: str, *, broadcast: bool
) -> DataFrame:
    """Run an inner ``skew_safe_join`` where most rows have no match. Very few unmatched rows are shuffled."""
    return skew_safe_join(
        rows if broadcast else bloom_prefilter(rows, lookup_df, key),
        lookup_df,
        key,
        "inner",
        broadcast=broadcast,
    )


def bloom_prefilter(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is in ``lookup_df``, plus a few false positives, without shuffling them.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007) of at most ``SIEVE_WORDS`` rows,
    regardless of the lookup table's size. The key must have the same type on both sides.
    """
    word_index = pmod(xxhash64(key), lit(SIEVE_WORDS)).alias("_word")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter_df = lookup_df.groupBy(word_index).agg(
        expr(f"bit_or({mask_sql}) AS _bits")
    )
    candidates_df = rows.select("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word"
    )
    return candidates_df.filter(f"(~_bits & ({mask_sql})) = 0").select(rows.columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is also the most salts a hot key can benefit from."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join two large tables when ``rows`` may be heavily skewed on ``key``; ``how`` is inner, left, semi or anti.

    Rows are salted by hashing ``spread_by``, with as many salt values as shuffle partitions. Each row
    of ``lookup_df`` is replicated only for the salts that its key uses. ``rows`` is scanned twice.
    """
    salted_df = rows.withColumn(
        "_salt",
        pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows.sparkSession))),
    )
    salts_by_key_df = salted_df.groupBy(key).agg(collect_set("_salt").alias("_salt"))
    replicated_df = lookup_df.join(salts_by_key_df, key).withColumn(
        "_salt", explode("_salt")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def collect_bounded(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a model-sized table to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return table


def collect_distinct_periods(rows: DataFrame, period: str) -> list[int | None]:
    """Return the distinct values of a period column, such as a year, in ascending order with null last."""
    values = collect_bounded(
        rows.select(period).distinct(), MAX_PERIODS, f"The list of {period} values"
    )
    return values.sort_by(period)[period].to_pylist()
