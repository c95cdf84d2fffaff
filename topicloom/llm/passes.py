"""Apply a model that is too large for a single broadcast to every text, one model part at a time."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import Any

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, sha2, struct, unhex

from topicloom.functions.arrays import collect_ordered
from topicloom.llm.frames import row_hash, sanitize_text
from topicloom.runtime.storage import ScratchWorkspace, checkpoint


def apply_in_broadcast_passes(
    wrapped: DataFrame,
    n_parts: int,
    load_part: Callable[[int], Any],
    apply_part: Callable[[Broadcast], Column],
) -> DataFrame:
    """Add a ``passes`` array with the result of ``apply_part`` on ``row.text`` for each model part, in order.

    Each part is loaded with ``load_part(part)`` and broadcast, one at a time. Only the results are
    persisted between passes, never the texts, and a single pass requires no shuffle.
    """
    spark = wrapped.sparkSession
    previous_passes = array()
    if n_parts > 1:
        # Include the row hash in the join key so duplicate texts are spread over many keys, avoiding skew.
        keyed = wrapped.withColumn(
            "key",
            struct(unhex(sha2(sanitize_text("row.text"), 256)), row_hash(wrapped)),
        )
        with ScratchWorkspace(spark, "passes") as workspace:
            results = []
            for part in range(n_parts - 1):
                broadcast_part = spark.sparkContext.broadcast(load_part(part))
                part_result = keyed.select(
                    "key",
                    lit(part).alias("part"),
                    apply_part(broadcast_part).alias("result"),
                )
                results.append(workspace.save(part_result))
                broadcast_part.destroy()
            deduplicated = reduce(DataFrame.union, results).dropDuplicates(
                ["key", "part"]
            )
            previous_results = checkpoint(
                deduplicated.groupBy("key").agg(
                    collect_ordered("result", "part").alias("earlier")
                )
            )
        wrapped = keyed.join(previous_results, "key")
        previous_passes = col("earlier")
    # Wrap the last pass in a generator (explode) so it is evaluated only once, regardless of downstream filters.
    last_pass = explode(
        array(apply_part(spark.sparkContext.broadcast(load_part(n_parts - 1))))
    ).alias("last")
    return wrapped.select("*", last_pass).select(
        "row", concat(previous_passes, array("last")).alias("passes")
    )
