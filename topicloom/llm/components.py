"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from topicloom.runtime.sizing import fits_broadcast, skew_safe_join
from topicloom.runtime.storage import ScratchWorkspace


def connected_components(edges: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Map each node to its component's smallest node, ``root``, given edges ``(node, root)`` with ``node > root``.

    The root itself has no output row. Each iteration attaches every node to its smallest neighbour, moves
    its other edges to that parent, and halves all paths (Liu and Tarjan 2019). The iteration count is
    polylogarithmic and the edge count never grows. Joins are salted unless the nodes are small enough to broadcast.
    """
    while True:
        edges = workspace.save(edges.distinct())
        nodes = workspace.save(_find_parents(edges))
        parents = nodes.select("node", "parent")
        use_broadcast = fits_broadcast(nodes)
        if nodes.filter("has_other_links").isEmpty():
            return parents.toDF("node", "root")
        joined = skew_safe_join(
            edges, parents, "node", "inner", broadcast=use_broadcast
        )
        joined = skew_safe_join(
            joined,
            parents.toDF("root", "beyond"),
            "root",
            "left",
            broadcast=use_broadcast,
        )
        src = when(col("parent") == col("root"), col("node")).otherwise(col("parent"))
        dst = coalesce("beyond", "root")
        edges = joined.filter(src != dst).select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent, has_other_links)`` for every node that has a smaller neighbour."""
    endpoints = edges.union(edges.select("root", lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("parent"), (count("*") > 1).alias("has_other_links")
    )
    return nodes.filter(col("parent").isNotNull())
