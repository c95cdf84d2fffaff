"""Nearest-neighbour search over document topic mixtures, without an all-pairs comparison.

The square roots of a document's topic proportions form a unit vector, and similarity is the inner
product. The space is partitioned into cells with similar document counts. Each document is first
queried against its own cell, then routed to every cell that could contain a closer neighbour, so
the result is exact. Documents with identical mixtures are spread across cells and need no routing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from topicloom.kernels import ragged
from topicloom.kernels.nearest import (
    Tree,
    find_closest_leaves,
    build_tree,
    assign_to_leaves,
    count_leaves,
    find_nearest_neighbours,
)
from topicloom.operators.ranking import top_per_group
from topicloom.runtime.iteration import Batches
from topicloom.runtime.sizing import choose_partition_count, get_shuffle_partitions
from topicloom.runtime.storage import checkpoint

MIN_CELL_DOCUMENTS = 1_000
MAX_CELL_DOCUMENTS = 50_000
# The sample only determines cell boundaries; every document is still queried and indexed.
SAMPLE_PER_CELL = 1_000
MAX_SAMPLE = 1_000_000

_SEARCH_SCHEMA = (
    "cell int, doc_id bigint, point array<double>, is_visitor boolean, "
    "floor double, neighbour_ids array<bigint>, similarities array<double>"
)
_NO_SIMILARITY_THRESHOLD = -1.0


def nearest_documents(
    histograms: DataFrame,
    k: int = 5,
    cell_documents: int = MAX_CELL_DOCUMENTS,
    most_visits: int | None = None,
) -> DataFrame:
    """Return each document's ``k`` nearest neighbours as ``(doc_id, rank, neighbour_id, similarity)``.

    ``histograms`` holds per-document topic counts as ``(doc_id, counts, n_tokens)``. Setting
    ``most_visits`` bounds the work but makes the search approximate: each query is routed to at
    most that many of the closest cells.
    """
    spark = histograms.sparkSession
    tie_breaker = "pmod(xxhash64(doc_id), 1000000000000) * 1e-18"
    point_expr = (
        f"array_append(transform(counts, n -> sqrt(n / n_tokens)), {tie_breaker})"
    )
    points = checkpoint(histograms.selectExpr("doc_id", f"{point_expr} AS point"))
    n_documents = points.count()
    n_cells = choose_partition_count(
        spark, n_documents, fewest_items=MIN_CELL_DOCUMENTS, most_items=cell_documents
    )
    tree = spark.sparkContext.broadcast(
        _build_partition_tree(points, n_documents, n_cells, k)
    )

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            cell_ids = np.empty(batch.num_rows, np.int32)
            for leaf, row_indices in assign_to_leaves(
                tree.value, _to_matrix(batch["point"])
            ):
                cell_ids[row_indices] = leaf
            yield batch.add_column(0, "cell", cell_ids)

    def apply_per_cell(
        df: DataFrame, search: Callable[[pa.Table, Batches], Iterator[pa.Table]]
    ) -> DataFrame:
        """Run ``search(local_docs, routed_queries)`` on each cell. Only local documents are held in memory."""

        def search_partition(batches: Batches) -> Batches:
            for local_docs, routed_queries in _cells(batches):
                for table in search(local_docs, routed_queries):
                    yield from table.combine_chunks().to_batches()

        partitioned = df.repartitionById(
            min(count_leaves(tree.value), get_shuffle_partitions(spark)), "cell"
        )
        return partitioned.sortWithinPartitions("cell", "is_visitor").mapInArrow(
            search_partition, _SEARCH_SCHEMA
        )

    assigned = points.mapInArrow(
        assign_cells, "cell int, doc_id bigint, point array<double>"
    )
    local_results = apply_per_cell(
        assigned.selectExpr("*", "false AS is_visitor"),
        lambda local_docs, _: _search_local_and_route_queries(
            local_docs, tree.value, k, most_visits
        ),
    )
    all_results = apply_per_cell(
        local_results,
        lambda local_docs, routed_queries: _search_routed_queries(
            local_docs, routed_queries, k
        ),
    )
    candidates = all_results.selectExpr(
        "doc_id",
        "inline(arrays_zip(neighbour_ids, similarities)) AS (neighbour_id, similarity)",
    ).filter("neighbour_id != doc_id")
    ranked = top_per_group(candidates, "doc_id", "similarity DESC, neighbour_id", k)
    return ranked.selectExpr(
        "doc_id", "rank", "neighbour_id", "least(similarity, 1D) AS similarity"
    )


def _build_partition_tree(
    points: DataFrame, n_documents: int, n_cells: int, k: int
) -> Tree:
    sample_size = min(n_documents, n_cells * SAMPLE_PER_CELL, MAX_SAMPLE)
    if not sample_size:
        return 0
    sample = points.select("point").sample(sample_size / n_documents, seed=0).toArrow()
    return build_tree(_to_matrix(sample["point"]), sample.num_rows // n_cells, k + 1)


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def _find_neighbours(
    queries: pa.Table, min_similarities: np.ndarray, local_docs: pa.Table, k: int
) -> pa.Table:
    """Return the queries with their ``k`` nearest local documents, padding unfilled slots with the query's own id."""
    query_ids = queries["doc_id"].to_numpy()
    local_ids = local_docs["doc_id"].to_numpy()
    indices, similarities = find_nearest_neighbours(
        _to_matrix(queries["point"]),
        query_ids,
        min_similarities,
        _to_matrix(local_docs["point"]),
        local_ids,
        k,
    )
    return (
        queries.select(["cell", "doc_id", "point", "is_visitor"])
        .append_column("floor", [similarities.min(axis=1)])
        .append_column(
            "neighbour_ids",
            ragged.to_arrow(
                np.where(indices >= 0, local_ids[indices], query_ids[:, None])
            ),
        )
        .append_column("similarities", ragged.to_arrow(similarities))
    )


def _cells(batches: Batches) -> Iterator[tuple[pa.Table, Batches]]:
    """Yield each cell's local documents as a table and its routed queries as a lazy iterator of batches.

    The input must be sorted by ``(cell, is_visitor)``, so that local documents come first.
    """

    def split_by_key() -> Batches:
        for batch in filter(len, batches):
            keys = 2 * batch["cell"].to_numpy() + batch["is_visitor"].to_numpy(
                zero_copy_only=False
            )
            yield from (
                batch[start:end]
                for start, end in pairwise(
                    [0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)]
                )
            )

    for _, cell_chunks in groupby(
        split_by_key(), key=lambda chunk: chunk["cell"][0].as_py()
    ):
        groups = groupby(cell_chunks, key=lambda chunk: chunk["is_visitor"][0].as_py())
        yield pa.Table.from_batches(next(groups)[1]), (
            chunk for _, routed_queries in groups for chunk in routed_queries
        )


def _search_local_and_route_queries(
    local_docs: pa.Table, tree: Tree, k: int, most_visits: int | None
) -> Iterator[pa.Table]:
    """Yield a cell's documents with their local neighbours, then queries for cells that may hold closer ones."""
    local_results = _find_neighbours(
        local_docs,
        np.full(local_docs.num_rows, _NO_SIMILARITY_THRESHOLD),
        local_docs,
        k,
    )
    yield local_results
    row_indices, leaves = find_closest_leaves(
        tree,
        _to_matrix(local_docs["point"]),
        local_results["floor"].to_numpy(),
        most_visits,
    )
    for start in range(0, len(row_indices), local_docs.num_rows):
        queries = local_results.take(row_indices[start : start + local_docs.num_rows])
        null_results = [
            pa.nulls(queries.num_rows, queries[name].type)
            for name in ("neighbour_ids", "similarities")
        ]
        query_columns = [
            leaves[start : start + local_docs.num_rows],
            queries["doc_id"],
            queries["point"],
            np.ones(queries.num_rows, bool),
        ]
        yield pa.table(
            [*query_columns, queries["floor"], *null_results], local_results.schema
        )


def _search_routed_queries(
    local_docs: pa.Table, routed_queries: Batches, k: int
) -> Iterator[pa.Table]:
    yield local_docs
    for batch in routed_queries:
        yield _find_neighbours(
            pa.table(batch), batch["floor"].to_numpy(), local_docs, k
        ).cast(local_docs.schema)
