"""Exact Jaccard similarity self-join on word shingles, using signature trees. Returns groups instead of pairs.

Signature trees compare sets within a task (see ``kernels.signature_tree``). This module co-locates
every pair of sets that could be similar, while minimizing the number of other comparisons:

1. Count shingles across the corpus. A document with too many shingles unique to it becomes a singleton.
2. Deduplicate identical sets, keeping one representative for each.
3. Apply the prefix filter (Xiao et al. 2008): similar sets must share one of their rarest shingles. Sets
   containing such a shingle are assigned to the *cell* of the most typical one among them. Near-duplicates
   map to the same cell for most shingles, so a set is replicated to few cells regardless of its size.
4. Pack small cells, and split large ones, into *tiles* of bounded size. Each tile builds a
   tree, which ignores cells and finds similar pairs using its own pruning bounds.
5. Compare any sets that the tiles of a large cell leave unconnected with the entire cell, so no edge
   is missed. If there are many, prefilter them with trees over short hashed signatures, and shuffle
   full sets only within the resulting candidate groups.

Shingles are compared by their 64-bit hashes, and whole sets by 128-bit fingerprints.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from topicloom.kernels import ragged
from topicloom.llm import ngram_tables
from topicloom.llm.components import connected_components
from topicloom.llm.frames import Fields, document_key, unwrap_rows, wrap_rows
from topicloom.llm.kernels.arrays import (
    HASH_BASE,
    lengths_to_bounds,
    run_start_mask,
    splitmix64,
    segment_sums,
    window_hashes,
)
from topicloom.llm.kernels.signature_tree import (
    hashed_signatures,
    link_signatures,
    link_similar_sets,
)
from topicloom.llm.kernels.words import utf8_bytes
from topicloom.llm.ngram_tables import Block
from topicloom.runtime.sizing import salted_join, get_shuffle_partitions
from topicloom.runtime.storage import ScratchWorkspace, checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_WEIGHT = 1 << 19
# Fixed overhead added to each set's shingle count. This also bounds the number of sets in a tile.
SET_WEIGHT = 256
# Target sets per tile wherever splitting needs no extra replication, so large cells are processed in parallel.
SMALL_TILE_SETS = 64
# Shingles per 64-bit word of a hashed signature, and the fixed overhead added to each signature's word count.
SHINGLES_PER_WORD = 16
SIGNATURE_WEIGHT = 128
# Sentinel cell ID for sets pooled from multiple cells. Never collides with a node ID.
_POOLED_CELL_ID = -1

_SETS_SCHEMA = (
    "identity struct<doc_id: bigint, text_hash: bigint>, size bigint, fingerprint struct<low: bigint, high: bigint>, "
    "n_shared bigint, typicality double, shared binary, prefix array<bigint>, n_leading bigint"
)


def near_duplicate_groups(
    documents: DataFrame,
    *,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for every input row.

    Each text is represented by its distinct n-grams of ``words`` words, or by its whole word sequence if that
    is shorter. Texts are split on ASCII whitespace after lowercasing A-Z. Two rows are linked when their
    Jaccard similarity is at least ``threshold``, compared in exact arithmetic. ``component_id`` is the
    minimum ID in the row's connected component, and ``component_size`` is that component's row count.

    Null texts and texts without words have no shingles and no links. Rows with duplicate or null IDs are
    treated as separate documents; a component with only null IDs gets a null ID. Other columns are ignored.
    Texts are never truncated, and empty input produces empty output.
    ``tile_weight`` bounds per-task memory and does not affect the result.
    """
    groups = _compute_groups(documents, words, threshold, tile_weight)
    return groups.select(
        "identity.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Keep the row with the minimum ID in each of the ``near_duplicate_groups``, preserving its columns.

    Ties on ID are broken by text hash. Rows with the same ID and text are deduplicated to one row.
    """
    keys_to_keep = (
        _compute_groups(documents, words, threshold, tile_weight)
        .select(col("first").alias("identity"))
        .distinct()
    )
    distinct_rows = (
        wrap_rows(documents)
        .select("row", document_key("row.doc_id", "row.text"))
        .dropDuplicates(["identity"])
    )
    return unwrap_rows(distinct_rows.join(keys_to_keep, "identity", "left_semi"))


def _compute_groups(
    documents: DataFrame, words: int, threshold: float, tile_weight: int
) -> DataFrame:
    """Return ``(identity, n_shingles, first, component_size)``, where ``first`` is the component's first row key."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold is above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with ScratchWorkspace(documents.sparkSession, "near-duplicates") as workspace:
        all_sets = _build_shingle_sets(documents, words, exact_threshold, workspace)
        candidates = all_sets.filter(col("n_shared") > 0)
        # Sort null IDs last so that a component uses a non-null ID whenever it has one.
        sort_key = struct(col("identity.doc_id").isNull().alias("no_id"), "identity")
        exact_groups = candidates.groupBy("fingerprint").agg(
            F.min("node").alias("node"),
            F.min(sort_key).alias("first"),
            count("*").alias("n_rows"),
        )
        exact_groups = workspace.save(exact_groups)
        sets = workspace.save(
            candidates.drop("identity", "fingerprint").join(
                exact_groups, "node", "left_semi"
            )
        )

        roots = _find_similar_components(sets, exact_threshold, tile_weight, workspace)
        with_roots = workspace.save(_with_roots(exact_groups, roots))
        totals = with_roots.groupBy("root").agg(
            F.min("first")["identity"].alias("first"), F.sum("n_rows").alias("n_rows")
        )
        components = salted_join(
            with_roots.select("fingerprint", "root"),
            totals,
            "root",
            spread_by="fingerprint",
        )
        labeled = salted_join(
            candidates.select("identity", "size", "fingerprint", "node"),
            components,
            "fingerprint",
            "node",
        )
        singletons = all_sets.filter(col("n_shared") == 0).select(
            "identity", "size", "identity", lit(1)
        )
        result = labeled.select("identity", "size", "first", "n_rows").union(singletons)
        return checkpoint(
            result.toDF("identity", "n_shingles", "first", "component_size")
        )


def _build_shingle_sets(
    documents: DataFrame, words: int, threshold: Fraction, workspace: ScratchWorkspace
) -> DataFrame:
    """Return one ``_SETS_SCHEMA`` row per document, with a unique ``node`` ID."""
    with ScratchWorkspace(documents.sparkSession, "shingles") as scratch:
        corpus = ngram_tables.hash_corpus(documents, scratch)
        shingles = ngram_tables.explode_ngrams(
            corpus, lambda block: _hash_shingles(block, words)[1], corpus.bucket_bits
        )
        counts = scratch.save(
            ngram_tables.join_counts(
                shingles, ngram_tables.build_count_table(shingles, min_count=2)
            )
        )
        sets = ngram_tables.apply_per_block(
            corpus,
            counts,
            partial(_describe_sets, words=words, threshold=threshold),
            _SETS_SCHEMA,
        )
        return workspace.save(sets.withColumn("node", monotonically_increasing_id()))


def _hash_shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every shingle, including duplicates."""
    lengths = np.diff(block.bounds)
    padding = np.where(lengths > 0, np.maximum(words - lengths, 0), 0)
    padded = np.insert(block.words, np.repeat(block.bounds[1:], padding), HASH_BASE)
    _, hashes = window_hashes(padded, lengths_to_bounds(lengths + padding), words)
    return ragged.parent_indices(np.maximum(lengths + padding - words + 1, 0)), hashes


def _describe_sets(
    block: Block, joined: pa.Table, words: int, threshold: Fraction
) -> Fields:
    """Compute each document's set size and, for match candidates, the shingles shared with other documents.

    ``shared`` is sorted by ascending frequency. Any matching set contains a shingle from ``prefix``, and
    any match of equal or greater size contains one of the first ``n_leading``.
    """
    n_documents, (numerator, denominator) = (
        len(block.identities),
        threshold.as_integer_ratio(),
    )
    doc_idx, hashes = _hash_shingles(block, words)
    hash_order = np.argsort(hashes, kind="stable")
    doc_idx = doc_idx[hash_order]
    hashes = hashes[hash_order]
    is_new_shingle = run_start_mask(hashes)
    unique_idx = np.flatnonzero(is_new_shingle | run_start_mask(doc_idx))
    frequency = ngram_tables.get_corpus_counts(joined)[
        np.cumsum(is_new_shingle)[unique_idx] - 1
    ]
    is_shared = frequency > np.diff(unique_idx, append=len(hashes))
    doc_idx = doc_idx[unique_idx]
    hashes = hashes[unique_idx]

    size = np.bincount(doc_idx, minlength=n_documents)
    n_shared = np.bincount(doc_idx[is_shared], minlength=n_documents)
    n_shared[n_shared * denominator < size * numerator] = 0
    is_candidate = n_shared[doc_idx] > 0
    shared_idx = np.flatnonzero(is_shared & is_candidate)
    shared_idx = shared_idx[np.lexsort([frequency[shared_idx], doc_idx[shared_idx]])]
    shared = hashes[shared_idx].view(np.int64)
    bounds = lengths_to_bounds(n_shared)

    n_prefix = np.minimum(
        n_shared, np.maximum(n_shared + 1 - _ceil_div(size * numerator, denominator), 0)
    )
    return {
        "identity": block.identities,
        "size": size,
        "fingerprint": _compute_fingerprints(
            doc_idx[is_candidate], hashes[is_candidate], n_documents
        ),
        "n_shared": n_shared,
        "typicality": segment_sums(np.log(frequency[shared_idx]), bounds)
        / np.maximum(size, 1),
        "shared": [part.tobytes() for part in np.split(shared, bounds[1:-1])],
        "prefix": pa.ListArray.from_arrays(
            lengths_to_bounds(n_prefix),
            shared[ragged.places(n_shared) < n_prefix[doc_idx[shared_idx]]],
        ),
        "n_leading": n_shared
        + 1
        - _ceil_div(2 * size * numerator, numerator + denominator),
    }


def _compute_fingerprints(
    doc_idx: np.ndarray, hashes: np.ndarray, n_documents: int
) -> pa.StructArray:
    halves = np.zeros((2, n_documents), np.uint64)
    for half in halves:
        hashes = splitmix64(hashes)
        np.add.at(half, doc_idx, hashes)
    return pa.StructArray.from_arrays(halves.view(np.int64), ["low", "high"])


def _ceil_div(numerators: np.ndarray, denominator: int) -> np.ndarray:
    return -(-numerators // denominator)


def _find_similar_components(
    sets: DataFrame, threshold: Fraction, tile_weight: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Return ``(node, root)`` for each distinct set that is connected to a smaller node ID."""
    members = _assign_candidate_cells(sets, threshold, tile_weight, workspace)
    large_cells = members.filter("tiles > 1")
    tiles = _pack_small_cells(members.filter("tiles = 1"), tile_weight).union(
        _split_large_cells(large_cells)
    )
    roots = connected_components(
        _tree_links(tiles.withColumn("root", col("node")), sets, threshold), workspace
    )
    if large_cells.isEmpty():
        return roots
    large_cells = workspace.save(_with_roots(large_cells.drop("tiles"), roots))
    candidates = _split_skewed_cells(
        large_cells, sets, roots, threshold, tile_weight, workspace
    )
    unresolved = workspace.save(_assign_unresolved_tiles(candidates, tile_weight))
    return (
        roots
        if unresolved.isEmpty()
        else connected_components(
            roots.union(_tree_links(unresolved, sets, threshold)), workspace
        )
    )


def _assign_candidate_cells(
    sets: DataFrame, threshold: Fraction, tile_weight: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Return ``(cell, node, weight, tiles)`` such that every pair of similar sets shares at least one cell."""
    postings = sets.select(
        "node",
        "typicality",
        "n_leading",
        posexplode("prefix").alias("place", "shingle"),
    )
    pivot_node = F.max(
        when(col("place") < col("n_leading"), struct("typicality", "node"))
    )["node"]
    cells = postings.groupBy("shingle").agg(
        pivot_node.alias("cell"), count("*").alias("holders")
    )
    cells = cells.filter("cell IS NOT NULL AND holders > 1")
    assignments = (
        salted_join(postings.select("shingle", "node"), cells, "shingle", "node")
        .select("cell", "node")
        .distinct()
    )
    assignments = workspace.save(
        assignments.join(sets.select("node", "size", "n_shared"), "node")
    )

    weighted = assignments.withColumn("weight", col("n_shared") + SET_WEIGHT)
    cell_stats = weighted.groupBy("cell").agg(
        _count_tiles(col("weight"), tile_weight).alias("tiles"),
        F.min("size").alias("least"),
    )
    min_union_size = col("size") + greatest("least", "n_shared") - col("n_shared")
    can_match = (
        col("n_shared") * threshold.denominator >= min_union_size * threshold.numerator
    )
    members = salted_join(weighted, cell_stats, "cell", "node").filter(can_match)
    return workspace.save(members.select("cell", "node", "weight", "tiles"))


def _pack_small_cells(members: DataFrame, tile_weight: int) -> DataFrame:
    """Return ``(cell, node, tile)`` for small cells, hashing each whole cell to a shared tile."""
    tile = pmod(
        xxhash64("cell"),
        lit(members.select(_count_tiles(col("weight"), tile_weight)).first()[0] or 1),
    )
    return members.select(
        lit(_POOLED_CELL_ID).alias("cell"), "node", tile.alias("tile")
    ).distinct()


def _split_large_cells(members: DataFrame) -> DataFrame:
    """Return ``(cell, node, tile)`` for large cells.

    The cell's pivot set (``node == cell``) is replicated to every tile of the first partitioning. Other sets
    are hash-partitioned twice, independently, to connect near-duplicates across tiles.
    """
    hashed_tiles = array(
        _hash_bucket("tiles", 0), _hash_bucket("tiles", 1) + col("tiles")
    )
    tiles = when(
        col("node") == col("cell"), sequence(lit(0), col("tiles") - 1)
    ).otherwise(hashed_tiles)
    return members.select("cell", "node", explode(tiles).alias("tile"))


def _split_skewed_cells(
    members: DataFrame,
    sets: DataFrame,
    roots: DataFrame,
    threshold: Fraction,
    tile_weight: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return ``members``, splitting each cell with multiple ``outer`` batches into signature-connected components."""
    skewed_cells = workspace.save(
        _plan_batches(members, tile_weight).filter("outer > 1")
    )
    if skewed_cells.isEmpty():
        return members
    skewed_members = workspace.save(
        salted_join(members, skewed_cells, "cell", "node", "semi")
    )
    # Pool heavily overlapping cells to avoid repeating the same comparisons in each one.
    unique_members = skewed_members.dropDuplicates(["node"])
    if (
        unique_members.count() ** 2
        <= skewed_cells.selectExpr("sum(double(stragglers) * n)").first()[0]
    ):
        skewed_members = workspace.save(
            unique_members.withColumn("cell", lit(_POOLED_CELL_ID).cast("bigint"))
        )

    tiles = _assign_unresolved_tiles(
        workspace.save(_with_signatures(skewed_members, sets)), tile_weight
    )
    groups = connected_components(
        roots.union(_signature_links(tiles, threshold)), workspace
    ).toDF("node", "group")
    reassigned = skewed_members.join(groups, "node", "left").withColumn(
        "cell", xxhash64("cell", coalesce("group", "node"))
    )
    return workspace.save(
        salted_join(members, skewed_cells, "cell", "node", "anti").unionByName(
            reassigned.drop("group")
        )
    )


def _with_signatures(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``size``, ``n_shared`` and a hashed ``signature`` to ``members``, and set ``weight`` to the signature's."""

    @arrow_udf("binary")
    def signature_udf(shared: pa.Array, widths: pa.Array) -> pa.Array:
        words = hashed_signatures(*_unpack_tokens(shared), widths.to_numpy())
        return pa.array(
            [
                part.tobytes()
                for part in np.split(words, np.cumsum(widths.to_numpy()))[:-1]
            ],
            pa.binary(),
        )

    widths = members.groupBy("cell").agg(
        ceil(avg(col("weight") - SET_WEIGHT) / SHINGLES_PER_WORD).alias("width")
    )
    shingles = sets.select("node", "size", "n_shared", "shared")
    joined = salted_join(members, widths, "cell", "node").join(shingles, "node")
    weight = (col("width") + SIGNATURE_WEIGHT).alias("weight")
    return joined.select(
        "cell",
        "node",
        "root",
        weight,
        "size",
        "n_shared",
        signature_udf("shared", "width").alias("signature"),
    )


def _plan_batches(members: DataFrame, tile_weight: int) -> DataFrame:
    """Return ``(cell, n, stragglers, main, outer, inner)``, where ``main`` is the root of the cell's largest component.

    ``stragglers`` counts the sets outside that component. They fill ``outer`` batches, and the rest ``inner`` batches.
    """
    component_stats = members.groupBy("cell", "root").agg(
        F.sum("weight").alias("weight"), count("*").alias("n")
    )
    cells = component_stats.groupBy("cell").agg(
        F.max(struct("weight", "n", "root")).alias("main"),
        F.sum("weight").alias("weight"),
        F.sum("n").alias("n"),
    )
    n_outside_main = col("n") - col("main.n")
    n_outer = least(
        ceil((col("weight") - col("main.weight")) / tile_weight), n_outside_main
    )
    batches_by_count = col("main.n") / greatest(n_outside_main, lit(SMALL_TILE_SETS))
    n_inner = least(
        ceil(greatest(col("main.weight") / tile_weight, batches_by_count)),
        col("main.n"),
    )
    plans = cells.select("cell", "n", n_outside_main, "main.root", n_outer, n_inner)
    return plans.toDF("cell", "n", "stragglers", "main", "outer", "inner")


def _assign_unresolved_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Replicate ``members`` per ``tile`` so each set outside the main component is compared with its entire cell.

    A tile pairs one outer batch with one later batch. Cells with a single component produce no tiles.
    """
    with_plan = salted_join(
        members, _plan_batches(members, tile_weight).filter("outer > 0"), "cell", "node"
    )
    in_main = col("root") == col("main")
    n_batches = col("outer") + col("inner")
    own_batch = when(in_main, col("outer") + _hash_bucket("inner", 2)).otherwise(
        _hash_bucket("outer", 2)
    )
    partner_batches = sequence(
        lit(0), when(in_main, col("outer")).otherwise(n_batches) - 1
    )
    batch_pairs = (
        with_plan.withColumn("own", own_batch)
        .withColumn("partner", explode(partner_batches))
        .filter("own != partner")
    )
    tile = least("own", "partner") * n_batches + greatest("own", "partner")
    return batch_pairs.select(*members.columns, tile.alias("tile"))


def _tree_links(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Run a signature tree on each ``(cell, tile)`` and return ``(node, root)`` for each old root that was merged."""

    def link_tile(tile: pa.Table) -> pa.Table:
        sizes = tile["size"].to_numpy()
        old_roots = tile["root"].to_numpy()
        return _changed_root_links(
            old_roots,
            link_similar_sets(
                *_unpack_tokens(tile["shared"].combine_chunks()),
                sizes,
                old_roots,
                threshold,
            ),
        )

    joined = tiles.select("cell", "tile", "node", "root").join(
        sets.select("node", "size", "shared"), "node"
    )
    return joined.groupBy("cell", "tile").applyInArrow(
        link_tile, "node bigint, root bigint"
    )


def _signature_links(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Approximate ``_tree_links`` using hashed signatures, with possible false positives but no false negatives."""

    def link_tile(tile: pa.Table) -> pa.Table:
        bitmaps = (
            _unpack_tokens(tile["signature"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(tile.num_rows, -1)
        )
        lengths, sizes, old_roots = (
            tile[name].to_numpy() for name in ("n_shared", "size", "root")
        )
        return _changed_root_links(
            old_roots, link_signatures(bitmaps, lengths, sizes, old_roots, threshold)
        )

    # Use a fixed partition count, because signatures take far longer to compare than their size suggests.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "cell", "tile"
    )
    return repartitioned.groupBy("cell", "tile").applyInArrow(
        link_tile, "node bigint, root bigint"
    )


def _unpack_tokens(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of 64-bit integers and the count per row."""
    data, bounds = utf8_bytes(packed)
    return np.frombuffer(data, np.int64), np.diff(bounds) // 8


def _changed_root_links(old_roots: np.ndarray, new_roots: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "node": old_roots[old_roots != new_roots],
            "root": new_roots[old_roots != new_roots],
        }
    )


def _count_tiles(weight: Column, tile_weight: int) -> Column:
    """Return the number of tiles a cell needs. Weights are capped so very large sets can still share a tile."""
    tiles_by_weight = F.sum(least(weight, lit(tile_weight // 4 + 1))) / tile_weight
    return ceil(greatest(tiles_by_weight, count("*") / SMALL_TILE_SETS))


def _hash_bucket(n_buckets_col: str, seed: int) -> Column:
    return pmod(xxhash64("node", lit(seed)), col(n_buckets_col))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
