from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_df,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from topicloom.llm import jaccard
from topicloom.llm.components import connected_components
from topicloom.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from topicloom.llm.kernels.signature_tree import (
    TreeLevel,
    hashed_signatures,
    link_signatures,
    link_similar_sets,
)
from topicloom.llm.queries import near_duplicates
from topicloom.runtime import sizing
from topicloom.runtime.storage import ScratchWorkspace


def shingles(text: str | None, width: int) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_component_roots(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def brute_force_components(sets: list[set], threshold_pct: int) -> list[int]:
    pairs = combinations(enumerate(sets), 2)
    return find_component_roots(
        len(sets),
        (
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= threshold_pct * len(a | b)
        ),
    )


def run_signature_tree(sets: list[set], threshold_pct: int) -> list[int]:
    sizes = np.array([len(members) for members in sets])
    tokens = np.array([token for members in sets for token in members])
    return link_similar_sets(
        tokens, sizes, sizes, np.arange(len(sets)), Fraction(threshold_pct, 100)
    ).tolist()


def mutate_text(rng: random.Random, text: str) -> str:
    words = text.split()
    position = rng.randrange(len(words))
    words[position : position + rng.randint(0, 2)] = random_text(
        rng, rng.randint(0, 2)
    ).split()
    return " ".join(words)


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=70),
    st.sampled_from([50, 80, 100]),
)
def test_signature_tree_matches_brute_force(sets, threshold_pct):
    assert run_signature_tree(sets, threshold_pct) == brute_force_components(
        sets, threshold_pct
    )


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=70),
    st.integers(1, 3),
)
def test_signature_hash_collisions_cause_no_false_negatives(passage_sets, width):
    sets = [
        {20 * passage + offset for passage in passages for offset in range(20)}
        for passages in passage_sets
    ]
    sizes = np.array([len(members) for members in sets])
    signatures = hashed_signatures(
        np.array([token for members in sets for token in members]),
        sizes,
        np.full(len(sets), width),
    )
    groups = link_signatures(
        signatures.reshape(-1, width),
        sizes,
        sizes,
        np.arange(len(sets)),
        Fraction(4, 5),
    )
    assert (groups[brute_force_components(sets, 80)] == groups).all()


@pytest.mark.parametrize("own_tokens", [1, 30])
def test_tree_prunes_comparisons_for_near_duplicates_and_partial_overlaps(
    monkeypatch, own_tokens
):
    comparison_counts = []
    original_may_link = TreeLevel.may_link
    monkeypatch.setattr(
        TreeLevel,
        "may_link",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_may_link(*args),
    )
    sets = [{*range(50), *range(100 * i, 100 * i + own_tokens)} for i in range(1, 1001)]
    assert len(set(run_signature_tree(sets, 80))) == (1 if own_tokens == 1 else 1000)
    assert sum(comparison_counts) < 20 * len(sets)


@pytest.mark.parametrize("broadcast_bytes", [0, sizing.BROADCAST_BYTES])
def test_connected_components_handles_long_paths_and_hubs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, node) for node in range(50, 90)),
        (95, 96),
        (95, 96),
    ]
    with ScratchWorkspace(spark, "test") as workspace:
        edges_df = create_df(
            spark,
            [(max(edge), min(edge)) for edge in edges],
            "node bigint, root bigint",
        )
        actual = dict(connected_components(edges_df, workspace).collect())
    assert actual == {
        node: root
        for node, root in enumerate(find_component_roots(100, edges))
        if node != root
    }


@pytest.mark.parametrize("tile_weight", [1 << 19, 1200])
def test_groups_match_brute_force_with_and_without_cell_splitting(spark, tile_weight):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "spam " * 5]
    for length in (12, 30, 60):
        variants = [random_text(rng, length)]
        for _ in range(60):
            variants.append(mutate_text(rng, rng.choice(variants)))
        texts += variants
    # A tiny vocabulary creates skew: many dissimilar sets are assigned to the same cells.
    texts += [" ".join(rng.choices("ab", k=rng.randint(6, 16))) for _ in range(150)]
    threshold_boundary_words = random_text(rng, 23).split()
    texts += [" ".join(threshold_boundary_words[:length]) for length in (23, 20, 17)]
    rng.shuffle(texts)

    rows = collect_by_doc_id(
        near_duplicate_groups(
            create_documents_df(spark, texts),
            words=4,
            threshold=0.85,
            tile_weight=tile_weight,
        )
    )
    sets = [shingles(text, 4) for text in texts]
    roots = brute_force_components(sets, 85)
    expected = [
        (i, len(sets[i]), root, roots.count(root)) for i, root in enumerate(roots)
    ]
    assert [tuple(rows[i].values()) for i in range(len(texts))] == expected


def test_query_matches_brute_force(spark, sample_dir):
    documents = sorted(
        read_sample_rows(sample_dir, "documents"),
        key=lambda document: document["doc_id"],
    )
    roots = brute_force_components(
        [shingles(document["text"], 4) for document in documents], 85
    )
    rows = collect_by_doc_id(near_duplicates(spark, sample_dir))
    assert [rows[d["doc_id"]]["component_id"] for d in documents] == [
        documents[root]["doc_id"] for root in roots
    ]


@pytest.fixture
def loaded_tiles(monkeypatch) -> list[list]:
    """Record the shingle-set rows sent to tiles, with one list per exact signature-tree pass."""
    rows_per_pass = []
    original_tree_links = jaccard._tree_links

    def spy_tree_links(tiles_df, sets_df, threshold):
        rows_per_pass.append(
            tiles_df.join(sets_df.select("node", "size", "shared"), "node").collect()
        )
        return original_tree_links(tiles_df, sets_df, threshold)

    monkeypatch.setattr(jaccard, "_tree_links", spy_tree_links)
    return rows_per_pass


def test_query_trees_prune_internal_node_pairs(
    spark, sample_dir, loaded_tiles, monkeypatch
):
    near_duplicates(spark, str(Path(sample_dir).with_name("sf0.1")))
    rows_by_tile = defaultdict(list)
    calls = []
    original_may_link = TreeLevel.may_link
    for row in loaded_tiles[0]:
        rows_by_tile[row.cell, row.tile].append(row)

    def spy_may_link(level, *pairs):
        calls.append((len(level.bitmaps), original_may_link(level, *pairs)))
        return calls[-1][1]

    monkeypatch.setattr(TreeLevel, "may_link", spy_may_link)
    rows = max(rows_by_tile.values(), key=len)
    lengths, sizes = np.array([(len(row.shared) // 8, row.size) for row in rows]).T
    tokens = np.frombuffer(b"".join(row.shared for row in rows), np.int64)
    link_similar_sets(tokens, lengths, sizes, np.arange(len(rows)), Fraction(85, 100))
    assert (
        sum(
            (~candidate_mask).sum()
            for n_nodes, candidate_mask in calls
            if n_nodes < len(rows)
        )
        > 0
    )
    assert (
        sum(
            len(candidate_mask)
            for n_nodes, candidate_mask in calls
            if n_nodes == len(rows)
        )
        < math.comb(len(rows), 2) / 4
    )


def test_boilerplate_texts_are_prefiltered_before_shingle_sets_are_shuffled(
    spark, loaded_tiles
):
    rng = random.Random(5)
    boilerplate_paragraphs = [random_text(rng, 25) for _ in range(24)]
    texts = [" ".join(rng.sample(boilerplate_paragraphs, 8)) for _ in range(400)]
    texts += [mutate_text(rng, text) for text in texts[:20]]

    rows = collect_by_doc_id(
        near_duplicate_groups(
            create_documents_df(spark, texts),
            words=4,
            threshold=0.85,
            tile_weight=8_000,
        )
    )
    roots = brute_force_components([shingles(text, 4) for text in texts], 85)
    assert [rows[i]["component_id"] for i in range(len(texts))] == roots
    assert sum(map(len, loaded_tiles[1:])) < len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 30_000)
    other_text = random_text(rng, 40)
    null_id_text = random_text(rng, 40)
    rows = [
        (5, long_text),
        (3, mutate_text(rng, long_text)),
        (None, long_text),
        (7, other_text),
        (7, other_text),
        (7, "same id"),
        (8, None),
        (9, ""),
    ]
    documents_df = create_df(spark, [*rows, (None, null_id_text)]).withColumns(
        {"identity": lit("mine"), "size": lit(1)}
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [rows[1], rows[3], *rows[5:], (None, null_id_text)]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, "mine", 1) for row in expected
    )


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_texts_longer_than_block_are_not_truncated(spark):
    texts = [
        " ".join(map(str, range(length))) for length in (700_000, 700_001, 900_000)
    ]
    rows = collect_by_doc_id(near_duplicate_groups(create_documents_df(spark, texts)))
    assert [rows[doc_id]["component_id"] for doc_id in range(3)] == [0, 0, 2] and rows[
        2
    ]["n_shingles"] == 899_996
