import logging
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, random_text, run_sql
from tests.support import assert_same_rows
from topicloom.llm import lexical_search
from topicloom.llm.kernels.arrays import lengths_to_bounds
from topicloom.llm.kernels.posting_blocks import (
    BlockedIndex,
    Coordinates,
    Queries,
    build_blocks,
)
from topicloom.llm.lexical_search import search_documents
from topicloom.llm.queries import benchmark_search
from topicloom.llm.sql import BENCHMARK_SEARCH
from topicloom.llm.tables import read_benchmark, read_documents

ITEMS_SCHEMA = "item_id string, text string"


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(documents, items, k):
    """Score every document against every item with BM25 and return the top k hits per item."""
    doc_term_freqs = [
        (doc_id, tf) for doc_id, text in documents if (tf := count_terms(text))
    ]
    n_docs = len(doc_term_freqs)
    total_length = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }

    def bm25_score(query, tf):
        length_norm = 75 + 25 * tf.total() * n_docs // total_length
        return sum(
            query[t] * idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 12 * length_norm))
            for t in query.keys() & tf
        )

    expected = Counter()
    for item_id, query in ((item_id, count_terms(text)) for item_id, text in items):
        hits = [
            (doc_id, score)
            for doc_id, tf in doc_term_freqs
            if (score := bm25_score(query, tf))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        expected.update((item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))
    return expected


def run_search(documents_df, items_df, k, **options):
    return Counter(
        map(tuple, search_documents(documents_df, items_df, k, **options).collect())
    )


def single_query_coordinates(n_terms):
    """Return the summary coordinates for a single query containing every term."""
    ones = np.ones(n_terms, np.int64)
    return Coordinates(Queries(np.arange(n_terms), ones, np.array([0, n_terms])), ones)


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6), st.integers(1, 90), st.integers(1, 12), st.integers(1, 40)
)
def test_shard_search_returns_exact_top_k(seed, n_terms, k, min_score):
    rng = np.random.default_rng(seed)
    impacts = (
        rng.integers(1, 4, (n_terms, 70)) * (rng.random((n_terms, 70)) < rng.random())
    ).astype(np.int32)
    impacts[0, 0] = 1
    term_lists = [
        np.arange(n_terms),
        *(np.flatnonzero(rng.random(n_terms) < 0.3) for _ in range(3)),
    ]
    terms = np.concatenate(term_lists)
    queries = Queries(
        terms,
        rng.integers(1, 4, len(terms)),
        lengths_to_bounds([*map(len, term_lists)]),
    )
    coordinates = Coordinates(queries, np.ones(n_terms, np.int64))
    index = BlockedIndex(build_blocks(impacts, coordinates), 70, coordinates)
    for terms, weights in zip(
        term_lists, np.split(queries.weights, queries.bounds[1:-1])
    ):
        ranked = sorted(enumerate(weights @ impacts[terms]), key=lambda hit: -hit[1])
        assert [*zip(*index.search(terms, weights, k, min_score))] == [
            hit for hit in ranked[:k] if hit[1] >= min_score
        ]


def test_blocks_cluster_similar_documents_and_store_elementwise_max():
    rng = np.random.default_rng(0)
    topics = rng.integers(1, 4, 400)
    impacts = np.zeros((4, 400), np.int32)
    impacts[0], impacts[topics, np.arange(400)] = rng.integers(10, 20, (2, 400))
    blocks = [
        block
        for block in build_blocks(impacts, single_query_coordinates(4)).to_pylist()
        if block["term"] == 0
    ]
    assert sorted(member for block in blocks for member in block["members"]) == [
        *range(400)
    ]
    for block in blocks:
        assert len(set(topics[block["members"]])) == 1
        assert block["summary"] == impacts[:, block["members"]].max(axis=1).tolist()


@pytest.mark.parametrize("batch_vocabulary", [lexical_search.BATCH_VOCABULARY, 100])
def test_matches_brute_force_with_ties_duplicates_and_nulls(
    spark, monkeypatch, batch_vocabulary
):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 50)
    rng = random.Random(5)
    texts = [
        random_text(rng, rng.randint(1, 60), "ab1É") for _ in range(300)
    ] + EDGE_CASE_TEXTS
    documents = [
        *enumerate(texts + [texts[7]] * 150, -20),
        (None, texts[9]),
        *[(3, texts[23])] * 2,
    ]
    queries = [*texts[5:12], texts[23], *EDGE_CASE_TEXTS, "unheard", "ab AB ab 11"]
    items = [(f"item {i}", text) for i, text in enumerate(queries)] + [
        (None, "ab"),
        ("item 0", texts[5]),
    ]
    actual = run_search(
        create_df(spark, documents),
        create_df(spark, items, ITEMS_SCHEMA),
        6,
        batch_vocabulary=batch_vocabulary,
    )
    assert actual == brute_force_search(documents, items, 6)


def test_term_present_in_every_document_scores_zero(spark):
    documents_df = create_df(
        spark,
        [(doc_id, "common" if doc_id else "common rare") for doc_id in range(600)],
    )
    assert not run_search(
        documents_df, create_df(spark, [("a", "common")], ITEMS_SCHEMA), 3
    )
    assert [
        hit[:3]
        for hit in run_search(
            documents_df, create_df(spark, [("a", "common rare")], ITEMS_SCHEMA), 3
        )
    ] == [("a", 1, 0)]


def test_handles_long_texts_column_name_collisions_and_empty_tables(spark):
    long_text = random_text(random.Random(1), 20_000)
    documents = [(1, "ab cd " * 800_000 + "needle"), (2, "needle ab"), (3, long_text)]
    items = [("short", "needle cd"), ("long", long_text + " needle")]
    colliding_exprs = "*", "'x' AS score", "map(1, 2) AS query", "0 AS rank"
    documents_df = create_df(spark, documents).selectExpr(*colliding_exprs)
    items_df = create_df(spark, items, ITEMS_SCHEMA).selectExpr(*colliding_exprs)
    assert run_search(documents_df, items_df, 20) == brute_force_search(
        documents, items, 20
    )
    assert not run_search(documents_df.limit(0), items_df, 20) and not run_search(
        documents_df, items_df.limit(0), 20
    )


def test_query_matches_reference_sql_and_prunes_blocks_by_summary(
    spark, corpus_dir, caplog
):
    tables = {
        "documents": read_documents(spark, corpus_dir),
        "benchmark": read_benchmark(spark, corpus_dir),
    }
    with caplog.at_level(logging.INFO, lexical_search.__name__):
        assert_same_rows(
            benchmark_search(spark, corpus_dir), run_sql(BENCHMARK_SEARCH, **tables)
        )
    n_read, n_skipped = caplog.records[-1].args
    assert n_skipped > n_read / 4
