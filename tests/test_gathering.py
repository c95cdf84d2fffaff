"""Tests for aggregating token rows into per-document arrays."""

import random

import pytest

from topicloom.operators.segments import collect_tokens


@pytest.mark.parametrize("shuffled", [False, True])
def test_collect_tokens_sorts_by_position_regardless_of_input_order(spark, shuffled):
    documents = {
        doc_id: [(3 * pos, pos % 7, pos % 3) for pos in range(40)]
        for doc_id in (2**60, 2**60 + 1, None)
    }
    documents |= {5: [(0, 1, None)], 6: [(0, 1, 2), (0, 1, 2), (0, 4, 0), (1, 0, 0)]}
    rows = [
        (doc_id, *token) for doc_id, tokens in documents.items() for token in tokens
    ]
    if shuffled:
        random.Random(0).shuffle(rows)
    tokens_df = spark.createDataFrame(
        rows, "doc_id bigint, pos int, term_id bigint, topic int"
    )

    actual = collect_tokens(tokens_df, ["doc_id"], ["term_id", "topic"]).collect()

    assert len(actual) == len(documents)
    assert {doc_id: list(zip(*columns)) for doc_id, *columns in actual} == documents
