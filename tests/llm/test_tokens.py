from __future__ import annotations

import json
import math
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_df,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from topicloom.llm.kernels.best_fit import BestFitPacker
from topicloom.llm.kernels.memo import MemoizedFunction
from topicloom.llm.kernels.pretokens import StagedTokenizer
from topicloom.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from topicloom.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    packing_plan,
    token_counts,
)
from topicloom.llm.token_counts import count_tokens
from topicloom.llm.tokenizer_files import tokenizer_path

SPECIAL_TOKEN_TEXTS = [
    "<|endoftext|>",
    "a  <|endoftext|> b<|startoftext|><|ENDOFTEXT|>\n\n <|endoftext|>",
]
EDGE_CASE_FRAGMENTS = [
    *"  aAsS'.,<|>1\n\t \u0085 　᠎\x1ć̸éİΣ日😀",
    "'ll",
    "'re",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def segmenter(name: str) -> StagedTokenizer:
    return StagedTokenizer(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def assert_contiguous_sequences(rows: list[dict], capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=1500, deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        max_size=3,
    )
)
def test_fragment_tokenization_matches_full_text_tokenization(name, texts):
    staged_tokenizer = segmenter(name)
    fragments = staged_tokenizer.fragments(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, fragments.bounds, fragments.bounds[1:]):
        parts = fragments.vocabulary.take(fragments.ids[start:end]).to_pylist()
        assert [
            pre_token
            for part in parts
            for pre_token in staged_tokenizer.pre_tokens(part)
        ] == staged_tokenizer.pre_tokens(text)
        assert [
            token_id for part in parts for token_id in staged_tokenizer.encode(part)
        ] == reference_token_ids(name, text)


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        Path(tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="supported"):
        StagedTokenizer(json.dumps(config)).check()


def test_memoized_function_computes_each_key_once_until_cache_is_full():
    for max_bytes, expected_calls in (
        (1 << 20, ["a", "bb", "ccc"]),
        (1, ["a", "bb", "ccc", "a"]),
    ):
        calls = []
        memoized_len = MemoizedFunction(
            lambda key: calls.append(key) or len(key), pa.int64(), max_bytes
        )
        assert memoized_len(pa.array(["a", "bb"], pa.large_string())).to_pylist() == [
            1,
            2,
        ]
        assert memoized_len(pa.array(["ccc", "a"], pa.large_string())).to_pylist() == [
            3,
            1,
        ]
        assert calls == expected_calls


@pytest.mark.parametrize("frequent", [0, 20, 100_000])
def test_counts_match_reference_tokenizer_regardless_of_join_split(spark, frequent):
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TOKEN_TEXTS,
        random_text(random.Random(1), 5000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    documents_df = create_df(spark, rows).withColumn("n_tokens", lit("mine"))
    counts_df = count_tokens(
        documents_df, tokenizer_path(COUNTING_TOKENIZER), frequent=frequent
    )
    expected = [
        (
            i,
            len((text or "").encode()),
            len(reference_token_ids(COUNTING_TOKENIZER, text)),
        )
        for i, text in rows
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_token_count_query(spark, sample_dir):
    rows = collect_by_doc_id(token_counts(spark, sample_dir))
    for document in read_sample_rows(sample_dir, "documents"):
        n_tokens = len(reference_token_ids(COUNTING_TOKENIZER, document["text"]))
        row = rows[document["doc_id"]]
        assert (row["n_tokens"], row["over_limit"]) == (n_tokens, n_tokens > 1024)


@given(st.integers(1, 40), st.lists(st.tuples(st.integers(1, 40), st.integers(0, 12))))
def test_best_fit_bin_selection_matches_linear_scan(capacity, runs):
    packer, free_space = BestFitPacker(capacity), []
    for size, count in ((min(size, capacity), count) for size, count in runs):
        placements = [
            (bin_id, offset + item * size)
            for first_bin, n_bins, per_bin, offset in packer.place(size, count)
            for bin_id in range(first_bin, first_bin + n_bins)
            for item in range(per_bin)
        ]
        assert len(placements) == count
        for bin_id, offset in placements:
            best_fit_space = min(
                (space for space in free_space if space >= size), default=capacity
            )
            free_space += [capacity] * (best_fit_space == capacity)
            assert free_space[bin_id] == best_fit_space == capacity - offset
            free_space[bin_id] -= size


def test_placement_count_stays_small_for_a_trillion_items():
    packer = BestFitPacker(2048)
    rng = random.Random(1)
    assert (
        sum(
            len(packer.place(size, rng.randrange(10**9))) for size in range(2048, 0, -1)
        )
        < 100_000
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, *SPECIAL_TOKEN_TEXTS, "a " * 63, "a " * 64, "a " * 127]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, texts),
        tokenizer_path(PACKING_TOKENIZER),
        capacity=64,
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == {
        i: [*reference_token_ids(PACKING_TOKENIZER, text), 0]
        for i, text in enumerate(texts)
    }


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, *range(50)]), rng.randint(1, 60), "mine", 1)
        for _ in range(3000)
    ]
    pieces_df = create_df(
        spark, rows, "doc_id bigint, length bigint, offset string, group int"
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(pieces_df.repartition(n), capacity=100) for n in (1, 5)
    )
    packed_rows = single_partition_df.toArrow().to_pylist()
    assert len(packed_rows) == len(rows) and {row["group"] for row in packed_rows} == {
        1
    }
    assert (
        assert_contiguous_sequences(packed_rows, 100)
        <= 1.01 * sum(row[1] for row in rows) / 100
    )
    assert Counter(single_partition_df.collect()) == Counter(
        multi_partition_df.collect()
    )


def test_packing_matches_global_best_fit_with_skewed_lengths_and_map_column(spark):
    rng = random.Random(3)
    lengths = [
        rng.choice([37, rng.randint(1, 100), rng.randint(1, 100)])
        for _ in range(120_000)
    ]
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(free_space, length)
        insort(
            free_space,
            (
                free_space.pop(best_fit_index)
                if best_fit_index < len(free_space)
                else 100
            )
            - length,
        )
    pieces_df = create_df(
        spark, enumerate(lengths), "doc_id bigint, length bigint"
    ).selectExpr("*", "map(1, 2) AS size")
    packed_rows = pack_pieces(pieces_df, capacity=100).toArrow().to_pylist()
    assert len(packed_rows) == len(lengths) and assert_contiguous_sequences(
        packed_rows, 100
    ) == len(free_space)


def test_text_longer_than_a_block_is_counted_and_split_without_truncation(spark):
    text = "a long text " * 360_000 + "ends"
    documents_df = create_documents_df(spark, [text])
    assert (
        count_tokens(documents_df, tokenizer_path(COUNTING_TOKENIZER)).first().n_tokens
        == 3 * 360_000 + 1
    )
    pieces = (
        tokenize_into_pieces(documents_df, tokenizer_path(PACKING_TOKENIZER))
        .toArrow()
        .sort_by("piece")
    )
    ids = np.frombuffer(b"".join(pieces["ids"].to_pylist()), "<u4")
    assert ids.tolist() == [*reference_token_ids(PACKING_TOKENIZER, text), 0]


def test_packing_query(spark, sample_dir):
    rows = packing_plan(spark, sample_dir).toArrow().to_pylist()
    expected = []
    for document in read_sample_rows(sample_dir, "documents"):
        ids = np.array(
            [*reference_token_ids(PACKING_TOKENIZER, document["text"]), 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            expected.append(
                (
                    document["doc_id"],
                    piece,
                    start,
                    len(piece_ids),
                    zlib.crc32(piece_ids),
                )
            )
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    assert (
        assert_contiguous_sequences(rows, 2048)
        <= math.ceil(sum(row["length"] for row in rows) / 2048) + 2
    )


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, [])
    assert count_tokens(empty_df, tokenizer_path(COUNTING_TOKENIZER)).collect() == []
    pieces_df = tokenize_into_pieces(empty_df, tokenizer_path(PACKING_TOKENIZER))
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []
