from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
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
from topicloom.llm.decontamination import drop_contaminated, find_contamination
from topicloom.llm.kernels.suffix_array import Shard, build_suffix_array
from topicloom.llm.kernels.words import ALPHANUMERIC, split_words
from topicloom.llm.queries import benchmark_overlap

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_maximal_matches(
    text: str | None, items: list[tuple], window: int
) -> set[tuple]:
    words, matches = tokenize_words(text), set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                if (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                ):
                    continue
                pairs = list(
                    zip(words[start : start + len(item_words)], item_words[item_start:])
                )
                length = next(
                    (i for i, (a, b) in enumerate(pairs) if a != b), len(pairs)
                )
                if length >= min(window, len(item_words)):
                    matches.add(
                        (
                            start,
                            length,
                            None if item_id is None else str(item_id),
                            item_start,
                        )
                    )
    return matches


@given(st.lists(st.integers(0, 2), min_size=3, max_size=80))
def test_suffix_array_sorts_all_suffixes(symbols):
    text = [*symbols, 3]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_contamination_matches_brute_force_with_single_or_multiple_blocks(
    spark, block_bytes
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices(["a", "B,", "é"], k=rng.randrange(40)))
            for _ in range(80)
        ),
    ]
    items = list(
        enumerate(
            " ".join(rng.choices(["A", "b", "é"], k=rng.randint(3, 12)))
            for _ in range(15)
        )
    )
    items += [
        (20, None),
        (21, "..."),
        (22, "one TWO"),
        (None, "line line"),
        (23, "spam " * 8),
        items[0],
        (0, "one"),
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_df(spark, items, ITEMS_SCHEMA),
        window=5,
        block_bytes=block_bytes,
    )
    rows = collect_by_doc_id(result_df)
    for doc_id, text in enumerate(texts):
        row, expected = rows[doc_id], find_maximal_matches(text, items, 5)
        matches_per_item = filter(
            None, (find_maximal_matches(text, [item], 5) for item in items)
        )
        longest_matches = {
            min(matches, key=lambda match: (-match[1], match[0], match[3]))
            for matches in matches_per_item
        }
        assert {tuple(match.values()) for match in row["matches"]} == longest_matches
        assert row["n_words"] == len(tokenize_words(text))
        assert row["n_hit"] == len(
            {start + i for start, length, _, _ in expected for i in range(length)}
        )
        assert row["longest_match"] == max(
            (length for _, length, _, _ in expected), default=0
        )
        assert row["item_ids"] == sorted(
            {item_id for _, _, item_id, _ in expected} - {None}
        )


def test_finds_match_at_end_of_text_longer_than_shard(spark):
    rng = random.Random(2)
    item = random_text(rng, 12)
    first_half = " ".join(item.split()[:6])
    second_half = " ".join(item.split()[6:])
    documents_df = create_documents_df(
        spark, [first_half, second_half, random_text(rng, 500_000) + " " + item]
    ).coalesce(1)
    rows = collect_by_doc_id(
        find_contamination(
            documents_df, create_df(spark, [(1, item)], ITEMS_SCHEMA)
        ).drop("text")
    )
    assert [rows[doc_id]["n_hit"] for doc_id in range(3)] == [0, 0, 12]
    assert rows[2]["matches"][0]["start"] == 500_000


def test_memory_is_bounded_when_document_repeats_header_shared_by_all_items(spark):
    header = "answer the following question with one of the four given letters"
    items = [(item_id, f"{header} q{item_id}") for item_id in range(2_000)]
    document_text = f"{header} filler " * 2_000 + f"{header} q7"
    shard, queries = (
        split_words(pa.array(texts), ALPHANUMERIC)
        for texts in ([document_text], [text for _, text in items])
    )
    tracemalloc.start()
    Shard(shard).matches(queries, 10)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 200 * (len(shard.ids) + len(queries.ids))

    row = find_contamination(
        create_documents_df(spark, [document_text]),
        create_df(spark, items, ITEMS_SCHEMA),
    ).first()
    assert (row.n_hit, len(row.matches), len(row.item_ids), row.longest_match) == (
        2_001 * 11 + 1,
        2_000,
        2_000,
        12,
    )


def test_query_matches_ngram_index_lookup(spark, corpus_dir):
    ngram_index = {}
    for item in read_sample_rows(corpus_dir, "benchmark"):
        words = tokenize_words(item["text"])
        for start in range(len(words) - 9):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(
                str(item["item_id"])
            )
    rows = collect_by_doc_id(benchmark_overlap(spark, corpus_dir))
    for document in read_sample_rows(corpus_dir, "documents"):
        words, row = tokenize_words(document["text"]), rows[document["doc_id"]]
        hits = {
            i: ngram_index[key]
            for i in range(len(words))
            if (key := tuple(words[i : i + 10])) in ngram_index
        }
        item_ids = sorted(set().union(*hits.values()))
        assert (row["n_hit"], row["n_items"]) == (
            len({i + j for i in hits for j in range(10)}),
            len(item_ids),
        )
        assert (
            row["items_sha256"]
            == hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        )
    assert any(row["contaminated"] for row in rows.values())


def test_drop_contaminated_preserves_duplicate_rows_and_conflicting_columns(spark):
    documents_df = create_df(
        spark, [(1, "clean"), (1, "clean"), (None, None), (2, "a Secret answer")]
    )
    documents_df = documents_df.withColumns({"matches": lit("mine"), "row": lit(1)})
    clean_df = drop_contaminated(
        documents_df, create_df(spark, [(1, "secret answer")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns
    assert sorted(map(tuple, clean_df.collect()), key=str) == [
        *[(1, "clean", "mine", 1)] * 2,
        (None, None, "mine", 1),
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, ["text", None]),
            create_df(spark, [], ITEMS_SCHEMA),
        ).count()
        == 2
    )
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_df(spark, [(1, "text")], ITEMS_SCHEMA),
        ).collect()
        == []
    )
