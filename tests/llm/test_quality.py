from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_df,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from topicloom.llm.quality import assess_quality, drop_low_quality, fit_quality_model
from topicloom.llm.queries import quality_verdicts

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TOKEN_PATTERN = re.compile(
    r"[0-9A-Za-z\x80-\U0010ffff]+|[^0-9A-Za-z\x80-\U0010ffff\x20\x09-\x0D]+"
)


def reference_base_metrics(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + j
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def ngrams(text: str | None) -> list:
    tokens = TOKEN_PATTERN.findall(text or "")
    return [*tokens, *zip(tokens, tokens[1:])]


def test_base_metrics_match_reference(spark):
    rng = random.Random(1)
    boundary_texts = [
        "a b c d e " * 2 + random_text(rng, n_filler_words)
        for n_filler_words in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *("".join(rng.choices("ab \n#", k=rng.randrange(400))) for _ in range(200)),
    ]
    documents_df = create_documents_df(spark, texts)
    rows = collect_by_doc_id(
        assess_quality(documents_df, fit_quality_model(documents_df, documents_df))
    )
    for doc_id, text in enumerate(texts):
        assert reference_base_metrics(text).items() <= rows[doc_id].items()
        assert rows[doc_id]["kept"] != rows[doc_id]["base_failed"]
    assert [reference_base_metrics(text)["base_failed"] for text in boundary_texts] == [
        True,
        False,
    ]


def test_score_equals_mean_log_ratio_of_unhashed_ngrams(spark):
    texts = [
        "the cat sat, the dog ran",
        "the dog sat down.",
        "BUY!! NOW!! the cat",
        None,
        "$$$ $$$ $$$",
    ]
    raw_counts, trusted_counts = (
        Counter(g for text in corpus for g in ngrams(text))
        for corpus in (texts, texts[:2])
    )
    model = fit_quality_model(
        create_documents_df(spark, texts),
        create_documents_df(spark, texts[:2]),
        buckets=1 << 22,
    )
    rows = collect_by_doc_id(assess_quality(create_documents_df(spark, texts), model))
    for doc_id, text in enumerate(texts):
        log_ratios = [
            math.log(
                (trusted_counts[g] + 1)
                / (raw_counts[g] * trusted_counts.total() / raw_counts.total() + 1)
            )
            for g in ngrams(text)
        ]
        assert rows[doc_id]["log_ratio"] == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1)
        )


def test_rejects_low_quality_documents_in_held_out_set(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(corpus_dir, "documents")
    }
    is_high_quality = {
        row["doc_id"]: row["quality"] == 1
        for row in read_sample_rows(corpus_dir, "labels")
    }
    documents_df = create_df(spark, texts.items())
    trusted_df = create_df(
        spark,
        [
            (doc_id, texts[doc_id])
            for doc_id in is_high_quality
            if is_high_quality[doc_id] and doc_id % 2
        ],
    )
    rows = collect_by_doc_id(
        assess_quality(documents_df, fit_quality_model(documents_df, trusted_df))
    )
    held_out_ids = [
        doc_id
        for doc_id in is_high_quality
        if doc_id % 2 == 0 and not rows[doc_id]["base_failed"]
    ]
    assert sum(not is_high_quality[doc_id] for doc_id in held_out_ids) >= 10
    assert sum(
        rows[doc_id]["kept"] == is_high_quality[doc_id] for doc_id in held_out_ids
    ) >= 0.98 * len(held_out_ids)


def test_query_computes_metrics_for_every_document(spark, sample_dir):
    rows = collect_by_doc_id(quality_verdicts(spark, sample_dir))
    for document in read_sample_rows(sample_dir, "documents"):
        assert (
            reference_base_metrics(document["text"]).items()
            <= rows.pop(document["doc_id"]).items()
        )
    assert not rows


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = random_text(random.Random(2), 30)
    documents_df = create_df(spark, [(1, text), (1, text), (None, text), (2, None)])
    documents_df = documents_df.withColumns(
        {"kept": lit("mine"), "row": lit(7), "a.b": lit(8)}
    )
    model = fit_quality_model(documents_df, documents_df)
    assert sorted(
        row.kept for row in assess_quality(documents_df, model).collect()
    ) == [False, True, True, True]
    filtered_df = drop_low_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert [row[1:] for row in filtered_df.collect()] == [(text, "mine", 7, 8)] * 3


def test_text_longer_than_a_block_is_not_truncated(spark):
    documents_df = create_documents_df(
        spark, [" ".join(map(str, range(700_000))) + " 0 1 2 3 4 #"]
    )
    row = (
        assess_quality(documents_df, fit_quality_model(documents_df, documents_df))
        .drop("text")
        .first()
    )
    assert (row.n_words, row.n_repeat_words, row.n_symbols) == (700_006, 10, 1)


def test_falls_back_to_base_rules_when_training_tables_are_empty(spark):
    empty_df = create_documents_df(spark, [])
    documents_df = create_documents_df(
        spark, [random_text(random.Random(3), 30), "short"]
    )
    assert assess_quality(empty_df, fit_quality_model(empty_df, empty_df)).count() == 0
    for model in (
        fit_quality_model(documents_df, empty_df),
        fit_quality_model(empty_df, documents_df),
    ):
        assert [
            row.doc_id for row in drop_low_quality(documents_df, model).collect()
        ] == [0]
