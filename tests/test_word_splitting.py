"""Tests for splitting fused words, checked against brute-force search and known markup boundaries."""

import math
import re
from collections import Counter
from itertools import chain

import pytest

from tests.support import run_sql, utc, write_data_folder
from tests.test_plans import get_shuffled_columns
from topicloom.functions.text import ANY_LETTER
from topicloom.operators.word_splitting import WordRules, repair_texts, split_tokens
from topicloom.plans.ingestion import fused_split_accuracy, split_fused_words
from topicloom.plans.preprocessing import repaired_vocabulary
from topicloom.plans.sql import load_sql
from topicloom.runtime import sizing


def enumerate_segmentations(token, scores):
    if not token:
        yield []
    for prefix_len in range(len(token), 0, -1):
        if token[:prefix_len] in scores:
            yield from (
                [token[:prefix_len], *rest]
                for rest in enumerate_segmentations(token[prefix_len:], scores)
            )


def brute_force_segment(token, scores):
    """Return the best segmentation and its score, breaking ties in favour of longer leading words."""
    candidates = [
        (words, sum(map(scores.get, words)))
        for words in enumerate_segmentations(token, scores)
    ]
    best_score = max((score for _, score in candidates), default=0)
    return next(
        ((words, score) for words, score in candidates if score >= best_score - 1e-9),
        ([], None),
    )


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, 0])
def test_splits_tokens_of_any_length(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    scores = spark.createDataFrame(
        [("of", -1.0), ("the", -1.0), ("often", -3.0), ("ten", -3.0)], ["word", "score"]
    )
    raw_tokens = "ofthe" * 20_000, "often", "ofx", "tenof", "tenof", "", None
    tokens = spark.createDataFrame([[token] for token in raw_tokens])
    splits = sorted(split_tokens(tokens.toDF("token"), scores).collect())
    assert splits == [
        ("ofthe" * 20_000, ["of", "the"] * 20_000, -40_000),
        ("tenof", ["ten", "of"], -4),
    ]


def test_segments_unspaced_script_using_standalone_words(spark):
    texts = ["北京，大学，生。"] * 3 + ["北京大学生", "Ünknown 大学北京!", None]
    repaired = repair_texts(
        spark.createDataFrame([*enumerate(texts)], ["doc_id", "text"]),
        WordRules(ANY_LETTER, 1),
    )
    assert sorted(repaired.filter("doc_id > 2").collect()) == [
        (3, "北京 大学 生"),
        (4, "ünknown 大学 北京"),
    ]


def test_split_accuracy_uses_markup_boundaries_of_latest_files(spark, tmp_path):
    timestamp = utc(2013, 1, 1)
    texts = ["trade peace a"] * 3 + ["TradePeace tradea"]
    raw_xml = "<CONTENT>trade<b></b>peace tra<i>de</i>peace tradepeace peace\N{NO-BREAK SPACE}trade un<b>known"
    tables = {
        "motions": [(i, f"{i}.xml", text) for i, text in enumerate(texts)],
        "motion_files": [
            (1, "a.xml", "<CONTENT>tradetrade", timestamp, timestamp),
            *[(2, "a.xml", raw_xml, timestamp, timestamp)] * 2,
        ],
    }
    data_dir = write_data_folder(tmp_path, tables)
    expected_score = pytest.approx(2 * math.log(3 / 11))
    assert sorted(split_fused_words(spark, data_dir).collect()) == [
        ("peacetrade", ["peace", "trade"], expected_score, 0, 1, 1),
        ("tradepeace", ["trade", "peace"], expected_score, 1, 3, 1),
    ]
    assert sorted(fused_split_accuracy(spark, data_dir).collect()) == [
        (2, 4, 3, 2, 0.5, 2 / 3),
        (3, 0, 1, 0, None, 0),
    ]
    vocabulary = sorted(repaired_vocabulary(spark, data_dir).collect())
    assert vocabulary == [(0, "peace", 4), (1, "trade", 4), (2, "tradea", 1)]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_query_matches_exhaustive_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def load_tokens(query):
        texts = run_sql(data_dir, query)["text"].to_pylist()
        return [
            [token.lower() for token in re.findall("[A-Za-z]+", text or "")]
            for text in texts
        ]

    motions = load_tokens("FROM motions")
    files = load_tokens(load_sql("current_motion_texts"))
    corpus_counts, file_counts, doc_freq = (
        Counter(chain(*docs)) for docs in (motions, files, map(set, motions))
    )
    scores = {
        word: math.log(n / corpus_counts.total())
        for word, n in corpus_counts.items()
        if len(word) > 1 and doc_freq[word] >= 3
    }
    segmentations = {
        token: brute_force_segment(token, scores)
        for token in corpus_counts | file_counts
    }
    assert sorted(row[:5] for row in split_fused_words(spark, data_dir).collect()) == [
        (token, words, pytest.approx(score), corpus_counts[token], file_counts[token])
        for token, (words, score) in sorted(segmentations.items())
        if len(words) > 1
    ]


def test_repairs_texts_without_shuffling_tokens_when_broadcast_is_disabled(
    spark, monkeypatch
):
    texts = ["trade peace"] * 3 + [
        "TradePeace or peacetrade, tradepeace",
        "unknown",
        "",
        None,
    ]
    corpus = spark.createDataFrame(
        [(*row, None) for row in enumerate(texts)], "doc_id int, text string, year int"
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    repaired = repair_texts(corpus)
    expected = ["trade peace"] * 3 + [
        "trade peace or peace trade trade peace",
        "unknown",
    ]
    assert not [
        columns for columns in get_shuffled_columns(repaired) if "pos" in columns
    ]
    assert sorted(repaired.collect()) == [
        (i, None, text) for i, text in enumerate(expected)
    ]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SIEVE_WORDS", 100)
    df = spark.range(20_000).selectExpr("id", "string(id) AS piece")
    retained_ids = {
        row.id
        for row in sizing.bloom_prefilter(df, df.filter("id < 500"), "piece").collect()
    }
    assert set(range(500)) <= retained_ids and len(retained_ids) < 1_000
