"""Tests for phrase counting and merging against brute force, and for recovering known phrases as topic terms."""

import math
import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import run_sql
from topicloom.kernels.agglomeration import find_merged_positions, find_unit_starts
from topicloom.kernels.sequences import normalize_texts
from topicloom.operators.phrases import (
    PhraseRules,
    frequent_sequences,
    learn_phrases,
    merge_phrases,
)
from topicloom.plans.preprocessing import merge_significant_phrases
from topicloom.plans.sql import load_sql
from topicloom.runtime import sizing


def count_ngrams(documents, max_terms=5):
    sizes = range(1, max_terms + 1)
    spans = (
        (terms, pos, pos + n)
        for terms in documents
        for n in sizes
        for pos in range(len(terms) - n + 1)
    )
    return Counter(tuple(terms[start:end]) for terms, start, end in spans)


def reference_merge(terms, score_fn, threshold):
    """Greedily merge the highest-scoring adjacent pair, rescoring all pairs after each merge."""
    units = [(term,) for term in terms]
    while (
        max(scores := [score_fn(a, b) for a, b in pairwise(units)], default=0)
        >= threshold
    ):
        best_score = max(scores)
        pos = next(i for i, score in enumerate(scores) if score >= best_score - 1e-9)
        units[pos : pos + 2] = [units[pos] + units[pos + 1]]
    return units


def brute_force_segment(documents, rules=PhraseRules()):
    freq = count_ngrams(documents, rules.max_terms)
    n_tokens = sum(map(len, documents))

    def t_score(a, b):
        return (
            (freq[a + b] - freq[a] * freq[b] / n_tokens) / math.sqrt(freq[a + b])
            if len(a + b) <= rules.max_terms
            else 0
        )

    return [
        [" ".join(unit) for unit in reference_merge(terms, t_score, rules.threshold)]
        for terms in documents
    ]


def create_terms_df(spark, documents):
    return spark.createDataFrame(
        [*enumerate(map(" ".join, documents))], "doc_id bigint, terms string"
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(8)
    fragments = ["a b", "b c", "a b c d e f g", "x x x", "c d", *"abcdefghijklmnopq"]
    random_docs = [
        " ".join(rng.choices(fragments, k=rng.randint(1, 25))).split()
        for _ in range(150)
    ]
    return [*random_docs, [], ["a"], ["x"] * 60, *[["u", "v"]] * 17, *[["y", "z"]] * 16]


@given(st.integers(0, 14), st.randoms())
def test_near_ties_merge_leftmost_pair_first(length, rng):
    choices = 1, 5, 5 + 6e-10, 5 + 12e-10, 7
    spans = (
        (start, end)
        for start in range(length)
        for end in range(start + 2, min(start + 5, length) + 1)
    )
    phrases = {
        (start, end): rng.choices(choices, k=end - start - 1) for start, end in spans
    }
    units = reference_merge(
        range(length),
        lambda a, b: phrases.get((a[0], b[-1] + 1), [0] * 9)[len(a) - 1],
        4,
    )
    assert find_merged_positions(phrases, 4) == set(range(1, length)) - set(
        accumulate(map(len, units))
    )


@pytest.mark.parametrize(
    "choices",
    [
        range(1, 1000),
        (1, 5, 6, 7),
        (1, 5, 5 + 6e-10, 5 + 12e-10, 7),
        (*range(30), 9 + 6e-10, 9 + 12e-10),
        (5,),
    ],
)
def test_vectorized_merge_matches_sequential_merge(choices):
    rng = random.Random(3)
    for _ in range(150):
        lengths, max_terms = rng.choices([0, 1, 2, 9, 30, 120], k=3), rng.randint(2, 6)
        phrases, expected = {}, set()
        for doc_start, doc_end in pairwise([0, *accumulate(lengths)]):
            spans = (
                (pos, end)
                for pos in range(doc_start, doc_end)
                for end in range(pos + 2, min(pos + max_terms, doc_end) + 1)
            )
            doc_phrases = {
                (pos, end): rng.choices(choices, k=end - pos - 1)
                for pos, end in spans
                if rng.random() < 0.9
            }
            phrases, expected = phrases | doc_phrases, expected | find_merged_positions(
                doc_phrases, 4
            )
        starts, ends = np.array([*phrases], int).reshape(-1, 2).T
        scores = np.array(
            [score for split_scores in phrases.values() for score in split_scores],
            float,
        )
        assert (
            set(
                np.flatnonzero(
                    ~find_unit_starts(
                        np.array(lengths), starts, ends - starts - 1, scores, 4
                    )
                )
            )
            == expected
        )


@given(st.lists(st.text("abAB \n1é\u212a", max_size=20), min_size=1, max_size=5))
def test_normalize_texts_tokenizes_and_applies_rewrites(texts):
    rewrites = {"ab": None, "aa": "ab"}
    table = pa.table(
        {"token": [*rewrites, "ab"], "term": [*rewrites.values(), "unused"]}
    )
    token_lists = (
        [token.lower() for token in re.findall("[A-Za-z]{2,}", text)] for text in texts
    )
    expected = [
        " ".join(filter(None, (rewrites.get(token, token) for token in tokens)))
        for tokens in token_lists
    ]
    assert (
        normalize_texts(pa.array(["sliced off", *texts])[1:], 2, table).to_pylist()
        == expected
    )


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_ngram_counts_and_segmentation_match_brute_force(
    spark, documents, monkeypatch, as_if_huge
):
    if as_if_huge:
        monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
        monkeypatch.setattr("topicloom.operators.phrases.MOST_FILTER_WORDS", 1)
        monkeypatch.setattr("topicloom.operators.phrases.BLOCK_BYTES", 300)
        monkeypatch.setattr("topicloom.operators.phrases.SHARED_PHRASE_BYTES", 0)
    terms_df = create_terms_df(spark, documents)
    counts = count_ngrams(documents)
    expected = brute_force_segment(documents)
    frequent_ngrams = sorted(
        (" ".join(terms), len(terms), n) for terms, n in counts.items() if n >= 5
    )
    assert sorted(frequent_sequences(terms_df, 5, 5).collect()) == frequent_ngrams

    actual = sorted(merge_phrases(terms_df, learn_phrases(terms_df)).collect())
    assert actual == [
        (i, units, sum(" " in unit for unit in units))
        for i, units in enumerate(expected)
    ]
    assert (
        ["u v"] in expected
        and ["y", "z"] in expected
        and any(u.count(" ") > 2 for units in expected for u in units)
    )


def test_ngrams_with_hash_collisions_are_counted_separately(spark):
    # The hash uses only the first and last eight letters of a term, so these two terms collide.
    term_a, term_b = (f"{'a' * 8}{middle}{'z' * 8}" for middle in "mn")
    documents = (
        [[term_a, "tax"]] * 3
        + [[term_b, "tax"]] * 3
        + [[term_a, "law"]] * 5
        + [[term_b, "law"]]
    )
    counts_df = frequent_sequences(create_terms_df(spark, documents), 2, 5).filter(
        "n_terms = 2"
    )
    assert counts_df.collect() == [(f"{term_a} law", 2, 5)]


def test_small_phrase_table_is_applied_without_shuffle(spark, documents):
    phrases_df = spark.createDataFrame(
        [("u v", [9.0])], "phrase string, scores array<double>"
    )
    merged_df = merge_phrases(create_terms_df(spark, documents), phrases_df)
    assert sum(row.n_phrases for row in merged_df.collect()) == 17
    assert "Exchange" not in merged_df._jdf.queryExecution().executedPlan().toString()


def spy_on_row_counts(monkeypatch, kind, method):
    """Patch a DataFrame method and return a list that records the row count of each DataFrame it is called on."""
    row_counts, original = [], getattr(kind, method)
    monkeypatch.setattr(
        kind,
        method,
        lambda df, *args: row_counts.append(df.count()) or original(df, *args),
    )
    return row_counts


def test_ngrams_are_not_shuffled_as_individual_rows(spark, monkeypatch):
    terms_df = create_terms_df(spark, [[f"w{pos}" for pos in range(3_000)]] * 2)
    group_by_row_counts = spy_on_row_counts(monkeypatch, type(terms_df), "groupBy")
    assert [row.n for row in frequent_sequences(terms_df, 3, 2).collect()] == [2] * (
        3_000 + 2_999 + 2_998
    )
    assert group_by_row_counts[0] < 100 and group_by_row_counts[-1] < 100


def test_large_phrase_table_is_not_joined_to_every_occurrence(spark, monkeypatch):
    monkeypatch.setattr("topicloom.operators.phrases.SHARED_PHRASE_BYTES", 0)
    phrases_df = spark.createDataFrame(
        [("u v", [9.0])], "phrase string, scores array<double>"
    )
    join_row_counts = spy_on_row_counts(monkeypatch, type(phrases_df), "join")
    for texts, expected in ([["u", "v"] * 100] * 50, [["u v"] * 100] * 50), (
        [["other"], []],
        [["other"], []],
    ):
        assert [
            row.units
            for row in sorted(
                merge_phrases(create_terms_df(spark, texts), phrases_df).collect()
            )
        ] == expected
    assert max(join_row_counts) < 10


def test_learned_phrases_apply_to_long_unseen_documents(spark, documents):
    phrases_df = learn_phrases(create_terms_df(spark, documents))
    (row,) = merge_phrases(
        create_terms_df(spark, [["new", "u", "v"] * 100_000]), phrases_df
    ).collect()
    assert row.units == ["new", "u v"] * 100_000


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_query_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = f"""WITH corpus AS (FROM documents), {load_sql("shared/terms")}
        SELECT doc_id, coalesce(list(term ORDER BY pos) FILTER (term IS NOT NULL), []) AS terms
        FROM corpus LEFT JOIN terms USING (doc_id) GROUP BY doc_id"""
    doc_ids, documents = run_sql(data_dir, statement).to_pydict().values()
    actual = {
        row.doc_id: row.units
        for row in merge_significant_phrases(spark, data_dir).collect()
    }
    assert actual == dict(zip(doc_ids, brute_force_segment(documents)))
