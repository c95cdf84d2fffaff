"""Tests that coherence confidence intervals match a brute-force bootstrap with the same weights."""

import math
import random
from itertools import combinations
from statistics import fmean, stdev

import numpy as np
import pytest
from topicloom.operators import bootstrap
from topicloom.operators.bootstrap import (
    compare_lists,
    poisson_weights,
    umass_intervals,
)
from topicloom.operators.word_lists import WordLists

TERM_LISTS = [
    [*"abcde"],
    [*"abcde"],
    [*"edcba"],
    ["rare", "a", "absent"],
    ["a", None, "a", "b"],
    ["absent", "a"],
    [],
    None,
]


def brute_force_bootstrap(words, documents, weights):
    def pair_scores(counts):
        resample = [doc for doc, count in zip(documents, counts) for _ in range(count)]
        for a, b in combinations(dict.fromkeys(filter(None, words or [])), 2):
            if docs_with_a := [doc for doc in resample if a in doc]:
                yield math.log(
                    (sum(b in doc for doc in docs_with_a) + 1) / len(docs_with_a)
                )

    observed = [*pair_scores([1] * len(documents))]
    scores = sorted(sum(pair_scores(counts)) for counts in weights.T)
    return len(observed), sum(observed), scores[24], scores[-25], stdev(scores)


def mean_pair_score(words, documents, counts):
    resample = [doc for doc, count in zip(documents, counts) for _ in range(count)]
    pairs = combinations(dict.fromkeys(filter(None, words or [])), 2)
    doc_freqs = [
        (
            sum(a in doc for doc in resample),
            sum(a in doc and b in doc for doc in resample),
        )
        for a, b in pairs
    ]
    scores = [
        math.log((n_both + 1) / n_first) for n_first, n_both in doc_freqs if n_first
    ]
    return round(fmean(scores), 10) if scores else None


def reference_comparison(documents, weights):
    scores = [
        [mean_pair_score(words, documents, counts) for counts in weights.T]
        for words in TERM_LISTS
    ]
    order = sorted(
        (i for i in range(len(TERM_LISTS)) if scores[i][0] is not None),
        key=lambda i: -scores[i][0],
    )
    for rank, (list_id, next_id) in enumerate(zip(order, order[1:]), 1):
        observed_diff, *diffs = (
            a - b
            for a, b in zip(scores[list_id], scores[next_id])
            if None not in (a, b)
        )
        diffs, n_tail = sorted(diffs), max(1, round(len(diffs) * (1 - 0.95) / 2))
        win_rate = fmean(diff > 0 for diff in diffs)
        yield rank, list_id, scores[list_id][0], next_id, observed_diff, diffs[
            n_tail - 1
        ], diffs[-n_tail], win_rate
    yield len(order), order[-1], scores[order[-1]][0], None, None, None, None, None


def test_weights_are_independent_poisson_counts():
    weights = poisson_weights(np.arange(-500, 500) * 2**40, 1_000, seed=1)[:, 1:]
    frequencies = np.bincount(weights.ravel())[:6] / weights.size
    assert frequencies == pytest.approx(
        [1 / math.e / math.factorial(count) for count in range(6)], abs=0.002
    )
    for matrix in (weights, weights.T):
        assert np.abs(np.corrcoef(matrix) - np.eye(1_000)).max() < 0.2
    assert (poisson_weights(np.arange(1), 1_000, seed=2)[0, 1:] != weights[500]).any()


def test_intervals_match_brute_force_regardless_of_partitioning(spark, monkeypatch):
    rng = random.Random(6)
    doc_ids = np.array([rng.randrange(-(2**62), 2**62) for _ in range(40)])
    documents = [rng.choices("abcdef", k=rng.randint(0, 5)) for _ in doc_ids[1:]] + [
        ["rare"]
    ]
    rows = [
        (doc_id, term)
        for doc_id, terms in zip(doc_ids.tolist(), documents)
        for term in terms
    ]
    occurrences_df = spark.createDataFrame(rows, "doc_id bigint, term string")
    lists_df = spark.createDataFrame(
        [*enumerate(TERM_LISTS)], "list_id bigint, words array<string>"
    )

    actual = sorted(
        umass_intervals(
            occurrences_df, WordLists(lists_df, is_small=True), seed=7
        ).collect()
    )
    weights = poisson_weights(doc_ids, 1_000, seed=7)[:, 1:]
    assert [row[1:] for row in actual] == [
        pytest.approx(brute_force_bootstrap(words, documents, weights))
        for words in TERM_LISTS
    ]
    assert actual[0][1:] == actual[1][1:]

    monkeypatch.setattr(bootstrap, "WEIGHT_CELLS", 17_000)
    monkeypatch.setattr(bootstrap, "SUM_CELLS", 1)
    repartitioned_df = umass_intervals(
        occurrences_df.repartition(7), WordLists(lists_df, is_small=False), seed=7
    )
    assert sorted(repartitioned_df.collect()) == actual


def test_score_differences_match_brute_force_paired_bootstrap(spark):
    rng = random.Random(8)
    documents = [rng.choices("abcdef", k=rng.randint(0, 5)) for _ in range(39)] + [
        ["rare"]
    ]
    rows = [(doc_id, term) for doc_id, terms in enumerate(documents) for term in terms]
    occurrences_df = spark.createDataFrame(rows, "doc_id bigint, term string")
    lists = WordLists(
        spark.createDataFrame(
            [*enumerate(TERM_LISTS)], "list_id bigint, words array<string>"
        ),
        is_small=True,
    )

    actual = sorted(
        compare_lists(occurrences_df, lists, resamples=200, seed=7).collect()
    )
    expected = reference_comparison(
        documents, poisson_weights(np.arange(40), 200, seed=7)
    )
    assert [*map(tuple, actual)] == [pytest.approx(row, abs=1e-9) for row in expected]
    assert [row[3:] for row in actual if row.list_id == 0] == [(1, 0, 0, 0, 0)]
