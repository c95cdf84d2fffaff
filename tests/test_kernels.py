"""Tests for the NumPy kernels against brute-force implementations. None of them requires Spark."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from topicloom.kernels import dirichlet, ragged
from topicloom.kernels.gibbs import Chain, GibbsBlock
from topicloom.kernels.matching import solve_assignment
from topicloom.kernels.mixture import CellBlock
from topicloom.kernels.nearest import (
    build_tree,
    assign_to_leaves,
    find_nearest_neighbours,
)

N_TERMS, N_TOPICS = 6, 3
tokens = st.tuples(st.integers(0, N_TERMS - 1), st.integers(0, N_TOPICS - 1))
corpora = st.lists(st.lists(tokens, min_size=1, max_size=25), min_size=1, max_size=30)
short_lists = st.lists(st.integers(0, 9), min_size=1, max_size=8)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def make_gibbs_block(documents):
    batch = pa.record_batch(
        {
            "doc_id": range(len(documents)),
            "segment": [0] * len(documents),
            "is_chunk": [False] * len(documents),
            "term_ids": [[term for term, _ in document] for document in documents],
            "topics": [[topic for _, topic in document] for document in documents],
        }
    )
    block = GibbsBlock.pack(batch, ["topics"])
    token_keys = list(
        zip(
            block.doc_ids[block.rows].tolist(),
            ragged.parent_indices(block.widths).tolist(),
        )
    )
    return block, token_keys


def reference_sweep(documents, chain, uniforms):
    alpha, beta = chain.priors
    assignments = {}
    for doc_id, document in enumerate(documents):
        term_topic = Counter(token for doc in documents for token in doc)
        doc_topic = Counter(topic for _, topic in document)
        for pos, (term, topic) in enumerate(document):
            term_topic[term, topic] -= 1
            doc_topic[topic] -= 1
            weights = [
                (doc_topic[t] + alpha)
                * (term_topic[term, t] + beta)
                / (sum(term_topic[w, t] for w in range(N_TERMS)) + N_TERMS * beta)
                for t in range(N_TOPICS)
            ]
            topic = assignments[doc_id, pos] = int(
                np.searchsorted(
                    np.cumsum(weights), uniforms[doc_id, pos] * sum(weights)
                )
            )
            term_topic[term, topic] += 1
            doc_topic[topic] += 1
    return assignments


@deterministic_settings
@given(corpora)
def test_gibbs_sweep_matches_reference(documents):
    chain = Chain(N_TOPICS, alpha=0.3, beta=0.05)
    block, token_keys = make_gibbs_block(documents)
    counts = np.zeros((N_TOPICS, N_TERMS))
    block.add_counts(0, counts)

    assignments = block.sweep(0, chain, counts, 1)

    uniforms = dict(zip(token_keys, block.uniforms(chain.seed, 1)))
    assert dict(zip(token_keys, assignments.tolist())) == reference_sweep(
        documents, chain, uniforms
    )


def test_random_numbers_are_uniform_and_uncorrelated_across_seeds_and_sweeps():
    block, _ = make_gibbs_block([[(0, 0)] * 200] * 200)
    streams = [
        block.uniforms(seed, sweep) for seed, sweep in [(1, 1), (1, 2), (2, 1), (-1, 1)]
    ]
    for samples in streams:
        assert np.abs(np.bincount((samples * 10).astype(int)) - 4_000).max() < 250
    correlations = np.corrcoef(
        [*streams, np.roll(streams[0], 1), np.roll(streams[0], 200)]
    )
    assert np.abs(correlations - np.eye(6)).max() < 0.02


@pytest.mark.parametrize("arguments", [{"topics": 0}, {"alpha": 0.0}, {"beta": -1.0}])
def test_chain_rejects_invalid_hyperparameters(arguments):
    with pytest.raises(ValueError):
        Chain(**arguments)


@deterministic_settings
@given(corpora)
def test_inferred_topic_proportions_match_reference_update_rule(documents):
    emission = np.random.default_rng(0).dirichlet(np.ones(N_TERMS), N_TOPICS)
    bags = [[term for term, _ in document] for document in documents]
    block = CellBlock.from_bags(pa.array(bags))

    inferred = block.infer(emission[:, block.terms], 0.1, 4)

    for bag, actual in zip(bags, inferred.T):
        proportions = np.full(N_TOPICS, 1 / N_TOPICS)
        for _ in range(4):
            soft_counts = sum(
                proportions * emission[:, term] / (proportions @ emission[:, term])
                for term in bag
            )
            proportions = (0.1 + soft_counts) / (len(bag) + 0.1 * N_TOPICS)
        assert actual == pytest.approx(proportions)


@deterministic_settings
@given(st.lists(st.lists(short_lists, max_size=6), max_size=5), st.integers(1, 20))
def test_rebatching_preserves_rows_and_limits_batch_size(groups, batch_size):
    batches = [
        pa.record_batch({"values": pa.array(rows, pa.list_(pa.int32()))})
        for rows in groups
    ]
    rebatched = [
        batch["values"].to_pylist()
        for batch in ragged.rebatch_by_values(batches, "values", batch_size)
    ]
    assert sum(rebatched, []) == sum(groups, [])
    assert all(rows and sum(map(len, rows[:-1])) < batch_size for rows in rebatched)


@deterministic_settings
@given(st.integers(1, 6), st.integers(0, 10_000))
def test_solve_assignment_finds_optimal_matching(size, seed):
    gains = np.random.default_rng(seed).integers(0, 5, (size, size))
    assignment = solve_assignment(gains)
    assert sorted(assignment) == list(range(size))
    max_gain = max(
        gains[range(size), order].sum() for order in permutations(range(size))
    )
    assert gains[range(size), assignment].sum() == max_gain


def test_polygamma_functions_at_known_points():
    points = np.array([1.0, 0.5])
    assert dirichlet.digamma(points) == pytest.approx(
        [-np.euler_gamma, -np.euler_gamma - math.log(4)], 1e-13
    )
    assert dirichlet.trigamma(points) == pytest.approx(
        [math.pi**2 / 6, math.pi**2 / 2], 1e-12
    )


def fit_priors_from_counts(counts):
    with_totals = np.column_stack([counts, counts.sum(axis=1)])
    histogram = Counter(
        (column, n) for row in with_totals.tolist() for column, n in enumerate(row) if n
    )
    columns, sizes = np.array(list(histogram)).T
    return dirichlet.fit_priors(columns, sizes, np.array(list(histogram.values())))


@pytest.mark.parametrize(
    "truth", [[0.02, 0.05, 0.3], [1.0, 2.0, 0.5, 4.0], [40.0, 90.0]]
)
def test_priors_maximize_the_likelihood(truth):
    rng = np.random.default_rng(3)
    counts = rng.multinomial(rng.integers(1, 400, 2_000), rng.dirichlet(truth, 2_000))

    priors = fit_priors_from_counts(counts)

    def sum_digamma_diffs(prior, sizes):
        return sum((1 / (prior + np.arange(size))).sum() for size in sizes)

    assert priors == pytest.approx(truth, rel=0.2)
    for prior, column in zip(priors, counts.T):
        assert sum_digamma_diffs(prior, column) == pytest.approx(
            sum_digamma_diffs(priors.sum(), counts.sum(axis=1)), rel=1e-10
        )


@pytest.mark.parametrize(
    "counts",
    [[[5], [7]], [[4, 0], [0, 9]], [[5, 5], [5, 5]], [[1, 0], [0, 1]], [[3, 8]]],
)
def test_priors_stay_finite_when_likelihood_has_no_maximum(counts):
    priors = fit_priors_from_counts(np.array(counts))
    assert np.isfinite(priors).all() and (priors > 0).all()


def random_unit_vectors(count, copies):
    rng = np.random.default_rng(5)
    vectors = np.sqrt(rng.multinomial(40, rng.dirichlet(np.full(6, 0.3), count)) / 40)
    vectors[:copies] = vectors[0]
    return np.column_stack([vectors, rng.random(count) * 1e-6])


def test_tree_search_finds_exact_nearest_neighbours():
    points = random_unit_vectors(3_000, copies=1_000)
    ids = np.arange(3_000)
    indices, similarities = find_nearest_neighbours(
        points, ids, np.full(3_000, -1.0), points, ids, 5
    )

    similarity_matrix = points[:, :-1] @ points[:, :-1].T
    np.fill_diagonal(similarity_matrix, -1)
    assert (
        np.abs(np.sort(similarities) - np.sort(similarity_matrix)[:, -5:]).max() < 1e-9
    )
    assert (
        np.abs(np.take_along_axis(similarity_matrix, indices, 1) - similarities).max()
        < 1e-12
    )


def test_tree_splits_duplicate_points_across_leaves():
    points = random_unit_vectors(3_000, copies=2_000)
    assert (
        max(
            len(rows)
            for _, rows in assign_to_leaves(build_tree(points, 100, 6), points)
        )
        <= 100
    )


@deterministic_settings
@given(short_lists)
def test_distinct_matches_numpy_unique_for_small_integers(values):
    expected = np.unique(values, return_inverse=True, return_counts=True)
    assert [part.tolist() for part in ragged.distinct(np.array(values))] == [
        part.tolist() for part in expected
    ]
