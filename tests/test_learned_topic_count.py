"""Tests for the hierarchical Dirichlet process: component formulas and topic count recovery on synthetic data."""

import math

import numpy as np
import pytest

from tests.support import generate_themed_texts, find_recovered_themes
from topicloom.kernels.gibbs import splitmix64
from topicloom.kernels.hdp import HdpSettings, sample_table_counts, split_gain
from topicloom.operators.hdp import YOUNGEST_SPLIT, TopicState, fit_hdp
from topicloom.operators.model import EncodedCorpus, encode_corpus
from topicloom.sources.tables import read_lexicon, read_motion_texts


@pytest.fixture
def encode(spark, empty_dir):
    def encode_documents(documents):
        texts_df = spark.createDataFrame(
            [*enumerate(map(" ".join, documents))], "doc_id bigint, text string"
        )
        return encode_corpus(texts_df, read_lexicon(spark, empty_dir))

    return encode_documents


def test_table_count_distribution_matches_stirling_numbers():
    keys = splitmix64(np.arange(50_000, dtype=np.uint64))
    table_counts = sample_table_counts(
        np.full(len(keys), 4), np.full(len(keys), 0.7), keys
    )
    weights = np.array([0, 6, 11, 6, 1]) * 0.7 ** np.arange(5)
    assert np.bincount(table_counts.astype(int)) / len(keys) == pytest.approx(
        weights / weights.sum(), abs=0.007
    )


def test_split_gain_is_log_probability_ratio_of_split_to_merged_topic():
    settings = HdpSettings(gamma=2.0, beta=0.3)

    def topic_weight(counts, n_tables):
        """Return the unnormalized joint probability of a topic's tables and tokens, using the chain rule."""
        numerator = math.prod(settings.beta + i for n in counts for i in range(n))
        denominator = math.prod(3 * settings.beta + i for i in range(sum(counts)))
        return settings.gamma * math.factorial(n_tables - 1) * numerator / denominator

    expected = math.log(
        topic_weight([5, 0, 1], 2)
        * topic_weight([0, 4, 2], 3)
        / topic_weight([5, 4, 3], 5)
    )
    assert split_gain(
        np.array([[5, 0, 1, 2]]), np.array([[0, 4, 2, 3]]), settings
    ) == pytest.approx([expected])


def test_revise_splits_distinct_subtopics_merges_similar_topics_and_prunes_empty_ones():
    state = TopicState(HdpSettings())
    distinct_counts = [[400, 0, 9], [0, 400, 9]]
    empty_counts = [[0, 0, 0]] * 2
    state.revise(np.array([[400, 400, 18], [0, 0, 0]]), restructure=True)
    for _ in range(YOUNGEST_SPLIT):
        assert state.revise(
            np.array(distinct_counts), restructure=True
        ).renumbered.tolist() == [0, 0]
    assert state.revise(
        np.array(distinct_counts + empty_counts), restructure=True
    ).renumbered[:2].tolist() == [0, 1]

    revised = state.revise(
        np.array([[100, 100, 5]] * 2 + empty_counts + [[100, 100, 5]] * 2),
        restructure=True,
    )
    assert revised.halves.sum(axis=1).tolist() == [
        [400, 400],
        [0, 0],
    ] and revised.weights.sum() == pytest.approx(1)


@pytest.mark.parametrize("themes", [3, 12])
def test_fit_hdp_recovers_true_topic_count(encode, themes):
    corpus = encode(generate_themed_texts(themes, documents=360))
    result = fit_hdp(corpus)
    model = result.model
    topic_sizes = result.model.weights.sum(axis=1)

    assert (
        themes <= np.count_nonzero(topic_sizes >= 0.01 * corpus.n_tokens) <= themes + 2
    )
    assert (
        len(
            find_recovered_themes(
                model.terms["term"].take(top).to_pylist()
                for top in model.heaviest()[:themes]
            )
        )
        == themes
    )
    assert (
        model.weights.sum(axis=0).tolist() == corpus.terms["n"].to_pylist()
        and topic_sizes.min() > 0
    )
    _, _, n_created, n_removed = map(sum, zip(*result.history))
    assert n_removed > 0 and 1 + n_created - n_removed == len(topic_sizes)


def test_fit_hdp_is_deterministic_regardless_of_partitioning(encode, monkeypatch):
    corpus = encode(generate_themed_texts(themes=3, documents=30) + [["aoao"] * 900])
    baseline = fit_hdp(corpus, sweeps=20).model.weights
    monkeypatch.setattr("topicloom.operators.hdp.BLOCK_TOKENS", 200)
    monkeypatch.setattr("topicloom.operators.hdp.FEWEST_DRAWS_PER_TASK", 1)
    repartitioned = fit_hdp(
        EncodedCorpus.of_bags(corpus.terms, corpus.bags.repartition(5)), sweeps=20
    ).model.weights
    assert len(baseline) > 1 and np.array_equal(baseline, repartitioned)


def test_empty_corpus_has_no_topics(spark, empty_dir):
    corpus = encode_corpus(
        read_motion_texts(spark, empty_dir), read_lexicon(spark, empty_dir)
    )
    assert fit_hdp(corpus).model.weights.shape == (0, 0)
