"""Test the training queries at their full settings on a synthetic corpus with ten ground-truth themes."""

from collections import Counter, defaultdict
from itertools import product
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import Row

from tests.support import (
    perplexity,
    run_side_by_side,
    find_recovered_themes,
    reference_umass,
)
from topicloom.kernels.gibbs import Chain
from topicloom.operators.evaluation import describe_models
from topicloom.operators.gibbs import fit_gibbs
from topicloom.operators.model import encode_corpus
from topicloom.plans import training
from topicloom.plans.catalog import QUERIES
from topicloom.sources.tables import read_lexicon, read_motion_texts

# A fit can converge with themes merged: over 96 seeds, a plain sequential sampler recovers 6 to 10 of the ten
# themes, 8.8 on average. Single fits are checked against that minimum, and multi-seed runs against the mean.
MIN_RECOVERED_THEMES = 6
MIN_MEAN_RECOVERED_THEMES = 8


@pytest.fixture(scope="module")
def rows_from(spark, themed_dir):
    names = [
        name for name, query in QUERIES.items() if query.__module__ == training.__name__
    ]
    with run_side_by_side(spark, [(name, themed_dir) for name in names]) as futures:
        yield lambda name: [
            Row(**row) for row in futures[name, themed_dir].result().to_pylist()
        ]


@pytest.fixture(scope="module")
def check_topics(themed_words):
    documents = [set(words) for words in themed_words]

    def assert_topic_quality(topics, min_themes=MIN_RECOVERED_THEMES):
        """Check coherence scores and theme recovery for ``topics``, a list of ``(terms, coherence)`` pairs."""
        for terms, coherence in topics:
            assert coherence == pytest.approx(reference_umass(terms, documents))
        assert (
            len(find_recovered_themes(terms for terms, _ in topics if terms))
            >= min_themes
        )

        full_topics = [terms for terms, _ in topics if len(terms) == 10]
        shuffled_topics = (
            np.random.default_rng(0).permuted(np.array(full_topics), axis=0).tolist()
        )
        assert mean(reference_umass(terms, documents) for terms in full_topics) > mean(
            reference_umass(terms, documents) for terms in shuffled_topics
        )

    return assert_topic_quality


@pytest.fixture(scope="module")
def occurrences(themed_words):
    return Counter(word for words in themed_words for word in words)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def jaccard(left, right):
    return len({*left} & {*right}) / len({*left} | {*right})


def get_terms_and_coherence(rows):
    return [(row.terms, row.coherence) for row in rows]


@pytest.mark.parametrize("job", ["gibbs_topic_job", "em_topic_job", "mllib_topic_job"])
def test_topic_jobs(rows_from, check_topics, occurrences, job):
    topics = rows_from(job)
    assert sorted(row.topic for row in topics) == list(range(10))
    check_topics(get_terms_and_coherence(topics))
    assert all(
        row.weights == sorted(row.weights, reverse=True) and row.weights[-1] > 0
        for row in topics
    )
    totals = sum(
        (Counter(dict(zip(row.terms, row.weights))) for row in topics), Counter()
    )
    assert all(total <= occurrences[term] + 1e-6 for term, total in totals.items())


def test_gibbs_recovers_most_themes_on_average_across_seeds(spark, themed_dir):
    corpus = encode_corpus(
        read_motion_texts(spark, themed_dir), read_lexicon(spark, themed_dir)
    )
    topic_rows = describe_models(
        spark, fit_gibbs(corpus, [Chain(seed=seed) for seed in range(16)])
    ).collect()
    models = group_rows(topic_rows, "model").values()
    assert (
        mean(
            len(find_recovered_themes(row.terms for row in topics if row.terms))
            for topics in models
        )
        >= MIN_MEAN_RECOVERED_THEMES
    )


def test_end_to_end_pipeline(rows_from, check_topics):
    rows = rows_from("files_to_scored_topics")
    assert {(row.n_docs, row.n_tokens) for row in rows} == {(300, 18_000)}
    assert Counter(row.model for row in rows) == {"gibbs": 10, "em": 10}
    for topics in group_rows(rows, "model").values():
        check_topics(get_terms_and_coherence(topics))


def test_persisted_run_matches_uninterrupted_job_and_covers_all_motions(rows_from):
    motions = rows_from("train_and_keep_gibbs_run")
    topics = {row.topic: row for row in rows_from("gibbs_topic_job")}
    assert len(motions) == 300
    for row in motions:
        assert len(row.term_ids) == 60 and row.shares == pytest.approx(
            np.bincount(row.topics, minlength=10) / 60
        )
        terms, weights, coherence = topics[row.tag][1:]
        assert (row.label, row.coherence) == (
            f"Topic #{row.tag} : {' '.join(terms)}",
            pytest.approx(coherence),
        )
        assert row.cloud_weights == pytest.approx(np.array(weights) / weights[0])
    assert mean(row.shares[row.tag] for row in motions) > 0.7


def test_published_model_preserves_token_and_motion_counts(rows_from, occurrences):
    topics = sorted(rows_from("train_and_publish_em_model"))
    job_topics = sorted(rows_from("em_topic_job"))
    assert np.sum([row.weights for row in topics], axis=0) == pytest.approx(
        sorted(occurrences.values(), reverse=True)
    )
    assert sum(row.n_docs_led for row in topics) == 300
    for row, expected in zip(topics, job_topics, strict=True):
        assert row.mix_total == pytest.approx(
            sum(row.weights)
        ) and row.coherence == pytest.approx(expected.coherence)
        assert row.label == f"Topic #{row.topic} : {' '.join(expected.terms)}"


def test_cold_start_marks_all_terms_new_and_yields_no_seeded_topics(
    rows_from, occurrences
):
    rows = rows_from("discover_new_topics")
    assert len(rows) == 12 * len(occurrences) and all(row.is_new_term for row in rows)
    assert sum(row.weight for row in rows) == pytest.approx(18_000)
    assert rows_from("grow_seeded_topics") == []


def test_initial_assignments_are_uniform(rows_from):
    tokens = rows_from("init_topic_assignments")
    assert sorted((row.doc_id, row.pos) for row in tokens) == list(
        product(range(300), range(60))
    )
    assert all(
        abs(len(rows) - 1_800) < 200 for rows in group_rows(tokens, "topic").values()
    )


def test_convergence_trace(rows_from, occurrences):
    trace = sorted(rows_from("gibbs_convergence_trace"))
    frequencies = np.array(list(occurrences.values())) / 18_000
    baseline = np.exp(-frequencies @ np.log(frequencies))
    assert [(row.sweep, row.n_tokens) for row in trace] == [
        (sweep, 18_000) for sweep in range(51)
    ]
    assert trace[0].n_changed is None and trace[1].n_changed > trace[-1].n_changed > 0
    assert (
        trace[0].perplexity == pytest.approx(baseline, rel=0.1)
        and trace[-1].perplexity < 0.3 * baseline
    )


@pytest.mark.parametrize("query", ["gibbs_motion_topics", "em_motion_topics"])
def test_motion_topic_distributions_match_ground_truth_themes(rows_from, query):
    rows_by_doc = group_rows(rows_from(query), "doc_id")
    assert len(rows_by_doc) == 300
    dominant_topics_by_theme = defaultdict(Counter)
    for doc_id, rows in rows_by_doc.items():
        assert sorted((row.topic, row.n_tokens) for row in rows) == [
            (topic, 60) for topic in range(10)
        ]
        assert sum(row.share for row in rows) == pytest.approx(1)
        dominant_topics_by_theme[doc_id % 10][
            max(rows, key=lambda row: row.share).topic
        ] += 1
    assert (
        sum(max(counts.values()) for counts in dominant_topics_by_theme.values()) > 250
    )


@pytest.mark.parametrize("query", ["large_vocabulary_topics", "em_topic_term_weights"])
def test_topic_term_weights_sum_to_term_counts(rows_from, occurrences, query):
    rows_by_term = group_rows(rows_from(query), "term")
    assert rows_by_term.keys() == occurrences.keys()
    for term, rows in rows_by_term.items():
        assert sorted((row.topic, row.n) for row in rows) == [
            (topic, occurrences[term]) for topic in range(10)
        ]
        assert sum(row.weight for row in rows) == pytest.approx(occurrences[term])


def test_mini_batch_topics(rows_from, check_topics):
    topics = rows_from("online_document_topics")
    check_topics(get_terms_and_coherence(topics))
    for row in topics:
        assert row.n_docs == 300 and 0 < sum(row.probabilities) <= 1
        assert len(row.terms) == 10 and row.probabilities == sorted(
            row.probabilities, reverse=True
        )


def test_yearly_topics(rows_from):
    rows = rows_from("evolving_yearly_topics")
    rows_by_year = group_rows(rows, "tabled_year")
    assert rows_by_year.keys() == {2001, 2002, 2003, None}
    assert all(
        sum(row.share for row in topics) == pytest.approx(1)
        for topics in rows_by_year.values()
    )
    terms = {(row.tabled_year, row.topic): row.terms for row in rows}
    for row in rows_by_year[2002] + rows_by_year[2003]:
        previous_terms = terms[row.tabled_year - 1, row.topic]
        assert row.new_terms == [
            term for term in row.terms if term not in previous_terms
        ]
    assert all(row.new_terms is None for row in rows_by_year[2001] + rows_by_year[None])
    combined_terms = (
        terms[2001, topic] + terms[2002, topic] + terms[2003, topic]
        for topic in range(10)
    )
    assert len(find_recovered_themes(combined_terms)) >= MIN_RECOVERED_THEMES


@pytest.mark.parametrize(
    ("query", "key", "sizes"),
    [
        ("topic_count_search", "k", {5: 5, 10: 10, 20: 20}),
        ("prior_search", "setting", {1: 10, 2: 10, 3: 10, 4: 10}),
    ],
)
def test_hyperparameter_search_selects_most_coherent_model(
    rows_from, check_topics, query, key, sizes
):
    models = group_rows(rows_from(query), key)
    assert {name: len(topics) for name, topics in models.items()} == sizes
    best_model = max(
        sorted(models), key=lambda name: mean(row.coherence for row in models[name])
    )
    for name, topics in models.items():
        check_topics(
            get_terms_and_coherence(topics),
            min_themes=MIN_RECOVERED_THEMES if len(topics) >= 10 else 0,
        )
        assert {row.is_best for row in topics} == {name == best_model}


def test_stability_is_mean_best_match_jaccard_similarity(rows_from, check_topics):
    runs = group_rows(rows_from("topic_stability"), "run")
    assert runs.keys() == {1, 2, 3}
    for run, topics in runs.items():
        check_topics(get_terms_and_coherence(topics))
        for row in topics:
            best_scores = [
                max(jaccard(row.terms, candidate.terms) for candidate in runs[other])
                for other in runs.keys() - {run}
            ]
            assert row.stability == pytest.approx(mean(best_scores))


def test_gibbs_and_em_find_matching_topics(rows_from, check_topics):
    pairs = rows_from("compare_gibbs_em_topics")
    assert (
        sorted(row.gibbs_topic for row in pairs)
        == sorted(row.em_topic for row in pairs)
        == list(range(10))
    )
    check_topics([(row.gibbs_terms, row.gibbs_coherence) for row in pairs])
    check_topics([(row.em_terms, row.em_coherence) for row in pairs])
    assert all(
        row.n_shared == len({*row.gibbs_terms} & {*row.em_terms}) for row in pairs
    )
    assert sum(row.n_shared for row in pairs) >= 60


def test_thousand_topic_model_outperforms_random_baseline(
    rows_from, themed_words, occurrences
):
    rows = sorted(rows_from("thousand_topic_job"))
    documents = [set(words) for words in themed_words]
    assert [row.terms for row in rows] == themed_words
    counts = Counter(
        pair for row in rows for pair in zip(row.topics, row.terms, strict=True)
    )
    for row in rows:
        assert row.lead_topic == min(
            row.topics, key=lambda topic: (-row.topics.count(topic), topic)
        )
        ranked = sorted(
            (-n, -occurrences[term], term)
            for (topic, term), n in counts.items()
            if topic == row.lead_topic
        )
        assert row.lead_terms == [term for *_, term in ranked[:10]]
        assert row.coherence == pytest.approx(
            reference_umass(row.lead_terms, documents)
        )
    random_assignments = np.random.default_rng(0).integers(
        1_000, size=np.shape(themed_words)
    )
    model_perplexity = perplexity(
        themed_words, [row.topics for row in rows], 1_000, 0.001
    )
    assert model_perplexity < 0.6 * perplexity(
        themed_words, random_assignments, 1_000, 0.001
    )


def test_phrase_topics_preserve_word_counts(rows_from, occurrences):
    rows = rows_from("phrase_topic_job")
    word_counts = Counter()
    for term, group in group_rows(rows, "term").items():
        assert (
            sorted(row.topic for row in group) == [*range(10)]
            and sum(row.weight for row in group) == group[0].n
        )
        word_counts.update(term.split() * group[0].n)
    assert word_counts == occurrences


def test_infers_number_of_topics(rows_from, check_topics, occurrences):
    rows = sorted(rows_from("learn_topic_count"))
    assert [row.topic for row in rows] == [*range(len(rows))]
    assert [sum(row.weights) for row in rows] == sorted(
        (row.n_tokens for row in rows if row.n_tokens), reverse=True
    )
    assert np.sum([row.weights for row in rows], axis=0).tolist() == sorted(
        occurrences.values(), reverse=True
    )
    large_topics = [
        (row.terms, row.coherence)
        for row in rows
        if row.n_tokens >= 0.01 * occurrences.total()
    ]
    check_topics(large_topics, min_themes=10)
    assert len(large_topics) <= 12


def test_refresh_of_unchanged_corpus_warm_starts_every_token(rows_from, themed_words):
    rows = rows_from("refresh_run_after_revisions")
    old_topics, new_topics = (
        np.array([row[column] for row in rows]) for column in ("old_topics", "topics")
    )
    assert {row.action for row in rows} == {
        "kept"
    } and old_topics.shape == new_topics.shape == np.shape(themed_words)
    assert old_topics.min() >= 0 and 0.5 < np.mean(old_topics == new_topics) < 1
