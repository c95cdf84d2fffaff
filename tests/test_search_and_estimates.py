"""Check nearest-neighbour search, co-occurrence counts, prior estimation and sketches against exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.awkward_data import TABLES
from tests.support import to_sorted_rows, run_sql
from topicloom.jobs.publishing import read_cooccurrence, write_cooccurrence
from topicloom.operators import cooccurrence, sketches
from topicloom.operators.model import encode_corpus
from topicloom.operators.neighbours import nearest_documents
from topicloom.operators.word_lists import WordLists
from topicloom.plans import estimates, saved_model
from topicloom.plans.catalog import QUERIES
from topicloom.plans.sql import load_sql
from topicloom.sources.tables import read_lexicon, read_motion_texts, read_saved_run


def assert_exact_neighbours(rows, doc_ids, counts):
    vectors = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
    similarities = vectors @ vectors.T
    index_by_id = {doc_id: index for index, doc_id in enumerate(doc_ids)}
    np.fill_diagonal(similarities, -1)
    k = min(5, len(doc_ids) - 1)
    assert (
        len({(doc_id, neighbour) for doc_id, _, neighbour, _ in rows})
        == len(rows)
        == k * len(doc_ids)
    )
    sorted_similarities = -np.sort(-similarities)
    for doc_id, rank, neighbour, similarity in rows:
        assert (
            abs(similarity - similarities[index_by_id[doc_id], index_by_id[neighbour]])
            < 1e-12
        )
        assert (
            abs(similarity - sorted_similarities[index_by_id[doc_id], rank - 1]) < 1e-9
        )


def document_topic_counts(spark, data_dir):
    tokens = read_saved_run(spark, data_dir).tokens.toPandas()
    return tokens.groupby(["doc_id", "topic"]).size().unstack(fill_value=0)


@pytest.mark.parametrize("documents", [1, 4, 1_500])
def test_neighbours_are_exact_across_cells_with_duplicate_vectors(spark, documents):
    rng = np.random.default_rng(2)
    counts = rng.multinomial(
        rng.integers(1, 80, documents), rng.dirichlet(np.full(10, 0.2), documents)
    )
    counts[: documents // 3] = counts[0]
    table = pa.table(
        {
            "doc_id": range(documents),
            "counts": counts.tolist(),
            "n_tokens": counts.sum(axis=1),
        }
    )
    neighbours_df = nearest_documents(spark.createDataFrame(table), cell_documents=100)
    assert_exact_neighbours(to_sorted_rows(neighbours_df), range(documents), counts)


@pytest.mark.parametrize(
    ("documents", "most_visits", "recall"),
    [(4_000, 24, 0.9), (32_000, 24, 0.9), (16_000, None, 1)],
)
def test_neighbour_recall_with_many_cells(spark, documents, most_visits, recall):
    rng = np.random.default_rng(3)
    counts = rng.multinomial(
        rng.integers(50, 400, documents), rng.dirichlet(np.full(10, 0.5), documents)
    )
    table = pa.table(
        {
            "doc_id": range(documents),
            "counts": counts.tolist(),
            "n_tokens": counts.sum(axis=1),
        }
    )
    neighbours = nearest_documents(
        spark.createDataFrame(table), cell_documents=100, most_visits=most_visits
    )
    neighbours = neighbours.toArrow().to_pandas()
    assert len(neighbours.drop_duplicates(["doc_id", "neighbour_id"])) == 5 * documents

    vectors = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
    sample = neighbours[neighbours.doc_id < 400]
    fifth_best = np.sort(vectors[:400] @ vectors.T)[:, -6]
    assert (sample.similarity >= fifth_best[sample.doc_id] - 1e-9).mean() >= recall


def test_neighbours_are_exact_for_saved_run(spark, sample_dir):
    counts = document_topic_counts(spark, sample_dir)
    neighbours_df = saved_model.similar_documents_by_topic(spark, sample_dir)
    assert_exact_neighbours(to_sorted_rows(neighbours_df), counts.index, counts.values)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_estimated_priors_are_a_local_likelihood_maximum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = document_topic_counts(spark, data_dir)
    topics, n_docs, alphas = zip(
        *sorted(saved_model.estimate_topic_priors(spark, data_dir).collect())
    )
    log_gamma = np.vectorize(math.lgamma)

    def log_likelihood(priors):
        log_normalizer = log_gamma(priors.sum()) - log_gamma(
            counts.values.sum(axis=1) + priors.sum()
        )
        return (
            log_normalizer.sum()
            + (log_gamma(counts.values + priors) - log_gamma(priors)).sum()
        )

    assert list(zip(topics, n_docs)) == list((counts > 0).sum().items())
    for direction in (*np.eye(len(alphas)), *-np.eye(len(alphas))):
        assert log_likelihood(
            np.array(alphas) * (1 + 1e-4 * direction)
        ) < log_likelihood(np.array(alphas))


def test_cooccurrence_counts_are_independent_of_band_and_shard_size(
    spark, awkward_dir, tmp_path
):
    corpus = encode_corpus(
        read_motion_texts(spark, awkward_dir), read_lexicon(spark, awkward_dir)
    )
    bags = [set(row.term_ids) for row in corpus.bags.collect()]
    expected = Counter((a, b) for bag in bags for a in bag for b in bag if a < b)

    write_cooccurrence(corpus, str(tmp_path / "stored"))
    stored_df, terms = read_cooccurrence(spark, str(tmp_path / "stored"))

    for pairs_df in (
        stored_df,
        cooccurrence.pair_counts(corpus, band_cells=300, shard_tokens=100),
    ):
        assert sorted(((a, b), n) for a, b, n in pairs_df.collect()) == sorted(
            expected.items()
        )
    assert {row.term_id: row.doc_freq for row in terms.entries.collect()} == Counter(
        a for bag in bags for a in bag
    )


def test_frequent_term_counts_are_within_error_bound(spark):
    values = np.random.default_rng(0).zipf(1.3, 60_000).astype(str)
    exact, n_counters = Counter(values.tolist()), 100
    approx = dict(
        sketches.frequent_terms(
            spark.createDataFrame(pa.table({"term": values})), n_counters
        ).collect()
    )
    assert n_counters <= len(approx) < len(exact) / 4
    assert all(
        0 <= n - approx.get(term, 0) <= len(values) / n_counters
        for term, n in exact.items()
    )


def test_saturated_sketches_estimate_pairs_within_five_percent(spark):
    terms_df = spark.range(600_000).selectExpr(
        "id AS doc_id", "explode(array(id % 2, 10 + id % 3)) AS term"
    )
    word_lists = WordLists(
        spark.range(1).selectExpr("id AS list_id", "array(0L, 10L) AS words"),
        is_small=True,
    )
    sketches_df = sketches.document_sketches(terms_df)
    estimate = sketches.estimate_pairs(sketches_df, word_lists).first()
    assert estimate.doc_freq == pytest.approx(300_000, rel=0.05)
    assert estimate.co_doc_freq == pytest.approx(100_000, abs=0.05 * 400_000)
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 300_000


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_corpus_profile_matches_exact_statistics(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = f"""
        WITH {load_sql("shared/motion_terms")}
        SELECT coalesce(tabled_year::VARCHAR, 'unknown'), coalesce(list(term) FILTER (term IS NOT NULL), [])
        FROM corpus LEFT JOIN terms USING (doc_id) GROUP BY doc_id, tabled_year
    """
    docs_by_period = defaultdict(list)
    for period, terms in to_sorted_rows(run_sql(data_dir, statement)):
        docs_by_period[period].append(terms)
        docs_by_period["all"].append(terms)

    profile = estimates.approx_corpus_profile(spark, data_dir).collect()

    assert sorted(row.period for row in profile) == sorted(docs_by_period)
    for row in profile:
        lengths = sorted(map(len, docs_by_period[row.period]))
        assert (row.n_motions, row.n_terms) == (len(lengths), sum(lengths))
        assert row.distinct_terms == pytest.approx(
            len(set().union(*docs_by_period[row.period])), rel=0.05
        )
        assert [row.length_p50, row.length_p99] == [
            lengths[math.ceil(q * len(lengths)) - 1] for q in (0.5, 0.99)
        ]


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("approx_vocabulary", 0),
        ("approx_corpus_profile", 1),
        ("similar_documents_by_topic", 0),
        ("estimate_topic_priors", 0),
        ("gibbs_sweep", 0),
        ("init_topic_assignments", 0),
        ("evolving_yearly_topics", 0),
        ("stream_topic_model_update", 0),
    ],
)
def test_queries_handle_empty_tables(spark, empty_dir, name, rows):
    assert len(QUERIES[name](spark, empty_dir).collect()) == rows
