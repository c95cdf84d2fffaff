"""Tests for seeded topics, model extension and topic search against dense reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.awkward_data import TABLES
from tests.support import assert_same_rows, run_sql, find_recovered_themes
from topicloom.operators import guided, search
from topicloom.operators.model import TopicModel, encode_corpus
from topicloom.plans.inference import search_motions_by_topic
from topicloom.plans.sql import load_sql
from topicloom.sources.tables import read_lexicon, read_motion_texts, read_word_lists


def test_seeded_topics_match_reference_update_rule(spark, awkward_dir):
    corpus = encode_corpus(
        read_motion_texts(spark, awkward_dir), read_lexicon(spark, awkward_dir)
    )
    terms = corpus.terms["term"].to_pylist()
    id_by_seeds = {
        frozenset(words or []) & set(terms): list_id
        for list_id, words in reversed(TABLES["topic_lists"])
    }
    del id_by_seeds[frozenset()]
    counts = np.array(
        [
            np.bincount(row.term_ids, minlength=len(terms))
            for row in corpus.bags.collect()
        ]
    )
    is_seed = np.array([[term in seeds for term in terms] for seeds in id_by_seeds])
    prior = 0.1 + is_seed * counts.sum(axis=0)
    soft_counts = np.zeros((len(counts), *is_seed.shape))
    for _ in range(6):
        emission = (soft_counts.sum(axis=0) + prior) / (
            soft_counts.sum(axis=0) + prior
        ).sum(axis=1, keepdims=True)
        soft_counts = (
            soft_counts.sum(axis=2, keepdims=True) + 50 / len(id_by_seeds)
        ) * emission
        soft_counts *= counts[:, None] / soft_counts.sum(axis=1, keepdims=True)

    actual = guided.fit_seeded_topics(
        corpus, read_word_lists(spark, awkward_dir), iterations=6
    )

    columns = [
        np.repeat([*id_by_seeds.values()], len(terms)),
        terms * len(id_by_seeds),
        is_seed.ravel(),
        soft_counts.sum(axis=0).ravel(),
    ]
    assert_same_rows(
        actual, pa.table(columns, names=["list_id", "term", "is_seed", "weight"])
    )


def test_extend_model_recovers_missing_themes(spark, themed_dir, themed_words):
    word_counts = Counter(word for words in themed_words for word in words)
    known_terms = sorted(word for word in word_counts if word[0] < "i")
    weights = np.array(
        [[100.0 * (word[0] == theme) for word in known_terms] for theme in "abcdefgh"]
    )
    model = TopicModel(
        pa.table({"term_id": range(len(known_terms)), "term": known_terms}), weights
    )

    extended = guided.extend_model(
        model,
        read_motion_texts(spark, themed_dir),
        read_lexicon(spark, themed_dir),
        iterations=30,
    )

    terms = extended.terms["term"]
    top_terms = [terms.take(indices).to_pylist() for indices in extended.heaviest()]
    assert [words[0][0] for words in top_terms[:8]] == list(
        "abcdefgh"
    ) and find_recovered_themes(top_terms[8:]) == {"i", "j"}
    assert extended.weights.sum(axis=0) == pytest.approx(
        [word_counts[term] for term in terms.to_pylist()]
    )
    assert extended.terms["is_new_term"].to_pylist() == [
        term[0] >= "i" for term in terms.to_pylist()
    ]


def test_multi_pass_search_matches_reference_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(search, "LISTS_PER_PASS", 3)
    expected = run_sql(awkward_dir, load_sql("search_motions_by_topic"))
    assert_same_rows(search_motions_by_topic(spark, awkward_dir), expected)


def test_near_equal_scores_tie_across_rounding_boundary_and_top_k_cutoff(spark):
    scores = {
        9: -1.0000000004,
        3: -1.0000000006,
        1: -1.000000002,
        8: -2.0000000004,
        2: -2.0000000006,
        0: -3.0,
    }
    hits_df = spark.createDataFrame(
        [(1, *hit) for hit in scores.items()], ["list_id", "doc_id", "score"]
    )
    assert [
        row.doc_id for row in search.rank_hits(hits_df, 4).orderBy("rank").collect()
    ] == [3, 9, 1, 2]
