"""Test text extraction, tokenization and lemmatization on hand-computed cases, and their large-table code paths."""

import math

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, run_sql, write_data_folder
from topicloom.operators import lexicon
from topicloom.operators.terms import occurrences
from topicloom.operators.vocabulary import bag_of_words
from topicloom.plans import ingestion, preprocessing
from topicloom.plans.catalog import QUERIES
from topicloom.plans.sql import load_sql
from topicloom.runtime import sizing
from topicloom.sources.tables import read_lexicon, read_motion_texts, read_table


def test_each_extraction_rule(spark, awkward_dir):
    extracted_df = ingestion.extract_motion_text(spark, awkward_dir)
    actual = {row.delivery_id: (row.rule, row.text) for row in extracted_df.collect()}
    assert actual[2] == ("lines", "Free tradeRuleone &amp; two")
    assert actual[4] == ("after", "peace treatytail")
    assert actual[5] == ("start_at", "energy market")
    assert actual[6] == actual[8] == actual[9] == actual[10] == ("none", None)
    assert actual[11] == ("lines", "")
    assert actual[13] == ("after", "trade in <> ac <unclosed")


def test_fused_word_report_finds_tokens_spanning_removed_text(spark, awkward_dir):
    report = {
        row.token: row[1:]
        for row in ingestion.fused_word_report(spark, awkward_dir).collect()
    }
    assert report == {
        "traderuleone": (1, 1, 1),
        "treatytail": (1, 1, 1),
        "trade": (1, 1, 2),
        "ac": (1, 1, 1),
    }


def test_tokens_contain_only_ascii_letters(spark, awkward_dir):
    tokens = (
        preprocessing.tokenize_motions(spark, awkward_dir)
        .filter("doc_id = 65")
        .first()
        .tokens
    )
    assert tokens == [
        "don",
        "t",
        "caf",
        "b",
        "stanbul",
        "elvin",
        "amp",
        "under",
        "score",
    ]


def test_lemmatization(spark, awkward_dir):
    lemmas = {
        row.token: row.lemma
        for row in preprocessing.lemma_map(spark, awkward_dir).collect()
    }
    assert not {"the", "member", "calls", "eu"} & lemmas.keys()
    expected = {
        "members": "member",
        "oxen": "ox",
        "countries": "country",
        "women": "woman",
        "taxes": "tax",
        "leaves": "leaf",
        "axes": "axe",
        "news": "news",
        "data": "data",
        "buses": "buses",
        "developing": "developing",
    }
    assert expected.items() <= lemmas.items()


def test_inferred_lexicon_lemmatizes_plural_only_if_singular_is_in_corpus(spark):
    texts = [
        (1, "Whereas the children doesn't trade markets"),
        (2, "One market, many tariffs"),
    ]
    corpus = spark.createDataFrame(texts, "doc_id bigint, text string")
    terms = occurrences(corpus, lexicon.lexicon_from_corpus(corpus)).orderBy(
        "doc_id", "pos"
    )
    assert [row.term for row in terms.collect()] == [
        "children",
        "trade",
        "market",
        "one",
        "market",
        "many",
        "tariffs",
    ]


def test_vocabulary_without_lexicon_is_robust_to_typos(spark, tmp_path):
    # The misspellings in the second text are intentional test data.
    texts = [
        "The process, access and news: hiss, tariffs, markets, knives, others"
    ] * 100 + ["proces acces his tariff"]
    texts += ["a new market knife, other"] * 10
    data_dir = write_data_folder(
        tmp_path,
        {"motions": [(doc_id, str(doc_id), text) for doc_id, text in enumerate(texts)]},
    )
    counts = {
        "knife": 110,
        "market": 110,
        **dict.fromkeys("access hiss news others process tariffs".split(), 100),
    }
    counts |= {"new": 10, "acces": 1, "proces": 1, "tariff": 1}
    entries = sorted(
        preprocessing.vocabulary_without_lexicon(spark, data_dir).collect()
    )
    assert entries == [
        (term_id, *entry) for term_id, entry in enumerate(counts.items())
    ]


def test_codebook_broadcast_depends_on_codebook_size_not_lexicon_size(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lexicon, "FETCH_BYTES", 0)
    large_lexicon = read_lexicon(spark, awkward_dir)
    terms = pa.table({"term_id": [0, 1], "term": ["market", "peace"]})
    small_codebook = large_lexicon.codebook(terms)
    monkeypatch.setattr(lexicon, "BROADCAST_ROWS", 2)
    large_codebook = large_lexicon.codebook(terms)
    assert (
        small_codebook.is_small
        and not large_lexicon.is_small
        and not large_codebook.is_small
    )
    assert_same_rows(
        *(
            bag_of_words(read_motion_texts(spark, awkward_dir), codebook)
            for codebook in (small_codebook, large_codebook)
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "term_occurrences",
        "bag_of_words",
        "stop_word_hits",
        "vocabulary_drift",
    ],
)
def test_query_matches_sql_when_lexicon_is_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lexicon, "FETCH_BYTES", 0)
    monkeypatch.setattr(lexicon, "MAX_INLINE_STOP_WORDS", 1)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, load_sql(name))
    )
