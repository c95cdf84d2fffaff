"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_df,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from topicloom.llm.kernels.fuzzy_lexicon import FuzzyLexicon
from topicloom.llm.queries import toxicity_scores
from topicloom.llm.toxicity import (
    LexiconRules,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)

LABELLED_SCHEMA = "text string, toxic int"


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def find_closest_term(word: str, terms: list[str], max_edits: int) -> tuple[int, int]:
    candidates = []
    for index, term in enumerate(terms):
        if term.endswith("*"):
            edits = min(
                edit_distance(word[:end], term[:-1]) for end in range(len(word) + 1)
            )
            candidates += [(edits, index)] * (
                edits <= min(max_edits, len(term[:-1]) // 7)
            )
        else:
            candidates += [(edits := edit_distance(word, term), index)] * (
                edits <= min(max_edits, len(term) // 4)
            )
    return min(candidates, default=(0, -1))


def reference_hits_and_score(
    tokens: list[str], model: ToxicityModel
) -> tuple[list[tuple], float]:
    """Compute the expected lexicon hits and score word by word. Each token is a word or a quotation mark."""
    terms = sorted(model.terms, key=lambda term: (-model.terms[term], term))
    words = []
    quote_positions = []
    hits = []
    for token in tokens:
        (
            quote_positions.append(len(words))
            if token == '"'
            else words.append(token.lower())
        )
    for pos, word in enumerate(words):
        edits, term_index = find_closest_term(word, terms, model.max_edits)
        if term_index < 0 or word in model.harmless:
            continue
        quote_spans = zip(quote_positions[::2], quote_positions[1::2])
        is_quoted = any(
            start <= pos < end and min(pos - start, end - pos - 1) <= 8
            for start, end in quote_spans
        )
        is_reported = "said" in words[max(pos - 8, 0) : pos]
        is_addressed = "you" in words[max(pos - 8, 0) : pos + 9]
        context_factor = (
            0.2
            if is_quoted and (is_reported or not is_addressed)
            else 1.5 if is_addressed else 1
        )
        hits.append(
            (
                pos,
                word,
                terms[term_index],
                edits,
                model.terms[terms[term_index]]
                * 0.7**edits
                * context_factor
                * 0.4**is_reported,
            )
        )
    features = (
        1,
        math.log(sum(hit[-1] for hit in hits) + 0.05),
        math.log(len(words) / 100 + 1),
    )
    return hits, 1 / (
        1 + math.exp(-sum(a * b for a, b in zip(features, model.coefficients)))
    )


@settings(max_examples=300, deadline=None)
@given(
    terms=st.lists(
        st.text("abé", min_size=1, max_size=9)
        | st.text("abé", min_size=1, max_size=9).map("{}*".format)
    ),
    words=st.lists(st.text("aabbéx", max_size=10), max_size=30),
    max_edits=st.integers(0, 2),
)
def test_automaton_closest_term_matches_brute_force(terms, words, max_edits):
    words += [term[:2] + term[3:] for term in terms] + [term + "x" for term in terms]
    term_indices, edits = FuzzyLexicon(terms, max_edits).match(
        pa.array(words, pa.string())
    )
    assert list(zip(edits, term_indices)) == [
        find_closest_term(word, terms, max_edits) for word in words
    ]


def test_hits_context_factors_and_scores_match_reference(spark):
    model = ToxicityModel(
        {"nitwit": 0.9, "blockhead*": 0.6, "dolt": 0.5}, harmless=("bolt",)
    )
    rng = random.Random(3)
    tokens = [
        "Nitwit",
        "nitwt",
        "blokheaded",
        "blockheads",
        "dolt",
        "bolt",
        "said",
        "you",
        '"',
        '"',
        *["and"] * 14,
    ]
    texts = [rng.choices(tokens, k=rng.randrange(70)) for _ in range(300)]
    results = collect_by_doc_id(
        score_toxicity(create_documents_df(spark, map(" ".join, texts)), model)
    )
    for doc_id, (hits, score) in enumerate(
        reference_hits_and_score(text, model) for text in texts
    ):
        assert [tuple(hit.values()) for hit in results[doc_id]["hits"]] == [
            *map(pytest.approx, hits)
        ]
        assert results[doc_id]["score"] == pytest.approx(score)


def test_flags_misspelled_insults_but_not_quotations(spark):
    model = ToxicityModel(
        {"nitwit": 1.0, "blockhead*": 1.0, "dolt": 1.0}, harmless=("bolt",)
    )
    toxic_texts = [
        "what a NITWIT!",
        "such a n1twit",
        "you nitwt",
        "you, n!twit",
        "blockheaded again",
        'a " and then nitwit',
    ]
    toxic_texts += [
        '"fine" nitwit "fine"',
        "he said so, you nitwit, you dolt",
        "you blokheaded fool",
        '"you nitwit"',
        random_text(random.Random(1), 50_000, "xyz") * 16 + " dolt",
    ]
    benign_texts = [
        'He said "you nitwit" and left',
        "She wrote “nitwit”",
        "«dolt»",
        "the word dolt is rude",
        "tighten the bolt",
    ]
    results = collect_by_doc_id(
        score_toxicity(
            create_documents_df(spark, [*toxic_texts, *benign_texts, *EDGE_CASE_TEXTS]),
            model,
        )
    )
    assert [
        doc_id for doc_id in sorted(results) if results[doc_id]["score"] >= 0.5
    ] == list(range(len(toxic_texts)))
    assert all(0 <= row["score"] <= 1 for row in results.values())
    assert tuple(results[1]["hits"][0].values()) == (
        2,
        "n1twit",
        "nitwit",
        1,
        pytest.approx(0.7),
    )


def test_learned_lexicon_excludes_rare_words_from_duplicate_texts(spark):
    rng = random.Random(2)
    insults = ["nitwit", "dolt", "numbskull"]
    benign_rows = [(f"{random_text(rng, 20, 'xyz')} bolt", 0) for _ in range(200)]
    toxic_rows = [
        (f"{random_text(rng, 20, 'xyz')} {rng.choice(insults)}", 1) for _ in range(60)
    ]
    rows = [
        *benign_rows,
        *toxic_rows,
        *[("marmalade nitwit", 1)] * 5,
        (None, 0),
        ("marmalade", None),
    ]
    model = fit_toxicity_model(create_df(spark, rows, LABELLED_SCHEMA))
    assert set(insults) <= model.terms.keys() and model.harmless == ("bolt",)
    texts = ["xy zzx nimbskull yx", "xy nitwitz", "marmalade xy", "xy bolt", ""]
    results = collect_by_doc_id(
        score_toxicity(create_documents_df(spark, texts), model)
    )
    assert [results[doc_id]["score"] >= 0.5 for doc_id in range(5)] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_fit_learns_all_qualifying_words_or_raises_above_max_words(spark):
    insults = ["zq", "z" * 50, *(f"{i:x}g" for i in range(12_000))]
    labelled_df = create_df(
        spark, [(" ".join(insults), 1)] * 3 + [("fine", 0)], LABELLED_SCHEMA
    )
    assert set(insults) <= fit_toxicity_model(labelled_df).terms.keys()
    with pytest.raises(ValueError, match="more than 100 rows"):
        fit_toxicity_model(labelled_df, LexiconRules(max_words=100))


def test_held_out_accuracy_is_robust_to_misspelled_insults(spark):
    rng = random.Random(4)
    insults = ["nitwit", "numbskull", "blockheaded", "blockheads"]

    def make_text(toxic: int, misspelled: bool) -> str:
        insult = rng.choice(insults)
        pos = rng.randrange(len(insult))
        variant = (
            insult[:pos] + rng.choice(["", "0", "q" + insult[pos]]) + insult[pos + 1 :]
            if misspelled
            else insult
        )
        return f"{random_text(rng, 30)} {variant * toxic} {random_text(rng, 30)}"

    model = fit_toxicity_model(
        create_df(
            spark,
            [(make_text(i % 2, False), i % 2) for i in range(600)],
            LABELLED_SCHEMA,
        )
    )
    results = collect_by_doc_id(
        score_toxicity(
            create_documents_df(spark, [make_text(i % 2, True) for i in range(400)]),
            model,
        )
    )
    assert (
        sum((row["score"] >= 0.5) == doc_id % 2 for doc_id, row in results.items())
        >= 0.97 * 400
    )


def test_query_meets_f1_threshold_on_held_out_labels(spark, corpus_dir):
    results = collect_by_doc_id(toxicity_scores(spark, corpus_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in results.items()
    )
    held_out = [
        label
        for label in read_sample_rows(corpus_dir, "labels")
        if results[label["doc_id"]]["held_out"]
    ]
    confusion_matrix = Counter(
        (label["toxic"], results[label["doc_id"]]["predicted"]) for label in held_out
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= 0.9
    )


def test_handles_duplicate_rows_column_name_collisions_and_empty_tables(spark):
    model = fit_toxicity_model(create_df(spark, [], LABELLED_SCHEMA))
    documents_df = create_df(spark, [(None, "anything")] * 2).withColumns(
        {"score": lit("mine"), "hits": lit(1)}
    )
    first, second = score_toxicity(documents_df, model).collect()
    assert first == second and first.hits == [] and first.score < 0.1
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
