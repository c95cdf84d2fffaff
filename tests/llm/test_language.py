from __future__ import annotations

import math
import random
import unicodedata
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_df,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from topicloom.llm.kernels.character_models import ALPHABET_SIZE
from topicloom.llm.language import fit_language_models, identify_language
from topicloom.llm.queries import predicted_languages

TRAINING_SCHEMA = "lang string, text string"


def ngrams(text: str | None, order: int) -> list[str]:
    if not any(character.isalpha() for character in text or ""):
        return []
    normalized = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    padded = " " * (order - 1) + " ".join(normalized.split()) + " "
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_kneser_ney(texts: list[str], order: int):
    """Return a probability function using the standard Kneser-Ney recursion with a discount of 0.75."""
    counts = {order: Counter(ngram for text in texts for ngram in ngrams(text, order))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        successor_counts = [
            n for other, n in counts[len(ngram)].items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(counts[len(ngram)][ngram] - 0.75, 0)
            + 0.75 * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return probability


@pytest.mark.parametrize(("order", "max_ngrams"), [(1, 10_000), (4, 10_000), (4, 500)])
def test_cross_entropy_matches_reference_with_single_or_multiple_passes(
    spark, order, max_ngrams
):
    rng = random.Random(1)
    corpora = {
        "aa": [random_text(rng, 15, "abcé") for _ in range(6)],
        "bb": [random_text(rng, 15, "cdeЖ") for _ in range(6)],
    }
    training_rows = [
        (lang, text) for lang, texts in corpora.items() for text in texts
    ] + [(None, "abc"), ("cc", None), ("dd", "1")]
    models = fit_language_models(
        create_df(spark, training_rows, TRAINING_SCHEMA),
        order=order,
        max_ngrams=max_ngrams,
    )
    assert models.languages == ["aa", "bb"] and (models.ngrams.n_parts > 1) == (
        max_ngrams == 500
    )

    texts = [
        *EDGE_CASE_TEXTS,
        "12 ... ́",
        random_text(rng, 9, "abcé"),
        random_text(rng, 9, "CDEж"),
    ]
    predictions = collect_by_doc_id(
        identify_language(create_documents_df(spark, texts), models)
    )
    reference_models = {
        lang: reference_kneser_ney(corpus, order) for lang, corpus in corpora.items()
    }
    for doc_id, text in enumerate(texts):
        row, counts = predictions[doc_id], Counter(ngrams(text, order))
        if not counts:
            assert (
                row["language"],
                row["best_language"],
                row["score"],
                row["cross_entropy"],
            ) == ("und", "und", 0, None)
            continue
        cross_entropies = {
            lang: -sum(n * math.log2(p(g)) for g, n in counts.items()) / counts.total()
            for lang, p in reference_models.items()
        }
        assert (
            row["cross_entropy"]
            == pytest.approx(min(cross_entropies.values()))
            == cross_entropies[row["best_language"]]
        )
        assert 0.5 <= row["score"] <= 1


def test_rejects_unknown_language_and_applies_reject_rate_to_known_language(spark):
    rng = random.Random(2)
    alphabets = {"aa": "aaaaabbbccdef", "bb": "defgghhhiiiii"}
    training_rows = [
        (lang, random_text(rng, 30, letters))
        for lang, letters in alphabets.items()
        for _ in range(2000)
    ]
    models = fit_language_models(
        create_df(spark, training_rows, TRAINING_SCHEMA), order=3, max_ngrams=600
    )
    for part in range(models.ngrams.n_parts):
        assert (
            sum(
                sum(probabilities > 0)
                for _, probabilities, _ in models.ngrams.load(part, models.languages)
            )
            <= 600
        )

    texts = [random_text(rng, 30, alphabets["aa"]) for _ in range(500)] + [
        random_text(rng, 30, "abcxyz") for _ in range(20)
    ]
    predictions = collect_by_doc_id(
        identify_language(create_documents_df(spark, texts), models, reject_rate=0.1)
    )
    label_counts = Counter(predictions[doc_id]["language"] for doc_id in range(500))
    assert (
        label_counts.keys() == {"aa", "und"} and 0.02 < label_counts["und"] / 500 < 0.15
    )
    assert all(
        predictions[doc_id]["language"] == "und" and predictions[doc_id]["score"] < 0.1
        for doc_id in range(500, 520)
    )


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    predictions = collect_by_doc_id(predicted_languages(spark, corpus_dir))
    documents = read_sample_rows(corpus_dir, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[d["doc_id"]]["lang_pred"] == d["lang"]
        for d in documents
        if predictions[d["doc_id"]]["held_out"]
    ]
    assert len(predictions) == len(documents) and sum(is_correct) >= 0.98 * len(
        is_correct
    )


def test_handles_ties_duplicate_rows_and_conflicting_columns(spark):
    models = fit_language_models(
        create_df(spark, [("zz", "same text"), ("aa", "same text")], TRAINING_SCHEMA)
    )
    documents_df = create_df(spark, [(None, "some text")] * 2).withColumns(
        {"language": lit(1), "lang": lit("zz")}
    )
    assert [
        (row.language, row.score)
        for row in identify_language(documents_df, models).collect()
    ] == [("aa", 0.5)] * 2
    assert identify_language(create_documents_df(spark, []), models).collect() == []


def test_text_longer_than_block_is_not_truncated(spark):
    models = fit_language_models(
        create_df(spark, [("aa", "ab ab ab"), ("bb", "cd cd cd")], TRAINING_SCHEMA)
    )
    assert (
        identify_language(
            create_documents_df(spark, ["ab " * 700_000 + "cd " * 710_000]), models
        )
        .first()
        .language
        == "bb"
    )


def test_empty_training_set_yields_undetermined_language(spark):
    models = fit_language_models(create_df(spark, [], TRAINING_SCHEMA))
    assert identify_language(create_documents_df(spark, ["text"]), models).first()[
        2:
    ] == ("und", "und", 0, None, None)
