from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_df,
    create_documents_df,
    read_sample_rows,
)
from topicloom.llm.backoff import stupid_backoff_scores
from topicloom.llm.queries import language_model_scores


def words_of(text: str | None) -> tuple:
    return tuple((text or "").encode().lower().split())


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    """Count all n-grams up to length ``order``. The empty tuple maps to the total word count."""
    tokenized_texts = list(map(words_of, texts))
    counts = Counter(
        w[i : i + n]
        for w in tokenized_texts
        for n in range(1, order + 1)
        for i in range(len(w) - n + 1)
    )
    counts[()] = sum(map(len, tokenized_texts))
    return counts


def reference_log_score(
    text: str | None, counts: Counter, doc_counts: Counter, order: int
) -> float:
    def score(ngram: tuple) -> float:
        ngram_count = counts[ngram] - doc_counts[ngram]
        context_count = counts[ngram[:-1]] - doc_counts[ngram[:-1]]
        if len(ngram) == 1:
            return (ngram_count or 0.5) / max(context_count, 1)
        return ngram_count / context_count if ngram_count else 0.4 * score(ngram[1:])

    words = words_of(text)
    return sum(
        math.log10(score(words[max(0, end - order) : end]))
        for end in range(1, len(words) + 1)
    )


def random_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    return [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("aAbcdefé", k=rng.randrange(30))) for _ in range(60)),
    ]


@pytest.mark.parametrize("order", [1, 4])
def test_scores_use_leave_one_out_counts(spark, order):
    texts = random_texts(1)
    counts = count_ngrams(texts, order)
    rows = collect_by_doc_id(
        stupid_backoff_scores(create_documents_df(spark, texts), order=order)
    )
    for doc_id, text in enumerate(texts):
        doc_counts, row, words = (
            count_ngrams([text], order),
            rows[doc_id],
            words_of(text),
        )
        assert row["log10_score"] == pytest.approx(
            reference_log_score(text, counts, doc_counts, order)
        )
        assert (row["n_words"], row["n_unseen"]) == (
            len(words),
            sum(counts[w,] == doc_counts[w,] for w in words),
        )
        assert row["n_full_matches"] == sum(
            n for g, n in doc_counts.items() if len(g) == order and counts[g] > n
        )
        assert row["perplexity"] == (
            pytest.approx(10 ** (-row["log10_score"] / len(words))) if words else None
        )


def test_separate_training_corpus_uses_unadjusted_counts(spark):
    texts = random_texts(2)
    training_texts = random_texts(3)[5:]
    rows = collect_by_doc_id(
        stupid_backoff_scores(
            create_documents_df(spark, texts),
            create_documents_df(spark, training_texts),
        )
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id]["log10_score"] == pytest.approx(
            reference_log_score(text, count_ngrams(training_texts, 3), Counter(), 3)
        )


def test_query_scores_every_document(spark, sample_dir):
    documents = read_sample_rows(sample_dir, "documents")
    rows = collect_by_doc_id(language_model_scores(spark, sample_dir))
    counts = count_ngrams([document["text"] for document in documents], 3)
    for document in documents:
        expected = reference_log_score(
            document["text"], counts, count_ngrams([document["text"]], 3), 3
        )
        assert rows[document["doc_id"]]["log10_score"] == pytest.approx(expected)


def test_duplicate_rows_and_null_ids_are_scored_as_separate_documents(spark):
    documents_df = create_df(spark, [(1, "a b"), (1, "a b"), (None, "c")]).withColumns(
        {"block": lit(1), "n_words": lit("")}
    )
    rows = (
        stupid_backoff_scores(documents_df, order=2)
        .select("doc_id", "n_unseen", "n_full_matches")
        .collect()
    )
    assert Counter(map(tuple, rows)) == {(1, 0, 1): 2, (None, 1, 0): 1}


def test_empty_tables(spark):
    assert (
        stupid_backoff_scores(create_documents_df(spark, []), order=1).collect() == []
    )
    assert (
        stupid_backoff_scores(
            create_documents_df(spark, ["a b"]), create_documents_df(spark, []), order=1
        )
        .first()
        .n_unseen
        == 2
    )


def test_text_longer_than_block_is_not_truncated(spark):
    rows = collect_by_doc_id(
        stupid_backoff_scores(
            create_documents_df(
                spark, ["padding " * 600_000 + "the very end", "the very end"]
            )
        )
    )
    assert [
        (row["n_words"], row["n_full_matches"]) for _, row in sorted(rows.items())
    ] == [(600_003, 1), (3, 1)]
