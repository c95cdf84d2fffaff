"""Tests for map-side aggregation of token counts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from topicloom.kernels import counting
from topicloom.operators import terms
from topicloom.operators.lexicon import StoredLexicon


@pytest.mark.parametrize("n_keys", [10, 10_000])
def test_partial_counts_sum_to_totals_with_bounded_buffer(monkeypatch, n_keys):
    monkeypatch.setattr(counting, "MOST_HELD_ROWS", 100)
    values = np.random.default_rng(0).integers(n_keys, size=(200, 30))
    batches = list(counting.partial_counts(map(pa.array, values), "key"))
    totals = Counter()
    for row in pa.Table.from_batches(batches).to_pylist():
        totals[row["key"]] += row["n"]
    assert totals == Counter(values.ravel().tolist())
    assert max(map(len, batches)) <= 130


@pytest.mark.parametrize("stop_words", [[], ["the", "don't"]])
def test_tokens_are_counted_without_explode(spark, monkeypatch, stop_words):
    monkeypatch.setattr(terms, "COUNTED_BYTES", 40)
    texts = [
        "The Taxes, the TAX",
        None,
        "",
        "ab",
        "cde",
        "fgh",
        "Kelvin cafés don't",
        "law " * 100,
    ] * 5
    rewrites_df = spark.createDataFrame([("taxes", "tax")], "token string, term string")
    lexicon = StoredLexicon(
        spark.createDataFrame([*zip(stop_words)], "word string"), rewrites_df
    )

    counts_df = terms.token_counts(
        spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string"),
        lexicon,
    )

    raw_counts = Counter(
        token.lower()
        for text in texts
        for token in re.findall("[A-Za-z]{3,}", text or "")
    )
    expected = [
        (word, n, word.replace("taxes", "tax"))
        for word, n in raw_counts.items()
        if word not in stop_words
    ]
    assert sorted(counts_df.collect()) == sorted(expected)
    assert "Generate" not in counts_df._jdf.queryExecution().executedPlan().toString()
