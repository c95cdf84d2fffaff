import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, random_text, run_sql
from tests.support import assert_same_rows
from topicloom.llm import divergence
from topicloom.llm.divergence import (
    audit_sources,
    collapse_copies,
    weighted_term_counts,
)
from topicloom.llm.queries import source_divergence
from topicloom.llm.sql import SOURCE_DIVERGENCE
from topicloom.llm.tables import read_documents
from topicloom.runtime import sizing

SCHEMA = "text string, lang string, source string"


def brute_force_audit(rows, min_documents=3, top_terms=200, weight=1):
    """Compute the expected audit over every source and vocabulary term, counting each row ``weight`` times."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = Counter(
            term.decode()
            for term in re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        )
        counts[lang][source].update({term: n * weight for term, n in terms.items()})
        doc_freqs[lang].update(dict.fromkeys(terms, weight))

    def compute_smoothed_distribution(term_counts, vocab):
        total = sum(term_counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocab}

    expected = []
    for lang, source_counts in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        overall_dist = compute_smoothed_distribution(
            sum(source_counts.values(), Counter()), vocab
        )
        source_dists = {
            source: compute_smoothed_distribution(term_counts, vocab)
            for source, term_counts in source_counts.items()
        }
        for source, p in source_dists.items():
            other_dists = {
                other: q for other, q in source_dists.items() if other != source
            }
            pair_scores = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in other_dists.items()
            }
            terms = {
                t: (p[t] - q) ** 2 // q
                for t, q in overall_dist.items()
                if source_counts[source][t] and p[t] > q
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                expected += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted(expected)


def run_audit(documents_df, **options):
    return sorted(map(tuple, audit_sources(documents_df, **options).collect()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = (
        [random_text(rng, rng.randint(0, 40), "abcÉ") for _ in range(60)]
        + EDGE_CASE_TEXTS
        + ["ﬁ 😀 Z z_9"]
    )
    sources = ["hot"] * 4 + ["a", "B", "ﬁ", "😀", "", None]
    random_rows = [
        (rng.choice(texts), rng.choice(["en", "de", "", None]), rng.choice(sources))
        for _ in range(500)
    ]
    edge_case_rows = [
        (None, "en", "silent"),
        ("rare words", "xx", "a"),
        ("42", "xx", "b"),
        *[("one source", "yy", "a")] * 3,
    ]
    return random_rows + edge_case_rows + [(texts[0], "en", "hot")] * 250


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, 0])
def test_audit_matches_brute_force(spark, rows, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    expected = brute_force_audit(rows, top_terms=7)
    assert (
        run_audit(create_df(spark, rows, SCHEMA).repartition(5), top_terms=7)
        == expected
    )
    assert ("xx", "a", "pair", "b", 0, 1) in expected and any(
        row[1] == "silent" for row in expected
    )


def test_duplicate_texts_are_tokenized_once_per_language(spark):
    rows = [("b a B", "en", "x")] * 3 + [
        ("b a B", "en", "y"),
        ("b a B", "de", "x"),
        (None, "en", "x"),
        ("", "en", "x"),
    ]
    deduplicated_df = collapse_copies(create_df(spark, rows, SCHEMA))
    assert sorted(
        (row.lang, row.text, sorted(row.copies)) for row in deduplicated_df.collect()
    ) == [
        ("de", "b a B", [("x", 1)]),
        ("en", "", [("x", 2)]),
        ("en", "b a B", [("x", 3), ("y", 1)]),
    ]
    counts_df = weighted_term_counts(deduplicated_df).filter(
        "lang = 'en' AND term = 'b'"
    )
    assert sorted(counts_df.collect()) == [
        ("en", "x", "b", 6, 3),
        ("en", "y", "b", 2, 1),
    ]


def test_arithmetic_stays_exact_for_trillions_of_duplicates(spark, monkeypatch):
    rows = [("a a a a", "en", "x"), ("b", "en", "y"), ("a b c", "en", "z")]
    weight = 10**13
    scaled_copies_expr = f"transform(copies, copy -> struct(copy.source AS source, copy.n * {weight} AS n)) AS copies"
    monkeypatch.setattr(
        divergence,
        "collapse_copies",
        lambda df: collapse_copies(df).selectExpr("lang", "text", scaled_copies_expr),
    )
    assert run_audit(create_df(spark, rows, SCHEMA)) == brute_force_audit(
        rows, weight=weight
    )


def test_handles_long_texts_conflicting_columns_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_CELLS_PER_SUM", 1)
    rows = [
        ("ab cd " * 800_000 + "end", "en", "x"),
        ("ab end", "en", "y"),
        ("AB cd End", "en", "y"),
    ]
    documents_df = create_df(spark, rows, SCHEMA).selectExpr(
        "*", "map(1, 2) AS term", "'x' AS n", "NULL AS digest"
    )
    assert run_audit(documents_df) == brute_force_audit(rows)
    assert run_audit(documents_df.limit(0)) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(SOURCE_DIVERGENCE, documents=read_documents(spark, sample_dir))
    assert_same_rows(source_divergence(spark, sample_dir), expected)
