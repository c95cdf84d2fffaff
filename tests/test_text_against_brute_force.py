"""Check lemmatization and codebooks against a brute-force reference on synthetic, deliberately malformed tokens."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest

from tests.support import to_sorted_rows
from topicloom.operators.lexicon import NOUN_ENDINGS, InMemoryLexicon, Lexicon
from topicloom.operators.terms import coded_occurrences, occurrences


@pytest.mark.parametrize("kind", [Lexicon, InMemoryLexicon])
def test_lemmas_and_codebooks_match_reference(spark, kind):
    rng = random.Random(0)
    suffixes = sorted(
        {
            "",
            "e",
            *(ending for pair in NOUN_ENDINGS for ending in pair),
            "ve",
            "ie",
            "che",
        }
    )
    tokens = sorted(
        {"".join(parts) for parts in product(["bo", "ka"], suffixes, suffixes)}
    )
    nouns = set(rng.sample(tokens, len(tokens) // 2))
    stop_words = rng.sample(tokens, 40)
    exceptions = [
        (form, rng.choice(tokens)) for form in rng.choices(tokens[::9], k=150)
    ]

    def lemmatize(token):
        stems = [
            token.removesuffix(plural) + singular
            for plural, singular in NOUN_ENDINGS
            if token.endswith(plural)
        ]
        candidates = {
            token,
            *([base for form, base in exceptions if form == token] or stems),
        }
        return min(sorted(candidates & nouns), key=len, default=token)

    def make_df(**columns):
        return spark.createDataFrame(pa.table(columns))

    forms, bases = zip(*exceptions)
    lexicon = kind(
        make_df(word=stop_words),
        make_df(lemma=sorted(nouns)),
        make_df(form=forms, lemma=bases),
    )
    corpus_df = make_df(doc_id=range(len(tokens)), text=tokens)
    terms = {
        doc_id: lemmatize(token)
        for doc_id, token in enumerate(tokens)
        if len(token) >= 3 and token not in stop_words
    }
    vocab = tokens[::2]

    assert (
        dict(to_sorted_rows(occurrences(corpus_df, lexicon).select("doc_id", "term")))
        == terms
    )
    encoded_df = coded_occurrences(
        corpus_df, lexicon.codebook(pa.table({"term": vocab}))
    ).select("doc_id", "term")
    assert sorted(to_sorted_rows(encoded_df)) == [
        (doc_id, term) for doc_id, term in terms.items() if term in vocab
    ]
