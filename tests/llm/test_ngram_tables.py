"""Test that buckets skewed by common words are salted without changing the n-gram counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import count_distinct

from tests.llm.corpora import create_documents_df, random_text
from topicloom.llm import ngram_tables
from topicloom.llm.kernels.arrays import segment_sums
from topicloom.runtime.storage import ScratchWorkspace


def test_salting_skewed_buckets_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(ngram_tables, "GROUP_NGRAMS", 3)
    rng = random.Random(1)
    texts = [f"the {random_text(rng, 30)} the" for _ in range(60)] + [
        "the " * 70_000,
        "",
    ]

    def sum_frequencies(block, joined):
        counts = ngram_tables.get_corpus_counts(joined)[
            np.unique(block.words, return_inverse=True)[1]
        ]
        return {
            "doc_id": block.identities.field("doc_id"),
            "total": segment_sums(counts, block.bounds),
        }

    with ScratchWorkspace(spark, "test") as workspace:
        corpus = ngram_tables.hash_corpus(create_documents_df(spark, texts), workspace)
        exploded_df = ngram_tables.explode_ngrams(
            corpus, lambda block: block.words, corpus.bucket_bits
        )
        joined_df = workspace.save(
            ngram_tables.join_counts(
                exploded_df, ngram_tables.build_count_table(exploded_df, min_count=2)
            )
        )
        actual = dict(
            ngram_tables.apply_per_block(
                corpus, joined_df, sum_frequencies, "doc_id bigint, total bigint"
            ).collect()
        )
        n_buckets, n_groups = exploded_df.select(
            count_distinct("bucket"), count_distinct("bucket", "salt")
        ).first()

    counts = Counter(" ".join(texts).split())
    assert actual == {
        i: sum(counts[word] for word in text.split() if counts[word] > 1)
        for i, text in enumerate(texts)
    }
    assert n_groups > 2 * n_buckets
