"""Document co-occurrence counts for all pairs of vocabulary terms.

A long document contains millions of pairs, so pairs are never emitted per document. Each task
accumulates counts in a fixed-size band (a subset of rows) of the term-by-term matrix and emits it once.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from topicloom.kernels import ragged
from topicloom.operators.coherence import pair_score_sql
from topicloom.operators.model import EncodedCorpus
from topicloom.operators.ranking import top_per_group
from topicloom.operators.vocabulary import Vocabulary, term_presence
from topicloom.operators.word_lists import WordLists
from topicloom.runtime.iteration import Batches
from topicloom.runtime.sizing import (
    get_total_cores,
    limit_arrow_batch_size,
    skew_safe_join,
)

BAND_CELLS = 25_000_000
SHARD_TOKENS = 100_000_000
PAIRS_PER_STEP = 1 << 18
OUTPUT_BATCH_TERMS = 32
PIVOT_TERMS = 32


def pair_counts(
    corpus: EncodedCorpus,
    band_cells: int = BAND_CELLS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Return ``(term_a, term_b, n_docs)`` for term ids that co-occur in a document, with ``term_a < term_b``.

    Documents are partitioned into shards of about ``shard_tokens`` tokens and ``term_a`` values into
    bands, with one task per (shard, band) combination.
    """
    spark = corpus.bags.sparkSession
    n_terms = corpus.terms.num_rows
    shards = max(1, math.ceil(corpus.n_tokens / shard_tokens))
    bands = max(1, math.ceil(n_terms**2 / band_cells), get_total_cores(spark) // shards)
    # A pair's document count cannot exceed the total token count, so this dtype cannot overflow.
    count_band = partial(
        _count_band_pairs,
        bands=bands,
        n_terms=n_terms,
        kind=np.min_scalar_type(corpus.n_tokens).type,
    )
    limit_arrow_batch_size(spark)

    first_task_sql = f"int(pmod(xxhash64(doc_id), {shards})) * {bands}"
    counts = (
        corpus.bags.selectExpr(
            "doc_id", "sort_array(array_distinct(term_ids)) AS term_ids"
        )
        .selectExpr(
            "term_ids",
            f"explode(sequence({first_task_sql}, {first_task_sql} + {bands - 1})) AS task",
        )
        .repartitionById(shards * bands, "task")
        .mapInArrow(count_band, "term_a int, term_b int, n_docs bigint")
    )
    return (
        counts
        if shards == 1
        else counts.groupBy("term_a", "term_b").agg(expr("sum(n_docs) AS n_docs"))
    )


def _count_band_pairs(
    batches: Batches, bands: int, n_terms: int, kind: type[np.integer]
) -> Batches:
    """Count one task's pairs. Band ``b`` covers terms ``b, b + bands, ...`` to spread frequent terms evenly."""
    matrix = np.zeros((math.ceil(n_terms / bands), n_terms), kind)
    band = 0
    for batch in batches:
        band = batch["task"][0].as_py() % bands
        term_ids, lengths = ragged.from_arrow(batch["term_ids"])
        # Term ids are sorted within a document, so pairing each with later ones fills only the upper triangle.
        band_positions = np.flatnonzero(term_ids % bands == band)
        n_partners = (
            np.repeat(np.cumsum(lengths), lengths)[band_positions] - band_positions - 1
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(n_partners) // PAIRS_PER_STEP)) + 1
        )
        for positions, n in zip(
            np.split(band_positions, split_points), np.split(n_partners, split_points)
        ):
            partner_ids = term_ids[
                np.repeat(positions + 1 - ragged.start_offsets(n), n)
                + np.arange(n.sum())
            ]
            flat_indices = (
                np.repeat(term_ids[positions] // bands * np.intp(n_terms), n)
                + partner_ids
            )
            np.add.at(matrix.ravel(), flat_indices, kind(1))

    for start in range(0, len(matrix), OUTPUT_BATCH_TERMS):
        counts = matrix[start : start + OUTPUT_BATCH_TERMS].astype(np.int64)
        row_term_ids = (start + np.arange(len(counts), dtype=np.int32)) * bands + band
        rows, cols = np.nonzero(
            (counts > 0) & (row_term_ids[:, None] < np.arange(n_terms))
        )
        pairs = {
            "term_a": row_term_ids[rows],
            "term_b": cols.astype(np.int32),
            "n_docs": counts[rows, cols],
        }
        yield pa.record_batch(pairs)


def document_counts(corpus: EncodedCorpus) -> DataFrame:
    """Return ``(term_id, term, doc_freq)``: the number of documents containing each vocabulary term."""
    counts = (
        term_presence(corpus.bags).groupBy("term_id").agg(expr("count(*) AS doc_freq"))
    )
    vocabulary = Vocabulary.from_arrow(corpus.bags.sparkSession, corpus.terms)
    return vocabulary.decode(counts).select("term_id", "term", "doc_freq")


def umass_from_pair_counts(
    pairs: DataFrame, vocabulary: Vocabulary, word_lists: WordLists
) -> DataFrame:
    """Compute ``(list_id, n_pairs, coherence)`` from ``pair_counts`` and ``document_counts``, without the corpus.

    Only pairs with both words in the vocabulary are scored and counted in ``n_pairs``.
    """
    vocab_terms = vocabulary.entries.select("term", "term_id", "doc_freq")
    list_pairs = (
        word_lists.pairs()
        .join(vocab_terms.toDF("word_a", "id_a", "doc_freq"), "word_a")
        .join(vocab_terms.drop("doc_freq").toDF("word_b", "id_b"), "word_b")
        .selectExpr(
            "list_id",
            "doc_freq",
            "least(id_a, id_b) AS term_a",
            "greatest(id_a, id_b) AS term_b",
        )
    )
    # Two semi joins filter the stored pairs down to listed words as they are read.
    listed_terms = word_lists.keep_listed(vocab_terms)
    for join_key in ("term_a", "term_b"):
        pairs = skew_safe_join(
            pairs,
            listed_terms.selectExpr(f"term_id AS {join_key}"),
            join_key,
            "semi",
            broadcast=vocabulary.is_small,
        )
    scores = list_pairs.join(pairs, ["term_a", "term_b"], "left").selectExpr(
        "list_id", f"{pair_score_sql('coalesce(n_docs, 0)', 'doc_freq')} AS score"
    )
    return word_lists.summarize(scores, "coalesce(sum(score), 0) AS coherence")


def top_cooccurring_terms(
    pairs: DataFrame, vocabulary: Vocabulary, top_n: int = 10
) -> DataFrame:
    """Return ``(term, rank, companion, doc_freq, co_doc_freq, score)``: each term's top co-occurring terms.

    ``vocabulary`` holds the output of ``document_counts``. To avoid sorting every pair, each term's
    pairs with a few frequent pivot terms are ranked first. The count at rank ``top_n`` is a lower
    bound for the final results, so pairs below it are pruned.
    """

    def symmetrize(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "stack(2, term_a, term_b, term_b, term_a) AS (term_id, companion_id)",
            "n_docs AS co_doc_freq",
        )

    pivot_pairs = symmetrize(pairs.filter(f"term_a < {PIVOT_TERMS}")).filter(
        f"companion_id < {PIVOT_TERMS}"
    )
    thresholds = top_per_group(
        pivot_pairs, "term_id", "co_doc_freq DESC", top_n
    ).filter(f"rank = {top_n}")
    term_thresholds = vocabulary.entries.join(
        thresholds.selectExpr("term_id", "co_doc_freq AS floor"), "term_id", "left"
    )
    term_lookup = vocabulary.entries.selectExpr(
        "term_id AS companion_id", "term AS companion"
    )

    candidates = skew_safe_join(
        symmetrize(pairs),
        term_thresholds,
        "term_id",
        "inner",
        broadcast=vocabulary.is_small,
    ).filter("co_doc_freq >= coalesce(floor, 0)")
    decoded = skew_safe_join(
        candidates, term_lookup, "companion_id", "inner", broadcast=vocabulary.is_small
    )
    return top_per_group(
        decoded, "term_id", "co_doc_freq DESC, companion", top_n
    ).selectExpr(
        "term",
        "rank",
        "companion",
        "doc_freq",
        "co_doc_freq",
        f"{pair_score_sql('co_doc_freq', 'doc_freq')} AS score",
    )
