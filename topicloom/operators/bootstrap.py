"""Estimate the sampling uncertainty of coherence scores with a Poisson bootstrap (Chamandy et al. 2012).

Each resample gives every document a Poisson-distributed weight. Weights are derived by hashing the
seed, document id and resample index, so all resamples are computed in one pass, nothing is stored
per document, and the result does not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lead, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from topicloom.kernels import ragged
from topicloom.kernels.gibbs import splitmix64
from topicloom.operators.model import SEED
from topicloom.operators.word_lists import WordLists
from topicloom.runtime.iteration import Batches
from topicloom.runtime.sizing import skew_safe_join, get_shuffle_partitions
from topicloom.runtime.storage import checkpoint

RESAMPLES = 1_000
CONFIDENCE = 0.95
# Per-task memory limits: the number of weights held at once, and of partial sums buffered before a flush.
WEIGHT_CELLS = 1 << 22
SUM_CELLS = 1 << 23

_PAIR_FIELDS = {
    "list_id": pa.int64(),
    "n_words": pa.int32(),
    "rank_a": pa.int32(),
    "rank_b": pa.int32(),
}
_PAIR_COUNTS_SCHEMA = pa.schema({**_PAIR_FIELDS, "counts": pa.list_(pa.int64())})
# CDF of the Poisson distribution with mean 1, in units of 2^-32.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([2**32 / math.e / math.factorial(k) for k in range(12)])
).astype(np.uint32)


def poisson_weights(doc_ids: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """Return each document's weight in each resample. Column 0 is the original corpus, with all weights 1."""
    doc_hashes = splitmix64(
        splitmix64(doc_ids.astype(np.uint64))
        + splitmix64(np.array([seed]).astype(np.uint64))
    )
    random_bits = (
        splitmix64(doc_hashes[:, None] + np.arange(resamples + 1, dtype=np.uint64))
        >> 32
    )
    weights = np.searchsorted(
        _POISSON_CDF_THRESHOLDS, random_bits.astype(np.uint32), side="right"
    ).astype(np.uint8)
    weights[:, 0] = 1
    return weights


def resampled_umass(
    occurrences: DataFrame,
    word_lists: WordLists,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(list_id, resample, n_pairs, coherence)`` for lists with any word in the ``(doc_id, term)`` rows.

    Resample 0 is the original corpus. All lists use the same resamples, which allows paired comparisons.
    """
    ranked = word_lists.cleaned().selectExpr(
        "list_id", "size(words) AS n_words", "posexplode(words) AS (rank, term)"
    )
    n_partitions = get_shuffle_partitions(occurrences.sparkSession)
    doc_terms = (
        occurrences.select("doc_id", "term")
        .repartition(n_partitions, "doc_id")
        .distinct()
    )
    pairs = (
        skew_safe_join(
            doc_terms, ranked, "term", "inner", broadcast=word_lists.is_small
        )
        .groupBy("doc_id", "list_id", "n_words")
        .agg(expr("sort_array(collect_list(rank + 1)) AS ranks"))
        .sortWithinPartitions("doc_id")
        .selectExpr("*", "posexplode(ranks) AS (place, rank_a)")
        .selectExpr(
            "doc_id",
            "list_id",
            "n_words",
            "rank_a",
            "explode(slice(ranks, place + 1, size(ranks))) AS rank_b",
        )
    )
    counts = pairs.mapInArrow(
        partial(_count_weighted_pairs, resamples=resamples, seed=seed),
        from_arrow_schema(_PAIR_COUNTS_SCHEMA),
    )
    scores = counts.groupBy("list_id", "n_words", "rank_a").applyInArrow(
        _score_word_pairs, "list_id bigint, resample int, n_pairs bigint, score double"
    )
    # Decimal addition is order-independent, so identical lists get identical scores.
    total_score = expr("double(sum(CAST(score AS decimal(28, 15)))) AS coherence")
    return scores.groupBy("list_id", "resample").agg(
        expr("int(sum(n_pairs)) AS n_pairs"), total_score
    )


def umass_intervals(
    occurrences: DataFrame,
    word_lists: WordLists,
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(list_id, n_pairs, coherence, low, high, std_error)`` per list, with zeros if no pairs are scored.

    ``low`` and ``high`` are order statistics of the resampled scores: the 25th from each end by default.
    """
    _validate_interval_params(resamples, confidence)
    tail_rank = max(1, round(resamples * (1 - confidence) / 2))
    sum_squares_sql = (
        "aggregate(scores, 0D, (total, score) -> total + pow(score - mean, 2))"
    )
    intervals = (
        resampled_umass(occurrences, word_lists, resamples, seed)
        .groupBy("list_id")
        .agg(
            expr("min_by(n_pairs, resample) AS n_pairs"),
            expr("min_by(coherence, resample) AS coherence"),
            expr(
                "sort_array(collect_list(coherence) FILTER (WHERE resample > 0)) AS scores"
            ),
        )
        .selectExpr(
            "*",
            f"aggregate(scores, 0D, (total, score) -> total + score) / {resamples} AS mean",
        )
        .selectExpr(
            "* EXCEPT (scores, mean)",
            f"element_at(scores, {tail_rank}) AS low",
            f"element_at(scores, -{tail_rank}) AS high",
            f"sqrt({sum_squares_sql} / {resamples - 1}) AS std_error",
        )
    )
    return (
        word_lists.table.select("list_id")
        .join(intervals, "list_id", "left")
        .fillna(0, intervals.columns[1:])
    )


def compare_lists(
    occurrences: DataFrame,
    word_lists: WordLists,
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Rank lists that have scored pairs by mean pair score, and compare each to the next with a paired bootstrap.

    Returns ``(rank, list_id, score, next_list_id, lead, low, high, share_ahead)``, with ties broken by id.
    ``lead`` is the score difference from the next list, and is null for the last list. Both lists use the
    same resamples, so shared sampling noise cancels and ``low`` can exceed 0 even when their individual
    intervals overlap. ``share_ahead`` is the fraction of resamples with a positive difference. Resamples
    in which either list has no scored pairs are excluded.
    """
    _validate_interval_params(resamples, confidence)
    totals = resampled_umass(occurrences, word_lists, resamples, seed)
    # Round so that scores differing only by floating-point summation order tie.
    scores = checkpoint(
        totals.selectExpr(
            "list_id", "resample", "round(try_divide(coherence, n_pairs), 10) AS score"
        )
    )
    point_estimates = scores.where("resample = 0 AND score IS NOT NULL").selectExpr(
        "list_id", "score AS plain"
    )
    # Each window partition has one row per list, regardless of corpus size.
    rank_window = Window.partitionBy("resample").orderBy(desc("plain"), "list_id")
    paired = scores.join(point_estimates, "list_id").withColumns(
        {
            "rank": row_number().over(rank_window),
            "next_list_id": lead("list_id").over(rank_window),
            "lead": col("score") - lead("score").over(rank_window),
        }
    )
    score_diffs = paired.groupBy(
        "rank", "list_id", col("plain").alias("score"), "next_list_id"
    ).agg(
        expr("min_by(lead, resample) AS lead"),
        expr("sort_array(collect_list(lead) FILTER (WHERE resample > 0)) AS leads"),
        expr("avg(int(lead > 0)) FILTER (WHERE resample > 0) AS share_ahead"),
    )
    tail_rank_sql = f"greatest(1, int(bround(size(leads) * {(1 - confidence) / 2}D)))"
    bounds_sql = (
        f"try_element_at(leads, {tail_rank_sql}) AS low",
        f"try_element_at(leads, -{tail_rank_sql}) AS high",
    )
    return score_diffs.selectExpr(
        "* EXCEPT (leads, share_ahead)", *bounds_sql, "share_ahead"
    )


def _validate_interval_params(resamples: int, confidence: float) -> None:
    if resamples < 2 or not 0 < confidence < 1:
        raise ValueError(
            "An interval needs two resamples or more, and a confidence between 0 and 1"
        )


def _count_weighted_pairs(batches: Batches, resamples: int, seed: int) -> Batches:
    """Aggregate (document, rank pair) rows into partial weighted document counts per pair and resample."""
    partial_sums: dict[tuple, np.ndarray] = defaultdict(
        partial(np.zeros, resamples + 1, np.int64)
    )

    def flush() -> pa.RecordBatch:
        output_batch = pa.record_batch(
            [*zip(*partial_sums), ragged.to_arrow(np.array([*partial_sums.values()]))],
            _PAIR_COUNTS_SCHEMA,
        )
        partial_sums.clear()
        return output_batch

    for batch in ragged.rebatch_by_rows(batches, max(1, WEIGHT_CELLS // resamples)):
        doc_ids, doc_indices = np.unique(
            batch["doc_id"].to_numpy(), return_inverse=True
        )
        weights = poisson_weights(doc_ids, resamples, seed)
        table = pa.table(batch.append_column("document", doc_indices))
        pairs = table.group_by([*_PAIR_FIELDS], use_threads=False).aggregate(
            [("document", "list")]
        )
        pair_keys = zip(*(pairs[name].to_numpy().tolist() for name in _PAIR_FIELDS))
        for pair_key, pair_doc_indices in zip(
            pair_keys, pairs["document_list"].to_numpy()
        ):
            partial_sums[pair_key] += weights[pair_doc_indices].sum(
                axis=0, dtype=np.uint32
            )
        if len(partial_sums) * resamples >= SUM_CELLS:
            yield flush()
    if partial_sums:
        yield flush()


def _score_word_pairs(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the scores of one word's pairs with all later words, per resample.

    Pairs that never co-occur have no input rows.
    """
    list_id, n_words, rank = (value.as_py() for value in key)
    co_doc_freqs: dict[int, np.ndarray] = defaultdict(int)
    for batch in batches:
        for rank_b, counts in zip(batch["rank_b"].to_pylist(), batch["counts"]):
            co_doc_freqs[rank_b] += counts.values.to_numpy()
    doc_freq = co_doc_freqs.pop(rank)
    n_later = n_words - rank
    scores = sum(
        np.log(co_doc_freqs[rank_b] + 1) for rank_b in sorted(co_doc_freqs)
    ) - n_later * np.log(np.maximum(doc_freq, 1))
    resample_ids = np.arange(len(doc_freq), dtype=np.int32)
    n_pairs = np.where(doc_freq > 0, n_later, 0)
    list_ids = np.full(len(doc_freq), list_id)
    yield pa.record_batch(
        {
            "list_id": list_ids,
            "resample": resample_ids,
            "n_pairs": n_pairs,
            "score": scores,
        }
    )
