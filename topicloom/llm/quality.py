"""Quality filtering by the likelihood ratio of hashed n-grams (Xie et al. 2023), combined with two base rules.

Two multinomial distributions over hashed unigrams and bigrams are estimated, one from trusted
documents and one from the full corpus. A document's score is the mean log ratio over its n-grams.
Text similar to the trusted set scores near zero; symbol runs, all-caps text and menus score much lower.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.kernels import ragged
from topicloom.llm.frames import (
    Fields,
    add_fields,
    map_blocks,
    map_text_column,
    unwrap_rows,
    sanitize_text,
    wrap_with_fields,
)
from topicloom.llm.kernels.arrays import (
    distinct,
    find_sorted,
    run_start_mask,
    splitmix64,
    segment_sums,
    window_hashes,
)
from topicloom.llm.kernels.words import (
    LINES,
    NON_SPACE,
    WORDS_AND_MARKS,
    Words,
    split_words,
)
from topicloom.runtime.iteration import check_model_size
from topicloom.runtime.sizing import collect_bounded, repartition_if_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

_ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, log_ratio double"
)


@dataclass(frozen=True)
class QualityModel:
    """``log(p_target / p_raw)`` per hash bucket, and the minimum mean log ratio (in nats) for a document to pass."""

    log_ratios: np.ndarray
    threshold: float


def fit_quality_model(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    *,
    buckets: int = 1 << 18,
    smoothing: float = 1.0,
    threshold: float = -0.5,
) -> QualityModel:
    """Fit a quality model from the n-gram counts of the ``text`` column in both DataFrames.

    At most ``buckets`` counts per DataFrame are collected to the driver. A bucket's ratio is its
    trusted count divided by the count expected from the raw corpus, with ``smoothing`` added to both
    so that sparse buckets are neutral. If either input has no words, all ratios are 1 and only the
    base rules reject documents.
    """
    check_model_size((buckets,))
    raw_counts = _count_ngram_buckets(raw_df, buckets)
    trusted_counts = _count_ngram_buckets(trusted_df, buckets)
    if not raw_counts.any():
        return QualityModel(np.zeros(buckets), threshold)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return QualityModel(
        np.log((trusted_counts + smoothing) / (expected_counts + smoothing)), threshold
    )


def assess_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality metric columns, replacing any with the same names. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total code points
    - ``n_symbols``: the number of characters in ``#*$%&|<>``
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: the number of words covered by a five-word window that occurs more than once
    - ``base_failed``: true if there are fewer than ten words or more than 20% are repeated
    - ``log_ratio``: the mean log ratio over the text's n-grams, or 0 if there are none
    - ``kept``: true if the base rules pass and ``log_ratio`` is at least the threshold

    Null text is treated as empty and fails. Texts are never truncated, and duplicate rows get identical results.
    """
    return add_fields(
        repartition_if_small(documents), _quality_assessment_column(documents, model)
    )


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with the input columns unchanged."""
    return unwrap_rows(
        wrap_with_fields(
            repartition_if_small(documents),
            _quality_assessment_column(documents, model),
        ).filter("kept")
    )


def _ngram_buckets(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and per-text offsets for unigrams, then bigrams, of words and punctuation runs."""
    tokens = split_words(texts, WORDS_AND_MARKS)
    hashes = tokens.hashes()
    for ngram_size in (1, 2):
        starts, ngram_hashes = window_hashes(hashes, tokens.bounds, ngram_size)
        yield (ngram_hashes % np.uint64(buckets)).view(np.int64), np.searchsorted(
            starts, tokens.bounds
        )


def _count_ngram_buckets(documents: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        counts = np.zeros(buckets, np.int64)
        for block in blocks:
            for bucket_ids, _ in _ngram_buckets(block["text"], buckets):
                counts += np.bincount(bucket_ids, minlength=buckets)
        yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_blocks(
        repartition_if_small(documents.select(sanitize_text())),
        count_partition,
        "bucket bigint, n bigint",
    )
    histogram = collect_bounded(
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")),
        buckets,
        "The n-gram histogram",
    )
    totals = np.zeros(buckets)
    totals[histogram["bucket"].to_numpy()] = histogram["n"].to_numpy()
    return totals


def _quality_assessment_column(documents: DataFrame, model: QualityModel) -> Column:
    log_ratios_bc = documents.sparkSession.sparkContext.broadcast(model.log_ratios)
    threshold = model.threshold

    def assess_batch(texts: pa.Array) -> Fields:
        metrics = _compute_base_metrics(texts)
        failed = (metrics["n_words"] < MIN_WORDS) | (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        score = _mean_log_ratio(texts, log_ratios_bc.value)
        return {
            **metrics,
            "base_failed": failed,
            "kept": ~failed & (score >= threshold),
            "log_ratio": score,
        }

    return map_text_column(lambda: assess_batch, _ASSESSMENT_SCHEMA)


def _mean_log_ratio(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    total = np.zeros(len(texts))
    count = np.zeros(len(texts))
    for bucket_ids, offsets in _ngram_buckets(texts, len(log_ratios)):
        total += segment_sums(log_ratios[bucket_ids], offsets)
        count += np.diff(offsets)
    return total / np.maximum(count, 1)


def _compute_base_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts, NON_SPACE)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(word_lengths[words.ids], words.bounds),
        "n_symbols": segment_sums(symbol_counts[words.ids], words.bounds),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, LINES)
    has_word = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)
    sorted_keys = np.sort(
        (ragged.parent_indices(lines.counts) << 32 | lines.ids)[has_word[lines.ids]]
    )
    return np.bincount(
        sorted_keys[~run_start_mask(sorted_keys)] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = window_hashes(words.hashes(), words.bounds, REPEAT_WINDOW)
    hashes += np.repeat(
        splitmix64(np.arange(len(words.counts))),
        np.diff(np.searchsorted(starts, words.bounds)),
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = distinct(sorted_hashes[~run_start_mask(sorted_hashes)])
    duplicate_starts = starts[
        find_sorted(duplicate_hashes, hashes) < len(duplicate_hashes)
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[duplicate_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)
