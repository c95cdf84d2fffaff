"""Language identification with one interpolated Kneser-Ney character model per language (Chen and Goodman 1999).

Spark counts and smooths the n-grams of all training texts, without pruning. The models are broadcast
as sorted hash arrays, in partitions of bounded size. A text is assigned the language with the lowest
cross-entropy in bits per character, unless that exceeds the cross-entropy of nearly all of the language's own texts.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    pmod,
    right,
    sequence,
    struct,
    substr,
    xxhash64,
)
from pyspark.sql.types import StructType

from topicloom.kernels import ragged
from topicloom.llm.frames import (
    Fields,
    arrow_schema,
    map_blocks,
    map_text_column,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from topicloom.llm.kernels.arrays import factorize
from topicloom.llm.kernels.character_models import (
    CharacterNgrams,
    HashArrays,
    build_hash_arrays,
)
from topicloom.llm.passes import apply_in_broadcast_passes
from topicloom.runtime.sizing import collect_bounded, repartition_if_small
from topicloom.runtime.storage import ScratchWorkspace, stored

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
CALIBRATION_FOLDS = 10

_BLOCK_BYTES = 2 << 20
_BINS_PER_BIT = 500
_BINS = 20 * _BINS_PER_BIT
_CROSS_ENTROPY_SCHEMA = "bits array<double>, n_characters bigint"
_PREDICTION_SCHEMA = "language string, best_language string, score double, cross_entropy double, p_value double"


@dataclass(frozen=True)
class NgramTable:
    """``(lang, ngram, share)`` rows for n-grams of all lengths, broadcast at most ``max_ngrams`` at a time.

    N-grams of up to ``shared_length`` characters are replicated to every partition. Longer ones are hash-partitioned
    on the last ``shared_length`` characters of their context, so all n-grams needed to score a character are co-located.
    """

    rows: DataFrame
    n_parts: int
    shared_length: int
    max_ngrams: int

    def load(self, partition_id: int, languages: list[str]) -> list[HashArrays]:
        """Load each language's model for one partition. Partition ``n_parts`` contains only the shared n-grams."""
        context = f"substring(ngram, {-self.shared_length - 1}, {self.shared_length})"
        predicate = f"length(ngram) <= {self.shared_length} OR pmod(xxhash64(lang, {context}), {self.n_parts}) = {partition_id}"
        table = collect_bounded(
            self.rows.filter(predicate), self.max_ngrams, "A part of the models"
        )
        models = (
            table.filter(pc.equal(table["lang"], lang)).sort_by("ngram")
            for lang in languages
        )
        return [
            build_hash_arrays(
                model["ngram"].combine_chunks(), model["share"].to_numpy()
            )
            for model in models
        ]


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models, each with a histogram of the cross-entropies of its held-out texts."""

    order: int
    languages: list[str]
    ngrams: NgramTable
    calibration: np.ndarray


def fit_language_models(
    training_df: DataFrame,
    *,
    order: int = 5,
    discount: float = 0.75,
    max_ngrams: int = 4_000_000,
) -> LanguageModels:
    """Fit a model per ``lang`` on the full ``text`` of each row. Null languages and texts without letters are skipped.

    At most ``max_ngrams`` entries are broadcast at a time. Larger models give the same results but need
    multiple passes over the texts being scored. For calibration, 10% of the texts are held out and
    scored by models fitted on the other 90%; the final models are fitted on all texts.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError(
            "The order must be at least 1, and the discount between 0 and 1"
        )
    texts_df = training_df.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text()
    )
    is_held_out = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    with ScratchWorkspace(training_df.sparkSession, "languages") as workspace:
        counts_df = workspace.save(
            _ngram_counts(
                repartition_if_small(texts_df).withColumn("held_back", is_held_out),
                order,
            )
        )
        language_table = collect_bounded(
            counts_df.select("lang").distinct(), MAX_LANGUAGES, "The list of languages"
        )
        languages = sorted(language_table["lang"].to_pylist())
        final_table, calibration_table = (
            _partition_ngram_table(
                stored(_smooth_ngram_counts(df, order, discount), "character-models"),
                max_ngrams,
            )
            for df in (counts_df, counts_df.filter(~col("held_back")))
        )
    return LanguageModels(
        order,
        languages,
        final_table,
        _build_calibration_histogram(
            texts_df.filter(is_held_out), languages, calibration_table, order
        ),
    )


def identify_language(
    documents: DataFrame, models: LanguageModels, *, reject_rate: float = 0.001
) -> DataFrame:
    """Predict each row's language from ``text`` and add these columns, replacing any with the same names.

    - ``best_language`` and its ``cross_entropy`` in bits per character; ties go to the first in sort order
    - ``p_value``: the fraction of that language's held-out texts with an equal or higher cross-entropy
    - ``language``: ``best_language``, or ``und`` if ``p_value < reject_rate``. About that fraction of a
      known language's texts is rejected, or none if its held-out set is too small.
    - ``score``: confidence from 0 to 1, lower when the runner-up is close or the text is rejected

    Null texts and texts without letters get ``und`` in both language columns, score 0 and nulls elsewhere, as do all
    texts if the models are empty. Texts are never truncated, duplicate rows get equal results, and empty input gives empty output.
    """
    scored_df = _add_cross_entropies(
        documents, models.languages, models.ngrams, models.order
    )
    predictions_df = scored_df.select(
        "row",
        inline(array(_language_prediction_column(documents, models, reject_rate))),
    )
    return unwrap_rows(
        predictions_df, **{name: col(name) for name in predictions_df.columns[1:]}
    )


def _ngram_counts(texts_df: DataFrame, order: int) -> DataFrame:
    def count_ngrams(blocks: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        for block in blocks:
            ngrams = CharacterNgrams(block["text"], order)
            langs = block["lang"].dictionary_encode()
            group_ids = 2 * langs.indices.to_numpy().astype(np.int64) + block[
                "held_back"
            ].to_numpy(zero_copy_only=False)
            keys, key_indices = factorize(
                np.repeat(group_ids << 32, np.diff(ngrams.bounds)) | ngrams.ids
            )
            yield {
                "lang": langs.dictionary.take(keys >> 33),
                "held_back": keys >> 32 & 1 == 1,
                "ngram": ngrams.strings().take(keys & 0xFFFFFFFF),
                "n": np.bincount(key_indices),
            }

    partial_counts_df = map_blocks(
        texts_df,
        count_ngrams,
        "lang string, held_back boolean, ngram string, n bigint",
        _BLOCK_BYTES,
    )
    return partial_counts_df.groupBy("lang", "held_back", "ngram").agg(
        F.sum("n").alias("n")
    )


def _smooth_ngram_counts(
    counts_df: DataFrame, order: int, discount: float
) -> DataFrame:
    """Return ``(lang, ngram, share)`` for all n-gram lengths, where ``share`` is the discounted conditional probability."""
    # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    highest_order_df = counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    suffix_lengths_df = highest_order_df.withColumn(
        "length", explode(sequence(lit(1), lit(order)))
    ).filter("length > 1")
    suffixes_df = suffix_lengths_df.select(
        "lang", right("ngram", "length").alias("ngram")
    ).distinct()
    lower_order_df = suffixes_df.groupBy(
        "lang", substr("ngram", lit(2)).alias("ngram")
    ).count()

    context_window = Window.partitionBy("lang", left("ngram", length("ngram") - 1))
    probability = (col("n") - discount) / F.sum("n").over(context_window)
    return highest_order_df.union(lower_order_df).select(
        "lang", "ngram", probability.alias("share")
    )


def _partition_ngram_table(ngrams_df: DataFrame, max_ngrams: int) -> NgramTable:
    """Size partitions so shared n-grams use at most half of ``max_ngrams``, and the others average half of the remainder."""
    # Collects only one row per n-gram length.
    cumulative_counts = np.cumsum(
        [
            0,
            *(
                n
                for _, n in sorted(ngrams_df.groupBy(length("ngram")).count().collect())
            ),
        ]
    ).tolist()
    if cumulative_counts[-1] <= max_ngrams:
        return NgramTable(ngrams_df, 1, len(cumulative_counts), max_ngrams)
    shared_length = bisect_right(cumulative_counts, max_ngrams // 2) - 1
    n_parts = math.ceil(
        2
        * (cumulative_counts[-1] - cumulative_counts[shared_length])
        / (max_ngrams - cumulative_counts[shared_length])
    )
    return NgramTable(ngrams_df, n_parts, shared_length, max_ngrams)


def _add_cross_entropies(
    documents: DataFrame, languages: list[str], table: NgramTable, order: int
) -> DataFrame:
    """Return the wrapped documents with ``bits`` (the cross-entropy under each language) and ``n_characters``.

    In every partition but its own, a character is scored by the shared n-grams alone. An extra pass subtracts those contributions.
    """

    def load_partition(partition_id: int) -> tuple[int, list[HashArrays]]:
        return 1 if partition_id < table.n_parts else 1 - table.n_parts, table.load(
            partition_id, languages
        )

    def build_score_column(broadcast_models: Broadcast) -> Column:
        def score_texts(texts: pa.Array) -> Fields:
            (weight, models), ngrams = broadcast_models.value, CharacterNgrams(
                texts, order
            )
            bits = ragged.to_arrow(weight * ngrams.cross_entropies(models))
            return {"bits": bits, "n_characters": np.diff(ngrams.bounds)}

        return map_text_column(
            lambda: score_texts,
            _CROSS_ENTROPY_SCHEMA,
            column="row.text",
            block_bytes=_BLOCK_BYTES,
        )

    scored_df = apply_in_broadcast_passes(
        wrap_rows(repartition_if_small(documents)),
        table.n_parts + (table.n_parts > 1),
        load_partition,
        build_score_column,
    )
    total_bits_expr = f"aggregate(passes.bits, array_repeat(0D, {len(languages)}), (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    return scored_df.selectExpr(
        "row", f"{total_bits_expr} AS bits", "passes[0].n_characters AS n_characters"
    )


def _build_calibration_histogram(
    texts_df: DataFrame, languages: list[str], table: NgramTable, order: int
) -> np.ndarray:
    histogram = np.zeros((len(languages), _BINS))
    if languages:
        label_index = (
            (array_position(lit(languages), col("row.lang")) - 1)
            .cast("int")
            .alias("language")
        )
        scored_df = (
            _add_cross_entropies(texts_df, languages, table, order)
            .filter("n_characters > 0")
            .select(label_index, "bits")
        )
        grouped_by_bin = scored_df.groupBy(
            "language",
            expr(f"least(floor(bits[language] * {_BINS_PER_BIT}), {_BINS - 1})"),
        )
        language_ids, bins, counts = collect_bounded(
            grouped_by_bin.count(), histogram.size, "The calibration"
        ).columns
        histogram[language_ids.to_numpy(), bins.to_numpy()] = counts.to_numpy()
    return histogram


def _bin_index(bits: np.ndarray) -> np.ndarray:
    return np.minimum(bits * _BINS_PER_BIT, _BINS - 1).astype(np.int32)


def _language_prediction_column(
    documents: DataFrame, models: LanguageModels, reject_rate: float
) -> Column:
    if not models.languages:
        default_prediction = struct(
            lit(UNDETERMINED), lit(UNDETERMINED), lit(0.0), lit(None), lit(None)
        )
        return default_prediction.cast(f"struct<{_PREDICTION_SCHEMA}>")
    tail_counts = np.cumsum(models.calibration[:, ::-1], axis=1)[:, ::-1]
    broadcast_p_values = documents.sparkSession.sparkContext.broadcast(
        (tail_counts + 1) / (tail_counts[:, :1] + 1)
    )
    schema = arrow_schema(_PREDICTION_SCHEMA)
    labels = np.array([*models.languages, UNDETERMINED], object)

    def predict_language(cross_entropies: pa.Array, n_characters: pa.Array) -> pa.Array:
        bits = cross_entropies.flatten().to_numpy().reshape(-1, len(labels) - 1)
        char_counts = n_characters.to_numpy()
        best_index = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        has_no_letters = char_counts == 0
        p_value = broadcast_p_values.value[best_index, _bin_index(min_bits)]
        is_rejected = has_no_letters | (p_value < reject_rate)
        # Characters are far from independent, so scale the log-likelihood by the square root of the character count.
        posterior = 1 / np.exp2(
            (min_bits[:, None] - bits) * np.sqrt(char_counts)[:, None]
        ).sum(axis=1)
        predictions = {
            "language": labels[np.where(is_rejected, -1, best_index)],
            "best_language": labels[np.where(has_no_letters, -1, best_index)],
            "score": np.where(is_rejected, p_value, 1) * posterior * ~has_no_letters,
            "cross_entropy": pa.array(min_bits, mask=has_no_letters),
            "p_value": pa.array(p_value, mask=has_no_letters),
        }
        return pa.RecordBatch.from_pydict(predictions, schema).to_struct_array()

    return arrow_udf(predict_language, StructType.fromDDL(_PREDICTION_SCHEMA))(
        "bits", "n_characters"
    )
