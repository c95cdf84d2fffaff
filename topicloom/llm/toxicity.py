"""Lexicon-based toxicity scoring with fuzzy matching and context weighting to distinguish quotation from abuse.

Each word is matched by a Levenshtein automaton intersected with the lexicon's trie. A hit's weight is
its term's weight, discounted per edit and multiplied by a factor for its context window. A logistic
model maps a text's total weight and length to a probability. The lexicon, the allowlist of similar
harmless words, and the model coefficients can be learned from labelled texts or supplied directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expm1,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from topicloom.kernels import ragged
from topicloom.llm.frames import (
    Fields,
    add_fields,
    map_blocks,
    map_text_column,
    sanitize_text,
)
from topicloom.llm.kernels.abuse_context import TokenizedTexts
from topicloom.llm.kernels.arrays import distinct, segment_sums
from topicloom.llm.kernels.fuzzy_lexicon import STEM_MARK, FuzzyLexicon
from topicloom.llm.kernels.words import Words
from topicloom.runtime.sizing import collect_bounded, repartition_if_small
from topicloom.runtime.storage import ScratchWorkspace

EDIT_FACTOR = 0.7
STEM_LENGTHS = (4, 5, 6, 7)
CALIBRATION_FOLDS = 4
# Pseudocount of clean uses added when computing a term's weight (its precision), to down-weight low-support terms.
DOUBT = 5

# Intercept, log-evidence and log-length coefficients. A single direct insult classifies a text as toxic.
DEFAULT_COEFFICIENTS = (1.5, 2.5, 0.0)

_HITS_TYPE = "array<struct<position: bigint, word: string, term: string, edits: bigint, weight: double>>"
_PREDICTION_SCHEMA = f"score double, evidence double, n_words bigint, hits {_HITS_TYPE}"


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted lowercase ``terms``, and an allowlist of ``harmless`` words excluded from fuzzy matching.

    A term ending in ``*`` is a stem. Matches allow an edit distance of up to ``max_edits``, capped at
    one edit per four letters of a word or per seven letters of a stem.
    """

    terms: Mapping[str, float]
    harmless: tuple[str, ...] = ()
    coefficients: tuple[float, float, float] = DEFAULT_COEFFICIENTS
    max_edits: int = 1


@dataclass(frozen=True)
class LexiconRules:
    """Term selection thresholds: at least ``min_uses`` uses in toxic texts and a precision of ``min_precision``.

    The lexicon is never truncated. Because the model is broadcast, fitting fails if the number of
    terms or allowlisted words exceeds ``max_words``.
    """

    min_uses: int = 3
    min_precision: float = 0.8
    max_words: int = 5_000_000


def fit_toxicity_model(
    labelled_df: DataFrame, rules: LexiconRules = LexiconRules()
) -> ToxicityModel:
    """Fit a model on the full ``text`` of rows whose ``toxic`` label is 0 or 1; null labels are skipped.

    The calibration curve is fitted on a 25% holdout, scored with a lexicon learned from the other 75%,
    so that it reflects out-of-sample error. The final lexicon uses all texts. If there are no toxic
    texts, the lexicon is empty and every score is low.
    """
    texts = labelled_df.filter(col("toxic").isNotNull()).select(
        sanitize_text(), col("toxic").cast("boolean")
    )
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    with ScratchWorkspace(labelled_df.sparkSession, "toxicity") as workspace:
        texts = workspace.save(
            repartition_if_small(texts).withColumn("held_back", is_holdout)
        )
        counts = workspace.save(_count_term_uses(texts))
        train_split_model = _learn_lexicon(
            counts.filter(~col("held_back")), texts.filter(~col("held_back")), rules
        )
        coefficients = _fit_calibration_curve(
            score_toxicity(texts.filter("held_back"), train_split_model)
        )
        return replace(_learn_lexicon(counts, texts, rules), coefficients=coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity columns computed from ``text`` only, replacing any with the same names.

    - ``hits``: an array of ``(position, word, term, edits, weight)``, with zero-based word positions
    - ``evidence`` and ``n_words``: the sum of the hit weights and the word count
    - ``score``: the probability that the text is toxic

    Null or empty text has no hits and gets the same low score as a short clean text. Texts are never
    truncated, duplicate rows get identical results, and empty input produces empty output. Ties in
    edit distance are broken by the highest term weight.
    """
    return add_fields(
        repartition_if_small(documents), _toxicity_prediction_column(documents, model)
    )


def _extract_candidate_terms(
    words: Words,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(distinct terms, text indices, term indices)`` for whole words and then for each stem length.

    A word counts once per text, and a stem counts once per distinct word in the text that has it.
    """
    pair_keys = distinct(ragged.parent_indices(words.counts) << 32 | words.ids)
    text_idx = pair_keys >> 32
    word_idx = pair_keys & 0xFFFFFFFF
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[word_idx]
    yield words.vocabulary, text_idx[word_lengths > 0], word_idx[word_lengths > 0]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            words.vocabulary, stem_length, 1 << 30, STEM_MARK
        ).dictionary_encode()
        yield stems.dictionary, text_idx[
            word_lengths > stem_length
        ], stems.indices.to_numpy()[word_idx[word_lengths > stem_length]]


def _count_term_uses(texts: DataFrame) -> DataFrame:
    """Count the uses of each word and stem, returning ``(term, held_back, n_toxic, n_clean)``."""

    def count_terms(blocks: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        for block in blocks:
            is_toxic, is_holdout = (
                block[name].to_numpy(zero_copy_only=False)
                for name in ("toxic", "held_back")
            )
            for terms, text_idx, term_idx in _extract_candidate_terms(
                TokenizedTexts(block["text"]).words
            ):
                class_counts = ragged.crosstab(
                    2 * term_idx + is_holdout[text_idx],
                    is_toxic[text_idx],
                    (2 * len(terms), 2),
                )
                rows = np.flatnonzero(class_counts.any(axis=1))
                n_clean, n_toxic = class_counts[rows].T
                yield {
                    "term": terms.take(rows // 2),
                    "held_back": rows % 2 == 1,
                    "n_toxic": n_toxic,
                    "n_clean": n_clean,
                }

    partial_counts = map_blocks(
        texts,
        count_terms,
        "term string, held_back boolean, n_toxic bigint, n_clean bigint",
    )
    return _sum_class_counts(partial_counts, "term", "held_back")


def _sum_class_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )


def _learn_lexicon(
    counts: DataFrame, texts: DataFrame, rules: LexiconRules
) -> ToxicityModel:
    totals = _sum_class_counts(counts, "term")
    n_toxic = col("n_toxic")
    n_total = col("n_toxic") + col("n_clean")
    high_precision_terms = totals.filter(
        (n_toxic >= rules.min_uses) & (n_toxic >= rules.min_precision * n_total)
    )
    weighted_terms = high_precision_terms.select(
        "term", (n_toxic / (n_total + DOUBT)).alias("weight"), n_toxic
    )
    candidates = collect_bounded(weighted_terms, rules.max_words, "The lexicon")
    model = ToxicityModel(_prune_spurious_terms(candidates, texts.filter("toxic")))

    def filter_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(list(model.terms), model.max_edits)
        return (batch.filter(lexicon.match(batch["term"])[0] >= 0) for batch in batches)

    clean_words = totals.filter(
        ~col("term").endswith(STEM_MARK) & (2 * n_toxic <= n_total)
    )
    allowlist = collect_bounded(
        clean_words.mapInArrow(filter_fuzzy_matches, clean_words.schema),
        rules.max_words,
        "The harmless words",
    )
    return replace(model, harmless=tuple(sorted(allowlist["term"].to_pylist())))


def _prune_spurious_terms(
    candidates: pa.Table, toxic_texts: DataFrame
) -> dict[str, float]:
    """Return the weights of candidates with at least half the maximum support in some toxic text.

    Candidates that start with a retained stem are also kept. Rare words in a heavily duplicated toxic
    text have high precision too, but they always co-occur with the actual toxic term, which has far
    higher support.
    """
    candidates_bc = toxic_texts.sparkSession.sparkContext.broadcast(candidates)

    def find_supported_terms(blocks: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        for block in blocks:
            pairs = []
            for terms, text_idx, term_idx in _extract_candidate_terms(
                TokenizedTexts(block["text"]).words
            ):
                candidate_idx = (
                    pc.index_in(terms, candidates_bc.value["term"])
                    .fill_null(-1)
                    .to_numpy()[term_idx]
                )
                pairs.append(
                    [text_idx[candidate_idx >= 0], candidate_idx[candidate_idx >= 0]]
                )
            text_idx, candidate_idx = np.hstack(pairs)
            support = candidates_bc.value["n_toxic"].to_numpy()[candidate_idx]
            max_support = np.zeros(block.num_rows, np.int64)
            np.maximum.at(max_support, text_idx, support)
            yield {
                "term": candidates_bc.value["term"]
                .take(distinct(candidate_idx[2 * support >= max_support[text_idx]]))
                .combine_chunks()
            }

    supported_df = map_blocks(
        toxic_texts, find_supported_terms, "term string"
    ).distinct()
    supported_terms = set(
        collect_bounded(supported_df, candidates.num_rows, "The lexicon")[
            "term"
        ].to_pylist()
    )
    candidates_bc.destroy()
    stems = tuple(
        term.removesuffix(STEM_MARK)
        for term in supported_terms
        if term.endswith(STEM_MARK)
    )
    term_weights = zip(candidates["term"].to_pylist(), candidates["weight"].to_pylist())
    return {
        term: weight
        for term, weight in term_weights
        if term in supported_terms or term.startswith(stems)
    }


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(evidence)), np.log(evidence + 0.05), np.log(n_words / 100 + 1)]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_calibration_curve(scored_df: DataFrame) -> tuple[float, float, float]:
    """Fit a logistic regression, regularized towards the defaults, on a histogram of all rows with 5%-wide bins."""
    bins = [expm1(F.round(20 * log1p(name)) / 20) for name in ("evidence", "n_words")]
    histogram_df = (
        scored_df.groupBy(*bins)
        .agg(count_if("toxic"), count("*"))
        .toDF("evidence", "n_words", "n_toxic", "n")
    )
    histogram = collect_bounded(histogram_df, 1_000_000, "The calibration").sort_by(
        [("evidence", "ascending"), ("n_words", "ascending")]
    )
    evidence, n_words, n_toxic, n_total = (
        column.to_numpy() for column in histogram.columns
    )

    features = _build_features(evidence, n_words)
    coefficients = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(100):
        predicted = _logistic(features @ coefficients)
        gradient = (
            features.T @ (n_total * predicted - n_toxic)
            + coefficients
            - DEFAULT_COEFFICIENTS
        )
        hessian = (
            features.T * (n_total * predicted * (1 - predicted))
        ) @ features + np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())


def _toxicity_prediction_column(documents: DataFrame, model: ToxicityModel) -> Column:
    ranked_terms = sorted(model.terms, key=lambda term: (-model.terms[term], term))
    lexicon_data = (
        ranked_terms,
        np.array([model.terms[term] for term in ranked_terms]),
        pa.array(model.harmless, pa.large_string()),
    )
    lexicon_bc = documents.sparkSession.sparkContext.broadcast(lexicon_data)
    coefficients = model.coefficients
    max_edits = model.max_edits

    def make_scorer() -> Callable[[pa.Array], Fields]:
        terms, term_weights, allowlist = lexicon_bc.value
        lexicon = FuzzyLexicon(terms, max_edits)
        term_array = pa.array(terms, pa.string())

        def score_batch(texts: pa.Array) -> Fields:
            tokenized = TokenizedTexts(texts)
            words = tokenized.words
            term_idx, edits = lexicon.match(words.vocabulary)
            is_hit = (term_idx >= 0) & ~pc.is_in(words.vocabulary, allowlist).to_numpy(
                zero_copy_only=False
            )
            hit_idx = np.flatnonzero(is_hit[words.ids])
            word_idx = words.ids[hit_idx]
            offsets = np.searchsorted(hit_idx, words.bounds)
            weights = (
                term_weights[term_idx[word_idx]]
                * EDIT_FACTOR ** edits[word_idx]
                * tokenized.context_factors(hit_idx)
            )
            positions = hit_idx - np.repeat(words.bounds[:-1], np.diff(offsets))
            hits = pa.StructArray.from_arrays(
                [
                    positions,
                    words.vocabulary.take(word_idx),
                    term_array.take(term_idx[word_idx]),
                    edits[word_idx],
                    weights,
                ],
                ["position", "word", "term", "edits", "weight"],
            )
            evidence = segment_sums(weights, offsets)
            return {
                "score": _logistic(
                    _build_features(evidence, words.counts) @ coefficients
                ),
                "evidence": evidence,
                "n_words": words.counts,
                "hits": pa.ListArray.from_arrays(offsets, hits),
            }

        return score_batch

    return map_text_column(make_scorer, _PREDICTION_SCHEMA)
