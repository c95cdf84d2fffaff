"""Segment concatenated words, and scripts written without spaces, using corpus word frequencies.

Each distinct token is segmented once. Its substrings are joined to the word table to build a lattice,
and the most likely (Viterbi) path through it is the segmentation. The word table grows with the corpus
and is broadcast while it is small. Otherwise, a Bloom filter drops nearly all non-word substrings,
and the rest are joined on salted keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    length,
    log,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from topicloom.functions.text import ASCII_LETTER, words
from topicloom.kernels.viterbi import find_best_path
from topicloom.operators.lexicon import Codebook
from topicloom.operators.terms import recode
from topicloom.runtime.iteration import Batches
from topicloom.runtime.sizing import fits_broadcast, matches, repartition_if_small
from topicloom.runtime.storage import ScratchWorkspace, stored

_SEGMENTATION_SCHEMA = pa.schema(
    {"token": pa.string(), "words": pa.list_(pa.string()), "score": pa.float64()}
)


@dataclass(frozen=True)
class WordRules:
    """Rules for identifying tokens and words.

    Tokens are runs of ``letter``. A token counts as a word if it has at least ``min_letters`` letters
    and occurs in at least ``min_documents`` documents.
    """

    letter: str = ASCII_LETTER
    min_letters: int = 2
    min_documents: int = 3


def token_frequencies(corpus: DataFrame, rules: WordRules = WordRules()) -> DataFrame:
    """Return ``(token, n, n_docs)`` for every lowercased token, without stop word removal or lemmatization."""
    documents = _tokenize(corpus.select("doc_id", "text"), rules).selectExpr(
        "tokens", "size(tokens) AS length"
    )
    # Append each document's distinct tokens so that one aggregation computes both token and document frequency.
    tokens = documents.selectExpr(
        "length", "posexplode_outer(tokens || array_distinct(tokens)) AS (place, token)"
    )
    counts = expr("count_if(place < length) AS n"), expr(
        "count_if(place >= length) AS n_docs"
    )
    return stored(
        tokens.where("place IS NOT NULL").groupBy("token").agg(*counts), "tokens"
    )


def word_scores(frequencies: DataFrame, rules: WordRules = WordRules()) -> DataFrame:
    """Return ``(word, score)``, where ``score`` is the word's log probability among all token occurrences."""
    valid_words = frequencies.where(
        (length("token") >= rules.min_letters) & (col("n_docs") >= rules.min_documents)
    )
    probability = col("n") / frequencies.selectExpr("sum(n)").scalar()
    return valid_words.select(
        col("token").alias("word"), log(probability).alias("score")
    )


def split_tokens(tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ``(token, words, score)`` for each distinct ``token`` whose best segmentation has multiple words.

    A segmentation covers the whole token, and its score is the sum over its words in the ``(word, score)``
    table. Ties are broken by the longest first word, then the longest second word.
    """
    with ScratchWorkspace(tokens.sparkSession, "lattices") as workspace:
        # Use byte offsets for constant-time indexing. A word cannot match partway through a character.
        dictionary = workspace.save(
            scores.selectExpr("binary(word) AS piece", "score").where(
                "length(piece) > 0"
            )
        )
        distinct = repartition_if_small(
            tokens.selectExpr("binary(token) AS token").where("length(token) > 1"),
            "token",
        ).distinct()
        indexed = workspace.save(
            distinct.withColumn("number", monotonically_increasing_id())
        )
        edges = matches(
            _explode_substrings(indexed, dictionary),
            dictionary,
            "piece",
            broadcast=fits_broadcast(dictionary),
        )
        # A lattice has at most one edge per start offset and word length.
        lattices = edges.groupBy("number").agg(
            expr("collect_list(struct(start, end, score)) AS edges")
        )
        candidates = indexed.join(lattices.where("size(edges) > 1"), "number").select(
            "token", "edges"
        )
        return stored(
            candidates.mapInArrow(
                _decode_lattices, from_arrow_schema(_SEGMENTATION_SCHEMA)
            ),
            "splits",
        )


def repair_texts(corpus: DataFrame, rules: WordRules = WordRules()) -> DataFrame:
    """Normalize each ``text`` to lowercase words and split concatenated ones. Texts with no words are dropped."""
    frequencies = token_frequencies(corpus, rules)
    splits = split_tokens(frequencies, word_scores(frequencies, rules))
    codebook = Codebook(
        splits.selectExpr("token", "array_join(words, ' ') AS spaced"),
        fits_broadcast(splits),
    )
    repaired = recode(
        _tokenize(corpus, rules), codebook, "spaced", "text", keep_others=True
    )
    return repaired.withColumn("text", array_join("text", " "))


def check_splits(corpus: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Run ``split_tokens`` on the tokens of a corpus and of labeled ``(token, parts, n)`` rows.

    Adds each token's occurrence count in the corpus (``n_saved``) and in the ground truth (``n_delivered``),
    and the number of the latter that are segmented correctly (``n_right``). Words are learned from the corpus only.
    """
    frequencies = token_frequencies(corpus)
    all_tokens = frequencies.selectExpr("token", "n AS saved").unionByName(
        ground_truth, allowMissingColumns=True
    )
    return (
        split_tokens(all_tokens, word_scores(frequencies))
        .join(all_tokens, "token")
        .groupBy("token", "words", "score")
        .agg(
            expr("coalesce(sum(saved), 0) AS n_saved"),
            expr("coalesce(sum(n), 0) AS n_delivered"),
            expr("coalesce(sum(n) FILTER (WHERE parts = words), 0) AS n_right"),
        )
    )


def split_accuracy(checked_splits: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Summarize ``check_splits`` as ``(n_words, n_split, n_fused, n_right, precision, recall)`` per word count."""
    predicted = checked_splits.selectExpr(
        "size(words) AS n_words", "n_delivered AS n_split", "0L AS n_fused", "n_right"
    )
    expected = ground_truth.where("size(parts) > 1").selectExpr(
        "size(parts)", "0L", "n", "0L"
    )
    totals = (
        predicted.union(expected)
        .groupBy("n_words")
        .agg(*(F.sum(name).alias(name) for name in predicted.columns[1:]))
    )
    metrics = (
        "try_divide(n_right, n_split) AS precision",
        "try_divide(n_right, n_fused) AS recall",
    )
    return totals.where("n_split + n_fused > 0").selectExpr("*", *metrics)


def _tokenize(corpus: DataFrame, rules: WordRules) -> DataFrame:
    return (
        repartition_if_small(corpus, "doc_id")
        .withColumn("tokens", words("text", letter=rules.letter))
        .drop("text")
    )


def _explode_substrings(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(number, start, end, piece)`` for every substring with the same length as a dictionary word."""
    # Words totaling N bytes have at most sqrt(2N) distinct lengths.
    lengths = dictionary.selectExpr("collect_set(length(piece))").scalar()
    return (
        tokens.withColumn("lengths", lengths)
        .selectExpr("number", "token", "explode(lengths) AS length")
        .where("length <= length(token)")
        .selectExpr("*", "explode(sequence(0, length(token) - length)) AS start")
        .selectExpr(
            "number",
            "start",
            "start + length AS end",
            "substring(token, start + 1, length) AS piece",
        )
    )


def _decode_lattices(batches: Batches) -> Batches:
    for batch in batches:
        segmentations = []
        for token, edges in zip(batch["token"].to_pylist(), batch["edges"]):
            path = find_best_path(
                len(token),
                zip(*(field.to_numpy().tolist() for field in edges.values.flatten())),
            )
            if path is not None and len(path[0]) > 2:
                parts = [token[start:end] for start, end in pairwise(path[0])]
                segmentations.append({"token": token, "words": parts, "score": path[1]})
        yield pa.RecordBatch.from_pylist(segmentations, _SEGMENTATION_SCHEMA)
