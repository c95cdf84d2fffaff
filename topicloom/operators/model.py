"""The fitted model returned by every trainer and the encoded corpus used as training input."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.kernels import ragged
from topicloom.kernels.mixture import emission_probabilities
from topicloom.operators.lexicon import Codebook, Lexicon
from topicloom.operators.vocabulary import (
    VOCABULARY_SIZE,
    bag_of_words,
    build_vocabulary,
)
from topicloom.runtime.iteration import check_model_size
from topicloom.runtime.storage import checkpoint

TOPICS = 10
TOP_TERMS = 10
PRIOR = 0.1
SEED = 42


@dataclass(frozen=True, eq=False)
class TopicModel:
    """A topic-term weight matrix and its vocabulary.

    ``weights[topic, i]`` is the assigned or expected token count of the term in row ``i`` of ``terms``.
    ``terms`` is ``(term_id, term, ...)`` sorted by ``term_id``. Model size depends only on the
    vocabulary size and number of topics, not on the corpus. Broadcasts are cached, so they are
    reused across the micro-batches of a stream.
    """

    terms: pa.Table
    weights: np.ndarray
    _codebooks: dict[Lexicon, Codebook] = field(
        default_factory=dict, init=False, repr=False
    )
    _emissions: dict[float, Broadcast] = field(
        default_factory=dict, init=False, repr=False
    )

    def topic_terms(self, spark: SparkSession) -> DataFrame:
        """Return the weight matrix in long format: ``topic``, the columns of ``terms``, and ``weight``."""
        term_weights = spark.createDataFrame(
            self.terms.append_column("weights", ragged.to_arrow(self.weights.T))
        )
        exploded = term_weights.selectExpr(
            "*", "posexplode(weights) AS (topic, weight)"
        )
        return exploded.select("topic", *self.terms.column_names, "weight")

    def codebook(self, lexicon: Lexicon) -> Codebook:
        """Return a cached codebook whose ``term_id`` for each known token is its term's column in ``weights``."""
        if lexicon not in self._codebooks:
            column_indices = np.arange(self.terms.num_rows, dtype=np.int32)
            self._codebooks[lexicon] = lexicon.codebook(
                pa.table({"term_id": column_indices, "term": self.terms["term"]})
            )
        return self._codebooks[lexicon]

    def shared_emission(
        self, spark: SparkSession, beta: float
    ) -> Broadcast[np.ndarray]:
        """Return a cached broadcast of each topic's term distribution, smoothed by the prior ``beta``."""
        if beta not in self._emissions:
            check_model_size(self.weights.shape)
            self._emissions[beta] = spark.sparkContext.broadcast(
                emission_probabilities(self.weights, beta)
            )
        return self._emissions[beta]

    def without_unused_terms(self) -> TopicModel:
        """Return a copy of the model without the terms that have zero weight in every topic."""
        is_used = self.weights.any(axis=0)
        return TopicModel(self.terms.filter(is_used), self.weights[:, is_used])

    def heaviest(self, top_n: int = TOP_TERMS) -> list[np.ndarray]:
        """Return the column indices of each topic's ``top_n`` terms with positive weight, breaking ties by term id."""
        top_indices = np.argsort(-self.weights, axis=1, kind="stable")[:, :top_n]
        return [
            indices[topic_weights[indices] > 0]
            for topic_weights, indices in zip(self.weights, top_indices)
        ]


@dataclass(frozen=True, eq=False)
class EncodedCorpus:
    """Checkpointed bags of words over the vocabulary ``terms``, with ``n_tokens`` tokens in total."""

    terms: pa.Table
    bags: DataFrame
    n_tokens: int

    @classmethod
    def of_bags(cls, terms: pa.Table, bags: DataFrame) -> EncodedCorpus:
        """Checkpoint ``bags`` and count their tokens, for when the vocabulary's counts may not match them."""
        checkpointed = checkpoint(bags)
        return cls(
            terms, checkpointed, checkpointed.agg(F.sum("n_tokens")).first()[0] or 0
        )


def encode_corpus(
    corpus: DataFrame, lexicon: Lexicon, vocabulary_size: int = VOCABULARY_SIZE
) -> EncodedCorpus:
    """Build the vocabulary and encode every document, so that training and scoring never reread text."""
    terms = build_vocabulary(corpus, lexicon, vocabulary_size).fetch()
    bags = checkpoint(bag_of_words(corpus, lexicon.codebook(terms)))
    return EncodedCorpus(terms, bags, int(terms["n"].to_numpy().sum()))
