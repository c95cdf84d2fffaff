"""Validate a sampler's saved state and resume training from it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from topicloom.kernels import ragged
from topicloom.kernels.gibbs import Chain
from topicloom.operators.assignments import topic_histograms
from topicloom.operators.em import EmSettings, start_em
from topicloom.operators.gibbs import resume_sampler
from topicloom.operators.model import TopicModel
from topicloom.operators.segments import (
    CHUNK_TOKENS,
    Segments,
    chunk_token_rows,
    segment_token_rows,
)
from topicloom.operators.vocabulary import Vocabulary
from topicloom.runtime.iteration import MAX_MODEL_CELLS
from topicloom.runtime.sizing import BROADCAST_ROWS, collect_bounded, skew_safe_join

TermIds = pa.ChunkedArray | np.ndarray


class InvalidRunError(ValueError):
    """Raised when a saved state is inconsistent with its vocabulary or number of topics."""


@dataclass(frozen=True, eq=False)
class SavedRun:
    """The topic assignments ``tokens(doc_id, pos, term_id, topic)`` after ``sweeps_done`` sweeps of ``chain``."""

    tokens: DataFrame
    vocabulary: Vocabulary
    chain: Chain
    sweeps_done: int
    chunk_tokens: int = CHUNK_TOKENS

    @cached_property
    def model(self) -> TopicModel:
        """Topic-term counts over the full vocabulary. Raises ``InvalidRunError`` if the state fails validation."""
        entries = self.vocabulary.entries.select("term_id", "term")
        histograms = entries.join(
            topic_histograms(self.tokens, ["term_id"], self.chain.topics),
            "term_id",
            "full",
        )
        table = collect_bounded(
            histograms.selectExpr(
                "term_id",
                "term",
                f"coalesce(counts, array_repeat(0L, {self.chain.topics})) AS counts",
                "coalesce(n_tokens, 0) AS n_tokens",
            ),
            MAX_MODEL_CELLS // self.chain.topics,
            "A saved vocabulary",
        ).sort_by("term_id")
        counts = ragged.from_arrow(table["counts"].combine_chunks())[0].reshape(
            -1, self.chain.topics
        )

        if table["term"].null_count:
            raise InvalidRunError(
                f"{table['term'].null_count} term ids have no term in the vocabulary"
            )
        if any(
            pc.count_distinct(table[key]).as_py() != table.num_rows
            for key in ("term_id", "term")
        ):
            raise InvalidRunError("The vocabulary repeats a term or a term id")
        if n_out_of_range := table["n_tokens"].to_numpy().sum() - counts.sum():
            raise InvalidRunError(
                f"{n_out_of_range} tokens have a topic outside 0 to {self.chain.topics - 1}"
            )
        return TopicModel(
            table.select(["term_id", "term"]), np.ascontiguousarray(counts.T)
        )

    def chunks(self) -> Segments:
        """Return the validated state as sampler input, with term ids remapped to column indices of ``model``."""
        return chunk_token_rows(*self._encoded(), self.chunk_tokens)

    def segments(self, max_unsplit_tokens: int = CHUNK_TOKENS) -> Segments:
        """Return the validated state as EM input, with term ids remapped as in ``chunks()``."""
        return segment_token_rows(*self._encoded(), max_unsplit_tokens)

    def _encoded(self) -> tuple[DataFrame, int, int]:
        encoded = self._renumber_terms(
            self.tokens, self.model.terms["term_id"], self._columns
        )
        return encoded, len(self._columns), int(self.model.weights.sum())

    def restore_term_ids(self, tokens: DataFrame) -> DataFrame:
        """Map tokens from a sampler run on ``chunks()`` back to this run's original term ids."""
        return self._renumber_terms(tokens, self._columns, self.model.terms["term_id"])

    @property
    def _columns(self) -> np.ndarray:
        return np.arange(self.model.terms.num_rows, dtype=np.int32)

    @staticmethod
    def _renumber_terms(
        tokens: DataFrame, old_ids: TermIds, new_ids: TermIds
    ) -> DataFrame:
        mapping = tokens.sparkSession.createDataFrame(
            pa.table({"term_id": old_ids, "new_id": new_ids})
        )
        renumbered = skew_safe_join(
            tokens,
            mapping,
            "term_id",
            "inner",
            broadcast=len(old_ids) <= BROADCAST_ROWS,
        )
        return renumbered.withColumn("term_id", renumbered["new_id"]).select(
            *tokens.columns
        )


def sweep_once(run: SavedRun) -> DataFrame:
    """Return ``(doc_id, pos, term_id, old_topic, new_topic)``, the assignments before and after the next sweep."""
    with resume_sampler(run.chunks(), run.chain, run.sweeps_done) as sampler:
        return run.restore_term_ids(sampler.preview_sweep())


def refine_by_em(run: SavedRun, iterations: int = 20) -> TopicModel:
    """Run expectation-maximization initialized from the saved counts. The result is deterministic."""
    with start_em(run.segments(), EmSettings(run.chain.topics)) as trainer:
        trainer.run(iterations)
        return TopicModel(run.model.terms, trainer.term_counts())
