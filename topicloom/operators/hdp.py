"""A topic model that learns its number of topics: the hierarchical Dirichlet process (Teh et al. 2006).

Training starts from one topic. Each sweep is one Spark job, as in the fixed-size sampler, and the
set of topics is updated between sweeps:

- An empty topic is always available, with the weight that the process reserves for unseen topics.
- A topic splits into its two subtopics, or two topics merge, when that increases the posterior.
- A topic with no remaining tokens is removed.

Splits and merges are search moves rather than sampling steps, so they are disabled for the final
sweeps. Results depend on the seed, not the partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql.functions import desc

from topicloom.kernels import ragged
from topicloom.kernels.gibbs import GibbsBlock
from topicloom.kernels.hdp import (
    HdpSettings,
    SweepTopics,
    find_best_merges,
    resample,
    split_gain,
)
from topicloom.operators.gibbs import FEWEST_DRAWS_PER_TASK
from topicloom.operators.model import EncodedCorpus, TopicModel
from topicloom.operators.segments import partition_documents, training_tasks
from topicloom.runtime.iteration import Batches, BlockSet, check_model_size

logger = logging.getLogger(__name__)

SWEEPS = 70
BURN_IN_SWEEPS = 10
# Subtopics get YOUNGEST_SPLIT sweeps to diverge before a split is considered, and are reset after OLDEST_SPLIT.
YOUNGEST_SPLIT, OLDEST_SPLIT = 5, 10
BLOCK_TOKENS = 200_000


class SweepChanges(NamedTuple):
    """The number of non-empty topics after a sweep, and how many were created and removed during or just before it."""

    sweep: int
    n_topics: int
    n_born: int
    n_retired: int


@dataclass(frozen=True, eq=False)
class LearnedTopics:
    """The fitted ``model``, with topics ordered by descending size, and the per-sweep ``history`` of topic counts."""

    model: TopicModel
    history: list[SweepChanges]


class TopicState:
    """State updated between sweeps: the active topics, their global weights, and the age of their subtopics."""

    def __init__(self, settings: HdpSettings) -> None:
        self._settings = settings
        self._random = np.random.default_rng(settings.seed % 2**64)
        self._ages = np.array([OLDEST_SPLIT])
        self.n_splits = 0

    def revise(self, tally: np.ndarray, *, restructure: bool) -> SweepTopics:
        """Build the candidate topics for the next sweep from the previous sweep's tally."""
        topic_rows = (
            self._regroup(tally)
            if restructure
            else [[2 * topic, 2 * topic + 1] for topic in _active_topic_indices(tally)]
        )
        row_to_topic = np.zeros(len(tally), np.intp)
        ages = np.zeros(len(topic_rows) + 1, int)
        subtopic_counts = np.zeros((len(topic_rows) + 1, 2, tally.shape[1] - 1))
        for topic, rows in enumerate(topic_rows):
            row_to_topic[rows] = topic
            if len(rows) == 2 and self._ages[rows[0] // 2] < OLDEST_SPLIT:
                subtopic_counts[topic], ages[topic] = (
                    tally[rows, :-1],
                    self._ages[rows[0] // 2] + 1,
                )
            else:
                subtopic_counts[topic, 0] = tally[rows, :-1].sum(axis=0)
        self._ages = ages
        weights = self._random.dirichlet(
            [*(tally[rows, -1].sum() for rows in topic_rows), self._settings.gamma]
        )
        return SweepTopics(row_to_topic, subtopic_counts, ages > 0, weights)

    def _regroup(self, tally: np.ndarray) -> list[list[int]]:
        """Return the tally row indices of each topic after applying all splits and merges."""
        active = _active_topic_indices(tally)
        gains = split_gain(tally[2 * active], tally[2 * active + 1], self._settings)
        should_split = (self._ages[active] >= YOUNGEST_SPLIT) & (gains > 0)
        unsplit = active[~should_split]
        merged = [
            unsplit[list(pair)]
            for pair in find_best_merges(
                (tally[::2] + tally[1::2])[unsplit], self._settings
            )
        ]
        unchanged = np.setdiff1d(unsplit, merged).astype(int)[:, None]
        self.n_splits += int(should_split.sum())
        unsplit_rows = [
            [2 * topic + subtopic for topic in topics for subtopic in (0, 1)]
            for topics in (*unchanged, *merged)
        ]
        return unsplit_rows + [
            [2 * topic + subtopic]
            for topic in active[should_split]
            for subtopic in (0, 1)
        ]


def _active_topic_indices(tally: np.ndarray) -> np.ndarray:
    return np.flatnonzero(tally[::2, -1] + tally[1::2, -1])


def fit_hdp(
    corpus: EncodedCorpus, settings: HdpSettings = HdpSettings(), sweeps: int = SWEEPS
) -> LearnedTopics:
    """Jointly fit the topics and their number, using the final state as the model. No tokens yields no topics."""
    n_columns = corpus.terms.num_rows + 1
    if not corpus.n_tokens:
        return LearnedTopics(
            TopicModel(corpus.terms, np.zeros((0, n_columns - 1), np.int64)), []
        )

    documents = corpus.bags.selectExpr(
        "doc_id", "term_ids", "n_tokens", "0 AS segment", "false AS is_chunk"
    )
    n_tasks = training_tasks(documents, corpus.n_tokens, FEWEST_DRAWS_PER_TASK)
    partitioned = partition_documents(documents, documents, n_tasks)[
        0
    ].sortWithinPartitions(desc("n_tokens"), "doc_id")
    state, history = TopicState(settings), []
    with BlockSet(GibbsBlock, n_tasks, (2, n_columns)) as blocks:
        tally = blocks.load(
            partitioned.selectExpr("*", "array_repeat(0, n_tokens) AS zeros"),
            _build_initial_blocks,
        )
        for sweep in range(1, sweeps + 1):
            n_topics_before, n_splits_before = (
                len(_active_topic_indices(tally)),
                state.n_splits,
            )
            sweep_topics = state.revise(
                tally, restructure=sweep <= sweeps - BURN_IN_SWEEPS
            )
            shape = 2 * len(sweep_topics.weights), n_columns
            check_model_size(shape)
            tally = blocks.advance(
                partial(resample, settings=settings, sweep=sweep), sweep_topics, shape
            )
            n_topics, n_created = len(
                _active_topic_indices(tally)
            ), state.n_splits - n_splits_before + bool(tally[-2:, -1].any())
            history.append(
                SweepChanges(
                    sweep, n_topics, n_created, n_topics_before + n_created - n_topics
                )
            )
            logger.info("Sweep %d left %d topics: %d born, %d retired", *history[-1])

    counts = (tally[::2] + tally[1::2])[_active_topic_indices(tally), :-1].astype(
        np.int64
    )
    return LearnedTopics(
        TopicModel(
            corpus.terms, counts[np.argsort(-counts.sum(axis=1), kind="stable")]
        ),
        history,
    )


def _build_initial_blocks(batches: Batches, tally: np.ndarray) -> Iterator[GibbsBlock]:
    """Yield blocks with all tokens in the first subtopic of topic 0 and one Chinese restaurant table per document."""
    for batch in ragged.rebatch_by_values(batches, "term_ids", BLOCK_TOKENS):
        block = GibbsBlock.pack(batch, ["zeros", "zeros"])
        block.add_counts(0, tally[:, :-1])
        tally[0, -1] += batch.num_rows
        yield block
