"""Latent Dirichlet allocation by distributed collapsed Gibbs sampling (Newman et al., 2009).

Each sweep is one Spark job: the topic-term counts are broadcast, every document is resampled
within its partition, and the new counts are summed. Results depend on the seed, not the partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from topicloom.kernels import ragged
from topicloom.kernels.gibbs import Chain, GibbsBlock, close_documents, open_documents
from topicloom.operators.model import SEED, TOPICS, EncodedCorpus, TopicModel
from topicloom.operators.segments import (
    Segments,
    chunk_corpus,
    partition_documents,
    random_topic_sql,
    random_topics,
    training_tasks,
)
from topicloom.runtime.iteration import (
    Batches,
    BlockSet,
    BlockGroupHooks,
    check_model_size,
)

logger = logging.getLogger(__name__)

SWEEPS = 50
# Large enough to amortize NumPy's overhead per vectorized step over thousands of documents.
BLOCK_TOKENS = 500_000
FEWEST_DRAWS_PER_TASK = 40_000
_TOKEN_SCHEMA = "doc_id bigint, pos int, term_id int"


@dataclass(frozen=True)
class _TallyLayout:
    """Layout of a sweep's tally array: each chain's topic-term counts, plus two trailing columns of statistics."""

    topics: tuple[int, ...]
    columns: int

    @property
    def shape(self) -> tuple[int, int]:
        return sum(self.topics), self.columns + 2

    def counts(self, tally: np.ndarray) -> list[np.ndarray]:
        return np.split(tally[:, : self.columns], list(accumulate(self.topics))[:-1])

    def changed(self, tally: np.ndarray) -> np.ndarray:
        return tally[: len(self.topics), -2]

    def log_likelihood(self, tally: np.ndarray) -> np.ndarray:
        return tally[: len(self.topics), -1]


@dataclass(frozen=True)
class SweepReport:
    """Per-chain sweep metrics: the number of reassigned tokens and, if measured, the pre-sweep log-likelihood."""

    changed: np.ndarray
    log_likelihood_before: np.ndarray | None


class Sampler:
    """Runs one or more independent Gibbs chains over the same documents in shared Spark jobs."""

    def __init__(
        self,
        blocks: BlockSet[GibbsBlock],
        layout: _TallyLayout,
        tally: np.ndarray,
        chains: Sequence[Chain],
        sweeps_done: int,
    ) -> None:
        self._blocks = blocks
        self._layout = layout
        self._tally = tally
        self._chains = tuple(chains)
        self.sweeps_done = sweeps_done

    def sweep(self, measure: bool = False) -> SweepReport:
        """Resample the topic of every token in every chain."""
        layout = self._layout
        chains = self._chains
        sweep_number = self.sweeps_done + 1

        def resample_block(
            block: GibbsBlock, old_tally: np.ndarray, new_tally: np.ndarray
        ) -> None:
            states = zip(chains, layout.counts(old_tally), layout.counts(new_tally))
            for index, (chain, counts, new_counts) in enumerate(states):
                if measure:
                    layout.log_likelihood(new_tally)[index] += block.log_likelihood(
                        index, chain, counts
                    )
                new_topics = block.sweep(index, chain, counts, sweep_number)
                layout.changed(new_tally)[index] += np.count_nonzero(
                    new_topics != block.topics[index]
                )
                block.topics[index] = new_topics
                block.add_counts(index, new_counts)

        self._tally = self._blocks.advance(resample_block, self._tally)
        self.sweeps_done = sweep_number
        n_changed = layout.changed(self._tally).astype(np.int64)
        logger.info(
            "Sweep %d changed the topics of %d tokens", sweep_number, n_changed.sum()
        )
        return SweepReport(
            n_changed, layout.log_likelihood(self._tally).copy() if measure else None
        )

    def run_until(self, sweeps: int) -> None:
        """Run sweeps until the total number completed reaches ``sweeps``."""
        while self.sweeps_done < sweeps:
            self.sweep()

    def log_likelihood(self) -> np.ndarray:
        """Return each chain's corpus log-likelihood under the current state."""
        layout, chains = self._layout, self._chains

        def add_log_likelihoods(
            block: GibbsBlock, tally: np.ndarray, totals: np.ndarray
        ) -> None:
            states = enumerate(zip(chains, layout.counts(tally)))
            totals += [
                block.log_likelihood(index, chain, counts)
                for index, (chain, counts) in states
            ]

        return self._blocks.measure(add_log_likelihoods, self._tally, (len(chains),))

    def term_counts(self, chain: int = 0) -> np.ndarray:
        """Return a chain's topic-term count matrix."""
        return self._layout.counts(self._tally)[chain].astype(np.int64)

    def assignments(self, chain: int = 0) -> DataFrame:
        """Return ``(doc_id, pos, term_id, topic)`` per token. Save the result before the sampler advances or closes."""
        return self._blocks.export(
            lambda block: _block_to_token_rows(block, topic=block.topics[chain]),
            f"{_TOKEN_SCHEMA}, topic int",
        )

    def preview_sweep(self, chain: int = 0) -> DataFrame:
        """Return ``(doc_id, pos, term_id, old_topic, new_topic)`` for a dry run of the next sweep."""
        settings = self._chains[chain]
        sweep_number = self.sweeps_done + 1

        def preview_block(block: GibbsBlock, counts: np.ndarray) -> pa.RecordBatch:
            new_topics = block.sweep(chain, settings, counts, sweep_number)
            return _block_to_token_rows(
                block, old_topic=block.topics[chain], new_topic=new_topics
            )

        schema = f"{_TOKEN_SCHEMA}, old_topic int, new_topic int"
        return self._blocks.export(
            preview_block, schema, self._layout.counts(self._tally)[chain]
        )


def _block_to_token_rows(block: GibbsBlock, **topics: np.ndarray) -> pa.RecordBatch:
    """Return a block's tokens grouped by document, so they compress better and can be collected without a sort."""
    order = np.argsort(ragged.downcast(block.rows), kind="stable")
    token_arrays = {"pos": block.token_positions(), "term_id": block.terms, **topics}
    columns = {
        name: values.astype(np.int32).take(order)
        for name, values in token_arrays.items()
    }
    return pa.record_batch({"doc_id": block.doc_ids[block.rows.take(order)], **columns})


@contextmanager
def _open_sampler(
    segments: Segments,
    rows: DataFrame,
    topic_columns: Sequence[str],
    chains: Sequence[Chain],
    sweeps_done: int,
) -> Iterator[Sampler]:
    layout = _TallyLayout(tuple(chain.topics for chain in chains), segments.n_terms)
    check_model_size(layout.shape)

    def build_blocks(batches: Batches, tally: np.ndarray) -> Iterator[GibbsBlock]:
        for batch in _group_rows_into_blocks(batches):
            block = GibbsBlock.pack(batch, topic_columns)
            for index, counts in enumerate(layout.counts(tally)):
                block.add_counts(index, counts)
            yield block

    n_tasks = training_tasks(
        rows, segments.n_tokens, max(1, FEWEST_DRAWS_PER_TASK // len(chains))
    )
    partitioned, has_chunks = partition_documents(rows, segments.documents, n_tasks)
    # Group documents of similar length so that each vectorized step covers most of a block. Sort the
    # longest first so that they do not end up in a small final block.
    doc_length = expr("if(is_chunk, NULL, size(term_ids))")
    partitioned = partitioned.sortWithinPartitions(
        doc_length.desc_nulls_first(), "doc_id", "segment"
    )
    hooks = (
        BlockGroupHooks(
            open_documents, partial(close_documents, n_topics=layout.topics)
        )
        if has_chunks
        else None
    )
    with BlockSet(GibbsBlock, n_tasks, layout.shape, hooks) as blocks:
        yield Sampler(
            blocks, layout, blocks.load(partitioned, build_blocks), chains, sweeps_done
        )


def _group_rows_into_blocks(batches: Batches) -> Batches:
    """Yield one batch per block: either a single chunk or a group of whole documents. Chunks must come first."""
    parts = (
        part
        for batch in batches
        for n in [batch["is_chunk"].true_count]
        for part in (batch[:n], batch[n:])
    )
    for is_chunk, group in groupby(
        filter(len, parts), key=lambda part: part["is_chunk"][0].as_py()
    ):
        yield from ragged.rebatch_by_values(
            group, "term_ids", 1 if is_chunk else BLOCK_TOKENS
        )


@contextmanager
def start_sampler(
    segments: Segments, chains: Sequence[Chain] = (Chain(),)
) -> Iterator[Sampler]:
    """Open a sampler with each chain initialized to uniformly random topics."""
    initial_topics = {
        f"topics_{index}": random_topics(chain.topics, chain.seed)
        for index, chain in enumerate(chains)
    }
    with _open_sampler(
        segments,
        segments.rows.withColumns(initial_topics),
        list(initial_topics),
        chains,
        0,
    ) as sampler:
        yield sampler


@contextmanager
def resume_sampler(
    segments: Segments, chain: Chain, sweeps_done: int
) -> Iterator[Sampler]:
    """Open a sampler that resumes from the segments' ``topics`` column, saved after ``sweeps_done`` sweeps."""
    with _open_sampler(
        segments, segments.rows, ["topics"], [chain], sweeps_done
    ) as sampler:
        yield sampler


def initial_assignments(
    bags: DataFrame, topics: int = TOPICS, seed: int = SEED
) -> DataFrame:
    """Return the initial ``(doc_id, pos, term_id, topic)`` assignments that ``start_sampler`` uses for this seed."""
    tokens = bags.selectExpr("doc_id", "posexplode(term_ids) AS (pos, term_id)")
    return tokens.selectExpr("*", f"{random_topic_sql(topics, seed, 'pos')} AS topic")


def fit_gibbs(
    corpus: EncodedCorpus, chains: Sequence[Chain] = (Chain(),), sweeps: int = SWEEPS
) -> list[TopicModel]:
    """Fit one model per chain from its final state, without burn-in or averaging."""
    with start_sampler(chunk_corpus(corpus), chains) as sampler:
        sampler.run_until(sweeps)
        return [
            TopicModel(corpus.terms, sampler.term_counts(index))
            for index in range(len(chains))
        ]


def convergence_trace(
    corpus: EncodedCorpus, chain: Chain = Chain(), sweeps: int = SWEEPS
) -> DataFrame:
    """Return ``(sweep, n_tokens, n_changed, perplexity)`` for the initial state (sweep 0) and after each sweep."""
    with start_sampler(chunk_corpus(corpus), [chain]) as sampler:
        token_counts = [sampler.term_counts().sum()]
        changed_counts = [None]
        log_likelihoods = []
        for _ in range(sweeps):
            report = sampler.sweep(measure=True)
            token_counts.append(sampler.term_counts().sum())
            changed_counts.append(report.changed[0])
            log_likelihoods.append(report.log_likelihood_before[0])
        log_likelihoods.append(sampler.log_likelihood()[0])
    trace = pa.table(
        {
            "sweep": pa.array(range(sweeps + 1), pa.int32()),
            "n_tokens": token_counts,
            "n_changed": pa.array(changed_counts, pa.int64()),
            "fit": log_likelihoods,
        }
    )
    return corpus.bags.sparkSession.createDataFrame(trace).selectExpr(
        "sweep",
        "n_tokens",
        "n_changed",
        "exp(-try_divide(fit, n_tokens)) AS perplexity",
    )
