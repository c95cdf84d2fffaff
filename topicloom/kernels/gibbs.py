"""Collapsed Gibbs sampling (Griffiths and Steyvers, 2004) on one block of document segments.

Within a sweep, each document uses the corpus-wide counts from the start of the sweep plus its own
updates. Documents are therefore independent, and a block is vectorized across them: step ``i``
resamples the ``i``-th token of every document in lockstep. Random numbers are derived by hashing each
token's position, so the samples do not depend on the block, task or task attempt.

A long document is split into consecutive single-chunk blocks that share its running counts. The
samples are identical to those for the unsplit document.

Corpus-wide ``counts`` have one row per topic and one column per term.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, groupby
from operator import mul

import numpy as np
import pyarrow as pa

from topicloom.kernels import ragged

# Below this many active segments, a plain Python loop is faster because of NumPy's per-call overhead.
MIN_LOCKSTEP_WIDTH = 16
# At or above this many segments, less work per token outweighs the extra NumPy calls per step.
MIN_WIDE_STEP_WIDTH = 192
# Batch sizes for hashing and scoring tokens, chosen so that the arrays fit in the CPU cache.
HASHED_TOKENS, SCORED_TOKENS = 16_384, 2_048


@dataclass(frozen=True)
class Chain:
    """Configuration for one Gibbs sampling chain. The priors default to ``1 / topics``."""

    topics: int = 10
    alpha: float | None = None
    beta: float | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if self.topics < 1 or min(self.priors) <= 0:
            raise ValueError("A sampler needs at least one topic and positive priors")

    @property
    def priors(self) -> tuple[float, float]:
        """The document-topic prior (alpha) and the topic-term prior (beta)."""
        default = 1 / self.topics
        return default if self.alpha is None else self.alpha, (
            default if self.beta is None else self.beta
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function (Steele, Lea and Flood, 2014)."""
    values = values + 0x9E3779B97F4A7C15
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass
class SweepState:
    """One chain's running state for a long document during a sweep: ``n_dt``, and ``n_tw + b`` by term and topic."""

    counts: np.ndarray
    counts_at_start: np.ndarray
    term_weights: np.ndarray | None = None


@dataclass
class GibbsBlock:
    """Whole documents sorted by descending length, or one chunk of a long document, with tokens in step-major order.

    ``topics`` holds one array per chain. ``document_counts`` is set on a long document's first chunk
    and holds, for each chain, the topic counts summed over all of the document's chunks.
    """

    STATE = ("topics", "document_counts")

    doc_ids: np.ndarray
    segments: np.ndarray
    is_chunk: bool
    widths: np.ndarray
    cells: np.ndarray
    cell_terms: np.ndarray
    n_repeated: int
    positions: np.ndarray | None
    topics: list[np.ndarray]
    document_counts: list[np.ndarray] | None = None
    progress: list[SweepState] | None = field(default=None, init=False)
    _uniforms: dict[tuple[int, int], np.ndarray] = field(
        default_factory=dict, init=False
    )

    @classmethod
    def pack(cls, batch: pa.RecordBatch, topic_columns: Sequence[str]) -> GibbsBlock:
        """Build a block from a batch of segment rows, with one chain per topic column.

        ``widths`` is the number of active segments at each step. ``cells`` maps tokens to cells and
        ``cell_terms`` maps cells to terms. The first ``n_repeated`` cells are (segment, term) pairs that occur
        more than once. All other tokens share one cell per term, since no later token reads their update.
        A spare cell with no tokens separates the two ranges.
        """
        batch = batch.take(
            np.argsort(-ragged.from_arrow(batch["term_ids"])[1], kind="stable")
        )
        terms, lengths = ragged.from_arrow(batch["term_ids"])
        steps = ragged.places(lengths)
        step_order = np.argsort(ragged.downcast(steps), kind="stable")
        keys, inverse, counts = np.unique(
            ragged.parent_indices(lengths) << 32 | terms,
            return_inverse=True,
            return_counts=True,
        )
        key_terms = keys & 0xFFFFFFFF
        repeated = counts > 1
        n_repeated = int(repeated.sum())
        has_term = np.bincount(terms) > 0
        cells = np.where(
            repeated,
            np.cumsum(repeated) - 1,
            n_repeated + np.cumsum(has_term)[key_terms],
        )[inverse]

        def flatten_by_step(column: str) -> np.ndarray:
            return ragged.from_arrow(batch[column])[0][step_order]

        return cls(
            doc_ids=batch["doc_id"].to_numpy(),
            segments=batch["segment"].to_numpy(),
            is_chunk=batch["is_chunk"][0].as_py(),
            widths=np.bincount(steps),
            cells=ragged.downcast(cells[step_order]),
            cell_terms=ragged.downcast(
                np.concatenate([key_terms[repeated], [0], np.flatnonzero(has_term)])
            ),
            n_repeated=n_repeated,
            positions=(
                flatten_by_step("positions")
                if "positions" in batch.schema.names
                else None
            ),
            topics=[
                ragged.downcast(flatten_by_step(column)) for column in topic_columns
            ],
        )

    @cached_property
    def rows(self) -> np.ndarray:
        """Each token's segment index within the block."""
        return ragged.places(self.widths)

    @cached_property
    def steps(self) -> np.ndarray:
        """Each token's offset within its segment."""
        return ragged.parent_indices(self.widths)

    @cached_property
    def terms(self) -> np.ndarray:
        """Each token's term ID."""
        return self.cell_terms.take(self.cells)

    def token_positions(self) -> np.ndarray:
        """Return each token's position in its document, using segment start plus offset if none is stored."""
        return (
            self.segments[self.rows] + self.steps
            if self.positions is None
            else self.positions
        )

    def segment_counts(self, chain_index: int, n_topics: int) -> np.ndarray:
        """Count tokens by segment and topic for the given chain."""
        return ragged.crosstab(
            self.rows, self.topics[chain_index], (len(self.doc_ids), n_topics)
        ).astype(float)

    def add_counts(self, chain_index: int, counts: np.ndarray) -> None:
        """Add this block's topic-term counts for the given chain to the corpus-wide ``counts`` in place."""
        counts += ragged.crosstab(self.topics[chain_index], self.terms, counts.shape)

    def log_likelihood(
        self, chain_index: int, chain: Chain, counts: np.ndarray
    ) -> float:
        """Return the total log-likelihood of the block's tokens under the state before the sweep."""
        alpha, beta = chain.priors
        n_dt = (
            self.progress[chain_index].counts_at_start
            if self.is_chunk
            else self.segment_counts(chain_index, len(counts))
        )
        mixtures = (n_dt + alpha) / (n_dt + alpha).sum(axis=1, keepdims=True)
        emission = counts + beta
        emission /= emission.sum(axis=1, keepdims=True)
        emission = np.ascontiguousarray(emission.T)
        total = 0.0
        for batch in ragged.iter_slices(len(self.cells), SCORED_TOKENS):
            topic_probs = mixtures.take(self.rows[batch], axis=0)
            term_probs = emission.take(self.terms[batch], axis=0)
            total += np.log(np.einsum("ij,ij->i", topic_probs, term_probs)).sum()
        return float(total)

    def uniforms(self, seed: int, sweep: int) -> np.ndarray:
        """Return a uniform value in ``[0, 1)`` per token, determined by the seed, sweep, document and token position.

        The latest result is cached for reuse by the next chain with the same seed.
        """
        if (seed, sweep) not in self._uniforms:
            stream = splitmix64(splitmix64(np.array([seed]).astype(np.uint64)) + sweep)
            keys = splitmix64(splitmix64(self.doc_ids.astype(np.uint64) + stream))
            values = np.empty(len(self.cells))
            if self.positions is None:
                keys += self.segments.astype(np.uint64)
            offsets = self.steps if self.positions is None else self.positions
            for batch in ragged.iter_slices(len(values), HASHED_TOKENS):
                bits = splitmix64(
                    keys.take(self.rows[batch]) + offsets[batch].astype(np.uint64)
                )
                np.multiply((bits >> 11).view(np.int64), 2.0**-53, out=values[batch])
            self._uniforms = {(seed, sweep): values}
        return self._uniforms[seed, sweep]

    def sweep(
        self,
        chain_index: int,
        chain: Chain,
        counts: np.ndarray,
        sweep: int,
        alphas: np.ndarray | None = None,
    ) -> np.ndarray:
        """Resample every token's topic in text order, in proportion to ``(n_dt + a)(n_tw + b) / (n_t + Vb)``.

        If given, ``alphas`` overrides the chain's symmetric document-topic prior with one value per topic.
        """
        alpha, beta = chain.priors if alphas is None else (alphas, chain.priors[1])
        topic_alphas = np.broadcast_to(alpha, len(counts)).tolist()
        segment_counts = self.segment_counts(chain_index, len(counts))
        state = (
            self.progress[chain_index]
            if self.is_chunk
            else SweepState(segment_counts, segment_counts)
        )
        if state.term_weights is None:
            state.term_weights = np.add(counts.T, beta, order="C")
        # Each update changes n_t and n_dt equally, so their difference is constant throughout the sweep.
        other_counts = (
            counts.sum(axis=1) - state.counts_at_start + counts.shape[1] * beta
        )
        doc_counts = state.counts
        cell_weights = state.term_weights.take(self.cell_terms, axis=0)
        cells = self.cells
        topics = self.topics[chain_index].astype(np.min_scalar_type(len(counts)))
        uniforms = self.uniforms(chain.seed, sweep)

        step_starts = ragged.start_offsets(self.widths)
        is_wide = self.widths >= max(MIN_WIDE_STEP_WIDTH, MIN_LOCKSTEP_WIDTH)
        is_tail = self.widths < MIN_LOCKSTEP_WIDTH
        for sampler, mask in (
            (_sample_wide_steps, is_wide),
            (_sample_narrow_steps, ~is_wide & ~is_tail),
        ):
            steps = zip(step_starts[mask].tolist(), self.widths[mask].tolist())
            sampler(
                steps,
                cells,
                topics,
                uniforms,
                doc_counts,
                other_counts,
                cell_weights,
                self.n_repeated,
                alpha,
            )
        for row in range(self.widths[is_tail].max(initial=0)):
            tail_tokens = step_starts[is_tail & (self.widths > row)] + row
            used_cells, local_cells = np.unique(cells[tail_tokens], return_inverse=True)
            inputs = local_cells, topics[tail_tokens], uniforms[tail_tokens]
            row_counts = doc_counts[row].tolist()
            weights = cell_weights[used_cells].tolist()
            topics[tail_tokens] = _sample_sequentially(
                *(values.tolist() for values in inputs),
                row_counts,
                other_counts[row].tolist(),
                weights,
                topic_alphas,
            )
            if self.is_chunk:
                doc_counts[row], state.term_weights[self.cell_terms[used_cells]] = (
                    row_counts,
                    weights,
                )
        return ragged.downcast(topics)


def open_documents(blocks: Iterator[GibbsBlock]) -> Iterator[GibbsBlock]:
    """Attach a shared ``progress`` to all chunks of a long document, initialized from its first chunk's counts."""
    progress = None
    for block in blocks:
        if block.document_counts is not None:
            progress = [
                SweepState(counts.copy(), counts) for counts in block.document_counts
            ]
        block.progress = progress
        yield block


def close_documents(
    blocks: Iterator[GibbsBlock], n_topics: Sequence[int]
) -> Iterator[GibbsBlock]:
    """Aggregate each long document's topic counts into its first chunk, which is therefore yielded last."""
    for doc_id, group in groupby(
        blocks, key=lambda block: block.doc_ids[0] if block.is_chunk else None
    ):
        if doc_id is None:
            yield from group
            continue
        first_chunk = next(group)
        first_chunk.document_counts = [
            first_chunk.segment_counts(*chain) for chain in enumerate(n_topics)
        ]
        for chunk in group:
            for chain_index, counts in enumerate(first_chunk.document_counts):
                counts += chunk.segment_counts(chain_index, n_topics[chain_index])
            yield chunk
        yield first_chunk


def _sample_wide_steps(
    steps: Iterable[tuple[int, int]],
    cells: np.ndarray,
    topics: np.ndarray,
    uniforms: np.ndarray,
    document: np.ndarray,
    elsewhere: np.ndarray,
    cell_weights: np.ndarray,
    spare_cell: int,
    alpha: float | np.ndarray,
) -> None:
    """Resample one token per active segment at each ``(start, width)`` step, updating the arrays in place.

    ``cells``, ``topics`` and ``uniforms`` have one entry per token. ``document`` (``n_dt``) and ``elsewhere``
    (``n_t + Vb - n_dt``) are indexed by segment and topic, and ``cell_weights`` (``n_tw + b``) by cell and topic.
    Cells after ``spare_cell`` are shared by all segments, so writes to them are redirected to ``spare_cell``.
    """
    n_segments, n_topics = document.shape
    # Each sample changes only two entries of a segment's factor, so only those are recomputed.
    doc_factor = (document + alpha) / (document + elsewhere)
    # Update counts through flat views, so that a single index addresses a (row, topic) pair.
    flat_doc_counts = document.ravel()
    flat_other_counts = elsewhere.ravel()
    flat_doc_factor = doc_factor.ravel()
    flat_weights = cell_weights.ravel()
    row_offsets = np.arange(n_segments) * n_topics
    is_asymmetric = np.ndim(alpha) > 0

    def update_counts(idx: np.ndarray, topic: np.ndarray, delta: float) -> None:
        flat_doc_counts[idx] = n_dt = flat_doc_counts.take(idx) + delta
        flat_doc_factor[idx] = (
            n_dt + (alpha.take(topic) if is_asymmetric else alpha)
        ) / (n_dt + flat_other_counts.take(idx))

    for start, width in steps:
        step = slice(start, start + width)
        offsets = row_offsets[:width]
        step_cells = cells[step].astype(np.intp)
        old_topics = topics[step].astype(np.intp)
        cell_offsets, idx = (
            np.minimum(step_cells, spare_cell) * n_topics,
            offsets + old_topics,
        )
        weights = cell_weights.take(step_cells, axis=0)
        weights.ravel()[idx] = flat_weights[cell_offsets + old_topics] = (
            weights.take(idx) - 1.0
        )
        update_counts(idx, old_topics, -1.0)

        weights *= doc_factor[:width]
        cumulative = _cumulative_sums(weights.T)
        is_below = cumulative[:-1] < uniforms[step] * cumulative[-1]
        new_topics = np.add.reduce(
            is_below.view(np.uint8), dtype=topics.dtype, out=topics[step]
        ).astype(np.intp)

        cell_offsets += new_topics
        flat_weights[cell_offsets] = flat_weights.take(cell_offsets) + 1.0
        update_counts(offsets + new_topics, new_topics, 1.0)


def _cumulative_sums(rows: np.ndarray) -> np.ndarray:
    """Return the cumulative sums along the first axis, adding the rows in order."""
    sums = np.empty(rows.shape)
    sums[0] = acc = rows[0]
    for row, out in zip(rows[1:], sums[1:]):
        acc = np.add(acc, row, out)
    return sums


def _sample_narrow_steps(
    steps: Iterable[tuple[int, int]],
    cells: np.ndarray,
    topics: np.ndarray,
    uniforms: np.ndarray,
    document: np.ndarray,
    elsewhere: np.ndarray,
    cell_weights: np.ndarray,
    spare_cell: int,
    alpha: float | np.ndarray,
) -> None:
    """Apply the same arithmetic as ``_sample_wide_steps`` to whole rows, which halves the number of NumPy calls."""
    one_hot = np.eye(document.shape[1])
    write_cells = np.minimum(cells, spare_cell)
    for start, width in steps:
        step = slice(start, start + width)
        doc_counts = document[:width]
        weights = cell_weights.take(cells[step], 0)
        delta = one_hot.take(topics[step], 0)
        weights -= delta
        doc_counts -= delta

        scores = doc_counts + alpha
        scores /= doc_counts + elsewhere[:width]
        scores *= weights
        cumulative = np.add.accumulate(scores, 1)
        topics[step] = new_topics = (
            cumulative < (uniforms[step] * cumulative[:, -1])[:, None]
        ).argmin(1)

        delta = one_hot.take(new_topics, 0)
        doc_counts += delta
        cell_weights[write_cells[step].astype(np.intp)] = weights + delta


def _sample_sequentially(
    cells: list[int],
    topics: list[int],
    uniforms: list[float],
    doc_counts: list[float],
    elsewhere: list[float],
    cell_weights: list[list[float]],
    alphas: list[float],
) -> list[int]:
    """Resample the remaining tokens of one long segment, using the same arithmetic as ``_sample_wide_steps``."""
    doc_factor = [
        (count + alpha) / (count + other)
        for count, other, alpha in zip(doc_counts, elsewhere, alphas)
    ]
    new_topics = []
    for cell, topic, uniform in zip(cells, topics, uniforms):
        weights = cell_weights[cell]
        weights[topic] -= 1.0
        doc_counts[topic] = count = doc_counts[topic] - 1.0
        doc_factor[topic] = (count + alphas[topic]) / (count + elsewhere[topic])
        cumulative = [*accumulate(map(mul, doc_factor, weights))]
        topic = bisect_left(cumulative, uniform * cumulative[-1])
        weights[topic] += 1.0
        doc_counts[topic] = count = doc_counts[topic] + 1.0
        doc_factor[topic] = (count + alphas[topic]) / (count + elsewhere[topic])
        new_topics.append(topic)
    return new_topics
