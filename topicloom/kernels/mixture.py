"""Expected topic assignments for the term counts in one block of documents.

This is the E-step shared by batch training, mini-batch training and inference
(Asuncion, Welling, Smyth and Teh, 2009). Matrices have one row per topic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from topicloom.kernels import ragged

# Small enough for a topics-by-cells matrix to fit in the CPU cache.
BLOCK_TOKENS = 65_536
# Batch training materializes only this many entries of that matrix at a time, so its blocks can be larger.
MAX_VALUES_PER_BATCH = 32_768
EM_BLOCK_TOKENS = 500_000
# Terms in at least this fraction of a block's segments are cheaper to process in dense form than in sparse form.
COMMON_TERM_FRACTION = 1 / 7
MIN_COMMON_CELLS = 4


@dataclass
class CellBlock:
    """Sparse ``terms`` and ``counts`` for non-empty documents, with one cell per distinct (document, term) pair."""

    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def from_bags(bags: pa.ListArray) -> CellBlock:
        """Build a block by counting the occurrences of each term in each list of term IDs."""
        terms, lengths = ragged.from_arrow(bags)
        keys, counts = np.unique(
            ragged.parent_indices(lengths) << 32 | terms, return_counts=True
        )
        return CellBlock(
            ragged.downcast(keys & 0xFFFFFFFF),
            ragged.downcast(counts),
            np.bincount(keys >> 32),
        )

    def take(self, doc_idx: np.ndarray) -> CellBlock:
        """Return a block of the documents at the given indices, in that order."""
        lengths = self.lengths[doc_idx]
        cells = np.repeat(
            ragged.start_offsets(self.lengths)[doc_idx], lengths
        ) + ragged.places(lengths)
        return CellBlock(self.terms[cells], self.counts[cells], lengths)

    def split(self, mixtures: np.ndarray, cell_emission: np.ndarray) -> np.ndarray:
        """Distribute each cell's count over topics in proportion to its document's mixture times its emission."""
        expected = np.repeat(mixtures, self.lengths, axis=1)
        expected *= cell_emission
        expected *= self.counts / expected.sum(axis=0)
        return expected

    def by_document(self, expected: np.ndarray) -> np.ndarray:
        """Sum the expected counts from ``split`` by document."""
        return np.add.reduceat(expected, ragged.start_offsets(self.lengths), axis=1)

    def add_by_term(self, expected: np.ndarray, totals: np.ndarray) -> None:
        """Add the expected counts from ``split`` to a topics-by-terms matrix in place."""
        terms = self.terms.astype(np.intp)
        for total, weights in zip(totals, expected):
            total += np.bincount(terms, weights, len(total))

    def infer(
        self, cell_emission: np.ndarray, prior: float, n_iterations: int
    ) -> np.ndarray:
        """Infer each document's topic proportions with the topics held fixed, starting from a uniform mixture."""
        proportions = np.full(
            (len(cell_emission), len(self.lengths)), 1 / len(cell_emission)
        )
        for _ in range(n_iterations):
            proportions = (
                self.by_document(self.split(proportions, cell_emission)) + prior
            )
            proportions /= proportions.sum(axis=0)
        return proportions

    def log_likelihood(
        self, proportions: np.ndarray, cell_emission: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood of each document's terms given its topic proportions."""
        probability = (
            np.repeat(proportions, self.lengths, axis=1) * cell_emission
        ).sum(axis=0)
        return np.add.reduceat(
            self.counts * np.log(probability), ragged.start_offsets(self.lengths)
        )


@dataclass
class EmBlock(CellBlock):
    """Document segments with their current ``segment_counts``, the expected token counts by topic and segment.

    ``common_terms`` have no cells and are stored in the dense segments-by-terms matrix ``common_counts``.
    Corpus-wide ``counts`` have one column per term, followed by one per split document.
    """

    STATE = ("segment_counts",)

    doc_ids: np.ndarray
    split_ids: np.ndarray
    common_terms: np.ndarray
    common_counts: np.ndarray
    segment_counts: np.ndarray

    @classmethod
    def pack(cls, batch: pa.RecordBatch, counts: np.ndarray, n_terms: int) -> EmBlock:
        """Build a block from the ``mix`` column, or from ``topics`` if it is absent, and update ``counts`` in place."""
        rare_cells, common_terms, common_counts = _set_common_terms_apart(
            CellBlock.from_bags(batch["term_ids"])
        )
        order = np.argsort(rare_cells.lengths, kind="stable")
        batch = batch.take(order)
        if "mix" in batch.schema.names:
            segment_counts = (
                ragged.from_arrow(batch["mix"])[0].reshape(-1, len(counts)).T
            )
        else:
            (terms, lengths), (topics, _) = ragged.from_arrow(
                batch["term_ids"]
            ), ragged.from_arrow(batch["topics"])
            segment_counts = ragged.crosstab(
                topics, ragged.parent_indices(lengths), (len(counts), len(lengths))
            )
            counts += ragged.crosstab(topics, terms, counts.shape)
        block = cls(
            **vars(rare_cells.take(order)),
            doc_ids=batch["doc_id"].to_numpy(),
            split_ids=batch["split_id"].to_numpy(),
            common_terms=common_terms,
            common_counts=common_counts[order],
            segment_counts=segment_counts.astype(float, order="C"),
        )
        block._add_split_documents(counts, n_terms)
        return block

    def segment_tokens(self) -> np.ndarray:
        """Return the number of tokens in each segment."""
        rare_counts = np.bincount(
            ragged.parent_indices(self.lengths), self.counts, len(self.lengths)
        )
        return rare_counts.astype(np.int64) + self.common_counts.sum(
            axis=1, dtype=np.int64
        )

    def iterate(
        self,
        emission: np.ndarray,
        split_counts: np.ndarray,
        pseudo_count: float,
        counts: np.ndarray,
    ) -> None:
        """Run one E-step, updating ``segment_counts`` and adding the expected term counts to ``counts``.

        A cell's expected count for a topic is ``mixture * emission * scale``, with one scale per cell. The
        per-segment and per-term sums therefore each reduce to a common factor times a matrix product.
        """
        mixtures = self.segment_counts.T.copy()
        is_split = self.split_ids >= 0
        mixtures[is_split] = split_counts.T[self.split_ids[is_split]]
        mixtures += pseudo_count

        term_emission = np.ascontiguousarray(emission.T)
        scales = self.counts.astype(float)
        segment_sums = np.zeros(mixtures.shape)
        for segments, cells, shape in _iter_equal_length_batches(
            self.lengths, len(emission)
        ):
            stacked = term_emission.take(self.terms[cells].reshape(shape), axis=0)
            scale = scales[cells].reshape(shape)
            scale /= (stacked @ mixtures[segments, :, None])[..., 0]
            np.matmul(scale[:, None], stacked, out=segment_sums[segments, None])
        term_sums = self._sum_mixes_by_term(mixtures, scales, len(term_emission))
        term_sums[self.common_terms] = self._split_common_terms(
            mixtures, term_emission[self.common_terms], segment_sums
        )
        self.segment_counts = (mixtures * segment_sums).T
        counts[:, : len(term_emission)] += emission * term_sums.T
        self._add_split_documents(counts, len(term_emission))

    def _split_common_terms(
        self, mixtures: np.ndarray, term_emission: np.ndarray, segment_sums: np.ndarray
    ) -> np.ndarray:
        """Add the common terms' contribution to ``segment_sums`` in place and return their per-term sums."""
        term_sums = np.zeros(term_emission.shape)
        emission = np.ascontiguousarray(term_emission.T)
        for segments in ragged.iter_slices(
            len(mixtures), MAX_VALUES_PER_BATCH // (len(term_emission) + 1) + 1
        ):
            scales = mixtures[segments] @ emission
            np.divide(self.common_counts[segments], scales, out=scales)
            segment_sums[segments] += scales @ term_emission
            term_sums += scales.T @ mixtures[segments]
        return term_sums

    def _sum_mixes_by_term(
        self, mixtures: np.ndarray, scales: np.ndarray, n_terms: int
    ) -> np.ndarray:
        """Sum the segment mixtures over each term's cells, weighted by each cell's scale."""
        cells_per_term = np.bincount(self.terms, minlength=n_terms)
        ranks = ragged.downcast(np.argsort(np.argsort(cells_per_term, kind="stable")))
        order = np.argsort(ranks.take(self.terms), kind="stable")
        segments = np.repeat(
            ragged.downcast(np.arange(len(mixtures))), self.lengths
        ).take(order)
        scales = scales.take(order)
        sums = np.zeros((n_terms, mixtures.shape[1]))
        for terms, cells, shape in _iter_equal_length_batches(
            np.sort(cells_per_term), mixtures.shape[1]
        ):
            stacked = mixtures.take(segments[cells].reshape(shape), axis=0)
            np.matmul(
                scales[cells].reshape(shape)[:, None], stacked, out=sums[terms, None]
            )
        return sums.take(ranks, axis=0)

    def _add_split_documents(self, counts: np.ndarray, n_terms: int) -> None:
        is_split = self.split_ids >= 0
        np.add.at(
            counts.T,
            n_terms + self.split_ids[is_split],
            self.segment_counts.T[is_split],
        )


def _set_common_terms_apart(
    cells: CellBlock,
) -> tuple[CellBlock, np.ndarray, np.ndarray]:
    """Return the rare terms' cells, the common term IDs, and the common terms' dense document-term counts."""
    doc_idx = ragged.parent_indices(cells.lengths)
    n_documents = len(cells.lengths)
    is_common = np.bincount(cells.terms) >= max(
        COMMON_TERM_FRACTION * n_documents, MIN_COMMON_CELLS
    )
    mask = is_common.take(cells.terms)
    counts = np.zeros((n_documents, is_common.sum()), cells.counts.dtype)
    counts[doc_idx[mask], (np.cumsum(is_common) - 1).take(cells.terms[mask])] = (
        cells.counts[mask]
    )
    rare_cells = CellBlock(
        cells.terms[~mask],
        cells.counts[~mask],
        cells.lengths - np.count_nonzero(counts, axis=1),
    )
    return rare_cells, np.flatnonzero(is_common), counts


def _iter_equal_length_batches(
    lengths: np.ndarray, n_topics: int
) -> Iterator[tuple[slice, slice, tuple[int, int]]]:
    """Yield ``(list slice, cell slice, cell shape)`` for batches of consecutive lists of equal, positive length."""
    starts = ragged.start_offsets(lengths)
    boundaries = np.flatnonzero(np.diff(lengths, prepend=0, append=-1))
    for run_start, run_end in pairwise(boundaries.tolist()):
        length = int(lengths[run_start])
        offset = int(starts[run_start])
        batch_size = max(1, MAX_VALUES_PER_BATCH // (length * n_topics))
        for start in range(run_start, run_end, batch_size):
            count = min(batch_size, run_end - start)
            yield slice(start, start + count), slice(offset, offset + count * length), (
                count,
                length,
            )
            offset += count * length


def emission_probabilities(
    term_counts: np.ndarray, pseudo_count: float | np.ndarray
) -> np.ndarray:
    """Return each topic's smoothed term distribution along the last axis: ``(n_tw + c) / (n_t + Vc)``."""
    smoothed = term_counts + pseudo_count
    return smoothed / smoothed.sum(axis=-1, keepdims=True)
