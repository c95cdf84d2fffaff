"""Token likelihoods under sparse topic mixtures, for the terms in one model shard.

A token's probability is ``sum_t (n_dt + a) p_tw / (n_d + K a)``. The prior's contribution depends only on
the term and is precomputed, so the cost per token is linear in the number of topics in its document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from topicloom.kernels import ragged
from topicloom.kernels.gibbs import Chain

# Maximum number of (mixture topic, term) products held in memory at a time.
MAX_CELLS_PER_STEP = 1 << 21


class SparseRows(NamedTuple):
    """A CSR-like sparse matrix in which row ``i`` holds the next ``sizes[i]`` entries of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    sizes: np.ndarray


class ShardModel:
    """Smoothed term probabilities for one shard, built from ascending ``term_ids`` and their ``counts`` by topic.

    ``topic_totals`` is each topic's token count across all shards, and ``n_terms`` is the full vocabulary size.
    """

    def __init__(
        self,
        term_ids: np.ndarray,
        counts: SparseRows,
        topic_totals: np.ndarray,
        n_terms: int,
        chain: Chain,
    ) -> None:
        self._term_ids, (self._alpha, beta) = term_ids, chain.priors
        # The last row is the fallback for terms with no counts.
        self._probabilities = np.full((len(term_ids) + 1, chain.topics), beta, float)
        self._probabilities[
            ragged.parent_indices(counts.sizes), counts.columns
        ] += counts.values
        self._probabilities /= topic_totals + n_terms * beta
        self._by_prior = self._alpha * self._probabilities.sum(axis=1)

    def log_likelihoods(self, terms: SparseRows, mixtures: SparseRows) -> np.ndarray:
        """Return the log-likelihood of each document's ``terms`` given the topic counts in ``mixtures``."""
        doc_idx = ragged.parent_indices(terms.sizes)
        rows = self._rows(terms.columns)
        numerators = self._by_prior[rows]
        starts = ragged.start_offsets(mixtures.sizes)
        batch_size = max(1, MAX_CELLS_PER_STEP // mixtures.sizes.max(initial=1))
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            mixture_sizes = mixtures.sizes[doc_idx[batch]]
            term_idx = ragged.parent_indices(mixture_sizes)
            cells = starts[doc_idx[batch]][term_idx] + ragged.places(mixture_sizes)
            products = (
                mixtures.values[cells]
                * self._probabilities[rows[batch][term_idx], mixtures.columns[cells]]
            )
            numerators[batch] += np.bincount(term_idx, products, len(mixture_sizes))
        doc_lengths = np.bincount(
            ragged.parent_indices(mixtures.sizes), mixtures.values, len(mixtures.sizes)
        )
        probabilities = numerators / (
            doc_lengths[doc_idx] + self._probabilities.shape[1] * self._alpha
        )
        return np.bincount(
            doc_idx, terms.values * np.log(probabilities), len(terms.sizes)
        )

    def _rows(self, term_ids: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self._term_ids, term_ids)
        return np.where(
            np.append(self._term_ids, 0)[rows] == term_ids, rows, len(self._term_ids)
        )
