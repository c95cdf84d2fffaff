"""A per-shard inverted index with posting lists split into blocks of similar documents (Bruch et al. 2024).

A block's summary is the element-wise maximum of its document vectors, so its dot product with a
query is an upper bound on their scores. Nothing is pruned or quantized, so the search is exact.

Term ids are assigned rarest first. A search scores each document in the posting list of the rarest query
term it contains, so a list's summaries only need coordinates for its own term and more frequent terms.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from topicloom.kernels import ragged
from topicloom.llm.kernels.arrays import lengths_to_bounds, distinct, find_sorted

BLOCK_DOCUMENTS = 8
SUMMARY_WIDTH = 64
BLOCK_TYPE = (
    "struct<term: int, members: array<int>, impacts: array<int>, summary: array<int>>"
)

_MAX_COORDINATES = 1 << 22


@dataclass(frozen=True)
class Queries:
    """A batch of sparse queries. Query ``i`` has ``terms[bounds[i]:bounds[i + 1]]``, ascending, with positive weights."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class Coordinates:
    """Maps each term to the terms its summaries cover: itself and the rarest terms that follow it in any query.

    For any other term, the search uses its maximum impact in the shard as the upper bound.
    """

    def __init__(self, queries: Queries, term_weights: np.ndarray) -> None:
        self.term_weights = term_weights
        terms = queries.terms.astype(np.int64)
        query_ids = ragged.parent_indices(np.diff(queries.bounds))
        width = max(1, min(SUMMARY_WIDTH, len(terms), _MAX_COORDINATES // len(terms)))
        pairs_by_gap = (
            (terms[: len(terms) - gap] << 32 | terms[gap:])[
                query_ids[: len(terms) - gap] == query_ids[gap:]
            ]
            for gap in range(width)
        )
        pairs = distinct(np.concatenate([*pairs_by_gap]))
        counts = np.bincount(pairs >> 32, minlength=len(term_weights))
        self._terms = pairs[ragged.places(counts) < width].astype(np.int32)
        self._bounds = lengths_to_bounds(np.minimum(counts, width))

    def __getitem__(self, term: int) -> np.ndarray:
        return self._terms[self._bounds[term] : self._bounds[term + 1]]


def cluster_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that groups similar rows into blocks, and the block sizes.

    Runs one step of spherical k-means: evenly spaced rows are the centroids, and rows are assigned by cosine similarity.
    """
    centroids = vectors[::BLOCK_DOCUMENTS]
    assignments = (vectors @ (centroids.T / np.linalg.norm(centroids, axis=1))).argmax(
        axis=1
    )
    sizes = np.bincount(assignments)
    return np.argsort(assignments, kind="stable"), sizes[sizes > 0]


def build_blocks(impacts: np.ndarray, coordinates: Coordinates) -> pa.StructArray:
    """Build posting blocks, sorted by term, from a term-document impact matrix with at least one nonzero entry."""
    terms = np.flatnonzero(impacts.any(axis=1))
    sizes = []
    members = []
    summaries = []
    for term in terms.tolist():
        doc_ids = np.flatnonzero(impacts[term])
        summary_terms = coordinates[term]
        vectors = impacts[summary_terms[:, None], doc_ids]
        if len(doc_ids) <= BLOCK_DOCUMENTS:
            order = slice(None)
            block_sizes = np.array([len(doc_ids)])
        else:
            order, block_sizes = cluster_rows(
                np.multiply(
                    vectors.T, coordinates.term_weights[summary_terms], dtype=np.float32
                )
            )
        sizes.append(block_sizes)
        members.append(doc_ids[order])
        summaries.append(
            np.maximum.reduceat(
                vectors[:, order], ragged.start_offsets(block_sizes), axis=1
            ).T
        )

    n_blocks, widths = np.array([summary.shape for summary in summaries]).T
    block_terms = np.repeat(terms, n_blocks)
    sizes = np.concatenate(sizes)
    members = np.concatenate(members)
    fields = {
        "term": block_terms.astype(np.int32),
        "members": ragged.to_list_array(members.astype(np.int32), sizes),
        "impacts": ragged.to_list_array(
            impacts[np.repeat(block_terms, sizes), members], sizes
        ),
        "summary": ragged.to_list_array(
            np.concatenate(summaries, axis=None), np.repeat(widths, n_blocks)
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())


class BlockedIndex:
    """A searchable index over a shard's stored posting blocks. ``work`` counts the blocks read and skipped."""

    def __init__(
        self, blocks: pa.StructArray, n_documents: int, coordinates: Coordinates
    ) -> None:
        terms, members, impacts, summaries = blocks.flatten()
        n_terms = len(coordinates.term_weights)
        self._coordinates = coordinates
        self._members, self._sizes = ragged.from_arrow(members)
        self._summaries, widths = ragged.from_arrow(summaries)
        self._first_block = np.searchsorted(terms.to_numpy(), np.arange(n_terms + 1))
        self._first_member = lengths_to_bounds(self._sizes)[self._first_block]
        self._first_summary = lengths_to_bounds(widths)[self._first_block]
        self._n_documents = n_documents
        posting_terms = np.repeat(terms.to_numpy(), self._sizes)
        values = impacts.flatten().to_numpy().astype(np.int64)
        self._ceilings = np.zeros(n_terms, np.int64)
        np.maximum.at(self._ceilings, posting_terms, values)
        # Forward index: impacts keyed by ``term * n_documents + document``, with a trailing zero for missing keys.
        keys = posting_terms.astype(np.int64) * n_documents + self._members
        order = np.argsort(keys)
        self._cells = keys[order]
        self._impacts = np.append(values[order], 0)
        self.work: Counter[str] = Counter()

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        min_score: int,
        max_lists: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents scoring at least ``min_score``, and their scores. Ties go to the lower index.

        If ``max_lists`` is set, only the posting lists of that many of the rarest terms are scanned.
        """
        in_shard = self._ceilings[terms] > 0
        terms = terms[in_shard]
        weights = weights[in_shard]
        dense_weights = np.zeros(len(self._ceilings), np.int64)
        dense_weights[terms] = weights
        upper_bounds = np.cumsum((weights * self._ceilings[terms])[::-1])[::-1]
        unvisited = np.ones(self._n_documents, bool)
        top_docs = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        for i, term in enumerate(terms[:max_lists].tolist()):
            if upper_bounds[i] < min_score:
                break
            members = self._members[
                self._first_member[term] : self._first_member[term + 1]
            ]
            candidates = members[
                self._promising(term, dense_weights, upper_bounds[i], min_score)
                & unvisited[members]
            ]
            unvisited[members] = False
            if len(candidates):
                impacts = self._impacts[
                    find_sorted(
                        self._cells, terms[i:, None] * self._n_documents + candidates
                    )
                ]
                top_docs = np.append(top_docs, candidates)
                scores = np.append(scores, weights[i:] @ impacts)
                top_indices = np.lexsort((top_docs, -scores))[
                    : min(k, np.count_nonzero(scores >= min_score))
                ]
                top_docs = top_docs[top_indices]
                scores = scores[top_indices]
                min_score = scores[-1] if len(top_indices) == k else min_score
        return top_docs, scores

    def _promising(
        self, term: int, dense_weights: np.ndarray, upper_bound: int, min_score: int
    ) -> np.ndarray:
        """Return a mask of the term's postings whose block-level score bound is at least ``min_score``."""
        summary_terms = self._coordinates[term]
        summaries = self._summaries[
            self._first_summary[term] : self._first_summary[term + 1]
        ].reshape(-1, len(summary_terms))
        block_mask = (
            upper_bound
            - (self._ceilings[summary_terms] - summaries) @ dense_weights[summary_terms]
            >= min_score
        )
        n_read = np.count_nonzero(block_mask)
        self.work["read"] += n_read
        self.work["skipped"] += len(block_mask) - n_read
        return np.repeat(
            block_mask,
            self._sizes[self._first_block[term] : self._first_block[term + 1]],
        )
