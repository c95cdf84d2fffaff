"""Numerical kernels for the hierarchical Dirichlet process topic model (Teh et al. 2006).

Documents share topics through global weights derived from each topic's *table* count in the Chinese
restaurant franchise. Every topic also maintains two *subclusters*, and all of a document's tokens for that
topic go to the same one. The subclusters serve as split proposals (Chang and Fisher 2014; Wang and Blei 2012).

The ``tally`` matrix has two rows per topic, one per subcluster, with a column per term and a final column
of table counts. A block's first chain holds topic assignments and its second holds subcluster assignments.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from topicloom.kernels import ragged
from topicloom.kernels.gibbs import Chain, GibbsBlock, splitmix64

_TABLES, _HALVES = 1, 2


@dataclass(frozen=True)
class HdpSettings:
    """Document-level (``alpha``) and corpus-level (``gamma``) concentrations, and the topic-term prior (``beta``)."""

    alpha: float = 1.0
    gamma: float = 1.0
    beta: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.alpha, self.gamma, self.beta) <= 0:
            raise ValueError("Both concentrations and the topic prior must be positive")


@dataclass(frozen=True)
class SweepTopics:
    """The topics available for sampling in one sweep.

    ``renumbered`` maps each subcluster from the previous sweep to its current topic. ``halves`` holds token
    counts by topic, subcluster and term. A topic that is not ``divided`` has all its tokens in the first
    subcluster, and its subclusters are assigned at random.
    """

    renumbered: np.ndarray
    halves: np.ndarray
    divided: np.ndarray
    weights: np.ndarray


def resample(
    block: GibbsBlock,
    menu: SweepTopics,
    tally: np.ndarray,
    settings: HdpSettings,
    sweep: int,
) -> None:
    """Resample a block's topics, then its subclusters and table counts, and add the counts to ``tally``."""
    n_topics = len(menu.weights)
    old_subclusters = block.topics[1].astype(np.intp)
    block.topics[0] = old_topics = menu.renumbered[
        2 * block.topics[0].astype(np.intp) + old_subclusters
    ]
    chain = Chain(n_topics, beta=settings.beta, seed=settings.seed)
    new_topics = block.sweep(
        0, chain, menu.halves.sum(axis=1), sweep, settings.alpha * menu.weights
    ).astype(np.intp)

    # Group tokens by (document, topic).
    groups, group_idx, sizes = ragged.distinct(block.rows * n_topics + new_topics)
    stream = splitmix64(splitmix64(np.array([settings.seed]).astype(np.uint64)) + sweep)
    keys = splitmix64(
        splitmix64(block.doc_ids[groups // n_topics].astype(np.uint64) ^ stream)
    )
    keys = splitmix64(keys + (groups % n_topics).astype(np.uint64))

    log_odds = np.bincount(
        group_idx,
        _second_subcluster_log_odds(
            block, menu, old_topics, old_subclusters, new_topics, settings.beta
        ),
    )
    in_second = _uniforms(keys + _HALVES) < (1 + np.tanh(log_odds / 2)) / 2
    table_counts = sample_table_counts(
        sizes,
        settings.alpha * menu.weights[groups % n_topics],
        splitmix64(keys + _TABLES),
    )

    block.topics = [ragged.downcast(new_topics), in_second[group_idx].view(np.uint8)]
    tally[:, :-1] += ragged.crosstab(
        2 * new_topics + block.topics[1], block.terms, tally[:, :-1].shape
    )
    tally[:, -1] += np.bincount(
        2 * (groups % n_topics) + in_second, table_counts, len(tally)
    )


def sample_table_counts(
    sizes: np.ndarray, concentrations: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sample the number of tables in a Chinese restaurant process for each group size (Antoniak 1974)."""
    group_idx = ragged.parent_indices(sizes)
    positions = ragged.places(sizes)
    uniforms = _uniforms(keys.take(group_idx) + positions.astype(np.uint64))
    concentration = concentrations.take(group_idx)
    return np.bincount(
        group_idx, uniforms * (concentration + positions) <= concentration
    )


def _uniforms(keys: np.ndarray) -> np.ndarray:
    return (splitmix64(keys) >> 11).view(np.int64) * 2.0**-53


def _second_subcluster_log_odds(
    block: GibbsBlock,
    menu: SweepTopics,
    old_topics: np.ndarray,
    old_subclusters: np.ndarray,
    new_topics: np.ndarray,
    beta: float,
) -> np.ndarray:
    """Return each token's log odds for its topic's second subcluster, excluding its own document's counts."""
    n_topics, _, n_terms = menu.halves.shape
    cells = np.minimum(block.cells, block.n_repeated, dtype=np.intp)
    repeat_counts = ragged.crosstab(
        cells, old_topics, (block.n_repeated + 1, n_topics)
    ).take(cells * n_topics + new_topics)
    cell_counts = np.where(
        cells < block.n_repeated, repeat_counts, old_topics == new_topics
    )
    doc_counts = ragged.crosstab(
        block.rows, 2 * old_topics + old_subclusters, (len(block.doc_ids), 2 * n_topics)
    )
    doc_counts = doc_counts.reshape(-1, n_topics, 2) * menu.divided[:, None]
    totals = menu.halves.sum(axis=2) - doc_counts + n_terms * beta
    doc_topic_idx = block.rows * n_topics + new_topics
    topic_term_idx = new_topics * n_terms + block.terms

    def term_probability(subcluster: int) -> np.ndarray:
        other_counts = menu.halves[:, subcluster].take(topic_term_idx) - cell_counts * (
            doc_counts[..., subcluster] > 0
        ).take(doc_topic_idx)
        return (other_counts + beta) / totals[..., subcluster].take(doc_topic_idx)

    return np.log(term_probability(1) / term_probability(0)) * menu.divided.take(
        new_topics
    )


def log_gamma(values: np.ndarray) -> np.ndarray:
    """Apply ``math.lgamma`` elementwise, evaluating each distinct value only once."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([*map(math.lgamma, unique_values.tolist())])[inverse].reshape(
        values.shape
    )


def split_gain(
    first: np.ndarray, second: np.ndarray, settings: HdpSettings
) -> np.ndarray:
    """Return the log posterior gain from treating each pair of ``tally`` rows as two topics rather than one."""

    def log_posterior(rows: np.ndarray) -> np.ndarray:
        counts = rows[:, :-1]
        table_counts = np.maximum(rows[:, -1], 1)
        beta_sum = (rows.shape[1] - 1) * settings.beta
        term_scores = (
            log_gamma(counts + settings.beta) - math.lgamma(settings.beta)
        ).sum(axis=1)
        log_likelihood = (
            term_scores
            + math.lgamma(beta_sum)
            - log_gamma(counts.sum(axis=1) + beta_sum)
        )
        return math.log(settings.gamma) + log_gamma(table_counts) + log_likelihood

    gain = log_posterior(first) + log_posterior(second) - log_posterior(first + second)
    return np.where((first[:, -1] > 0) & (second[:, -1] > 0), gain, -np.inf)


def find_best_merges(
    topics: np.ndarray, settings: HdpSettings
) -> list[tuple[int, int]]:
    """Return disjoint pairs of rows whose merge raises the posterior, testing each row against its most similar row."""
    if len(topics) < 2:
        return []
    sqrt_probs = np.sqrt(topics[:, :-1] / topics[:, :-1].sum(axis=1, keepdims=True))
    most_similar = (sqrt_probs @ sqrt_probs.T - 2 * np.eye(len(topics))).argmax(axis=1)
    merge_costs = split_gain(topics, topics[most_similar], settings)
    merges, merged_topics = [], set()
    for topic in np.argsort(merge_costs, kind="stable")[
        : np.count_nonzero(merge_costs < 0)
    ].tolist():
        if merged_topics.isdisjoint(pair := (topic, int(most_similar[topic]))):
            merges.append(pair)
            merged_topics.update(pair)
    return merges
