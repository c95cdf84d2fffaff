"""Mini-batch, incremental and per-period training without per-document state.

Each method repeats one distributed step: infer the documents' topic mixtures under the current
model, and sum their expected topic-term counts (Cappé and Moulines, 2009).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from topicloom.kernels import ragged
from topicloom.kernels.mixture import BLOCK_TOKENS, CellBlock, emission_probabilities
from topicloom.operators.inference import UPDATES
from topicloom.operators.lexicon import Lexicon
from topicloom.operators.model import PRIOR, SEED, TOPICS, EncodedCorpus, TopicModel
from topicloom.operators.segments import training_tasks
from topicloom.operators.vocabulary import bag_of_words
from topicloom.runtime import iteration
from topicloom.runtime.iteration import Batches, aggregate_counts
from topicloom.runtime.sizing import collect_distinct_periods
from topicloom.runtime.storage import checkpoint

BATCHES = 5
PASSES = 4
MIN_TOKENS_PER_TASK = 40_000
# The n-th mini-batch update uses a step size of n ** -STEP_DECAY (Hoffman et al., 2010).
STEP_DECAY = 0.51


def expected_counts(
    bags: DataFrame, n_tasks: int, emission: np.ndarray, alpha: float
) -> np.ndarray:
    """Compute the expected topic-term counts of ``bags``, given each topic's term probabilities."""

    def accumulate_counts(
        batches: Batches, emission: np.ndarray, counts: np.ndarray
    ) -> None:
        for batch in ragged.rebatch_by_values(batches, "term_ids", BLOCK_TOKENS):
            block = CellBlock.from_bags(batch["term_ids"])
            cell_emission = emission.take(block.terms, axis=1)
            block.add_by_term(
                block.split(block.infer(cell_emission, alpha, UPDATES), cell_emission),
                counts,
            )

    return aggregate_counts(
        bags.selectExpr("term_ids"),
        n_tasks,
        accumulate_counts,
        emission,
        emission.shape,
    )


def fit_online(
    corpus: EncodedCorpus,
    n_topics: int = TOPICS,
    alpha: float = PRIOR,
    beta: float = PRIOR,
    batches: int = BATCHES,
    passes: int = PASSES,
    seed: int = SEED,
) -> TopicModel:
    """Fit a model by stepwise EM, updating it after each mini-batch.

    The documents are hashed into ``batches`` mini-batches and each is used ``passes`` times,
    regardless of corpus size.
    """
    n_tasks = training_tasks(
        corpus.bags, corpus.n_tokens // batches, MIN_TOKENS_PER_TASK
    )
    frequencies = corpus.terms["n"].to_numpy()
    weights = (
        np.random.default_rng(seed)
        .dirichlet(np.full(n_topics, 5.0), len(frequencies))
        .T
        * frequencies
    )

    # Sort by mini-batch before caching so each update can skip the cached rows of other mini-batches.
    batched_bags = (
        corpus.bags.repartition(n_tasks, "doc_id")
        .selectExpr(
            f"int(pmod(xxhash64(bigint({seed}), doc_id), {batches})) AS batch",
            "term_ids",
        )
        .sortWithinPartitions("batch")
        .persist()
    )
    try:
        for update in range(passes * batches):
            mini_batch = batched_bags.filter(f"batch = {update % batches}")
            counts = expected_counts(
                mini_batch, n_tasks, emission_probabilities(weights, beta), alpha
            )
            if counts.any():
                step_size = (update + 1) ** -STEP_DECAY
                weights += step_size * (
                    counts * corpus.n_tokens / counts.sum() - weights
                )
    finally:
        batched_bags.unpersist()
    return TopicModel(corpus.terms, weights)


def update_model(
    model: TopicModel,
    corpus: DataFrame,
    lexicon: Lexicon,
    retention: float = 1.0,
    passes: int = 3,
    alpha: float = PRIOR,
    beta: float = PRIOR,
) -> TopicModel:
    """Add the expected counts of new documents to a model (Broderick et al., 2013).

    Each pass re-estimates the new documents' counts under the model from the previous pass. A
    ``retention`` below 1 decays the existing counts first, so that the model tracks recent text.
    """
    bags = checkpoint(
        bag_of_words(corpus.select("doc_id", "text"), model.codebook(lexicon))
    )
    n_tasks = bags.rdd.getNumPartitions()
    weights = retained_weights = retention * model.weights
    for _ in range(passes):
        weights = retained_weights + expected_counts(
            bags, n_tasks, emission_probabilities(weights, beta), alpha
        )
    return TopicModel(model.terms, weights)


def fit_by_period(
    corpus: EncodedCorpus,
    period_col: str,
    base_model: TopicModel,
    carry_over: float = 0.5,
    iterations: int = 8,
    alpha: float = PRIOR,
    beta: float = PRIOR,
) -> dict[int | None, TopicModel]:
    """Fit one model per value of the integer column ``period_col`` (e.g. a year), starting from ``base_model``.

    Inference for a period uses its own counts, the counts of other periods decayed by ``carry_over``
    per unit of distance, and the ``base_model`` weights divided by the number of periods. This keeps
    topic ``t`` aligned across periods while its term distribution drifts. Null is treated as a period
    with no neighbours. Each returned model holds the expected counts of its own period's tokens.
    """
    periods = collect_distinct_periods(corpus.bags, period_col)
    n_topics, n_terms = base_model.weights.shape
    if not periods:
        return {}
    times = np.array(periods, dtype=float)
    decay_matrix = np.nan_to_num(carry_over ** np.abs(times[:, None] - times))
    np.fill_diagonal(decay_matrix, 1.0)

    # Give each period its own term id range, so one pass updates as many periods as fit in a broadcast.
    group_size = max(1, iteration.MAX_MODEL_CELLS // base_model.weights.size)
    indices = np.arange(len(periods))
    layout = {
        "period": pa.array(periods, pa.int64()),
        "first": indices - indices % group_size,
        "slot": indices % group_size,
    }
    period_slots = broadcast(corpus.bags.sparkSession.createDataFrame(pa.table(layout)))
    n_tasks = training_tasks(corpus.bags, corpus.n_tokens, MIN_TOKENS_PER_TASK)
    offset_bags = (
        corpus.bags.join(
            period_slots, corpus.bags[period_col].eqNullSafe(period_slots["period"])
        )
        .repartition(n_tasks, "doc_id")
        .selectExpr(
            "first",
            f"transform(term_ids, term -> int(term + slot * {n_terms})) AS term_ids",
        )
        .persist()
    )
    counts = np.zeros((n_topics, len(periods), n_terms))
    try:
        for _ in range(iterations):
            # Normalize topics within each period; otherwise a period's dominant topics would keep growing.
            emission = emission_probabilities(
                decay_matrix @ counts + base_model.weights[:, None] / len(periods), beta
            )
            for start in range(0, len(periods), group_size):
                bags, group = offset_bags.filter(f"first = {start}"), slice(
                    start, start + group_size
                )
                group_counts = expected_counts(
                    bags, n_tasks, emission[:, group].reshape(n_topics, -1), alpha
                )
                counts[:, group] = group_counts.reshape(n_topics, -1, n_terms)
    finally:
        offset_bags.unpersist()
    return {
        period: TopicModel(corpus.terms, counts[:, index])
        for index, period in enumerate(periods)
    }
