"""Rank documents against word lists by topic-smoothed query likelihood (Wei and Croft, 2006).

A word's probability in a document interpolates the document's term counts with its topic distribution,
so a document can rank highly for words it does not contain. Word lists are broadcast in blocks, and
only the top hits from each batch of documents are emitted.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from topicloom.kernels import ragged
from topicloom.kernels.mixture import BLOCK_TOKENS, CellBlock
from topicloom.operators.inference import UPDATES
from topicloom.operators.lexicon import Lexicon
from topicloom.operators.model import PRIOR, TopicModel
from topicloom.operators.ranking import top_per_group
from topicloom.operators.vocabulary import bag_of_words
from topicloom.operators.word_lists import WordLists
from topicloom.runtime.iteration import Batches
from topicloom.runtime.storage import checkpoint

# Document length at which term counts and the topic distribution have equal weight.
SMOOTHING_TOKENS = 1_000
LISTS_PER_PASS = 10_000
# A score within this distance of the next higher score is treated as a tie.
TOLERANCE = 1e-9

_HIT_SCHEMA = "list_id bigint, doc_id bigint, n_matched int, score double"


def search_documents(
    corpus: DataFrame,
    lexicon: Lexicon,
    model: TopicModel,
    word_lists: WordLists,
    top_k: int = 20,
) -> DataFrame:
    """Return ``(list_id, rank, doc_id, n_matched, score)`` for the ``top_k`` documents of each list.

    Ties go to the lower ``doc_id``. Out-of-vocabulary words and documents with no vocabulary terms are ignored.
    """
    bags = bag_of_words(corpus.select("doc_id", "text"), model.codebook(lexicon))
    n_passes = max(1, math.ceil(word_lists.table.count() / LISTS_PER_PASS))
    bags = checkpoint(bags) if n_passes > 1 else bags
    blocks = (
        word_lists.ranked()
        .filter(f"pmod(xxhash64(list_id), {n_passes}) = {i}")
        .toArrow()
        for i in range(n_passes)
    )
    hits = reduce(
        DataFrame.union,
        (
            _top_hits_per_batch(bags, model, _encode_queries(block, model), top_k)
            for block in blocks
        ),
    )
    return rank_hits(checkpoint(hits), top_k).select(
        "list_id", "rank", "doc_id", "n_matched", "score"
    )


def rank_hits(hits: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` ``(list_id, doc_id, score)`` rows per list with their ``rank``, ties by lower ``doc_id``."""
    top_hits = top_per_group(hits, "list_id", "score DESC", top_k)
    cutoffs = top_hits.groupBy("list_id").agg(
        expr(f"min(score) - {TOLERANCE} AS floor")
    )
    # Duplicate documents have identical scores, and only the first top_k of them can be in the result.
    candidates = (
        top_per_group(hits, "list_id, score", "doc_id", top_k)
        .join(cutoffs, "list_id")
        .filter("score >= floor")
    )
    by_score = "OVER (PARTITION BY list_id ORDER BY score DESC)"
    flagged = candidates.selectExpr(
        *hits.columns, f"lag(score) {by_score} - score > {TOLERANCE} AS steps_down"
    )
    tie_groups = flagged.selectExpr("*", f"count_if(steps_down) {by_score} AS level")
    return top_per_group(tie_groups, "list_id", "level, doc_id", top_k).select(
        *hits.columns, "rank"
    )


def _encode_queries(words: pa.Table, model: TopicModel) -> dict[int, np.ndarray]:
    """Map each list id to the sorted model column indices of its in-vocabulary words."""
    in_vocab = words.append_column(
        "column", pc.index_in(words["term"], model.terms["term"])
    ).drop_null()
    grouped = in_vocab.group_by("list_id").aggregate([("column", "list")]).to_pydict()
    return dict(zip(grouped["list_id"], map(np.sort, grouped["column_list"])))


def _top_hits_per_batch(
    bags: DataFrame, model: TopicModel, queries: dict[int, np.ndarray], top_k: int
) -> DataFrame:
    emission = model.shared_emission(bags.sparkSession, PRIOR)
    queries_bc = bags.sparkSession.sparkContext.broadcast(queries)

    def score_batches(batches: Batches) -> Batches:
        for batch in ragged.rebatch_by_values(batches, "term_ids", BLOCK_TOKENS):
            block = CellBlock.from_bags(batch["term_ids"])
            doc_ids = batch["doc_id"].to_numpy()
            doc_topics = block.infer(
                emission.value.take(block.terms, axis=1), PRIOR, UPDATES
            ).T
            doc_indices = ragged.parent_indices(block.lengths)
            lengths = batch["n_tokens"].to_numpy()[:, None]
            hit_batches = []
            for list_id, columns in queries_bc.value.items():
                tf = np.zeros((len(doc_ids), len(columns)))
                in_query = np.isin(block.terms, columns)
                tf[
                    doc_indices[in_query],
                    np.searchsorted(columns, block.terms[in_query]),
                ] = block.counts[in_query]
                smoothed = (
                    tf + SMOOTHING_TOKENS * doc_topics @ emission.value[:, columns]
                ) / (lengths + SMOOTHING_TOKENS)
                scores = np.log(smoothed).sum(axis=1)
                top_indices = np.flatnonzero(
                    scores >= np.sort(scores)[-top_k:][0] - TOLERANCE
                )
                hits = {
                    "list_id": np.full(len(top_indices), list_id),
                    "doc_id": doc_ids[top_indices],
                    "n_matched": np.count_nonzero(tf[top_indices], axis=1).astype(
                        np.int32
                    ),
                    "score": scores[top_indices],
                }
                hit_batches.append(pa.record_batch(hits))
            if hit_batches:
                yield pa.concat_batches(hit_batches)

    return bags.mapInArrow(score_batches, _HIT_SCHEMA)
