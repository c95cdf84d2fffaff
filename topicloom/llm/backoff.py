"""Score documents with a stupid-backoff n-gram model (Brants et al. 2007) by joining against count tables.

    S(w | h) = count(h w) / count(h)        if count(h w) > 0
             = backoff * S(w | shorter h)   otherwise
    S(w)     = count(w) / N

There is one count table per order, with no size limit. Each is joined to the documents' exploded n-grams
of that order, and the log scores are then summed per document. See ``ngram_tables`` for the layout.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from topicloom.kernels import ragged
from topicloom.llm import ngram_tables
from topicloom.llm.frames import Fields
from topicloom.llm.kernels.arrays import run_start_mask, segment_sums, window_hashes
from topicloom.llm.ngram_tables import Block
from topicloom.runtime.storage import ScratchWorkspace, checkpoint

UNSEEN_WORD_COUNT = 0.5

_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_unseen bigint, n_full_matches bigint, log10_score double"


def stupid_backoff_scores(
    documents: DataFrame,
    training: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_unseen, n_full_matches, log10_score, perplexity)`` for each row of ``documents``.

    Counts are computed over all of ``training``. If it is omitted, ``documents`` is scored leave-one-out:
    each row's own n-grams are subtracted, since it would otherwise predict itself and never back off.

    Texts are split on ASCII whitespace after lowercasing A-Z. The first words of a text use shorter
    histories with no backoff penalty. An unseen word counts as half an occurrence.
    ``n_full_matches`` is the number of words seen with a history of ``order - 1`` words. ``perplexity`` is
    ``10 ** (-log10_score / n_words)``; a null or empty text has a score of 0 and null perplexity. Rows with
    null or duplicate ids are scored as separate documents, and other columns are ignored. Texts are never
    truncated, and empty input produces no rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor above 0 and at most 1"
        )
    held_out = training is None
    with ScratchWorkspace(documents.sparkSession, "backoff") as workspace:
        eval_corpus = ngram_tables.hash_corpus(documents, workspace)
        train_corpus = (
            eval_corpus if held_out else ngram_tables.hash_corpus(training, workspace)
        )
        joined = []
        for width in range(1, order + 1):
            hash_fn = partial(_hash_ngrams, width=width)
            eval_ngrams = ngram_tables.explode_ngrams(
                eval_corpus, hash_fn, train_corpus.bucket_bits
            )
            train_ngrams = (
                eval_ngrams
                if held_out
                else ngram_tables.explode_ngrams(
                    train_corpus, hash_fn, train_corpus.bucket_bits
                )
            )
            # In leave-one-out mode, singleton n-grams occur in no other document, so pruning them changes no score.
            count_table = ngram_tables.build_count_table(
                train_ngrams, min_count=2 if held_out else 1
            )
            joined.append(
                workspace.save(
                    ngram_tables.join_counts(eval_ngrams, count_table).withColumn(
                        "width", lit(width)
                    )
                )
            )

        score_fn = partial(
            _score_block,
            order=order,
            backoff=backoff,
            corpus_words=train_corpus.n_words,
            held_out=held_out,
        )
        scores = ngram_tables.apply_per_block(
            eval_corpus, reduce(DataFrame.union, joined), score_fn, _SCORES_SCHEMA
        )
        return checkpoint(
            scores.withColumn(
                "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
            )
        )


def _hash_ngrams(block: Block, width: int) -> np.ndarray:
    return window_hashes(block.words, block.bounds, width)[1]


def _score_block(
    block: Block,
    joined: pa.Table,
    order: int,
    backoff: float,
    corpus_words: int,
    held_out: bool,
) -> Fields:
    lengths = np.diff(block.bounds)
    doc_idx = ragged.parent_indices(lengths).astype(np.int32)

    counts = _ngram_counts_by_end_position(block, joined, 1, doc_idx, held_out)
    is_unseen = counts == 0
    log_scores = np.log10(
        np.maximum(counts, UNSEEN_WORD_COUNT)
        / np.maximum(corpus_words - held_out * lengths, 1)[doc_idx]
    )
    for width in range(2, order + 1):
        history_counts = counts
        counts = _ngram_counts_by_end_position(block, joined, width, doc_idx, held_out)
        log_scores[counts == 0] += math.log10(backoff)
        seen_idx = np.flatnonzero(counts > 0)
        log_scores[seen_idx] = np.log10(
            counts[seen_idx]
            / np.maximum(history_counts[seen_idx - 1], counts[seen_idx])
        )
    return {
        "doc_id": block.identities.field("doc_id"),
        "n_words": lengths,
        "n_unseen": segment_sums(is_unseen, block.bounds),
        "n_full_matches": segment_sums(counts > 0, block.bounds),
        "log10_score": segment_sums(log_scores, block.bounds),
    }


def _ngram_counts_by_end_position(
    block: Block, joined: pa.Table, width: int, doc_idx: np.ndarray, held_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or -1 where too few words precede it in the text."""
    starts, hashes = window_hashes(block.words, block.bounds, width)
    sort_idx = np.argsort(hashes, kind="stable")
    starts = starts[sort_idx]
    is_new_ngram = run_start_mask(hashes[sort_idx])
    corpus_counts = ngram_tables.get_corpus_counts(
        joined.filter(pc.equal(joined["width"], width))
    )[np.cumsum(is_new_ngram) - 1]
    if held_out:
        ngram_doc_group = np.cumsum(is_new_ngram | run_start_mask(doc_idx[starts])) - 1
        corpus_counts -= np.bincount(ngram_doc_group)[ngram_doc_group]
    counts = np.full(len(block.words), -1)
    counts[starts + width - 1] = np.maximum(corpus_counts, 0)
    return counts
