"""Mine phrases from a corpus and merge each into a single term (El-Kishky et al. 2014).

Most n-grams are rare, so they are first counted as 64-bit hashes (Park, Chen and Yu 1995), starting
with bigrams. A longer n-gram can only be frequent if all its bigrams are, so a Bloom filter of the
frequent bigrams prunes the positions counted in the next pass. Only n-grams with a frequent hash are
then materialized and counted as strings. The filters are bounded in size. False positives and hash
collisions admit extra candidates, which costs time but does not affect the counts.

Documents are ``(doc_id, terms)`` with a unique ``doc_id``. The terms of a document or phrase are
stored as one string, delimited by single spaces.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array_max, array_prepend, bit_or, count, size

from topicloom.functions.arrays import collect_ordered
from topicloom.kernels import ragged
from topicloom.kernels.agglomeration import find_unit_starts
from topicloom.kernels.counting import sum_by_key
from topicloom.kernels.sequences import (
    TermSequences,
    bloom_filter_bits,
    bloom_might_contain,
    normalize_texts,
)
from topicloom.operators.lexicon import MIN_TOKEN_LENGTH, Codebook, Lexicon
from topicloom.operators.model import EncodedCorpus
from topicloom.operators.terms import tokenize_and_filter, recode
from topicloom.operators.vocabulary import VOCABULARY_SIZE, vocabulary_from_counts
from topicloom.runtime.iteration import Batches
from topicloom.runtime.sizing import (
    collect_bounded,
    fits_broadcast,
    limit_arrow_batch_size,
    skew_safe_join,
    choose_partition_count,
    repartition_if_small,
)
from topicloom.runtime.storage import ScratchWorkspace, stored

# A Bloom filter uses one 64-bit word per two n-grams, up to this many words.
MOST_FILTER_WORDS = 1 << 23
BLOCK_BYTES = 2 << 20
FEWEST_TERMS_PER_TASK = 100_000
MOST_TERMS_PER_TASK = 2_000_000
# Phrases and their scores are broadcast up to this size. Larger tables use a shuffle join.
SHARED_PHRASE_BYTES = 64 << 20

_MERGED_SCHEMA = "doc_id bigint, units array<string>, n_phrases int"
# A block's counts are shuffled as one row per bucket, since Spark's per-row overhead would exceed the counting cost.
_HASH_BUCKET_SCHEMA = "bucket int, hashes binary, counts binary"
_SEQUENCE_BUCKET_SCHEMA = "bucket int, phrases array<string>, counts array<bigint>"


@dataclass(frozen=True)
class PhraseRules:
    """Phrase mining settings.

    A phrase has at most ``max_terms`` terms, and its parts must co-occur at least ``threshold``
    standard deviations more often than expected by chance.
    """

    max_terms: int = 5
    threshold: float = 4.0

    def __post_init__(self) -> None:
        if self.max_terms < 2 or self.threshold <= 0:
            raise ValueError("Phrases need at least two terms and a positive threshold")

    @property
    def min_count(self) -> int:
        """Minimum support. Rarer n-grams cannot reach the threshold, so pruning them does not affect the result."""
        return math.ceil(self.threshold**2)


def term_sequences(corpus: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(doc_id, terms)`` for every document, materialized for reuse in later passes.

    Documents without terms get an empty string.
    """
    limit_arrow_batch_size(corpus.sparkSession)
    if lexicon.is_small and lexicon.inline_stop_words is not None:
        texts = repartition_if_small(
            corpus.selectExpr("doc_id", "coalesce(text, '') AS text"), "doc_id"
        )
        normalize = partial(
            _normalize_texts,
            stop_words=sorted(lexicon.inline_stop_words),
            lemmas=lexicon.lemmas.shared,
        )
        return stored(
            texts.mapInArrow(
                normalize, texts.withColumnRenamed("text", "terms").schema
            ),
            "terms",
        )
    # Recoding drops empty documents, so prepend a blank placeholder token and trim it afterwards.
    padded = tokenize_and_filter(corpus.select("doc_id", "text"), lexicon).withColumn(
        "tokens", array_prepend("tokens", "")
    )
    lemmatized = recode(padded, lexicon.lemmas, "term", "terms", keep_others=True)
    return stored(
        lemmatized.selectExpr("doc_id", "ltrim(array_join(terms, ' ')) AS terms"),
        "terms",
    )


def frequent_sequences(
    documents: DataFrame, max_terms: int, min_count: int
) -> DataFrame:
    """Return ``(phrase, n_terms, n)`` for n-grams of up to ``max_terms`` terms that occur at least ``min_count`` times.

    Occurrences may overlap, but never span two documents.
    """
    return _mine_frequent_sequences(
        documents.select("terms"), _count_total_terms(documents), max_terms, min_count
    )


def learn_phrases(
    documents: DataFrame, rules: PhraseRules = PhraseRules()
) -> DataFrame:
    """Return ``(phrase, n_terms, n, scores)`` for n-grams that split into two significantly associated parts.

    ``scores`` has one entry per split point, from left to right. For parts a and b among N terms, it is
    ``(f(ab) - f(a) f(b) / N) / sqrt(f(ab))``, where f counts occurrences.
    """
    total_terms = _count_total_terms(documents) or 1
    counts = _mine_frequent_sequences(
        documents.select("terms"), total_terms, rules.max_terms, rules.min_count
    )
    # A positive side selects a prefix of that many terms, and a negative side selects a suffix.
    side_expr = "explode(array_remove(sequence(1 - n_terms, n_terms - 1), 0)) AS side"
    parts = counts.filter("n_terms > 1").selectExpr("*", side_expr)
    parts = parts.selectExpr("*", "substring_index(phrase, ' ', side) AS part")
    part_counts = counts.selectExpr("phrase AS part", "n AS n_part")
    parts = skew_safe_join(
        parts, part_counts, "part", "inner", broadcast=fits_broadcast(counts)
    )
    with_part_counts = parts.groupBy(*counts.columns).agg(
        collect_ordered("n_part", "side").alias("f")
    )
    score_expr = (
        f"(n - double(f[n_terms - 2 + cut]) * f[cut - 1] / {total_terms}) / sqrt(n)"
    )
    phrases = with_part_counts.selectExpr(
        *counts.columns,
        f"transform(sequence(1, n_terms - 1), cut -> {score_expr}) AS scores",
    )
    return stored(phrases.filter(array_max("scores") >= rules.threshold), "phrases")


def merge_phrases(
    documents: DataFrame, phrases: DataFrame, rules: PhraseRules = PhraseRules()
) -> DataFrame:
    """Merge adjacent terms into phrases, most significant first, and return ``(doc_id, units, n_phrases)``.

    ``phrases`` is the output of ``learn_phrases`` on these or any other documents. If it fits in
    ``SHARED_PHRASE_BYTES``, it is broadcast and the documents are processed without a shuffle.
    """
    with ScratchWorkspace(documents.sparkSession, "phrase-hashes") as workspace:
        bloom_filter = _broadcast_bloom_filter(
            workspace.save(
                phrases.select("phrase").mapInArrow(_hash_phrases, "hash bigint")
            )
        )
    n_phrases, n_bytes = phrases.selectExpr(
        "count(*)", "sum(octet_length(phrase) + 8 * size(scores) + 8)"
    ).first()
    if (n_bytes or 0) > SHARED_PHRASE_BYTES:
        return _merge_by_join(documents, phrases, bloom_filter, rules)
    phrase_table = collect_bounded(
        phrases.select("phrase", "scores"), n_phrases, "The list of phrases"
    ).combine_chunks()
    broadcast_phrases = documents.sparkSession.sparkContext.broadcast(phrase_table)
    return documents.mapInArrow(
        lambda batches: _merge_phrase_batches(
            batches, broadcast_phrases.value, bloom_filter.value, rules
        ),
        _MERGED_SCHEMA,
    )


def _merge_by_join(
    documents: DataFrame,
    phrases: DataFrame,
    bloom_filter: Broadcast[np.ndarray],
    rules: PhraseRules,
) -> DataFrame:
    """Hash the documents into shards of bounded size and join each shard to its candidate phrases.

    Candidates are deduplicated within each shard, so the join has no hot key.
    """

    def extract_candidates(shard: pa.Table) -> pa.Table:
        block_candidates = [
            _find_candidate_phrases(sequences, bloom_filter.value, rules.max_terms)[
                1
            ].unique()
            for _, sequences in _blocks(shard.to_batches())
        ]
        distinct_candidates = pa.chunked_array(block_candidates).unique()
        return pa.table(
            {
                "lot": pa.repeat(shard["lot"][0], len(distinct_candidates)),
                "phrase": distinct_candidates,
            }
        )

    def merge_shard(shard: pa.Table, shard_phrases: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _merge_phrase_batches(
                shard.to_batches(),
                shard_phrases.combine_chunks(),
                bloom_filter.value,
                rules,
            )
        )

    n_tasks = _tasks(documents, _count_total_terms(documents))
    sharded = documents.selectExpr(
        "doc_id", "terms", f"int(pmod(xxhash64(doc_id, terms), {n_tasks})) AS lot"
    )
    candidates = _group_by_task(sharded, "lot", n_tasks).applyInArrow(
        extract_candidates, "lot int, phrase string"
    )
    matched = candidates.repartition(n_tasks, "phrase").join(
        phrases.select("phrase", "scores"), "phrase"
    )
    return (
        _group_by_task(sharded, "lot", n_tasks)
        .cogroup(_group_by_task(matched, "lot", n_tasks))
        .applyInArrow(merge_shard, _MERGED_SCHEMA)
    )


def phrased_documents(
    corpus: DataFrame, lexicon: Lexicon, rules: PhraseRules = PhraseRules()
) -> DataFrame:
    """Learn phrases from a text corpus and apply ``merge_phrases`` to the same corpus."""
    documents = term_sequences(corpus, lexicon)
    return merge_phrases(documents, learn_phrases(documents, rules), rules)


def encode_units(
    merged_docs: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> EncodedCorpus:
    """Encode phrase-merged documents for training, using their most frequent words and phrases as the vocabulary."""
    documents = stored(merged_docs.selectExpr("doc_id", "units AS tokens"), "units")
    counts = (
        documents.selectExpr("explode(tokens) AS term")
        .groupBy("term")
        .agg(count("*").alias("n"))
    )
    terms = vocabulary_from_counts(counts, vocabulary_size).fetch()
    term_id_lookup = merged_docs.sparkSession.createDataFrame(terms).selectExpr(
        "term AS token", "term_id"
    )
    bags = recode(
        documents, Codebook(term_id_lookup, is_small=True), "term_id", "term_ids"
    )
    return EncodedCorpus.of_bags(terms, bags.withColumn("n_tokens", size("term_ids")))


def _count_total_terms(documents: DataFrame) -> int:
    space_count_expr = "octet_length(terms) - octet_length(replace(terms, ' '))"
    return (
        documents.filter("terms != ''")
        .selectExpr(f"sum(1 + {space_count_expr})")
        .first()[0]
        or 0
    )


def _tasks(documents: DataFrame, total_terms: int) -> int:
    spark = documents.sparkSession
    return choose_partition_count(
        spark,
        total_terms,
        fewest_items=FEWEST_TERMS_PER_TASK,
        most_items=MOST_TERMS_PER_TASK,
    )


def _group_by_task(df: DataFrame, partition_col: str, n_tasks: int) -> GroupedData:
    """Group by a zero-based partition id column, with one group per task."""
    return df.repartitionById(n_tasks, partition_col).groupBy(partition_col)


def _mine_frequent_sequences(
    documents: DataFrame, total_terms: int, max_terms: int, min_count: int
) -> DataFrame:
    n_tasks = _tasks(documents, total_terms)
    ngram_lengths = range(2, max_terms + 1)

    def aggregate_buckets(
        buckets: DataFrame,
        filter_frequent: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        return _group_by_task(buckets, "bucket", n_tasks).applyInArrow(
            lambda bucket: filter_frequent(bucket, min_count), schema
        )

    with ScratchWorkspace(documents.sparkSession, "sequences") as workspace:
        hashes_by_pass: list[DataFrame] = []
        for lengths in filter(None, (ngram_lengths[:1], ngram_lengths[1:])):
            bigram_filter = (
                _broadcast_bloom_filter(hashes_by_pass[0]) if hashes_by_pass else None
            )
            count_fn = partial(
                _count_hashes, lengths=lengths, pairs=bigram_filter, n_buckets=n_tasks
            )
            hashes = aggregate_buckets(
                documents.mapInArrow(count_fn, _HASH_BUCKET_SCHEMA),
                _filter_frequent_hashes,
                "hash bigint",
            )
            hashes_by_pass.append(workspace.save(hashes))
        ngram_filter = (
            _broadcast_bloom_filter(reduce(DataFrame.union, hashes_by_pass))
            if hashes_by_pass
            else None
        )

    count_fn = partial(
        _count_sequences, max_terms=max_terms, frequent=ngram_filter, n_buckets=n_tasks
    )
    totals = aggregate_buckets(
        documents.mapInArrow(count_fn, _SEQUENCE_BUCKET_SCHEMA),
        _filter_frequent_phrases,
        "phrase string, n bigint",
    )
    return stored(
        totals.selectExpr("phrase", "size(split(phrase, ' ')) AS n_terms", "n"),
        "sequences",
    )


def _filter_frequent_hashes(bucket: pa.Table, min_count: int) -> pa.Table:
    hashes, counts = (
        b"".join(bucket[name].to_pylist()) for name in ("hashes", "counts")
    )
    unique_hashes, inverse = np.unique(
        np.frombuffer(hashes, np.int64), return_inverse=True
    )
    return pa.table(
        {
            "hash": unique_hashes[
                np.bincount(inverse, np.frombuffer(counts, np.int32)) >= min_count
            ]
        }
    )


def _filter_frequent_phrases(bucket: pa.Table, min_count: int) -> pa.Table:
    totals = sum_by_key(
        pa.table(
            {
                "phrase": pc.list_flatten(bucket["phrases"]),
                "n": pc.list_flatten(bucket["counts"]),
            }
        )
    )
    return totals.filter(pc.greater_equal(totals["n"], min_count))


def _broadcast_bloom_filter(hashes: DataFrame) -> Broadcast[np.ndarray]:
    n_words = min(hashes.count() // 2 + 1, MOST_FILTER_WORDS)

    def compute_bit_masks(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                [*bloom_filter_bits(batch["hash"].to_numpy().view(np.uint64), n_words)],
                ["word", "bits"],
            )

    masks_by_word = hashes.mapInArrow(
        compute_bit_masks, "word bigint, bits bigint"
    ).groupBy("word")
    nonzero_words = collect_bounded(
        masks_by_word.agg(bit_or("bits")), n_words, "A filter"
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(words)


def _hash_phrases(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            [TermSequences(batch["phrase"]).whole_hashes().view(np.int64)], ["hash"]
        )


def _blocks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, TermSequences]]:
    return (
        (batch, TermSequences(batch["terms"]))
        for batch in ragged.split_by_text_bytes(batches, "terms", BLOCK_BYTES)
    )


def _normalize_texts(
    batches: Batches, stop_words: list[str], lemmas: Broadcast[pa.Table]
) -> Batches:
    schema = pa.schema({"token": pa.string(), "term": pa.string()})
    stop_word_table = pa.table([stop_words, [None] * len(stop_words)], schema=schema)
    replacements = pa.concat_tables(
        [stop_word_table, lemmas.value.select(schema.names).cast(schema)]
    ).combine_chunks()
    for batch in ragged.split_by_text_bytes(batches, "text", BLOCK_BYTES):
        terms = normalize_texts(batch["text"], MIN_TOKEN_LENGTH, replacements)
        yield pa.record_batch([batch["doc_id"], terms], ["doc_id", "terms"])


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, so that sorted hashes yield sorted bucket ids."""
    return ((hashes >> 32) * n_buckets >> 32).astype(np.int32)


def _to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _count_hashes(
    batches: Batches,
    lengths: range,
    pairs: Broadcast[np.ndarray] | None,
    n_buckets: int,
) -> Batches:
    for _, sequences in _blocks(batches):
        bigram_mask = sequences.left >= 2
        if pairs is not None:
            bigram_mask &= bloom_might_contain(pairs.value, sequences.hashes(2))
        for length in lengths:
            candidate_mask = np.logical_and.reduce(
                [np.roll(bigram_mask, -offset) for offset in range(length - 1)]
            )
            hashes, counts = np.unique(
                sequences.hashes(length)[candidate_mask], return_counts=True
            )
            buckets, sizes = np.unique(
                _assign_buckets(hashes, n_buckets), return_counts=True
            )
            packed = _to_binary_array(hashes, sizes), _to_binary_array(
                counts.astype(np.int32), sizes
            )
            yield pa.record_batch([buckets, *packed], ["bucket", "hashes", "counts"])


def _count_sequences(
    batches: Batches,
    max_terms: int,
    frequent: Broadcast[np.ndarray] | None,
    n_buckets: int,
) -> Batches:
    for _, sequences in _blocks(batches):
        for length in range(1, max_terms + 1):
            positions = (
                sequences.places(frequent.value, length) if length > 1 else slice(None)
            )
            ngrams = (
                sequences.spell(positions, length) if length > 1 else sequences.terms
            ).dictionary_encode()
            indices, bucket_ids = ngrams.indices.to_numpy(), np.empty(
                len(ngrams.dictionary), np.int32
            )
            bucket_ids[indices] = _assign_buckets(
                sequences.hashes(length)[positions], n_buckets
            )
            order = np.argsort(ragged.downcast(bucket_ids), kind="stable")
            buckets, sizes = np.unique(bucket_ids, return_counts=True)
            list_columns = (
                ragged.to_list_array(values.take(order), sizes)
                for values in (ngrams.dictionary, np.bincount(indices))
            )
            yield pa.record_batch(
                [buckets, *list_columns], ["bucket", "phrases", "counts"]
            )


def _find_candidate_phrases(
    sequences: TermSequences, bloom_filter: np.ndarray, max_terms: int
) -> tuple[np.ndarray, pa.StringArray]:
    """Return the start positions and text of the n-grams that pass the Bloom filter."""
    starts = {
        length: sequences.places(bloom_filter, length)
        for length in range(2, max_terms + 1)
    }
    ngrams = [
        sequences.spell(positions, length) for length, positions in starts.items()
    ]
    return np.concatenate([*starts.values()]), pa.concat_arrays(ngrams)


def _merge_phrase_batches(
    batches: Batches, phrases: pa.Table, bloom_filter: np.ndarray, rules: PhraseRules
) -> Batches:
    for batch, sequences in _blocks(batches):
        positions, ngrams = _find_candidate_phrases(
            sequences, bloom_filter, rules.max_terms
        )
        # Build the hash table on the block's distinct candidates, which are far fewer than the phrases.
        candidates = ngrams.dictionary_encode()
        matches = pc.index_in(phrases["phrase"], candidates.dictionary)
        phrase_indices = np.full(len(candidates.dictionary), -1)
        phrase_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy()
        )
        phrase_indices = phrase_indices[candidates.indices.to_numpy()]
        scores = (
            phrases["scores"].take(phrase_indices[phrase_indices >= 0]).combine_chunks()
        )
        yield _build_merged_batch(
            batch["doc_id"],
            sequences,
            positions[phrase_indices >= 0],
            scores,
            rules.threshold,
        )


def _build_merged_batch(
    doc_ids: pa.Array,
    sequences: TermSequences,
    positions: np.ndarray,
    scores: pa.ListArray,
    threshold: float,
) -> pa.RecordBatch:
    flat_scores, n_splits = ragged.from_arrow(scores)
    is_unit_start = find_unit_starts(
        sequences.lengths, positions, n_splits, flat_scores, threshold
    )
    unit_lengths = np.diff(np.flatnonzero(is_unit_start), append=len(is_unit_start))
    doc_indices = ragged.parent_indices(sequences.lengths)[is_unit_start]
    units = pc.binary_join(ragged.to_list_array(sequences.terms, unit_lengths), " ")
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "units": ragged.to_list_array(
                units, np.bincount(doc_indices, minlength=len(doc_ids))
            ),
            "n_phrases": np.bincount(
                doc_indices[unit_lengths > 1], minlength=len(doc_ids)
            ).astype(np.int32),
        }
    )
