"""Queries for each preprocessing step, from raw text to terms, vocabularies and training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import (
    corpus,
    corpus_stats,
    phrases,
    terms,
    vocabulary,
    word_splitting,
)
from topicloom.operators.lexicon import Lexicon, lexicon_from_corpus
from topicloom.operators.ranking import number_rows
from topicloom.runtime.storage import checkpoint
from topicloom.sources.tables import read_lexicon, read_motion_texts, read_table

COVERAGE_SIZES = (1_000, 5_000, 10_000, 20_000)


def _read_motions_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lexicon]:
    return read_motion_texts(spark, data_dir), read_lexicon(spark, data_dir)


def tokenize_motions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each motion into lowercase tokens, without filtering."""
    return terms.tokenize(read_motion_texts(spark, data_dir))


def lemma_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the noun lemma and count of each token that passes the stop word and length filters."""
    return terms.token_counts(*_read_motions_and_lexicon(spark, data_dir)).selectExpr(
        "token", "term AS lemma", "n"
    )


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per retained token, with its position and lemma."""
    return terms.occurrences(*_read_motions_and_lexicon(spark, data_dir))


def corpus_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of every term, including rare terms excluded from the vocabulary."""
    return terms.term_counts(*_read_motions_and_lexicon(spark, data_dir))


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the general and domain stop word lists and report how much text each entry removes."""
    return terms.stop_word_hits(
        read_motion_texts(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stop words: terms found in 20% of all motions, and stop words reintroduced by lemmatization."""
    return terms.stop_word_candidates(*_read_motions_and_lexicon(spark, data_dir))


def motion_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights for each motion's top terms, normalized by its highest term count."""
    return terms.document_cloud_weights(*_read_motions_and_lexicon(spark, data_dir))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of the 5,000 most frequent terms, with their term and document frequencies."""
    return vocabulary.vocabulary_from_counts(
        terms.term_frequencies(*_read_motions_and_lexicon(spark, data_dir))
    ).entries


def vocabulary_without_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary without lexicon tables, using the built-in stop words and nouns from the corpus."""
    motions_df = read_motion_texts(spark, data_dir)
    return vocabulary.build_vocabulary(
        motions_df, lexicon_from_corpus(motions_df)
    ).entries


def repaired_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary after splitting fused words, so that their parts are counted as separate words."""
    motions_df, lexicon = _read_motions_and_lexicon(spark, data_dir)
    return vocabulary.build_vocabulary(
        word_splitting.repair_texts(motions_df), lexicon
    ).entries


def significant_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases in the ``documents`` table that occur far more often than chance, with counts and scores."""
    sequences_df = phrases.term_sequences(
        read_table(spark, data_dir, "documents"), read_lexicon(spark, data_dir)
    )
    return phrases.learn_phrases(sequences_df).selectExpr(
        "phrase", "n_terms", "n", "array_max(scores) AS score"
    )


def merge_significant_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge significant phrases into single terms in each row of the ``documents`` table."""
    return phrases.phrased_documents(
        read_table(spark, data_dir, "documents"), read_lexicon(spark, data_dir)
    )


def most_and_least_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent and 20 least frequent vocabulary terms."""
    return vocabulary.vocabulary_head_and_tail(
        vocabulary.build_vocabulary(*_read_motions_and_lexicon(spark, data_dir))
    )


def vocabulary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one vocabulary per language in the ``documents`` table, without splitting words at accented letters."""
    return vocabulary.vocabulary_per_group(
        read_table(spark, data_dir, "documents"), "lang"
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus coverage for four vocabulary sizes, to help choose one before training."""
    return corpus_stats.coverage(
        *_read_motions_and_lexicon(spark, data_dir), COVERAGE_SIZES
    )


def corpus_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model dimensions and how much text each preprocessing stage retains."""
    return corpus_stats.dimensions(
        *_read_motions_and_lexicon(spark, data_dir)
    ).withColumnRenamed("n_texts", "n_motions")


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each motion as a list of term IDs, the input format of the Gibbs sampler."""
    motions_df, lexicon = _read_motions_and_lexicon(spark, data_dir)
    return vocabulary.bag_of_words(
        motions_df, vocabulary.build_vocabulary(motions_df, lexicon).codebook(lexicon)
    )


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each motion as a sparse vector of raw term counts."""
    motions_df, lexicon = _read_motions_and_lexicon(spark, data_dir)
    vocab_entries = vocabulary.build_vocabulary(motions_df, lexicon).fetch()
    vectors_df = vocabulary.count_vectors(
        vocabulary.bag_of_words(motions_df, lexicon.codebook(vocab_entries))
    )
    return vectors_df.selectExpr(
        "doc_id", f"{vocab_entries.num_rows} AS vocab_size", "term_ids", "counts"
    )


def motion_term_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the vocabulary terms present in each motion, for computing document frequencies."""
    return vocabulary.term_presence(bag_of_words(spark, data_dir))


def renumber_nonempty_motions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to motions that are non-empty after preprocessing, alongside their original IDs."""
    nonempty_df = checkpoint(bag_of_words(spark, data_dir).select("doc_id", "n_tokens"))
    return number_rows(nonempty_df, ["doc_id"], "new_id").select(
        "doc_id", "new_id", "n_tokens"
    )


def gibbs_trial_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trial Gibbs training set from the first 3,000 motions that are non-empty after preprocessing."""
    return corpus.first_documents(bag_of_words(spark, data_dir))


def em_trial_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trial EM training set: term counts of the first 4,500 motions, excluding any left empty."""
    motions_df, lexicon = _read_motions_and_lexicon(spark, data_dir)
    subset_df = corpus.within_first_documents(motions_df, motions_df)
    bow_df = vocabulary.bag_of_words(
        subset_df, vocabulary.build_vocabulary(motions_df, lexicon).codebook(lexicon)
    )
    return vocabulary.term_cells(vocabulary.count_vectors(bow_df))


def first_motion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first motion at each preprocessing stage: text, terms and term IDs."""
    motions_df, lexicon = _read_motions_and_lexicon(spark, data_dir)
    vocab = vocabulary.build_vocabulary(motions_df, lexicon)
    return corpus.preprocessing_stages(
        checkpoint(corpus.first_documents(motions_df, 1)), lexicon, vocab
    )


def last_motion_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the motion whose text sorts last, as a spot check on the corpus."""
    return corpus.greatest_texts(read_motion_texts(spark, data_dir))
