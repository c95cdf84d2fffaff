"""Running counts over a stream of motions. No watermark is set, so late data is always counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from topicloom.functions.dates import utc_month_start
from topicloom.operators.coherence import count_shared_documents, umass
from topicloom.operators.lexicon import Lexicon
from topicloom.operators.ranking import top_per_group
from topicloom.operators.terms import coded_occurrences, term_frequencies
from topicloom.operators.vocabulary import VOCABULARY_SIZE, vocabulary_from_counts
from topicloom.operators.word_lists import WordLists
from topicloom.streaming.state import CountingJob, SnapshotTable, StreamJob

_FREQUENCIES_SCHEMA = "term string, n bigint, n_docs bigint"


class LiveVocabulary(CountingJob):
    """Counts all terms, including out-of-vocabulary ones, and publishes the vocabulary after each batch."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        lexicon: Lexicon,
        size: int = VOCABULARY_SIZE,
    ) -> None:
        super().__init__(spark, target, "term string", ["n", "n_docs"])
        self._lexicon = lexicon
        self._size = size
        self._dictionary = SnapshotTable(
            spark, f"{target}/dictionary", f"term_id int, {_FREQUENCIES_SCHEMA}"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.append(batch_id, term_frequencies(batch_df, self._lexicon))

    def publish(self, updated_df: DataFrame, batch_id: int) -> None:
        candidates_df = _select_top_candidates(
            updated_df, self._dictionary.read(), "term"
        )
        self._dictionary.publish(
            batch_id, vocabulary_from_counts(candidates_df, self._size).entries
        )

    def result(self) -> DataFrame:
        """Return ``(term_id, term, n, n_docs)`` for each vocabulary entry."""
        return self._dictionary.read()


class MonthlyTopTerms(CountingJob):
    """Counts all terms by month and publishes each month's top terms after each batch."""

    def __init__(
        self, spark: SparkSession, target: str, lexicon: Lexicon, top_n: int = 10
    ) -> None:
        super().__init__(
            spark, target, "month_start date, term string", ["n", "n_docs"]
        )
        self._lexicon = lexicon
        self._count = top_n
        self._leaders = SnapshotTable(
            spark,
            f"{target}/top_terms",
            f"month_start date, rank int, {_FREQUENCIES_SCHEMA}",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.filter("tabled_at IS NOT NULL").withColumn(
            "month_start", utc_month_start("tabled_at")
        )
        self.changes.append(
            batch_id, term_frequencies(dated_df, self._lexicon, ["month_start"])
        )

    def publish(self, updated_df: DataFrame, batch_id: int) -> None:
        candidates_df = _select_top_candidates(
            updated_df, self._leaders.read(), "month_start", "term"
        )
        self._leaders.publish(
            batch_id,
            top_per_group(candidates_df, "month_start", "n DESC, term", self._count),
        )

    def result(self) -> DataFrame:
        """Return ``(month_start, rank, term, n, n_docs)`` for each month's top terms."""
        return self._leaders.read()


def _select_top_candidates(
    updated_df: DataFrame, previous_top_df: DataFrame, *keys: str
) -> DataFrame:
    """Merge the previous top N with the updated keys. Counts only increase, so these contain the new top N."""
    combined_df = updated_df.union(previous_top_df.select(*updated_df.columns))
    return combined_df.groupBy(*keys).agg(
        expr("max(n) AS n"), expr("max(n_docs) AS n_docs")
    )


def _merge_counts(table: SnapshotTable, batch_id: int, counts_df: DataFrame) -> None:
    """Add a batch's counts to the ``n`` column of a snapshot table whose size is independent of the corpus."""
    grouped = table.read().unionByName(counts_df).groupBy(counts_df.drop("n").columns)
    table.publish(batch_id, grouped.agg(expr("sum(n) AS n")))


class CoherenceMonitor(StreamJob):
    """After each batch, publishes the UMass coherence of fixed word lists over all motions received so far."""

    def __init__(
        self, spark: SparkSession, target: str, lexicon: Lexicon, word_lists: WordLists
    ) -> None:
        super().__init__(spark, target)
        self._codebook = word_lists.codebook(lexicon)
        self._lists = word_lists
        self._pairs = SnapshotTable(
            spark, f"{target}/pairs", "list_id bigint, rank_a int, rank_b int, n bigint"
        )
        self._received = SnapshotTable(spark, f"{target}/received", "n bigint")
        self._scores = SnapshotTable(
            spark,
            f"{target}/scores",
            "list_id bigint, n_motions bigint, n_pairs int, coherence double",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        terms_df = coded_occurrences(batch_df.select("doc_id", "text"), self._codebook)
        _merge_counts(
            self._pairs, batch_id, count_shared_documents(terms_df, self._lists)
        )
        _merge_counts(self._received, batch_id, batch_df.selectExpr("count(*) AS n"))
        self._scores.publish(batch_id, self._current_scores())

    def _current_scores(self) -> DataFrame:
        motion_count = self._received.read().selectExpr("coalesce(sum(n), 0)").scalar()
        scores_df = umass(self._pairs.read(), self._lists)
        return scores_df.select(
            "list_id", motion_count.alias("n_motions"), "n_pairs", "coherence"
        )

    def result(self) -> DataFrame:
        """Return ``(list_id, n_motions, n_pairs, coherence)`` for each list, with zeros before the first batch."""
        return (
            self._scores.read()
            if self._scores.latest_batch() >= 0
            else self._current_scores()
        )
