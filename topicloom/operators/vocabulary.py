"""Build a model's vocabulary and encode documents as term ids."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from topicloom.functions.arrays import collect_ordered, run_length_encode
from topicloom.functions.text import ANY_LETTER, words
from topicloom.operators.lexicon import MIN_TOKEN_LENGTH, Codebook, Lexicon
from topicloom.operators.ranking import first_rows, top_per_group
from topicloom.operators.terms import DerivedColumn, recode, term_counts, tokenize
from topicloom.runtime.sizing import (
    BROADCAST_ROWS,
    skew_safe_join,
    repartition_if_small,
)

VOCABULARY_SIZE = 5_000


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A ``(term_id, term, ...)`` table with unique ids and terms. ``is_small`` marks it as safe to broadcast."""

    entries: DataFrame
    is_small: bool

    @classmethod
    def from_arrow(cls, spark: SparkSession, entries: pa.Table) -> Vocabulary:
        """Create a vocabulary from an Arrow table on the driver."""
        return cls(spark.createDataFrame(entries), entries.num_rows <= BROADCAST_ROWS)

    def fetch(self) -> pa.Table:
        """Collect the entries to the driver, sorted by ``term_id``. Raises ``ValueError`` unless ``is_small``."""
        if not self.is_small:
            raise ValueError(
                f"A vocabulary of over {BROADCAST_ROWS:,} terms is too large for a model"
            )
        return self.entries.toArrow().sort_by("term_id")

    def codebook(self, lexicon: Lexicon) -> Codebook:
        """Build a codebook that maps each token to the vocabulary entry for its lemma."""
        return (
            lexicon.codebook(self.fetch())
            if self.is_small
            else Codebook(lexicon.spellings(self.entries), False)
        )

    def encode(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``term_id`` of each row's ``term``. By default, out-of-vocabulary rows are dropped."""
        return self._join(df, "term", how)

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the ``term`` of each row's ``term_id``."""
        return self._join(df, "term_id", "inner")

    def _join(self, df: DataFrame, join_key: str, how: str) -> DataFrame:
        return skew_safe_join(
            df,
            self.entries.select("term_id", "term"),
            join_key,
            how,
            broadcast=self.is_small,
        )


def vocabulary_from_counts(
    counts: DataFrame, size: int = VOCABULARY_SIZE
) -> Vocabulary:
    """Select the top ``size`` ``(term, n, ...)`` rows by ``n``, ties alphabetical, and add a zero-based ``term_id``."""
    return Vocabulary(
        first_rows(counts, ["-n", "term"], size, "term_id"), size <= BROADCAST_ROWS
    )


def build_vocabulary(
    corpus: DataFrame, lexicon: Lexicon, size: int = VOCABULARY_SIZE
) -> Vocabulary:
    """Build a vocabulary of ``(term_id, term, n)`` entries from the most frequent terms in the corpus."""
    return vocabulary_from_counts(term_counts(corpus, lexicon), size)


def vocabulary_head_and_tail(vocabulary: Vocabulary, count: int = 20) -> DataFrame:
    """Return the first and last ``count`` entries by ``term_id``, with ``side`` set to 'head' or 'tail'."""
    head_tail_sql = f"map('head', slice(entries, 1, {count}), 'tail', slice(reverse(entries), 1, {count}))"
    return (
        vocabulary.entries.agg(collect_ordered("struct(*)", "term_id").alias("entries"))
        .selectExpr(f"explode({head_tail_sql}) AS (side, entries)")
        .selectExpr("side", "inline(entries)")
    )


def vocabulary_per_group(
    corpus: DataFrame, group_col: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return ``(group_col, term_id, term, n)`` for each group's most frequent words in any script, unlemmatized."""
    texts = repartition_if_small(corpus.select("doc_id", "text", group_col), "doc_id")
    tokens = texts.select(
        group_col, explode(words("text", MIN_TOKEN_LENGTH, ANY_LETTER)).alias("term")
    )
    counts = tokens.groupBy(group_col, "term").agg(expr("count(*) AS n"))
    ranked = top_per_group(counts, group_col, "n DESC, term", size)
    return ranked.select(group_col, expr("rank - 1 AS term_id"), "term", "n")


def bag_of_words(
    corpus: DataFrame, codebook: Codebook, derived: DerivedColumn | None = None
) -> DataFrame:
    """Replace ``text`` with ``term_ids``, preserving order and duplicates, and add their count as ``n_tokens``.

    Documents with no vocabulary terms are dropped. Each bag is bounded by the size of its source text.
    """
    bags = recode(
        tokenize(corpus, MIN_TOKEN_LENGTH),
        codebook,
        "term_id",
        "term_ids",
        derived=derived,
    )
    return bags.withColumn("n_tokens", F.size("term_ids"))


def count_vectors(bags: DataFrame) -> DataFrame:
    """Convert each bag to a sparse count vector of sorted, distinct ``term_ids`` and their ``counts``."""
    return run_length_encode(bags.drop("n_tokens"), "term_ids")


def term_cells(vectors: DataFrame) -> DataFrame:
    """Explode ``count_vectors`` into sparse matrix entries: one row per document and ``term_id``, with count ``n``."""
    cells_sql = (
        "inline(arrays_zip(term_ids, CAST(counts AS array<bigint>))) AS (term_id, n)"
    )
    return vectors.selectExpr("* EXCEPT (term_ids, counts)", cells_sql)


def term_presence(bags: DataFrame) -> DataFrame:
    """Return ``(doc_id, term_id)`` for each distinct term in each bag."""
    return bags.selectExpr("doc_id", "explode(array_distinct(term_ids)) AS term_id")
