"""Ranked word lists, such as the top terms of topics or candidate lists supplied by analysts."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from topicloom.operators.lexicon import Codebook, Lexicon
from topicloom.runtime.sizing import skew_safe_join

_CLEANED_WORDS_SQL = "coalesce(array_distinct(array_compact(words)), array())"


@dataclass(frozen=True, eq=False)
class WordLists:
    """A ``(list_id, words)`` table. ``is_small`` marks it as safe to broadcast.

    Null words are ignored, and duplicates keep their first occurrence. Words may be terms or term ids,
    as long as the occurrences they are joined to have the same type.
    """

    table: DataFrame
    is_small: bool

    def cleaned(self) -> DataFrame:
        """Return the table with nulls and duplicates removed from ``words``. Null lists become empty arrays."""
        return self.table.withColumn("words", expr(_CLEANED_WORDS_SQL))

    def ranked(self) -> DataFrame:
        """Return ``(list_id, rank, term)`` for each word in each list."""
        exploded = self.table.selectExpr(
            "list_id", f"posexplode({_CLEANED_WORDS_SQL}) AS (place, term)"
        )
        return exploded.selectExpr("list_id", "place + 1 AS rank", "term")

    def pairs(self) -> DataFrame:
        """Explode ``words`` into one ``(rank_a, rank_b, word_a, word_b)`` row per pair, with ``rank_a < rank_b``."""
        return (
            self.cleaned()
            .selectExpr("*", "posexplode(words) AS (before, word_a)")
            .selectExpr(
                "*",
                "posexplode(slice(words, before + 2, size(words))) AS (gap, word_b)",
            )
            .selectExpr(
                "* EXCEPT (words, before, gap, word_a, word_b)",
                "before + 1 AS rank_a",
                "before + gap + 2 AS rank_b",
                "word_a",
                "word_b",
            )
        )

    def summarize(self, scores: DataFrame, agg_expr: str) -> DataFrame:
        """Aggregate ``(list_id, score)`` rows into ``n_pairs`` and the SQL ``agg_expr``, keeping lists with no scores."""
        padded = scores.unionByName(
            self.table.select("list_id"), allowMissingColumns=True
        )
        return padded.groupBy("list_id").agg(
            expr("int(count(score)) AS n_pairs"), expr(agg_expr)
        )

    def keep_listed(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``term`` is in any list."""
        return skew_safe_join(
            df, self.ranked().select("term"), "term", "semi", broadcast=self.is_small
        )

    def codebook(self, lexicon: Lexicon) -> Codebook:
        """Build a codebook restricted to the terms in these lists."""
        terms = self.ranked().select("term")
        if self.is_small:
            return lexicon.codebook(
                pa.table({"term": terms.toArrow()["term"].unique()})
            )
        return Codebook(lexicon.spellings(terms.distinct()), False)

    def match(self, df: DataFrame) -> DataFrame:
        """Join each row to every list that contains its ``term``, adding ``list_id`` and ``rank``."""
        return skew_safe_join(
            df, self.ranked(), "term", "inner", broadcast=self.is_small
        )
