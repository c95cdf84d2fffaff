"""Word lists for stop word removal and lemmatization: stop words, nouns and irregular noun forms."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    expr,
    lit,
    regexp_replace,
    when,
)

from topicloom.functions.text import words
from topicloom.runtime.sizing import (
    BROADCAST_ROWS,
    estimated_bytes,
    fits_broadcast,
    skew_safe_join,
    repartition_if_small,
)
from topicloom.runtime.storage import ScratchWorkspace, new_scratch_path

MIN_TOKEN_LENGTH = 3
MAX_INLINE_STOP_WORDS = 5_000
# Enough for a few hundred thousand words, several times the number of nouns in an English dictionary.
FETCH_BYTES = 2 << 20

# English suffix rules as (plural suffix, singular suffix) pairs.
NOUN_ENDINGS = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

# Boilerplate words that appear in nearly every parliamentary motion.
DOMAIN_STOP_WORDS = (
    "whereas",
    "regard",
    "member",
    "parliament",
    "council",
    "calls",
    "commission",
    "rights",
    "right",
    "europe",
    "european",
)

# Common plurals that no suffix rule covers, for corpora without noun tables.
IRREGULAR_NOUNS = {
    "analyses": "analysis",
    "children": "child",
    "crises": "crisis",
    "criteria": "criterion",
    "feet": "foot",
    "indices": "index",
    "knives": "knife",
    "lives": "life",
    "phenomena": "phenomenon",
    "teeth": "tooth",
    "wives": "wife",
}
# Nouns that only look like the plural of another common word.
INVARIANT_NOUNS = ("news", "means", "series", "species", "economics", "politics")
# Minimum singular-to-plural frequency ratio for lemmatizing a plural when there are no noun tables.
MIN_SINGULAR_SHARE = 0.1


@dataclass(frozen=True, eq=False)
class Codebook:
    """A lookup ``table`` keyed by ``token``, and whether it is small enough to broadcast.

    When only a subset of terms is needed, a single lookup per token combines stop word removal,
    lemmatization and vocabulary filtering.
    """

    table: DataFrame
    is_small: bool

    def translate(self, tokens: DataFrame) -> DataFrame:
        """Replace ``token`` with the lookup table's other columns, dropping unmatched rows."""
        return skew_safe_join(
            tokens, self.table, "token", "inner", broadcast=self.is_small
        ).drop("token")

    @cached_property
    def shared(self) -> Broadcast[pa.Table]:
        """The codebook as a broadcast Arrow table, cached so it is broadcast only once. Requires ``is_small``."""
        if not self.is_small:
            raise ValueError("Only a small codebook can be broadcast")
        return self.table.sparkSession.sparkContext.broadcast(
            self.table.toArrow().combine_chunks()
        )


class Lexicon:
    """Word tables of any size: ``stop_words(word)``, ``nouns(lemma)`` and ``exceptions(form, lemma)``.

    A token's candidate lemmas are the token itself plus its irregular lemmas or, if it has none, the result
    of each suffix rule. The shortest candidate that is a known noun is chosen, with ties broken alphabetically.
    """

    def __init__(
        self, stop_words: DataFrame, nouns: DataFrame, exceptions: DataFrame
    ) -> None:
        self.stop_words = stop_words
        self._nouns = nouns
        self._exceptions = exceptions
        self._spark = nouns.sparkSession

    @cached_property
    def is_small(self) -> bool:
        """Whether ``rewrites`` is small enough to broadcast. It has at most two rows per noun and one per exception."""
        return fits_broadcast(self._nouns, self._exceptions)

    @cached_property
    def inline_stop_words(self) -> set[str] | None:
        """The stop words, or ``None`` if there are too many to inline in a query plan."""
        rows = self.stop_words.select("word").take(MAX_INLINE_STOP_WORDS + 1)
        return (
            {row.word for row in rows} if len(rows) <= MAX_INLINE_STOP_WORDS else None
        )

    @cached_property
    def rewrites(self) -> DataFrame:
        """The ``(token, term)`` mapping for every possible token that differs from its lemma.

        Applying the suffix rules in reverse to the nouns makes this table independent of any corpus.
        """
        plurals_sql = ", ".join(
            f"if(endswith(lemma, '{singular}'), left(lemma, length(lemma) - {len(singular)}) || '{plural}', NULL)"
            for plural, singular in NOUN_ENDINGS
        )
        regular = (
            self._nouns.selectExpr("lemma", f"explode(array({plurals_sql})) AS token")
            .filter("token IS NOT NULL")
            .join(self._exceptions.selectExpr("form AS token"), "token", "anti")
        )
        irregular = self._exceptions.selectExpr(
            "form AS token", "explode(array(form, lemma)) AS lemma"
        )
        return (
            regular.unionByName(irregular.join(self._nouns, "lemma", "semi"))
            .groupBy("token")
            .agg(expr("min_by(lemma, struct(length(lemma), lemma)) AS term"))
            .filter("term != token")
        )

    @cached_property
    def lemmas(self) -> Codebook:
        """``rewrites`` as a codebook."""
        return Codebook(self.rewrites, self.is_small)

    def lemmatize(self, tokens: DataFrame, *, counted: bool = False) -> DataFrame:
        """Add a ``term`` column with the noun lemma of ``token``, falling back to the token itself.

        Set ``counted`` for pre-aggregated tokens, which have no hot keys and need no skew handling.
        """
        if counted and not self.is_small:
            joined = tokens.join(self.rewrites, "token", "left")
        else:
            joined = skew_safe_join(
                tokens, self.rewrites, "token", "left", broadcast=self.is_small
            )
        return joined.selectExpr(*tokens.columns, "coalesce(term, token) AS term")

    def spellings(self, terms: DataFrame) -> DataFrame:
        """Expand each row into one row per ``token`` that lemmatizes to its ``term``, excluding stop words."""
        base_forms = terms.selectExpr("*", "term AS token").join(
            self.rewrites, "token", "anti"
        )
        surface_forms = terms.join(self.rewrites, "term").unionByName(base_forms)
        return surface_forms.join(
            self.stop_words.selectExpr("word AS token"), "token", "anti"
        )

    def codebook(self, terms: pa.Table) -> Codebook:
        """Build a codebook from an Arrow table with one row per ``term``. It can be small even if the lexicon isn't."""
        surface_forms = self.spellings(self._spark.createDataFrame(terms))
        collected = surface_forms.limit(BROADCAST_ROWS + 1).toArrow()
        if collected.num_rows > BROADCAST_ROWS:
            return Codebook(surface_forms, is_small=False)
        return Codebook(self._spark.createDataFrame(collected), is_small=True)


class StoredLexicon(Lexicon):
    """A lexicon backed by stop words and a precomputed ``rewrites`` table instead of noun tables."""

    def __init__(self, stop_words: DataFrame, rewrites: DataFrame) -> None:
        self.stop_words = stop_words
        self.rewrites = rewrites
        self.is_small = fits_broadcast(rewrites)
        self._spark = rewrites.sparkSession


class InMemoryLexicon(Lexicon):
    """Small word tables collected to the driver in one job, so queries skip the stages that derive the lookups."""

    def __init__(
        self, stop_words: DataFrame, nouns: DataFrame, exceptions: DataFrame
    ) -> None:
        super().__init__(stop_words, nouns, exceptions)
        collected = (
            exceptions.selectExpr("'exception' AS kind", "form AS word", "lemma")
            .union(nouns.selectExpr("'noun'", "lemma", "NULL"))
            .union(stop_words.selectExpr("'stop'", "word", "NULL"))
            .toArrow()
        )
        kinds, entries, lemmas = (column.to_numpy() for column in collected.columns)
        is_exception = kinds == "exception"
        self._stop_list = set(entries[kinds == "stop"])
        self._lemma_of = _build_lemma_rewrites(
            set(entries[kinds == "noun"]),
            [*zip(entries[is_exception], lemmas[is_exception])],
        )

    @cached_property
    def inline_stop_words(self) -> set[str] | None:
        return (
            self._stop_list if len(self._stop_list) <= MAX_INLINE_STOP_WORDS else None
        )

    @cached_property
    def rewrites(self) -> DataFrame:
        columns = {"token": list(self._lemma_of), "term": list(self._lemma_of.values())}
        return self._spark.createDataFrame(
            pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
        )

    def codebook(self, terms: pa.Table) -> Codebook:
        term_to_row = {term: row for row, term in enumerate(terms["term"].to_pylist())}
        token_to_term = {term: term for term in term_to_row} | self._lemma_of
        tokens = [
            token
            for token, term in token_to_term.items()
            if term in term_to_row and token not in self._stop_list
        ]
        row_indices = pa.array(
            [term_to_row[token_to_term[token]] for token in tokens], pa.int64()
        )
        surface_forms = terms.take(row_indices).append_column(
            "token", pa.array(tokens, pa.string())
        )
        return Codebook(
            self._spark.createDataFrame(surface_forms),
            surface_forms.num_rows <= BROADCAST_ROWS,
        )


def _build_lemma_rewrites(
    nouns: set[str], exceptions: list[tuple[str, str]]
) -> dict[str, str]:
    """Build the equivalent of ``Lexicon.rewrites`` as a token-to-lemma dictionary."""
    token_to_lemma = {}
    # The bare "s" rule runs first so that longer matching suffixes, which give shorter lemmas, overwrite it.
    for plural, singular in NOUN_ENDINGS:
        token_to_lemma |= {
            noun.removesuffix(singular) + plural: noun
            for noun in nouns
            if noun.endswith(singular)
        }
    candidates = defaultdict(set)
    for form, lemma in exceptions:
        candidates[form] |= {form, lemma} & nouns
    for form, known_lemmas in candidates.items():
        token_to_lemma[form] = min(
            known_lemmas, key=lambda lemma: (len(lemma), lemma), default=form
        )
    return {token: lemma for token, lemma in token_to_lemma.items() if lemma != token}


def load_lexicon(
    stop_words: DataFrame, nouns: DataFrame, exceptions: DataFrame
) -> Lexicon:
    """Return an in-memory lexicon if the tables are small enough to collect, and a distributed one otherwise."""
    tables = stop_words, nouns, exceptions
    return (
        InMemoryLexicon(*tables)
        if sum(map(estimated_bytes, tables)) <= FETCH_BYTES
        else Lexicon(*tables)
    )


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's English stop words and the domain stop words as ``(word, list_name)``."""
    english = StopWordsRemover.loadDefaultStopWords("english")
    # Tokens end at an apostrophe, so "doesn't" has to be listed as "doesn".
    english = sorted({*english, *(word.removesuffix("'t") for word in english)})
    list_names = ["english"] * len(english) + ["domain"] * len(DOMAIN_STOP_WORDS)
    return spark.createDataFrame(
        pa.table({"word": [*english, *DOMAIN_STOP_WORDS], "list_name": list_names})
    )


def lexicon_from_corpus(corpus: DataFrame) -> Lexicon:
    """Derive a lexicon for a corpus without word lists, lemmatizing plurals whose singular also occurs in it.

    The singular must not be a stop word and must occur at least a tenth as often as the plural. This threshold
    scales with the corpus, which filters out typos. Words ending in "ss" are not treated as plurals.
    """
    spark = corpus.sparkSession
    stop_words = default_stop_words(spark)
    path = new_scratch_path(spark, "corpus-lemmas")
    texts = repartition_if_small(corpus.select("doc_id", "text"), "doc_id")
    tokens = texts.select(explode(words("text", MIN_TOKEN_LENGTH)).alias("token"))

    token = col("token")
    irregular = create_map(
        *(lit(word) for pair in IRREGULAR_NOUNS.items() for word in pair)
    )[token]
    regular = (
        regexp_replace(token, f"{plural}$", singular)
        for plural, singular in NOUN_ENDINGS
    )
    singulars = when(irregular.isNull(), array(*regular)).otherwise(array(irregular))
    with ScratchWorkspace(spark, "token-counts") as workspace:
        counts = tokens.groupBy("token").agg(expr("count(*) AS n"))
        counts = workspace.save(
            counts.join(stop_words.selectExpr("word AS token"), "token", "anti")
        )
        plurals = counts.filter(~token.endswith("ss") & ~token.isin(*INVARIANT_NOUNS))
        candidates = plurals.withColumn("term", explode(singulars)).filter(
            "term != token"
        )
        supported = candidates.join(counts.toDF("term", "uses"), "term").filter(
            f"uses >= {MIN_SINGULAR_SHARE} * n"
        )
        # Write to Parquet rather than checkpointing, so the broadcast decision uses the table's actual size.
        supported.groupBy("token").agg(
            expr("min_by(term, struct(length(term), term)) AS term")
        ).write.parquet(path)
    return StoredLexicon(
        stop_words, spark.read.schema("token string, term string").parquet(path)
    )
