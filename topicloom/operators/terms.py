"""Convert text to terms: tokenize, remove short tokens and stop words, and lemmatize.

A corpus is ``(doc_id, text, ...)`` with a unique ``doc_id``. Additional columns are passed through.
Because ``doc_id`` is unique, each group by ``doc_id`` is bounded by the size of a single text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct
from pyspark.sql.types import ArrayType, DataType

from topicloom.functions.arrays import collect_ordered, run_length_encode
from topicloom.functions.text import words
from topicloom.kernels import ragged
from topicloom.kernels.counting import partial_counts
from topicloom.kernels.sequences import tokenize_letters
from topicloom.operators.lexicon import MIN_TOKEN_LENGTH, Codebook, Lexicon
from topicloom.runtime.iteration import Batches
from topicloom.runtime.sizing import (
    fits_broadcast,
    limit_arrow_batch_size,
    skew_safe_join,
    bloom_prefilter,
    repartition_if_small,
)
from topicloom.runtime.storage import checkpoint

COUNTED_BYTES = 1 << 20


def tokenize(corpus: DataFrame, min_length: int = 1) -> DataFrame:
    """Replace ``text`` with ``tokens``, an array of its lowercase words. Null text produces null."""
    return (
        repartition_if_small(corpus, "doc_id")
        .withColumn("tokens", words("text", min_length))
        .drop("text")
    )


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per ``(pos, token)``."""
    # A non-outer explode makes Spark infer a non-empty filter, which would tokenize each text again.
    exploded = documents.selectExpr(
        "* EXCEPT (tokens)", "posexplode_outer(tokens) AS (pos, token)"
    )
    return exploded.filter("pos IS NOT NULL")


def tokenize_and_filter(corpus: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with a non-null ``tokens`` array, excluding short tokens and stop words."""
    documents = tokenize(corpus, MIN_TOKEN_LENGTH)
    if lexicon.inline_stop_words is not None:
        # Only alphabetic stop words can match a token, and they need no SQL escaping.
        in_list = "', '".join(
            sorted(word for word in lexicon.inline_stop_words if word.isalpha())
        )
        return documents.withColumn(
            "tokens",
            expr(f"filter(coalesce(tokens, array()), t -> t NOT IN ('{in_list}'))"),
        )
    stop_table = lexicon.stop_words.select(col("word").alias("token"))
    filtered = skew_safe_join(
        explode_tokens(documents.select("doc_id", "tokens")),
        stop_table,
        "token",
        "anti",
        broadcast=False,
    )
    regrouped = filtered.groupBy("doc_id").agg(
        collect_ordered("token", "pos").alias("tokens")
    )
    rejoined = documents.drop("tokens").join(regrouped, "doc_id", "left")
    return rejoined.withColumn("tokens", expr("coalesce(tokens, array())"))


def occurrences(corpus: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per retained ``token``, with a contiguous zero-based ``pos`` and its lemma as ``term``."""
    return lexicon.lemmatize(explode_tokens(tokenize_and_filter(corpus, lexicon)))


def coded_occurrences(corpus: DataFrame, codebook: Codebook) -> DataFrame:
    """Return one row per token found in the codebook, with its columns. ``pos`` preserves order but has gaps."""
    return codebook.translate(explode_tokens(tokenize(corpus, MIN_TOKEN_LENGTH)))


class DerivedColumn(NamedTuple):
    """An extra column that ``compute`` derives from the recoded arrays within the same Python worker."""

    name: str
    kind: DataType
    compute: Callable[[pa.ListArray], pa.Array]


def recode(
    documents: DataFrame,
    codebook: Codebook,
    column: str,
    name: str,
    *,
    keep_others: bool = False,
    derived: DerivedColumn | None = None,
) -> DataFrame:
    """Replace ``tokens`` with the array ``name``, mapping each token in order to its ``column`` in the codebook.

    Unmatched tokens are dropped, or passed through unchanged if ``keep_others`` is set. Documents with no
    remaining tokens are dropped. A small codebook is broadcast, so the lookup needs no shuffle. With a large
    one, each document is first joined to the entries it needs and remains a single row.
    """

    def recode_batches(
        batches: Batches, get_entries: Callable[[pa.RecordBatch], pa.Table]
    ) -> Batches:
        for batch in batches:
            tokens = batch["tokens"].flatten()
            entries = get_entries(batch)
            values = (
                entries[column]
                .take(pc.index_in(tokens, entries["token"]))
                .combine_chunks()
            )
            if keep_others:
                values = pc.coalesce(values, tokens)
            doc_indices = pc.list_parent_indices(batch["tokens"]).filter(
                values.is_valid()
            )
            offsets = np.searchsorted(doc_indices, np.arange(batch.num_rows + 1))
            recoded = batch.select(passthrough_cols).append_column(
                name, pa.ListArray.from_arrays(offsets, values.drop_null())
            )
            if len(recoded := recoded.filter(np.diff(offsets) > 0)):
                yield (
                    recoded.append_column(derived.name, derived.compute(recoded[name]))
                    if derived
                    else recoded
                )

    limit_arrow_batch_size(documents.sparkSession)
    passthrough_cols = documents.drop("tokens").columns
    schema = documents.drop("tokens").schema.add(
        name, ArrayType(codebook.table.schema[column].dataType)
    )
    if derived:
        schema.add(derived.name, derived.kind)
    if codebook.is_small:
        codebook_bc = codebook.shared
        return documents.mapInArrow(
            lambda batches: recode_batches(batches, lambda _: codebook_bc.value), schema
        )
    with_entries = _join_codebook_entries(
        documents, codebook.table.select("token", column)
    )
    return with_entries.mapInArrow(
        lambda batches: recode_batches(batches, _flatten_codebook_entries), schema
    )


def _join_codebook_entries(documents: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``_entries``: the ``lookup`` rows matching each document's distinct tokens, or null if none match."""
    tokens = explode_tokens(documents.selectExpr("doc_id AS _doc_id", "tokens"))
    tokens = tokens.select(
        "_doc_id", col("token").cast(lookup.schema["token"].dataType)
    )
    matched = skew_safe_join(
        bloom_prefilter(tokens, lookup, "token").distinct(),
        lookup,
        "token",
        "inner",
        broadcast=False,
    )
    entries = matched.groupBy("_doc_id").agg(
        collect_list(struct(*lookup.columns)).alias("_entries")
    )
    return documents.join(
        entries.hint("merge"), expr("doc_id <=> _doc_id"), "left"
    ).drop("_doc_id")


def _flatten_codebook_entries(batch: pa.RecordBatch) -> pa.Table:
    return pa.Table.from_struct_array(batch["_entries"].flatten())


def token_counts(
    corpus: DataFrame, lexicon: Lexicon, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, token, n, term)``. Tokens are counted first so that each is lemmatized only once."""
    if by or lexicon.inline_stop_words is None:
        counts = (
            explode_tokens(tokenize_and_filter(corpus, lexicon))
            .groupBy(*by, "token")
            .agg(expr("count(*) AS n"))
        )
    else:
        counts = _corpus_token_counts(corpus, lexicon.inline_stop_words)
    return lexicon.lemmatize(counts, counted=True)


def _corpus_token_counts(corpus: DataFrame, stop_words: set[str]) -> DataFrame:
    """Return ``(token, n)``, pre-aggregating over batches of raw text to avoid creating a row per occurrence."""

    def count_tokens(batches: Batches) -> Batches:
        texts = (
            batch["text"].cast(pa.string())
            for batch in ragged.split_by_text_bytes(batches, "text", COUNTED_BYTES)
        )
        stop_array = pa.array(stop_words, pa.string())
        for counts in partial_counts(
            (tokenize_letters(chunk, MIN_TOKEN_LENGTH).flatten() for chunk in texts),
            "token",
        ):
            yield counts.filter(pc.invert(pc.is_in(counts["token"], stop_array)))

    limit_arrow_batch_size(corpus.sparkSession)
    text_df = repartition_if_small(corpus, "doc_id").selectExpr(
        "coalesce(string(text), '') AS text"
    )
    return (
        text_df.mapInArrow(count_tokens, "token string, n bigint")
        .groupBy("token")
        .agg(expr("sum(n) AS n"))
    )


def term_counts(
    corpus: DataFrame, lexicon: Lexicon, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, term, n)`` with the number of occurrences of each term."""
    return (
        token_counts(corpus, lexicon, by).groupBy(*by, "term").agg(expr("sum(n) AS n"))
    )


def _term_frequencies_with_doc_totals(
    corpus: DataFrame, lexicon: Lexicon, by: Sequence[str]
) -> DataFrame:
    """Return ``term_frequencies`` plus ``leads``, which counts each document once, under its first term."""
    documents = tokenize_and_filter(corpus.select("doc_id", "text", *by), lexicon)
    # Append each document's distinct terms so that one aggregation computes both term and document frequency.
    return (
        recode(documents, lexicon.lemmas, "term", "terms", keep_others=True)
        .selectExpr("*", "size(terms) AS length")
        .selectExpr(
            *by, "length", "posexplode(terms || array_distinct(terms)) AS (place, term)"
        )
        .groupBy(*by, "term")
        .agg(
            expr("count_if(place < length) AS n"),
            expr("count_if(place >= length) AS n_docs"),
            expr("count_if(place = 0) AS leads"),
        )
    )


def term_frequencies(
    corpus: DataFrame, lexicon: Lexicon, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, term, n, n_docs)`` with each term's occurrence count and document frequency."""
    return _term_frequencies_with_doc_totals(corpus, lexicon, by).drop("leads")


def document_cloud_weights(
    corpus: DataFrame, lexicon: Lexicon, max_words: int = 5_000
) -> DataFrame:
    """Return ``(doc_id, term, n, weight)`` for each document's top terms, normalized by its highest count."""
    by_count = (
        "OVER (PARTITION BY doc_id ORDER BY n DESC, term ROWS UNBOUNDED PRECEDING)"
    )
    by_term = "PARTITION BY doc_id ORDER BY term"
    counted = run_length_encode(
        tokenize_and_filter(corpus.select("doc_id", "text"), lexicon), "tokens"
    )
    tokens = counted.selectExpr(
        "doc_id", "inline_outer(arrays_zip(tokens, counts)) AS (token, n)"
    ).filter("n > 0")
    # Merge tokens that share a lemma with a window function so that the counts are shuffled only once.
    return (
        lexicon.lemmatize(tokens)
        .selectExpr(
            "doc_id",
            "term",
            f"sum(n) OVER ({by_term} RANGE CURRENT ROW) AS n",
            f"lag(term) OVER ({by_term}) IS DISTINCT FROM term AS is_first",
        )
        .filter("is_first")
        .drop("is_first")
        .selectExpr(
            "*",
            f"row_number() {by_count} AS rank",
            f"n / first(n) {by_count} AS weight",
        )
        .filter(f"rank <= {max_words}")
        .drop("rank")
    )


def stop_word_hits(corpus: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(word, is_domain, n_tokens, n_docs)``, counting the tokens and documents each stop word matches."""
    unique_stop_words = stop_words.groupBy("word").agg(
        expr("bool_or(list_name = 'domain') AS is_domain")
    )
    # Append each document's distinct tokens so that one aggregation computes both token and document frequency.
    documents = tokenize(corpus.select("doc_id", "text")).selectExpr(
        "tokens", "size(tokens) AS length"
    )
    tokens = documents.selectExpr(
        "length", "posexplode_outer(tokens || array_distinct(tokens)) AS (place, word)"
    )
    hits = (
        skew_safe_join(
            tokens,
            stop_words.select("word"),
            "word",
            "semi",
            broadcast=fits_broadcast(stop_words),
        )
        .groupBy("word")
        .agg(
            expr("count_if(place < length) AS n_tokens"),
            expr("count_if(place >= length) AS n_docs"),
        )
    )
    return unique_stop_words.join(hits, "word", "left").fillna(
        0, ["n_tokens", "n_docs"]
    )


def stop_word_candidates(
    corpus: DataFrame, lexicon: Lexicon, min_share: float = 0.2
) -> DataFrame:
    """Return ``(term, n, n_docs, doc_share, is_stop_word)`` for candidate stop words.

    Candidates are terms that occur in at least ``min_share`` of the documents with any terms, and
    existing stop words that lemmatization reintroduces.
    """
    frequencies = checkpoint(_term_frequencies_with_doc_totals(corpus, lexicon, []))
    stop_terms = lexicon.stop_words.selectExpr(
        "word AS term", "true AS listed"
    ).distinct()
    return (
        frequencies.withColumn(
            "doc_share", col("n_docs") / frequencies.selectExpr("sum(leads)").scalar()
        )
        .join(stop_terms, "term", "left")
        .selectExpr(
            "term", "n", "n_docs", "doc_share", "listed IS NOT NULL AS is_stop_word"
        )
        .filter(f"doc_share >= {min_share}D OR is_stop_word")
    )
