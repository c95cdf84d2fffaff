"""Measure how far each source's term distribution diverges from the other sources in the same language.

Texts are first deduplicated within each language, keeping a copy count per source, so each text is
shuffled and tokenized once however often it was crawled. Term counts are weighted by the copy counts.

Two sources are compared by a chi-square distance between their smoothed term shares, in exact integer
arithmetic. Only terms common to both are enumerated; the contribution of all others has a closed form.

Terms are runs of letters and non-ASCII characters, after lowercasing A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    lit,
    sha2,
    struct,
    unhex,
)

from topicloom.kernels import ragged
from topicloom.llm.frames import Fields, map_blocks, sanitize_text
from topicloom.llm.kernels.words import split_words
from topicloom.operators.ranking import top_per_group
from topicloom.runtime.sizing import fits_broadcast, skew_safe_join
from topicloom.runtime.storage import ScratchWorkspace, checkpoint

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Term shares are stored as fixed-point integers with this denominator.
FIXED_POINT_SCALE = 1_000_000_000

_LETTER_BYTES = bytes(byte >= 0x80 or bytes([byte]).isalpha() for byte in range(256))
_TERM_COUNTS_SCHEMA = "lang string, source string, term string, n bigint, n_docs bigint"
_CELLS_PER_SUM = 2_000_000
_ROWS_PER_BATCH = 100_000


def audit_sources(
    documents: DataFrame,
    *,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Return ``(lang, source, part, item, value, rank)`` for each language and source in ``(text, lang, source)``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its documents. For a
    source, or the whole language, a term with n of the N in-vocabulary occurrences has the share
    ``p = 1 + FIXED_POINT_SCALE * (n + 1) div (N + V)``. Against another share q, it contributes ``(p - q)^2 div q``.

    - part ``pair``: ``item`` is each other source, and ``value`` the distance to it, summed over the vocabulary
    - part ``term``: the ``top_terms`` terms in the source that are most overrepresented relative to its language

    Ranks start at 1 in descending order of value, with ties broken by the item's UTF-8 bytes. A null text,
    language or source is treated as the empty string. A source whose texts are all empty is still compared.
    Duplicate rows each count, texts are never truncated, other columns are ignored, and empty input produces no rows.
    """
    with ScratchWorkspace(documents.sparkSession, "divergence") as workspace:
        term_counts = workspace.save(
            _filter_by_doc_frequency(
                weighted_term_counts(collapse_copies(documents)), min_documents
            )
        )
        group_stats = workspace.save(_compute_group_stats(documents, term_counts))
        use_broadcast = fits_broadcast(group_stats)
        shares = skew_safe_join(
            term_counts,
            group_stats.drop("lang"),
            "group",
            "inner",
            broadcast=use_broadcast,
        )
        shares = shares.withColumn("p", expr(_scaled_share_sql("n", "mass")))
        return checkpoint(
            _compute_source_distances(shares, group_stats, use_broadcast).unionByName(
                _top_overrepresented_terms(shares, top_terms)
            )
        )


def collapse_copies(documents: DataFrame) -> DataFrame:
    """Deduplicate texts within each language into ``(lang, text, copies)``, where ``copies`` lists ``(source, n)``.

    Duplicates are combined map-side, so each task shuffles even the most duplicated text only once.
    """
    rows = documents.select(*_label_columns(), sanitize_text()).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    texts = rows.groupBy("digest", "lang").agg(first("text").alias("text"))
    source_counts = rows.groupBy("digest", "lang", "source").agg(count("*").alias("n"))
    copies = source_counts.groupBy("digest", "lang").agg(
        collect_list(struct("source", "n")).alias("copies")
    )
    return texts.join(copies.hint("shuffle_hash"), ["digest", "lang"]).drop("digest")


def weighted_term_counts(deduplicated: DataFrame) -> DataFrame:
    """Return term and document frequencies as ``(lang, source, term, n, n_docs)``, weighted by copy count."""

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        pending: list[pa.Table] = []
        for block in blocks:
            pending.append(_count_block_terms(block))
            if sum(map(len, pending)) >= _CELLS_PER_SUM:
                yield from _aggregate_counts(pending)
                pending = []
        if pending:
            yield from _aggregate_counts(pending)

    # Each task pre-aggregates its counts, so even the most frequent term has few rows to shuffle.
    partial_counts = map_blocks(
        deduplicated, count_partition, _TERM_COUNTS_SCHEMA
    ).repartition("term", "lang")
    return partial_counts.groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    )


def _label_columns() -> list:
    return [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("lang", "source")
    ]


def _count_block_terms(block: pa.RecordBatch) -> pa.Table:
    """Return one row of counts per text, distinct term and source, with dictionary-encoded strings."""
    words = split_words(block["text"], _LETTER_BYTES, fold_case=True)
    doc_term_keys, term_freqs = np.unique(
        ragged.parent_indices(words.counts) << 32 | words.ids, return_counts=True
    )
    n_sources = pc.list_value_length(block["copies"]).to_numpy()
    repeats = n_sources[doc_term_keys >> 32]
    doc_term_keys = np.repeat(doc_term_keys, repeats)
    term_freqs = np.repeat(term_freqs, repeats)
    source_idx = ragged.start_offsets(n_sources)[doc_term_keys >> 32] + ragged.places(
        repeats
    )
    sources, n_copies = block["copies"].flatten().flatten()
    weights = n_copies.to_numpy()[source_idx]
    return pa.table(
        {
            "lang": block["lang"].dictionary_encode().take(doc_term_keys >> 32),
            "source": sources.dictionary_encode().take(source_idx),
            "term": pa.DictionaryArray.from_arrays(
                doc_term_keys.astype(np.int32), words.vocabulary
            ),
            "n": term_freqs * weights,
            "n_docs": weights,
        }
    )


def _aggregate_counts(cells: list[pa.Table]) -> Iterator[Fields]:
    key_cols = ("lang", "source", "term")
    count_cols = ("n", "n_docs")
    grouped = (
        pa.concat_tables(cells)
        .unify_dictionaries()
        .group_by(key_cols, use_threads=False)
    )
    totals = grouped.aggregate([(name, "sum") for name in count_cols])
    for batch in totals.to_batches(_ROWS_PER_BATCH):
        yield {name: batch[name].dictionary_decode() for name in key_cols} | {
            name: batch[f"{name}_sum"] for name in count_cols
        }


def _filter_by_doc_frequency(counts: DataFrame, min_documents: int) -> DataFrame:
    """Return ``(group, term, n, lang_n, leads)`` for terms in at least ``min_documents`` documents of a language.

    ``leads`` is true for exactly one row per term and language.
    """
    term_window = "OVER (PARTITION BY term, lang)"
    term_counts = counts.selectExpr(
        "struct(lang, source) AS group",
        "term",
        "n",
        f"sum(n) {term_window} AS lang_n",
        f"sum(n_docs) {term_window} AS lang_docs",
        f"source = min(source) {term_window} AS leads",
    )
    return term_counts.filter(col("lang_docs") >= min_documents).drop("lang_docs")


def _compute_group_stats(documents: DataFrame, cells: DataFrame) -> DataFrame:
    """Return ``(id, group, lang, n_terms, mass, lang_mass, absent)`` for each language and source.

    ``n_terms`` is V, ``mass`` and ``lang_mass`` are N + V for the source and its language, and ``absent``
    is the smoothed share of a term that does not occur in the source.
    """
    zero_counts = documents.select(
        struct(*_label_columns()).alias("group"),
        lit(0).alias("n"),
        lit(False).alias("leads"),
    )
    totals = (
        cells.select(*zero_counts.columns)
        .union(zero_counts)
        .groupBy("group.lang", "group.source")
    )
    totals = totals.agg(F.sum("n").alias("n"), count_if("leads").alias("led"))
    return (
        totals.selectExpr("*", "sum(led) OVER (PARTITION BY lang) AS n_terms")
        .selectExpr(
            "*",
            "n + n_terms AS mass",
            "sum(n) OVER (PARTITION BY lang) + n_terms AS lang_mass",
        )
        .selectExpr(
            "monotonically_increasing_id() AS id",
            "struct(lang, source) AS group",
            "lang",
            "n_terms",
            "mass",
            "lang_mass",
            f"{_scaled_share_sql('0', 'greatest(mass, 1)')} AS absent",
        )
    )


def _scaled_share_sql(n: str, denominator: str) -> str:
    """Build the SQL for a smoothed share. Uses decimal, as the product overflows bigint at about nine billion occurrences."""
    return (
        f"1 + CAST({n} + 1 AS decimal(20, 0)) * {FIXED_POINT_SCALE} div {denominator}"
    )


def _chi_square_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _top_overrepresented_terms(shares: DataFrame, top_terms: int) -> DataFrame:
    overrepresented = shares.withColumn(
        "q", expr(_scaled_share_sql("lang_n", "lang_mass"))
    ).filter("p > q")
    scored = overrepresented.selectExpr(
        "id",
        "group.*",
        "'term' AS part",
        "term AS item",
        f"{_chi_square_sql('p', 'q')} AS value",
    )
    return top_per_group(scored, "id", "value DESC, item", top_terms).drop("id")


def _compute_source_distances(
    shares: DataFrame, group_stats: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Compute pairwise distances from a baseline where all terms are absent, plus corrections for observed terms."""
    other_sources = group_stats.selectExpr(
        "lang", "id AS other", "group.source AS item", "absent AS other_absent"
    )

    def join_other_sources(df: DataFrame) -> DataFrame:
        return skew_safe_join(
            df, other_sources, "lang", "inner", broadcast=use_broadcast
        ).filter("id != other")

    # Group by share: equal shares give equal corrections, and N occurrences have at most sqrt(2N) distinct shares.
    share_counts = shares.groupBy("id", "group.lang", "absent", "p").agg(
        count("*").alias("terms")
    )
    forward_delta = f"terms * ({_chi_square_sql('p', 'other_absent')} - {_chi_square_sql('absent', 'other_absent')})"
    reverse_delta = f"terms * ({_chi_square_sql('other_absent', 'p')} - {_chi_square_sql('other_absent', 'absent')})"
    one_sided = join_other_sources(share_counts).selectExpr(
        f"stack(2, id, other, {forward_delta}, other, id, {reverse_delta})"
    )
    corrections = (
        _shared_term_corrections(shares)
        .union(one_sided)
        .groupBy("id", "other")
        .agg(F.sum("change").alias("change"))
    )

    value_expr = f"n_terms * {_chi_square_sql('absent', 'other_absent')} + coalesce(change, 0) AS value"
    pairs = join_other_sources(group_stats).join(corrections, ["id", "other"], "left")
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return pairs.selectExpr("group.*", "'pair' AS part", "item", value_expr).selectExpr(
        "*", rank_expr
    )


def _shared_term_corrections(shares: DataFrame) -> DataFrame:
    """Return ``(id, other, change)`` for shared terms, which the one-sided corrections treat as unique to each source."""
    sources_by_term = shares.groupBy("term", "group.lang").agg(
        collect_list(struct("id", "p", "absent")).alias("users")
    )
    change_expr = (
        f"{_chi_square_sql('a.p', 'b.p')} - {_chi_square_sql('a.p', 'b.absent')} "
        f"- {_chi_square_sql('a.absent', 'b.p')} + {_chi_square_sql('a.absent', 'b.absent')}"
    )
    pairs = sources_by_term.selectExpr("users", "explode(users) AS a").selectExpr(
        "a", "explode(users) AS b"
    )
    return pairs.filter("a.id != b.id").selectExpr(
        "a.id", "b.id AS other", f"{change_expr} AS change"
    )
