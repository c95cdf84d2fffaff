"""Remove boilerplate lines by template, using a fixed-depth parse tree as in log mining (He et al. 2017).

Each line is routed to a leaf by its token count and then by its leading tokens. Within that leaf,
a token that is rare at its position is treated as a variable field and replaced with ``<*>``.
For example, ``Posted by alice on 2024-05-01`` has the template ``Posted by <*> on <*>``.
Lines whose template recurs across documents are dropped.

Only built-in SQL functions are used. The tree is a grouping key, so line order does not matter,
and every join on a leaf, field, line or template is salted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    first,
    floor,
    greatest,
    lit,
    median,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from topicloom.llm.frames import document_key, unwrap_rows, wrap_rows
from topicloom.runtime.sizing import salted_join, repartition_if_small
from topicloom.runtime.storage import ScratchWorkspace, checkpoint

WILDCARD = "<*>"
# Bottom-k MinHash sketch size and words per shingle for near-duplicate detection (Broder 1997).
SKETCH_SIZE, SHINGLE_WORDS = 128, 5

_TOKEN_PATTERN = r"\S+"
_WHITESPACE_CHARS = " \t\x0b\x0c\r"
# Numbers, dates, email addresses and URLs are variable fields regardless of position.
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for grouping lines into templates and classifying templates as boilerplate.

    The first ``depth`` tokens select the leaf. A line is generalised only if at least a ``similarity``
    fraction of its tokens match the leaf. A template is dropped if it occurs in at least ``min_documents``
    distinct texts. Exact copies of a document count once, since they are duplicates, not boilerplate.

    Note that if that many texts differ only in a footer, the article body itself counts as boilerplate
    and is removed from all of them. With ``keep_first``, the text with the lowest id keeps its lines.
    If ``near_copies`` is also set, so do texts whose estimated Jaccard similarity to it is at least that
    value. They stay intact for a later near-deduplication step instead of being reduced to fragments.
    """

    depth: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    keep_first: bool = False
    near_copies: float | None = None


def find_template_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return all rows with ``text`` cleaned, adding or overwriting the ``n_lines`` and ``dropped`` columns.

    ``dropped`` lists the removed lines as ``(line_no, template)``, numbered from 0. Lines are split on
    ``\\n``, and blank lines are always kept. A null text stays null and has no lines; a text with all
    its lines removed becomes empty. Duplicate rows are preserved, and null ids sort last.
    Texts and lines are never truncated, and empty input returns no rows.
    """
    marked = _mark_boilerplate_lines(documents, rules)
    n_lines = coalesce(array_size(split("row.text", "\n")), lit(0)).cast("bigint")
    return unwrap_rows(
        marked,
        text=_cleaned_text(),
        n_lines=n_lines,
        dropped=coalesce("dropped", array()),
    )


def drop_template_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and drop rows that contained only boilerplate. No columns are added."""
    cleaned = _mark_boilerplate_lines(documents, rules).withColumn(
        "cleaned", _cleaned_text()
    )
    return unwrap_rows(
        cleaned.filter(col("dropped").isNull() | col("cleaned").rlike(_TOKEN_PATTERN)),
        text=col("cleaned"),
    )


def _mark_boilerplate_lines(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the wrapped documents with a ``dropped`` column listing their boilerplate lines, or null if none."""
    with ScratchWorkspace(documents.sparkSession, "line-templates") as workspace:
        lines = _lines_in_shared_leaves(documents, rules, workspace)
        forms = lines.groupBy("form", "leaf").agg(
            first("tokens").alias("tokens"), count("*").alias("n")
        )
        forms = workspace.save(forms)
        templates = _derive_templates(
            workspace.save(_filter_candidate_forms(forms, rules)), forms, rules
        )
        parsed = workspace.save(
            salted_join(
                lines.select("identity", "line_no", "form"),
                templates,
                "form",
                "identity",
            )
        )

        sort_key = struct(col("identity.doc_id").isNull().alias("no_id"), "identity")
        template_texts = parsed.groupBy("template_id", "identity.text_hash").agg(
            F.min(sort_key).alias("first")
        )
        template_counts = template_texts.groupBy("template_id").agg(
            F.min("first").alias("first"), count("*").alias("n")
        )
        lines_to_drop = salted_join(
            parsed,
            template_counts.filter(col("n") >= rules.min_documents),
            "template_id",
            "identity",
        )
        if rules.keep_first:
            lines_to_drop = lines_to_drop.filter(
                col("identity.text_hash") != col("first.identity.text_hash")
            )
            if rules.near_copies is not None:
                lines_to_drop = _exclude_near_duplicates(
                    workspace.save(lines_to_drop),
                    documents,
                    rules.near_copies,
                    workspace,
                )
        entries = sort_array(collect_set(struct("line_no", "template")))
        dropped = checkpoint(
            lines_to_drop.groupBy("identity").agg(entries.alias("dropped"))
        )
    rows = wrap_rows(documents).select("row", document_key("row.doc_id", "row.text"))
    return rows.join(dropped.hint("shuffle_hash"), "identity", "left")


def _lines_in_shared_leaves(
    documents: DataFrame, rules: TemplateRules, workspace: ScratchWorkspace
) -> DataFrame:
    """Return ``(identity, line_no, leaf, tokens, form)`` for lines in leaves shared by at least ``min_documents`` texts.

    ``form`` is a hash shared by lines that differ only in always-variable fields. A line consisting
    only of such fields is left unmasked; otherwise all rows of numbers would look identical.
    """
    texts = repartition_if_small(documents.select(document_key(), "text"))
    lines = texts.select(
        "identity", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(btrim("line", lit(_WHITESPACE_CHARS)) != "").withColumn(
        "line", _normalize_whitespace(col("line"))
    )
    # Derive the leaf from the space count and leading tokens, so most lines are never fully tokenized.
    n_spaces = octet_length("line") - octet_length(replace("line", lit(" ")))
    leaf = xxhash64(
        n_spaces,
        _mask_variable_tokens(split(substring_index("line", " ", rules.depth), " ")),
    )

    with ScratchWorkspace(documents.sparkSession, "lines") as lines_workspace:
        lines = lines_workspace.save(
            lines.select("identity", "line_no", "line", leaf.alias("leaf"))
        )
        leaf_counts = lines.groupBy("leaf").agg(
            count_distinct("identity.text_hash").alias("n")
        )
        shared_lines = salted_join(
            lines,
            leaf_counts.filter(col("n") >= rules.min_documents),
            "leaf",
            "identity",
        )
        shared_lines = shared_lines.withColumn("raw", split("line", " ")).withColumn(
            "masked", _mask_variable_tokens(col("raw"))
        )
        has_constant = exists("masked", lambda token: token != WILDCARD)
        shared_lines = shared_lines.withColumn(
            "tokens", when(has_constant, col("masked")).otherwise(col("raw"))
        )
        return workspace.save(
            shared_lines.select(
                "identity",
                "line_no",
                "leaf",
                "tokens",
                xxhash64("tokens").alias("form"),
            )
        )


def _filter_candidate_forms(forms: DataFrame, rules: TemplateRules) -> DataFrame:
    """Filter the distinct line forms ``(form, leaf, tokens, n)`` to those that could have a recurring template.

    In larger corpora, more ordinary prose shares a leaf by chance. By the pigeonhole principle, if a
    line is split into one more segment than its allowed number of mismatches, some segment has none.
    If the line also has no always-variable field, every line with its template contains that exact
    segment. Such a line with no recurring segment therefore has no recurring template, and pruning
    it does not change the result.
    """
    n_segments = floor(size("tokens") * (1 - rules.similarity) + 1e-9) + 1

    def segment_start(index: Column) -> Column:
        return rules.depth + floor(
            index * greatest(size("tokens") - rules.depth, lit(0)) / n_segments
        )

    def hash_segment(index: Column) -> Column:
        return xxhash64(
            "leaf",
            index,
            F.slice(
                "tokens",
                segment_start(index) + 1,
                segment_start(index + 1) - segment_start(index),
            ),
        )

    segments = forms.select(
        "form",
        "n",
        explode(transform(sequence(lit(0), n_segments - 1), hash_segment)).alias(
            "stretch"
        ),
    )
    recurring_segments = (
        segments.groupBy("stretch")
        .agg(F.sum("n").alias("lines"))
        .filter(col("lines") >= rules.min_documents)
    )
    has_wildcard = array_contains(
        F.slice("tokens", rules.depth + 1, size("tokens")), WILDCARD
    )
    candidates = salted_join(segments, recurring_segments, "stretch", "form").select(
        "form"
    )
    return forms.join(
        candidates.union(forms.filter(has_wildcard).select("form")), "form", "left_semi"
    )


def _derive_templates(
    candidates: DataFrame, forms: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return ``(form, template, template_id)`` for each candidate form.

    A token's support is the number of lines in the leaf that have it at the same position. The token is
    a variable field if its support is at most half the median support in its line. This threshold is
    relative, so it separates multiple templates within a leaf and is independent of corpus size.
    """

    def explode_fields(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "form", "leaf", "n", posexplode("tokens").alias("place", "token")
        )
        return exploded.withColumn("field", xxhash64("leaf", "place", "token"))

    same_leaf_forms = salted_join(
        forms, candidates.select("leaf").distinct(), "leaf", "form", "left_semi"
    )
    support = (
        explode_fields(same_leaf_forms)
        .groupBy("field")
        .agg(F.sum("n").alias("support"))
        .filter("support > 1")
    )
    by_form = (
        salted_join(explode_fields(candidates), support, "field", "form", "left")
        .fillna(1, ["support"])
        .groupBy("form")
    )
    by_form = by_form.agg(
        sort_array(collect_list(struct("place", "token", "support"))).alias("fields"),
        median("support").alias("typical"),
    )

    def is_constant(field: Column) -> Column:
        return 2 * field["support"] > col("typical")

    is_similar = (
        size(F.filter("fields", is_constant)) / size("fields") >= rules.similarity
    )
    generalised = transform(
        "fields",
        lambda field: when(is_constant(field), field["token"]).otherwise(WILDCARD),
    )
    template = array_join(
        when(is_similar, generalised).otherwise(col("fields.token")), " "
    )
    return by_form.select("form", template.alias("template")).withColumn(
        "template_id", xxhash64("template")
    )


def _exclude_near_duplicates(
    lines_to_drop: DataFrame,
    documents: DataFrame,
    min_similarity: float,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Filter out lines whose document is a near-duplicate of the ``first`` document containing their template."""
    words = f"transform(regexp_extract_all(lower(text), r'{_TOKEN_PATTERN}', 0), word -> hash(word)) AS words"
    starts = f"sequence(1, greatest(size(words) - {SHINGLE_WORDS - 1}, 1))"
    shingles = f"array_distinct(transform({starts}, at -> hash(slice(words, at, {SHINGLE_WORDS}))))"
    hashed = repartition_if_small(
        documents.filter("text IS NOT NULL").select(document_key(), "text")
    ).selectExpr("identity", words)
    sketches = hashed.selectExpr(
        "identity", f"slice(sort_array({shingles}), 1, {SKETCH_SIZE}) AS own"
    )
    sketches = workspace.save(sketches.dropDuplicates(["identity"]))

    lines_to_drop = lines_to_drop.withColumn("keeper", col("first.identity"))
    pairs = lines_to_drop.select("identity", "keeper").distinct()
    pairs = salted_join(pairs, sketches.toDF("keeper", "kept"), "keeper", "identity")
    union_sketch = f"slice(sort_array(array_union(own, kept)), 1, {SKETCH_SIZE})"
    is_near_duplicate = f"size(array_intersect({union_sketch}, array_intersect(own, kept))) >= {min_similarity} * size({union_sketch})"
    return lines_to_drop.join(
        pairs.join(sketches, "identity").filter(is_near_duplicate),
        ["identity", "keeper"],
        "left_anti",
    )


def _normalize_whitespace(line: Column) -> Column:
    """Collapse whitespace runs to single spaces and trim the line.

    Most lines are already normalized, so cheaper substring checks decide whether to run the regex.
    """
    needs_normalizing = reduce(or_, map(line.contains, ["  ", *_WHITESPACE_CHARS[1:]]))
    return trim(
        when(needs_normalizing, regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _mask_variable_tokens(tokens: Column) -> Column:
    return transform(
        tokens,
        lambda token: when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )


def _cleaned_text() -> Column:
    """Return ``row.text`` without its ``dropped`` lines, in time linear in the number of lines."""

    def join_kept_lines(lines: Column) -> Column:
        kept_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), col("dropped.line_no")
        )
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Binding the lines to a lambda's argument splits the text once instead of once per line.
    cleaned = transform(array(split("row.text", "\n")), join_kept_lines)[0]
    return when(col("dropped").isNull(), col("row.text")).otherwise(cleaned)
