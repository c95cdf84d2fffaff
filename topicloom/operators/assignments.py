"""Aggregations over Gibbs sampler state, given as ``(doc_id, pos, term_id, topic)`` rows.

Counts are aggregated before any shuffle, so very long documents and very frequent terms do not
cause data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from topicloom.kernels.gibbs import Chain
from topicloom.operators.ranking import top_per_group
from topicloom.runtime.sizing import (
    BROADCAST_ROWS,
    skew_safe_join,
    repartition_if_small,
)

STRETCH_TOKENS = 4_096


def _per_topic_array_sql(n_topics: int, build_expr: Callable[[int], str]) -> str:
    """Build SQL for an array with one expression per topic. Unlike a SQL lambda, this supports codegen."""
    return f"array({', '.join(map(build_expr, range(n_topics)))})"


def topic_histograms(
    tokens: DataFrame, keys: Sequence[str], n_topics: int
) -> DataFrame:
    """Return ``(*keys, counts, n_tokens)``: each group's per-topic token counts (including zeros) and total."""
    counts_sql = _per_topic_array_sql(
        n_topics, lambda topic: f"count_if(topic = {topic})"
    )
    return tokens.groupBy(*keys).agg(
        expr(f"{counts_sql} AS counts"), expr("count(*) AS n_tokens")
    )


def document_topics(tokens: DataFrame, n_topics: int) -> DataFrame:
    """Return ``(doc_id, topic, n_tokens, n, share)`` for every document and topic, including zero counts."""
    counts = topic_histograms(tokens, ["doc_id"], n_topics).selectExpr(
        "*", "posexplode(counts) AS (topic, n)"
    )
    return counts.selectExpr(
        "doc_id", "topic", "n_tokens", "n", "n / n_tokens AS share"
    )


def topic_terms(tokens: DataFrame) -> DataFrame:
    """Return ``(topic, term_id, weight)``: the token count of each observed topic-term pair."""
    return tokens.groupBy("topic", "term_id").agg(expr("count(*) AS weight"))


def topic_totals(tokens: DataFrame, n_topics: int) -> DataFrame:
    """Return ``(topic, n, share, n_terms, n_docs, n_docs_led)`` for every topic.

    ``n_docs_led`` counts the documents in which the topic is dominant. Ties go to the lowest topic id.
    """
    doc_topic_rows = (
        topic_histograms(tokens, ["doc_id"], n_topics)
        .selectExpr("counts", "array_position(counts, array_max(counts)) - 1 AS leader")
        .selectExpr("leader", "posexplode(counts) AS (topic, n)")
        .selectExpr("topic", "n", "topic = leader AS leads")
    )
    topic_term_rows = topic_terms(tokens).selectExpr("topic", "true AS is_term")
    all_topics = tokens.sparkSession.range(n_topics, numPartitions=1).selectExpr(
        "int(id) AS topic", "0L AS n"
    )
    totals = (
        doc_topic_rows.unionByName(topic_term_rows, allowMissingColumns=True)
        .unionByName(all_topics, allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            expr("sum(n) AS n"),
            expr("count_if(is_term) AS n_terms"),
            expr("count_if(n > 0) AS n_docs"),
            expr("count_if(leads) AS n_docs_led"),
        )
    )
    share = try_divide("n", tokens.selectExpr("count(*)").scalar())
    return totals.select(
        "topic", "n", share.alias("share"), "n_terms", "n_docs", "n_docs_led"
    )


def representative_documents(
    tokens: DataFrame, chain: Chain, top_n: int = 10
) -> DataFrame:
    """Return each topic's ``top_n`` documents by smoothed ``share``, which favours long, single-topic documents."""
    # Scaling by 1 / alpha gives whole numbers for typical priors, so equal fractions tie exactly.
    scale = 1 / chain.priors[0]
    shares = (
        document_topics(tokens, chain.topics)
        .filter("n > 0")
        .withColumn(
            "share",
            expr(f"({scale}D * n + 1) / ({scale}D * n_tokens + {chain.topics})"),
        )
    )
    ranked = top_per_group(shares, "topic", "share DESC, doc_id", top_n)
    return ranked.select("topic", "rank", "doc_id", "n", "n_tokens", "share")


def token_conditionals(tokens: DataFrame, chain: Chain, n_terms: int) -> DataFrame:
    """Return ``(doc_id, pos, topic, p, is_current)``: each token's leave-one-out conditional topic distribution."""
    alpha, beta = chain.priors
    totals = topic_histograms(tokens, [], chain.topics).first().counts

    # Avoid join skew: replicate a document's counts to each of its chunks, so no key exceeds STRETCH_TOKENS rows.
    join_keys = ["doc_id", "stretch"]
    chunked = repartition_if_small(
        tokens.selectExpr("*", f"pos div {STRETCH_TOKENS} AS stretch"), *join_keys
    )
    doc_counts_sql = _per_topic_array_sql(
        chain.topics, lambda topic: f"sum(counts[{topic}]) OVER (PARTITION BY doc_id)"
    )
    by_document = topic_histograms(chunked, join_keys, chain.topics).selectExpr(
        *join_keys, f"{doc_counts_sql} AS in_document"
    )
    by_term = topic_histograms(tokens, ["term_id"], chain.topics).selectExpr(
        "term_id", "counts AS in_term"
    )
    with_counts = chunked.join(by_document.hint("merge"), join_keys)
    with_counts = skew_safe_join(
        with_counts,
        by_term,
        "term_id",
        "inner",
        broadcast=n_terms * chain.topics <= BROADCAST_ROWS,
    )

    def weight_sql(topic: int) -> str:
        is_current = f"int(topic = {topic})"
        return (
            f"(in_document[{topic}] - {is_current} + {alpha}D) * (in_term[{topic}] - {is_current} + {beta}D)"
            f" / ({totals[topic]} - {is_current} + {beta * n_terms}D)"
        )

    total_sql = " + ".join(f"weights[{topic}]" for topic in range(chain.topics))
    return (
        with_counts.selectExpr(
            "doc_id",
            "pos",
            "topic AS current",
            f"{_per_topic_array_sql(chain.topics, weight_sql)} AS weights",
        )
        .selectExpr("*", f"{total_sql} AS total")
        .selectExpr("*", "posexplode_outer(weights) AS (topic, weight)")
        .selectExpr(
            "doc_id",
            "pos",
            "topic",
            "weight / total AS p",
            "topic = current AS is_current",
        )
    )
