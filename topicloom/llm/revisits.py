"""Resolve a web archive's "server not modified" revisit records to their original responses.

When a crawler receives ``304 Not Modified``, WARC 1.1 (6.7.3) specifies a revisit record with no
payload. Its content comes from the latest earlier full response for the same URL, provided that
the cache validators match.

The as-of join forward-fills the last response over records that are range-partitioned by URL and
time. This handles skew: a URL with a third of all captures is spread over a third of the partitions,
and only one record per URL and partition is carried over to the next. Payloads are excluded from
the sort and shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    lower,
    md5,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from topicloom.llm.http import (
    canonicalize_url,
    merge_headers,
    parse_headers,
    parse_status_code,
    validators_match,
)
from topicloom.runtime.sizing import get_shuffle_partitions
from topicloom.runtime.storage import ScratchWorkspace, checkpoint

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each not-modified revisit to its original response, returning one row per revisit.

    The input needs the WARC header fields ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``,
    ``profile`` and ``truncated``, plus ``http_head`` (status line and headers) and ``payload``.
    Other columns are ignored. A revisit is included if its profile or status indicates "not modified".
    A full response has status 200, has a payload, and is not truncated.

    The output schema is ``(record_id, url, warc_date, outcome, response_id, response_date, headers, payload)``.

    - ``validated``: the ETags match, or the modification dates match if either side has no ETag
    - ``unverified``: the records have no validator in common; the revisit is still resolved
    - ``mismatch``: the validators differ, so the referenced version is not archived; headers and payload are null
    - ``orphan``: there is no strictly earlier response, or the revisit has no URL or date

    Timestamp ties between responses are broken by the greatest id. Duplicate responses are
    deduplicated, duplicate revisits each produce a row, and null ids are preserved.
    Payloads are never truncated. An archive with no revisits produces an empty result.
    """
    key_fields = struct(
        "record_id", "target_uri", col("warc_date").cast("string"), "http_head"
    )
    record_key = unhex(md5(to_json(key_fields))).alias("key")
    status = parse_status_code(col("http_head"))
    warc_type = lower("warc_type")
    is_full_response = (
        (warc_type == "response")
        & (status == 200)
        & col("truncated").isNull()
        & col("payload").isNotNull()
    )
    is_revisit = (warc_type == "revisit") & (
        col("profile").endswith(NOT_MODIFIED_PROFILE) | (status == 304)
    )
    events = records.filter(is_full_response | is_revisit).select(
        canonicalize_url(col("target_uri")).alias("url"),
        "warc_date",
        (warc_type == "response").alias("is_response"),
        struct("record_id", record_key).alias("record"),
        when(warc_type == "revisit", col("http_head")).alias("fresh_head"),
    )
    revisits = _attach_latest_response_key(events)

    stored_response = struct("record_id", "warc_date", "http_head", "payload").alias(
        "stored"
    )
    joined = _join_stored_responses(
        revisits,
        records.filter(is_full_response).select(
            record_key.alias("response"), stored_response
        ),
    )
    joined = joined.withColumn("old", parse_headers(col("stored.http_head")))
    joined = joined.withColumn("new", parse_headers(col("fresh_head")))
    joined = joined.withColumn("agree", validators_match(col("old"), col("new")))
    outcome = when(col("stored").isNull(), "orphan").when(col("agree"), "validated")
    is_resolved = col("stored").isNotNull() & coalesce("agree", lit(True))
    return joined.select(
        "record.record_id",
        "url",
        "warc_date",
        outcome.when(is_resolved, "unverified").otherwise("mismatch").alias("outcome"),
        col("stored.record_id").alias("response_id"),
        col("stored.warc_date").alias("response_date"),
        when(is_resolved, merge_headers(col("old"), col("new"))).alias("headers"),
        when(is_resolved, col("stored.payload")).alias("payload"),
    )


def _attach_latest_response_key(events: DataFrame) -> DataFrame:
    """Return the revisit events, with ``response`` set to the key of the latest earlier response for the URL."""
    # Revisits sort before responses with the same timestamp, so only strictly earlier responses match.
    sort_cols = ["warc_date", "is_response", "record"]
    has_url_and_date = col("url").isNotNull() & col("warc_date").isNotNull()
    with ScratchWorkspace(events.sparkSession, "revisits") as workspace:
        events = workspace.save(events.filter(has_url_and_date | ~col("is_response")))
        partitioned = workspace.save(
            events.repartitionByRange("url", *sort_cols).withColumn(
                "slice", spark_partition_id()
            )
        )

        latest_response = F.max(when(col("is_response"), struct(*sort_cols))).alias(
            "latest"
        )
        prior_partitions_window = (
            Window.partitionBy("url")
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = (
            partitioned.groupBy("url", "slice")
            .agg(latest_response)
            .withColumn("latest", F.max("latest").over(prior_partitions_window))
        )
        seed_rows = carryover.filter(col("latest").isNotNull()).select(
            "url", "slice", "latest.*"
        )

        running_window = (
            Window.partitionBy("url", "slice")
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        response_key = last(
            when(col("is_response"), col("record.key")), ignorenulls=True
        ).over(running_window)
        forward_filled = partitioned.unionByName(
            seed_rows, allowMissingColumns=True
        ).withColumn("response", response_key)
        return checkpoint(
            forward_filled.filter(~col("is_response")).drop("is_response", "slice")
        )


def _join_stored_responses(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join on ``response``, salting only hot keys and replicating their payloads once per salt."""
    # A key is hot if its revisit count exceeds this threshold, which bounds the number of keys broadcast.
    rows_per_salt = (
        revisits.count() / (4 * get_shuffle_partitions(revisits.sparkSession)) + 1
    )
    salt_counts = revisits.groupBy("response").agg(
        ceil(count("*") / rows_per_salt).alias("salts")
    )
    hot_keys = broadcast(salt_counts.filter("salts > 1"))
    n_salts = coalesce("salts", lit(1))

    # Orphans all have a null join key, so spread them across partitions to avoid skew.
    salt = when(col("response").isNull(), xxhash64("record")).otherwise(
        pmod(xxhash64("record"), n_salts)
    )
    salted = revisits.join(hot_keys, "response", "left").withColumn("salt", salt)
    replicated = responses.join(hot_keys, "response", "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    deduplicated = replicated.groupBy("response", "salt").agg(
        F.max("stored").alias("stored")
    )
    return salted.join(deduplicated, ["response", "salt"], "left")
