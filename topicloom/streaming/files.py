"""Streaming ingestion from a drop folder, and from file deliveries where the latest version of each path wins."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from topicloom.operators.deliveries import latest_per_path, wanted_files
from topicloom.operators.extraction import extract_text
from topicloom.operators.lexicon import Lexicon
from topicloom.operators.terms import term_frequencies
from topicloom.runtime.iteration import Batches
from topicloom.runtime.storage import checkpoint
from topicloom.streaming.state import AppendTable, CountingJob, StreamJob

_VERSION_SCHEMA = "modified bigint, delivery_id bigint, text binary"
_REVISION_SCHEMA = f"path string, {_VERSION_SCHEMA}, rule string, replaced binary"


def stream_revisions(
    deliveries_df: DataFrame, *, with_replaced: bool = False
) -> DataFrame:
    """Emit ``(path, delivery_id, modified_at, rule, text, replaced)`` whenever a path gets a newer version.

    The state store tracks the latest version of each path. It stores that version's text only if
    ``with_replaced`` is set, and emits it as ``replaced`` when the next version arrives.
    """
    versions_df = wanted_files(deliveries_df).selectExpr(
        "path", "unix_micros(modified_at) AS modified", "delivery_id", "raw"
    )
    texts_df = extract_text(
        versions_df.mapInArrow(_deduplicate_batches, versions_df.schema)
    )
    # Cast to binary so the text passes through Python unchanged, even if it is not valid UTF-8.
    by_path = texts_df.selectExpr(
        "path", "modified", "delivery_id", "binary(text) AS text", "rule"
    ).groupBy("path")
    update_state = partial(_update_state_if_newer, keep_text=with_replaced)
    revisions_df = by_path.applyInPandasWithState(
        update_state,
        _REVISION_SCHEMA,
        _VERSION_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return revisions_df.selectExpr(
        "path",
        "delivery_id",
        "timestamp_micros(modified) AS modified_at",
        "rule",
        "string(text) AS text",
        "string(replaced) AS replaced",
    )


def _deduplicate_batches(batches: Batches) -> Batches:
    """Keep the latest row per path in each Arrow batch, so a frequently redelivered path is not a hot key."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("modified", "descending"), ("delivery_id", "descending")]
        )
        yield sorted_batch.take(
            np.unique(
                sorted_batch["path"].dictionary_encode().indices, return_index=True
            )[1]
        )


def _update_state_if_newer(
    key: tuple[str],
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
    keep_text: bool,
) -> Iterator[pd.DataFrame]:
    latest_row = max(
        (row for pdf in arrivals for row in pdf.to_numpy().tolist()),
        key=lambda row: row[1:3],
    )
    _, modified, delivery_id, text, _ = latest_row
    if not state.exists or (modified, delivery_id) > state.get[:2]:
        previous_text = state.get[2] if state.exists else None
        state.update((modified, delivery_id, text if keep_text else None))
        yield pd.DataFrame(
            [[*latest_row, previous_text]],
            columns=[field.split()[0] for field in _REVISION_SCHEMA.split(",")],
        )


class FolderIngest(StreamJob):
    """Appends the plain text of every file that lands in a drop folder to a table, exactly once."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self._texts = AppendTable(
            spark,
            f"{target}/texts",
            "path string, n_bytes bigint, rule string, text string",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._texts.append(batch_id, extract_text(batch_df))

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Run until a listing finds no new files, since Python sources do not support the ``availableNow`` trigger."""
        query = self.stages(stream_df)[0].start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def result(self) -> DataFrame:
        """Return ``(path, n_bytes, rule, text)`` for each file."""
        return self._texts.read()


class CorpusIngest(StreamJob):
    """Maintains the plain text of each file's latest version, even if deliveries arrive out of order."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        schema = "path string, delivery_id bigint, modified_at timestamp, rule string, text string"
        self._versions = AppendTable(spark, f"{target}/corpus", schema)

    def stages(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        return [
            self._stateful_stage(stream_revisions(stream_df), self.process, "offsets")
        ]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._versions.append(batch_id, batch_df.drop("replaced"))

    def result(self) -> DataFrame:
        """Return ``(path, delivery_id, rule, text)`` for the latest version of each file."""
        return latest_per_path(self._versions.read()).drop("modified_at")


class IncrementalTermCounts(CountingJob):
    """Maintains term counts over each file's latest version, retracting the counts of superseded versions."""

    def __init__(self, spark: SparkSession, target: str, lexicon: Lexicon) -> None:
        super().__init__(spark, target, "term string", ["n", "n_files"])
        self._lexicon = lexicon

    def stages(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        revisions_df = stream_revisions(stream_df, with_replaced=True)
        return [
            self._stateful_stage(revisions_df, self.process, "offsets"),
            self._summing_stage(),
        ]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        signed_df = batch_df.selectExpr(
            "stack(2, text, 1, replaced, -1) AS (text, sign)"
        )
        texts_df = checkpoint(
            signed_df.withColumn("doc_id", monotonically_increasing_id())
        )
        by_term = term_frequencies(texts_df, self._lexicon, ["sign"]).groupBy("term")
        self.changes.append(
            batch_id,
            by_term.agg(
                expr("sum(sign * n) AS n"), expr("sum(sign * n_docs) AS n_files")
            ),
        )

    def result(self) -> DataFrame:
        """Return ``(term, n, n_files)`` for each term that occurs in the latest version of any file."""
        return self.totals().where("n != 0")
