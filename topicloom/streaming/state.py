"""Structured Streaming jobs and the tables they update exactly once per micro-batch.

Per-key state is kept in Spark's state store, so a batch only touches the keys it contains. The
store's partition count is fixed by ``spark.sql.shuffle.partitions`` when the job first starts.

On restart, Spark replays the unfinished batch with the same batch ID. Each table writes a batch as
a single version named after that ID and skips it if already committed, so replays are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from topicloom.runtime.storage import ScratchWorkspace, list_child_names
from topicloom.sources.versions import VersionedDirectory

Sink = Callable[[DataFrame, int], None]


class SnapshotTable:
    """A table overwritten by each batch. The previous version is retained for in-flight readers."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._schema = schema
        self._folder = VersionedDirectory(spark, root)

    def latest_batch(self) -> int:
        """Return the ID of the latest published batch, or -1 if there is none."""
        return max(self._folder.versions(), default=-1)

    def publish(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with ``df``, unless this batch or a later one is already published."""
        previous_batch_id = self.latest_batch()
        if previous_batch_id < batch_id:
            with self._folder.write(batch_id) as staging_path:
                df.write.parquet(staging_path)
            self._folder.discard_before(previous_batch_id)

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if no batch has been published."""
        return self._folder.read(self._folder.versions()[-1:], self._schema)


class AppendTable:
    """An append-only table. Appending a batch never reads or rewrites existing data."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._schema = schema
        self._folder = VersionedDirectory(spark, root)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df``, unless this batch is already committed."""
        if not self._folder.has(batch_id):
            with self._folder.write(batch_id) as staging_path:
                df.write.parquet(staging_path)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._folder.read(self._folder.versions(), self._schema)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future batches."""
        return self._folder.stream(self._schema)


class StreamJob(ABC):
    """A job that applies each micro-batch to tables under ``target``, which also holds its checkpoints."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = target

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, even when retried after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has published so far."""

    def stages(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Return a writer for each of the job's streaming queries, ordered so that each feeds the next."""
        return [self._stage(stream_df, self.process, "offsets")]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        for stage in self.stages(stream_df):
            stage.trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def follow(self, stream_df: DataFrame, trigger_interval: str) -> None:
        """Process new data every ``trigger_interval`` (e.g. ``'1 minute'``) until any query stops or fails."""
        with ExitStack() as exit_stack:
            queries = []
            for stage in self.stages(stream_df):
                queries.append(stage.trigger(processingTime=trigger_interval).start())
                exit_stack.callback(queries[-1].stop)
            while not any(query.awaitTermination(1) for query in queries):
                pass

    def _stage(
        self, stream_df: DataFrame, sink: Sink, checkpoint_name: str
    ) -> DataStreamWriter:
        writer = stream_df.writeStream.outputMode("update").foreachBatch(sink)
        return writer.option("checkpointLocation", f"{self.target}/{checkpoint_name}")

    def _stateful_stage(
        self, stream_df: DataFrame, sink: Sink, checkpoint_name: str
    ) -> DataStreamWriter:
        """Build a stage that materializes each batch before passing it to ``sink``.

        Evaluating a batch updates the state store, so it must be evaluated exactly once, regardless
        of what the sink reads.
        """

        def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchWorkspace(self.spark, "batch") as workspace:
                sink(workspace.save(batch_df), batch_id)

        return self._stage(stream_df, materialize_and_write, checkpoint_name)


class CountingJob(StreamJob):
    """A job whose ``process`` appends to ``changes``, which a second query sums by ``key_schema`` in the state store.

    Spark restricts the joins and aggregations that can precede a stateful operator. The intermediate
    table avoids that restriction and holds at most one row per batch and key, so there are no hot keys.
    """

    def __init__(
        self, spark: SparkSession, target: str, key_schema: str, counts: Sequence[str]
    ) -> None:
        super().__init__(spark, target)
        self._counts = counts
        schema = ", ".join([key_schema, *(f"{name} bigint" for name in counts)])
        self.changes = AppendTable(spark, f"{target}/changes", schema)

    def publish(self, updated_df: DataFrame, batch_id: int) -> None:
        """Handle the new totals of the keys that changed. A no-op by default; the state store still keeps them."""

    def totals(self) -> DataFrame:
        """Read the current totals for all keys from the state store."""
        empty_df = self.spark.createDataFrame([], self.changes.stream().schema)
        if not any(
            name.isdigit()
            for name in list_child_names(self.spark, f"{self.target}/totals/commits")
        ):
            return empty_df
        state_df = self.spark.read.format("statestore").load(f"{self.target}/totals")
        # The state store names every sum field "sum", so a cast is needed to rename them by position.
        sums_struct = col("value").cast(empty_df.select(*self._counts).schema)
        return state_df.withColumn("value", sums_struct).select("key.*", "value.*")

    def stages(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        return [*super().stages(stream_df), self._summing_stage()]

    def _summing_stage(self) -> DataStreamWriter:
        changes_df = self.changes.stream()
        totals_df = changes_df.groupBy(changes_df.drop(*self._counts).columns).agg(
            *(F.sum(c).alias(c) for c in self._counts)
        )
        return self._stateful_stage(totals_df, self.publish, "totals")
