"""Iterative training over a distributed corpus, using one Spark job per iteration.

Documents stay on the executors, packed into blocks of arrays. Each iteration broadcasts the model,
updates every block, and collects only the aggregated counts (``tally``): one model-sized array per
task, summed across tasks.
"""

from __future__ import annotations

import dataclasses
import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from topicloom.runtime.sizing import limit_arrow_batch_size
from topicloom.runtime.storage import RollingCheckpoint

MAX_MODEL_CELLS = 16_000_000
COLLECT_BYTES = 256 << 20
TALLY_FAN_IN = 64
CHECKPOINT_INTERVAL = 10

Block = TypeVar("Block")
Batches = Iterator[pa.RecordBatch]

_CODEC = "lz4"
# Each task emits one row per block plus a final row with its counts, so a single cached pass produces both.
_PAYLOAD_FIELDS = ("fixed", "state", "tally")
_SCHEMA = StructType(
    [
        StructField("place", LongType()),
        *(StructField(name, BinaryType()) for name in _PAYLOAD_FIELDS),
    ]
)


class BlockGroupHooks(NamedTuple):
    """Hooks that link related blocks within a task before a pass and aggregate them afterwards.

    Both functions take the task's blocks and yield the same blocks. ``close`` may defer a block until it
    has seen later ones; Spark then restores the order, so that no task has to hold all blocks in memory.
    """

    open: Callable[[Iterator], Iterator]
    close: Callable[[Iterator], Iterator]


def check_model_size(shape: tuple[int, ...]) -> None:
    """Raise ``ValueError`` if the model is too large to broadcast. Its size depends on settings, not the corpus."""
    if math.prod(shape) > MAX_MODEL_CELLS:
        raise ValueError(
            f"A model of shape {shape} exceeds {MAX_MODEL_CELLS:,} cells; use fewer terms or topics"
        )


def _build_record_batch(
    position: int | None = None, **values: bytes | pa.Scalar
) -> pa.RecordBatch:
    payload_arrays = (
        pa.array([values.get(name)], pa.binary()) for name in _PAYLOAD_FIELDS
    )
    return pa.record_batch(
        [pa.array([position], pa.int64()), *payload_arrays],
        names=["place", *_PAYLOAD_FIELDS],
    )


def _serialize_counts(tally: np.ndarray) -> pa.RecordBatch:
    return _build_record_batch(tally=pa.compress(tally.tobytes(), _CODEC, asbytes=True))


def _iter_field_buffers(
    batches: Iterable[pa.RecordBatch], field: str
) -> Iterator[pa.Buffer]:
    return (
        value.as_buffer()
        for batch in batches
        for value in batch[field]
        if value.is_valid
    )


def _sum_count_batches(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, ...]
) -> np.ndarray:
    total = np.zeros(shape)
    for buffer in _iter_field_buffers(batches, "tally"):
        total += np.frombuffer(pa.decompress(buffer, total.nbytes, _CODEC)).reshape(
            shape
        )
    return total


def _tree_reduce_counts(
    df: DataFrame, num_tasks: int, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the counts from ``num_tasks`` tasks, merging them on the executors until small enough to collect."""
    counts_df = df.selectExpr("tally")
    while num_tasks > 1 and num_tasks * math.prod(shape) * 8 > COLLECT_BYTES:
        num_tasks = math.ceil(num_tasks / TALLY_FAN_IN)
        counts_df = counts_df.repartition(num_tasks).mapInArrow(
            lambda batches: iter(
                [_serialize_counts(_sum_count_batches(batches, shape))]
            ),
            _SCHEMA,
        )
    return _sum_count_batches(counts_df.toArrow().to_batches(), shape)


def aggregate_counts(
    df: DataFrame,
    num_tasks: int,
    accumulate_fn: Callable[[Batches, Any, np.ndarray], None],
    model: Any,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Run ``accumulate_fn(batches, model, tally)`` on each of at most ``num_tasks`` partitions and sum the counts."""
    check_model_size(shape)
    limit_arrow_batch_size(df.sparkSession)
    model_broadcast = df.sparkSession.sparkContext.broadcast(model)

    def aggregate_partition(batches: Batches) -> Batches:
        tally = np.zeros(shape)
        accumulate_fn(batches, model_broadcast.value, tally)
        yield _serialize_counts(tally)

    try:
        return _tree_reduce_counts(
            df.mapInArrow(aggregate_partition, _SCHEMA), num_tasks, shape
        )
    finally:
        model_broadcast.destroy()


class BlockSet(Generic[Block]):
    """Dataclass blocks cached across the cluster. Use as a context manager to release the cache.

    If the block class lists its mutable fields in ``STATE``, the other fields are serialized only once.
    Blocks are checkpointed to shared storage every ``CHECKPOINT_INTERVAL`` iterations. If an executor is
    lost, Spark recomputes its blocks from the last checkpoint, so update steps must be deterministic.
    """

    def __init__(
        self,
        kind: type[Block],
        num_tasks: int,
        tally_shape: tuple[int, ...],
        hooks: BlockGroupHooks | None = None,
    ) -> None:
        self._codec = _BlockCodec(kind, hooks)
        self._tasks = num_tasks
        self._shape = tally_shape
        self._rows: DataFrame | None = None
        self._checkpoints = RollingCheckpoint()
        self._models_since_checkpoint: list[Broadcast] = []

    def __enter__(self) -> BlockSet[Block]:
        return self

    def __exit__(self, *_: object) -> None:
        self._replace(None)
        self._drop_models()

    def load(
        self, df: DataFrame, pack_fn: Callable[[Batches, np.ndarray], Iterable[Block]]
    ) -> np.ndarray:
        """Build the blocks with ``pack_fn(batches, tally)``, checkpoint them, and return the summed counts."""
        limit_arrow_batch_size(df.sparkSession)
        return self._produce(df, pack_fn, durable=True)

    def advance(
        self,
        update_fn: Callable[[Block, Any, np.ndarray], None],
        model: Any,
        shape: tuple[int, ...] | None = None,
    ) -> np.ndarray:
        """Update each block in place with ``update_fn(block, model, tally)`` and return the summed counts.

        The counts array keeps its previous shape unless a new ``shape`` is given.
        """
        self._shape = shape or self._shape
        codec = self._codec
        model_broadcast = self._rows.sparkSession.sparkContext.broadcast(model)
        self._models_since_checkpoint.append(model_broadcast)

        def update_blocks(batches: Batches, tally: np.ndarray) -> Iterator[Block]:
            for block in codec.read(batches):
                update_fn(block, model_broadcast.value, tally)
                yield block

        should_checkpoint = len(self._models_since_checkpoint) >= CHECKPOINT_INTERVAL
        total = self._produce(self._rows, update_blocks, should_checkpoint)
        if should_checkpoint:
            self._drop_models()
        return total

    def measure(
        self,
        accumulate_fn: Callable[[Block, Any, np.ndarray], None],
        model: Any,
        shape: tuple[int, ...],
    ) -> np.ndarray:
        """Aggregate over the blocks with ``accumulate_fn(block, model, tally)``, without modifying them."""
        codec = self._codec

        def accumulate_blocks(
            batches: Batches, shared_model: Any, tally: np.ndarray
        ) -> None:
            for block in codec.read(batches):
                accumulate_fn(block, shared_model, tally)

        return aggregate_counts(
            self._rows, self._tasks, accumulate_blocks, model, shape
        )

    def export(
        self, to_batch_fn: Callable[..., pa.RecordBatch], schema: str, *model: Any
    ) -> DataFrame:
        """Convert the blocks to rows with ``to_batch_fn(block, *model)``. Save the result before the next update."""
        codec = self._codec
        model_broadcast = self._rows.sparkSession.sparkContext.broadcast(model)
        return self._rows.mapInArrow(
            lambda batches: (
                to_batch_fn(block, *model_broadcast.value)
                for block in codec.read(batches)
            ),
            schema,
        )

    def _produce(
        self,
        source: DataFrame,
        blocks_fn: Callable[[Batches, np.ndarray], Iterable[Block]],
        durable: bool,
    ) -> np.ndarray:
        codec, shape = self._codec, self._shape

        def process_partition(batches: Batches) -> Batches:
            tally = np.zeros(shape)
            yield from codec.write(blocks_fn(batches, tally))
            yield _serialize_counts(tally)

        blocks_df = source.mapInArrow(process_partition, _SCHEMA)
        if codec.links:
            blocks_df = blocks_df.sortWithinPartitions("place")
        blocks_df = (
            self._checkpoints.take(blocks_df) if durable else blocks_df.persist()
        )
        try:
            return _tree_reduce_counts(blocks_df, self._tasks, shape)
        finally:
            self._replace(blocks_df)

    def _replace(self, df: DataFrame | None) -> None:
        if self._rows is not None:
            self._rows.unpersist()
        self._rows = df

    def _drop_models(self) -> None:
        while self._models_since_checkpoint:
            self._models_since_checkpoint.pop().destroy()


class _BlockCodec:
    """Converts a task's blocks to and from rows. Decoded blocks cache their position and serialized fixed fields."""

    def __init__(self, kind: type, hooks: BlockGroupHooks | None) -> None:
        field_names = [field.name for field in dataclasses.fields(kind) if field.init]
        self.links = hooks
        self._kind = kind
        self._state = getattr(kind, "STATE", field_names)
        self._fixed = [name for name in field_names if name not in self._state]

    def read(self, batches: Batches) -> Iterator:
        rows = (
            row
            for batch in batches
            for row in zip(batch["place"], batch["fixed"], batch["state"])
        )
        blocks = (
            self._block(position, fixed, state)
            for position, fixed, state in rows
            if position.is_valid
        )
        return self.links.open(blocks) if self.links else blocks

    def write(self, blocks: Iterable) -> Batches:
        indexed_blocks = map(self._placed, blocks, itertools.count())
        for block in self.links.close(indexed_blocks) if self.links else indexed_blocks:
            position, fixed = block.stored
            yield _build_record_batch(
                position, fixed=fixed, state=self._pickled(block, self._state)
            )

    def _block(self, position: pa.Scalar, fixed: pa.Scalar, state: pa.Scalar) -> Any:
        block = self._kind(
            **pickle.loads(fixed.as_buffer()), **pickle.loads(state.as_buffer())
        )
        block.stored = position.as_py(), fixed
        return block

    def _placed(self, block: Any, position: int) -> Any:
        if not hasattr(block, "stored"):
            block.stored = position, self._pickled(block, self._fixed)
        return block

    @staticmethod
    def _pickled(block: Any, names: Iterable[str]) -> bytes:
        return pickle.dumps(
            {name: getattr(block, name) for name in names}, pickle.HIGHEST_PROTOCOL
        )
