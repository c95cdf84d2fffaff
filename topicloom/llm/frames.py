"""Helpers for applying kernels that process blocks of texts to DataFrames of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.llm.kernels.words import BLOCK_BYTES, blocks

Fields = Mapping[str, Any]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for the kernels: replace null with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_text_column(
    init_task: Callable[[], Callable[[pa.Array], Fields]],
    schema: str,
    *,
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute a struct column from each text independently, using an Arrow UDF.

    ``init_task()`` runs once per task and returns a function that maps a block of texts to one array per field.
    """
    _limit_arrow_batch_size(SparkSession.active())
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = None
        for texts in batches:
            block_fn = block_fn or init_task()
            for block in blocks(texts, block_bytes):
                yield pa.RecordBatch.from_pydict(
                    block_fn(texts[block]), output_schema
                ).to_struct_array()
        _release_memory()

    return arrow_udf(process_batches, StructType.fromDDL(schema))(sanitize_text(column))


def map_blocks(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Fields]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition in blocks of about ``block_bytes`` of ``text``, which must not be null."""
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in partition_fn(
            batch[block]
            for batch in batches
            for block in blocks(batch["text"], block_bytes)
        ):
            yield pa.RecordBatch.from_pydict(result, output_schema)
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Nest all columns in a struct named ``row`` to avoid name collisions with an operator's own columns."""
    return documents.select(F.struct("*").alias("row"))


def unwrap_rows(wrapped: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten ``row`` back into columns and append ``new_columns``, replacing any with the same names."""
    row = col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return wrapped.select(row.alias("row")).select("row.*")


def row_hash(wrapped: DataFrame) -> Column:
    """Return a 64-bit hash of all fields of ``row``. Maps and variants, which Spark cannot hash, are cast to string."""
    fields = (
        (col("row")[field.name], field.dataType.simpleString())
        for field in wrapped.schema["row"].dataType
    )
    hashable = (
        value.cast("string") if "map<" in dtype or "variant" in dtype else value
        for value, dtype in fields
    )
    return xxhash64(*hashable)


def wrap_with_fields(documents: DataFrame, struct: Column) -> DataFrame:
    """Return ``wrap_rows(documents)`` plus the fields of ``struct``, which is evaluated once even if a filter follows."""
    return documents.select(F.struct("*").alias("row"), inline(array(struct)))


def add_fields(documents: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any columns with the same names."""
    wrapped = wrap_with_fields(documents, struct)
    return unwrap_rows(wrapped, **{name: col(name) for name in wrapped.columns[1:]})


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a join key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return F.struct(
        col(id_col).cast("bigint").alias("doc_id"),
        xxhash64(text_col).alias("text_hash"),
    ).alias("identity")


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one block unless the session sets a limit. This saves memory without affecting results."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)
