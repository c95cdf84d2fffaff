"""Small test corpora and DataFrame helpers. All texts here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two",
    "ONE two three",
    "\n\nline\nline\n \n \nline \n",
    "no break space\u0085here　and\x00nul\x1fcontrol",
    "İstanbul K ΣΑΣ straße é é 日本語のテキスト 😀😀 𝔘nicode",
    "It's 12,345.6 -- isn't it?  We'll   see\n\n  #tags *** $5 %d & a|b <i>",
    "spam " * 3000,
    "x" * 20_000,
]


def random_text(
    rng: random.Random, words: int, alphabet: str = "abcdefghilmnorstu"
) -> str:
    """Generate a text of random words. Short words are likely to repeat."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(words)
    )


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame through Arrow so that reading it does not require a Python worker."""
    column_names = spark.createDataFrame([], schema).columns
    columns = list(zip(*rows)) or [[] for _ in column_names]
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, map(list, columns)))), schema
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts))


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(statement: str, **tables: DataFrame) -> pa.Table:
    """Run DuckDB SQL over DataFrames."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()
