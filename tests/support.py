"""Test helpers for building small data folders and comparing results."""

from __future__ import annotations

import math
import random
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from datetime import datetime, timezone
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from topicloom.plans.catalog import QUERIES
from topicloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write a data folder, creating an empty table for each one not provided."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


@contextmanager
def run_side_by_side(
    spark: SparkSession, cases: Iterable[tuple[str, str]]
) -> Iterator[dict[tuple, Future]]:
    """Run ``(query name, data folder)`` cases in a thread pool, since queries on small tables are mostly idle."""
    # Run streaming queries one at a time: PySpark does not lock the startup of its callback server.
    stream_lock = threading.Lock()

    def run_query(name: str, data_dir: str) -> pa.Table:
        with stream_lock if name.startswith("stream_") else nullcontext():
            return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(run_query, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, excluding float and timestamp values from the sort key."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr(
            [value for value in row if not isinstance(value, (float, datetime))]
        ),
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def reference_umass(words: Sequence, documents: Sequence[set]) -> float:
    """Compute UMass coherence directly from its definition."""
    return sum(
        math.log(
            (sum(a in doc and b in doc for doc in documents) + 1)
            / sum(a in doc for doc in documents)
        )
        for a, b in combinations(words, 2)
    )


def generate_themed_texts(
    themes: int, documents: int, length: int = 60, words_per_theme: int = 15
) -> list[list[str]]:
    """Generate synthetic documents that each sample about 90% of their words from one theme.

    The first letter of a word identifies its theme.
    """
    rng = random.Random(1)

    def sample_word(theme: int) -> str:
        return (
            f"{chr(ord('a') + theme)}o{chr(ord('a') + rng.randrange(words_per_theme))}o"
        )

    return [
        [
            sample_word(index % themes if rng.random() < 0.9 else rng.randrange(themes))
            for _ in range(length)
        ]
        for index in range(documents)
    ]


def find_recovered_themes(term_lists: Iterable[Sequence[str]]) -> set[str]:
    """Return the ``generate_themed_texts`` themes that account for every term in at least one list."""
    return {
        terms[0][0] for terms in term_lists if len({term[0] for term in terms}) == 1
    }


def perplexity(
    term_lists: Sequence[Sequence],
    topic_lists: Sequence[Sequence],
    topics: int,
    prior: float,
) -> float:
    """Compute the perplexity of a sampler's topic assignments directly from its definition."""
    doc_ids = np.repeat(np.arange(len(term_lists)), [*map(len, term_lists)])
    term_ids = np.unique(np.concatenate(term_lists), return_inverse=True)[1]
    assignments = np.concatenate(topic_lists)
    doc_topic = np.full((len(term_lists), topics), prior)
    topic_term = np.full((topics, term_ids.max() + 1), prior)
    np.add.at(doc_topic, (doc_ids, assignments), 1)
    np.add.at(topic_term, (assignments, term_ids), 1)
    probs = (doc_topic / doc_topic.sum(axis=1, keepdims=True)) @ (
        topic_term / topic_term.sum(axis=1, keepdims=True)
    )
    return math.exp(-np.log(probs[doc_ids, term_ids]).mean())
