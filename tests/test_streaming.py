"""Check that streaming results match batch results regardless of batch boundaries, arrival order and restarts."""

import random
import threading
import time
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import TABLES
from tests.support import assert_same_rows, run_sql, utc, write_data_folder, write_rows
from topicloom.plans.sql import load_sql
from topicloom.plans.streams import stream_topic_model_update
from topicloom.sources.tables import read_saved_run
from topicloom.sources.versions import VersionedDirectory
from topicloom.streaming.catalog import STREAMS

NUM_BATCHES = 3


def run_stream_with_restarts(spark, tmp_path, monkeypatch, name, table):
    """Stream the table's rows in random order from several files, failing after each write of the second batch."""
    data_dir = tmp_path / "data"
    target = str(tmp_path / "target")
    for static_table in TABLES.keys() - {table}:
        write_rows(
            data_dir / f"{static_table}.parquet", static_table, TABLES[static_table]
        )
    rows = random.Random(4).sample(TABLES[table], len(TABLES[table]))
    original_write = VersionedDirectory.write

    @contextmanager
    def write_then_fail(directory, version):
        with original_write(directory, version) as staging:
            yield staging
        if version == 1:
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(VersionedDirectory, "write", write_then_fail)
    n_failures = 0
    for batch in range(NUM_BATCHES):
        write_rows(
            data_dir / f"{table}.parquet" / f"{batch}.parquet",
            table,
            rows[batch::NUM_BATCHES],
        )
        result_df = None
        while result_df is None:
            try:
                result_df = STREAMS[name](spark, str(data_dir), target).catch_up()
            except StreamingQueryException as error:
                n_failures += 1
                assert "stopped by the test" in str(error) and n_failures < 10
    assert n_failures
    return result_df


@pytest.mark.parametrize(
    ("name", "table", "statement"),
    [
        ("corpus", "motion_files", "current_motion_texts"),
        ("term_counts", "motion_files", "current_term_counts"),
        ("vocabulary", "motions", "build_vocabulary"),
        ("monthly_terms", "motions", "monthly_top_terms"),
        ("coherence", "motions", "monitored_coherence"),
        ("tags", "motions", "leading_motion_topics"),
    ],
)
def test_stream_matches_batch(
    spark, awkward_dir, tmp_path, monkeypatch, name, table, statement
):
    result_df = run_stream_with_restarts(spark, tmp_path, monkeypatch, name, table)
    assert_same_rows(result_df, run_sql(awkward_dir, load_sql(statement)))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes ``(path, day, raw)`` records to a new source file and builds the named stream."""
    data_dir = tmp_path / "data"
    for table in ("stop_words", "noun_lexicon", "noun_exceptions"):
        write_rows(data_dir / f"{table}.parquet", table, [])

    def append_batch(name, files):
        rows = [
            (10_000 * day + i, path, raw, *[utc(2013, 1, day)] * 2)
            for i, (path, day, raw) in enumerate(files)
        ]
        write_rows(
            data_dir / "motion_files.parquet" / f"{time.time_ns()}.parquet",
            "motion_files",
            rows,
        )
        return STREAMS[name](spark, str(data_dir), str(tmp_path / "target"))

    return append_batch


def test_revisions_retract_counts_and_stale_versions_are_ignored(deliver):
    def ingest_and_count(day, raw):
        return sorted(
            deliver("term_counts", [("a.xml", day, raw)]).catch_up().collect()
        )

    assert ingest_and_count(2, "<CONTENT>trade trade peace") == [
        ("peace", 1, 1),
        ("trade", 2, 1),
    ]
    assert ingest_and_count(4, "<CONTENT>trade border") == [
        ("border", 1, 1),
        ("trade", 1, 1),
    ]
    assert ingest_and_count(3, "<CONTENT>late") == [("border", 1, 1), ("trade", 1, 1)]
    assert ingest_and_count(5, "withdrawn") == []


def test_micro_batch_updates_state_only_for_affected_keys(deliver):
    def make_word(number):
        return "x" + "".join(chr(ord("a") + int(digit)) for digit in f"{number:04}")

    deliver(
        "term_counts",
        [(f"{i}.xml", 1, f"<CONTENT>trade {make_word(i)}") for i in range(3_000)],
    ).catch_up()
    job, stream = deliver(
        "term_counts", [(f"{i}.xml", 2, "<CONTENT>trade peace") for i in range(1_000)]
    )
    stage_metrics = []
    for stage in job.stages(stream):
        query = stage.trigger(availableNow=True).start()
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
        stage_metrics.append(
            (query.lastProgress.numInputRows, state.numRowsUpdated, state.numRowsTotal)
        )

    assert stage_metrics == [(1_000, 1_000, 3_000), (1_002, 1_002, 3_002)]
    expected = [
        ("peace", 1_000, 1_000),
        ("trade", 3_000, 3_000),
        *((make_word(i), 1, 1) for i in range(1_000, 3_000)),
    ]
    assert sorted(job.result().collect()) == expected


def test_large_batch_does_not_read_or_rewrite_existing_files(deliver, tmp_path):
    deliver(
        "corpus", [(f"{i}.xml", 2, "<CONTENT>old") for i in range(2_000)]
    ).catch_up()
    original_files = {
        path: path.read_bytes()
        for path in (tmp_path / "target" / "corpus").rglob("*.parquet")
    }
    for path in original_files:
        path.write_bytes(b"made unreadable for the test")

    hot_key_rows = [("0.xml", 1, "<CONTENT>late")] * 30_000
    deliver(
        "corpus",
        [(f"{i}.xml", 1 + 2 * (i % 2), "<CONTENT>new") for i in range(1_000)]
        + hot_key_rows,
    ).catch_up()

    for path, content in original_files.items():
        assert path.read_bytes() == b"made unreadable for the test"
        path.write_bytes(content)
    corpus_df = deliver("corpus", []).catch_up()
    assert sorted(corpus_df.groupBy("text").count().collect()) == [
        ("new", 500),
        ("old", 1_500),
    ]


def test_follow_runs_both_queries_until_one_is_stopped(spark, deliver):
    job, stream = deliver("term_counts", [])
    job_thread = threading.Thread(
        target=job.follow, args=(stream, "200 milliseconds"), daemon=True
    )
    job_thread.start()
    deliver("term_counts", [("a.xml", 1, "<CONTENT>trade")])
    deadline = time.monotonic() + 120
    while not (counts := job.result().collect()) and time.monotonic() < deadline:
        time.sleep(0.5)
    spark.streams.active[0].stop()
    job_thread.join(60)
    assert counts == [("trade", 1, 1)] and not spark.streams.active


def test_model_update_counts_in_vocabulary_tokens_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    restarted_df = run_stream_with_restarts(
        spark, tmp_path, monkeypatch, "model", "motions"
    )
    model = read_saved_run(spark, awkward_dir).model
    counts = dict(
        zip(*run_sql(awkward_dir, load_sql("corpus_term_counts")).to_pydict().values())
    )
    for result_df in (restarted_df, stream_topic_model_update(spark, awkward_dir)):
        delta = (
            np.reshape(
                [row.weight for row in sorted(result_df.collect())], model.weights.shape
            )
            - model.weights
        )
        assert delta.min() >= 0
        assert delta.sum(axis=0) == pytest.approx(
            [counts.get(term, 0) for term in model.terms["term"].to_pylist()]
        )


def test_model_update_assigns_tokens_to_ground_truth_topics(
    spark, themed_words, tmp_path
):
    vocabulary = sorted({word for words in themed_words for word in words})
    tables = {
        "run_vocab": list(enumerate(vocabulary)),
        "run_tokens": [
            (i, pos, i, ord(word[0]) - ord("a"))
            for i, word in enumerate(vocabulary)
            for pos in range(20)
        ],
        "motions": [
            (doc_id, str(doc_id), " ".join(words))
            for doc_id, words in enumerate(themed_words)
        ],
    }
    rows = stream_topic_model_update(
        spark, write_data_folder(tmp_path, tables)
    ).collect()
    assert (
        sum(row.weight - 20 for row in rows if row.topic == ord(row.term[0]) - ord("a"))
        > 0.95 * 18_000
    )
