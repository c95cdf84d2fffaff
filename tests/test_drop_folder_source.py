"""Tests for the drop folder source: ledger pagination, partition planning and exactly-once file ingestion."""

import os
import tracemalloc

import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException
from topicloom.streaming.catalog import STREAMS
from topicloom.streaming.files import FolderIngest


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "drop [1]" / "old.xml").mkdir(parents=True)
    return tmp_path / "drop [1]"


def write_files(folder, names, text=""):
    for name in names:
        (folder / name).write_text(text)
        # Delivered files keep their original mtime, so it does not indicate arrival time.
        os.utime(folder / name, (0, 0))


def read_paths_between(reader, start, end):
    batches = (
        batch
        for partition in reader.partitions(start, end)
        for batch in reader.read(partition)
    )
    return sorted(path for batch in batches for path in batch["path"].to_pylist())


def test_files_are_ingested_exactly_once_with_crash_before_or_after_write(
    spark, folder, tmp_path, monkeypatch
):
    def run_stream():
        return sorted(
            STREAMS["folder"](spark, str(folder), str(tmp_path / "target"))
            .catch_up()
            .collect()
        )

    write_files(
        folder, [".hidden.xml", "skipped.txt", "old.xml/inner.xml"], "<CONTENT>one"
    )
    assert run_stream() == [(".hidden.xml", 12, "lines", "one")]

    write_files(folder, ["_empty.xml"])
    original_process = FolderIngest.process
    for before_crash in (lambda *_: None, original_process):

        def failing_process(*args):
            before_crash(*args)
            raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patched.setattr(FolderIngest, "process", failing_process)
            run_stream()

    write_files(folder, ["a b%20.xml"], "<CONTENT>one")
    expected = [(".hidden.xml", 12, "lines", "one"), ("_empty.xml", 0, "none", None)]
    expected += [("a b%20.xml", 12, "lines", "one")]
    assert run_stream() == expected
