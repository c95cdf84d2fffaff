"""Tests for shared storage, size-dependent join strategies, ranking and the training loop."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from tests.support import assert_same_rows, to_sorted_rows
from topicloom.operators import ranking
from topicloom.operators.ranking import number_rows, top_per_group
from topicloom.runtime import iteration, storage
from topicloom.runtime.sizing import collect_bounded, fits_broadcast, skew_safe_join
from topicloom.sources.tables import read_table
from topicloom.sources.versions import VersionedDirectory


def mock_session_without_shared_folder(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context), checkpoint_dirs


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert storage.new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    session, _ = mock_session_without_shared_folder("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(session)


def test_local_session_falls_back_to_temp_dir():
    session, checkpoint_dirs = mock_session_without_shared_folder("local[2]")
    assert (
        checkpoint_dirs == [shared_dir := storage.get_shared_dir(session)]
        and Path(shared_dir).is_dir()
    )


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), storage.new_folder(
        spark, str(tmp_path / "out")
    ) as staging:
        Path(staging.removeprefix("file:")).mkdir()
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())


def test_cleanup_preserves_versions_from_previous_runs(spark, tmp_path):
    previous = VersionedDirectory(spark, str(tmp_path))
    current = VersionedDirectory(spark, str(tmp_path))
    for directory, version in [(previous, 1), (current, 2), (current, 3)]:
        with directory.write(version) as staging:
            Path(staging.removeprefix("file:")).mkdir()
    current.discard_before(3)
    assert current.versions() == [1, 3]


def test_only_tables_of_known_small_size_are_broadcast(spark, awkward_dir):
    assert fits_broadcast(read_table(spark, awkward_dir, "run_vocab"))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.sparkContext.parallelize([(1,)]).toDF("id int"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "The table")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 7, 6)) AS key", "id"
    )
    lookup_df = spark.range(4).selectExpr("id % 3 AS key", "id AS value")
    assert_same_rows(
        skew_safe_join(df, lookup_df, "key", how, broadcast=False),
        df.join(lookup_df, "key", how),
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    keys_df = spark.range(1_000).selectExpr("xxhash64(id) AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_rows = sorted(
            number_rows(keys_df, ["key"], "number", start=7).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row.number for row in numbered_rows] == list(range(7, 1_007))


def test_distributed_top_n_matches_single_task_result(spark, monkeypatch):
    df = spark.range(500).selectExpr("id % 7 AS n", "string(id) AS term")
    single_task_df = ranking.first_rows(df, ["-n", "term"], 200, "place")
    monkeypatch.setattr(ranking, "MOST_ROWS_IN_ONE_TASK", 10)
    assert_same_rows(
        ranking.first_rows(df, ["-n", "term"], 200, "place"), single_task_df
    )


def test_workspace_cleanup_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "kept").touch()
    with storage.ScratchWorkspace(spark, "work", str(tmp_path)) as workspace:
        result_df = storage.checkpoint(workspace.save(spark.range(5)))
    assert [path.name for path in tmp_path.iterdir()] == [
        "kept"
    ] and result_df.count() == 5


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_per_group_is_exact_with_and_without_salting(spark, limit):
    df = spark.range(6_000).selectExpr("nullif(id % 2, 1) AS kind", "id")
    ranked_df = top_per_group(df, "kind", "id DESC", limit)
    assert set(to_sorted_rows(ranked_df.select("id", "rank"))) == {
        (5_999 - i, i // 2 + 1) for i in range(2 * limit)
    }


def test_blocks_recover_from_cache_eviction(spark, monkeypatch):
    @dataclass
    class ArrayBlock:
        values: np.ndarray

    def build_blocks(batches, acc):
        for batch in batches:
            acc += sum(batch["id"].to_pylist())
            yield ArrayBlock(batch["id"].to_numpy())

    def update_block(block, total, acc):
        block.values = (block.values + total[0]) % 97
        acc += block.values.sum()

    # Lower the limits to force a two-level tree aggregation of the four tasks' partial sums and trigger a checkpoint.
    monkeypatch.setattr(iteration, "COLLECT_BYTES", 8)
    monkeypatch.setattr(iteration, "TALLY_FAN_IN", 2)
    monkeypatch.setattr(iteration, "CHECKPOINT_INTERVAL", 3)
    expected = np.arange(50)
    with iteration.BlockSet(ArrayBlock, 4, (1,)) as blocks:
        total = blocks.load(spark.range(50, numPartitions=4), build_blocks)
        for _ in range(5):
            spark.catalog.clearCache()
            total, expected = (
                blocks.advance(update_block, total),
                (expected + expected.sum()) % 97,
            )
            assert total[0] == expected.sum()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_oversized_model_is_rejected():
    with pytest.raises(ValueError, match="fewer terms or topics"):
        iteration.check_model_size((1_000, 1_000_000))


def test_concurrent_saves_restore_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with storage.ScratchWorkspace(spark, "test") as workspace, ThreadPoolExecutor(
        4
    ) as pool:
        row_counts = pool.map(
            lambda n: workspace.save(spark.range(n).repartition(2)).count(), range(8)
        )
        assert list(row_counts) == [*range(8)]
    assert spark.conf.get(config_key) == "false"
