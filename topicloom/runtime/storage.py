"""Shared storage utilities: checkpoints, scratch directories and atomic directory writes.

Paths are resolved through the Hadoop FileSystem API, so they may refer to any store that Spark can write to.
"""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows of a scratch table may be megabytes wide, so check page sizes early and keep row groups small.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    A local session may leave the setting out and gets a temporary folder. A cluster may not,
    because a temporary folder would exist on one machine only.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = _get_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="topicloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class RollingCheckpoint:
    """Checkpoints successive states, deleting this instance's previous checkpoint each time."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def take(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``. The previously returned DataFrame must not be read afterwards."""
        checkpointed_df = checkpoint(df)
        previous_path = self._latest
        self._latest = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        if previous_path is not None:
            fs, hadoop_path = _get_fs_and_path(df.sparkSession, previous_path)
            fs.delete(hadoop_path, True)
        return checkpointed_df


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, so its actual size can drive broadcast decisions."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**_SCRATCH_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_parent_dir(spark: SparkSession, path: str) -> str:
    """Return the fully qualified parent directory of ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including the scheme of the file system Spark resolves it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move_dir(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within a single file system."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def write_settings(spark: SparkSession, settings: Mapping[str, Any], path: str) -> None:
    """Write ``settings`` to a new JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(settings, indent=2).encode())
    finally:
        stream.close()


def read_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by ``write_settings``, or return an empty dict if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names directly under ``directory``, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def check_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Refusing to overwrite {path}")


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory to write to, and rename it to ``path`` when the block succeeds.

    On file systems with atomic renames, ``path`` is either absent or complete even if the job is
    interrupted. An existing ``path`` is never overwritten.
    """
    check_paths_absent(spark, path)
    staging_dir = f"{get_parent_dir(spark, path)}/_staging-{uuid.uuid4().hex}"
    fs, staging_path = _get_fs_and_path(spark, staging_dir)
    try:
        yield staging_dir
        check_paths_absent(spark, path)
        move_dir(spark, staging_dir, path)
    except Exception:
        fs.delete(staging_path, True)
        raise


class DirectoryTracker:
    """Tracks the directories it creates, so that a job deletes only its own output."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    @contextmanager
    def new_folder(self, path: str) -> Iterator[str]:
        """Create a directory with the module-level ``new_folder`` and track its path."""
        with new_folder(self._spark, path) as staging_dir:
            yield staging_dir
        self._paths.add(path)

    def discard(self, path: str) -> None:
        """Delete the directory if this instance created it."""
        if path in self._paths:
            self._paths.remove(path)
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)


class _ShuffleCleanup:
    """Enables per-query shuffle file cleanup. The setting is session-wide, so the last thread to exit restores it."""

    def __init__(self, spark: SparkSession) -> None:
        self._settings = spark.conf
        self._lock = threading.Lock()
        self._threads = 0

    @classmethod
    def of(cls, spark: SparkSession) -> _ShuffleCleanup:
        return vars(spark).setdefault("_shuffle_cleanup", cls(spark))

    def __enter__(self) -> None:
        with self._lock:
            if not self._threads:
                self._previous = self._settings.get(_SHUFFLE_CLEANUP_SETTING)
                self._settings.set(_SHUFFLE_CLEANUP_SETTING, "true")
            self._threads += 1

    def __exit__(self, *_: object) -> None:
        with self._lock:
            self._threads -= 1
            if not self._threads:
                self._settings.set(_SHUFFLE_CLEANUP_SETTING, self._previous)


class ScratchWorkspace:
    """A scratch directory for a job's intermediate tables, deleted when its ``with`` block exits.

    It is created with a unique name under the shared directory, or under ``parent_dir``, so its tables
    survive executor loss. Call ``checkpoint`` to truncate the lineage of any result needed after the block.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent_dir: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = (
            f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
            if parent_dir
            else new_scratch_path(spark, prefix)
        )

    def __enter__(self) -> ScratchWorkspace:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique path inside the workspace."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as compressed Parquet and clean up the query's shuffle files."""
        path = self.new_path()
        with _ShuffleCleanup.of(df.sparkSession):
            df.write.options(**_SCRATCH_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
