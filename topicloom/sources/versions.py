"""Versioned directories that preserve the last complete state if a job is interrupted."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from topicloom.runtime.storage import DirectoryTracker, list_child_names, exists

_PREFIX = "version-"


class VersionedDirectory:
    """Manages write-once ``version-N`` subdirectories of ``root``, each committed atomically.

    Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root.rstrip("/")
        self._created = DirectoryTracker(spark)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        names = list_child_names(self._spark, self._root)
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )

    def latest(self) -> int | None:
        """Return the highest committed version, or ``None`` if there is none."""
        return max(self.versions(), default=None)

    def path(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self._root}/{_PREFIX}{version:08d}"

    def has(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return exists(self._spark, self.path(version))

    def read(self, versions: Sequence[int], schema: str) -> DataFrame:
        """Read the given versions' Parquet data into one DataFrame, which is empty if ``versions`` is empty."""
        return read_parquet_dirs(self._spark, [*map(self.path, versions)], schema)

    def stream(self, schema: str) -> DataFrame:
        """Stream the Parquet data of all existing and future versions."""
        escaped_root = re.sub(r"[][{}*?\\]", r"\\\g<0>", self._root)
        return self._spark.readStream.schema(schema).parquet(
            f"{escaped_root}/{_PREFIX}*"
        )

    @contextmanager
    def write(self, version: int) -> Iterator[str]:
        """Yield a staging directory and commit it as ``version`` when the block succeeds."""
        with self._created.new_folder(self.path(version)) as staging_dir:
            yield staging_dir

    def discard_before(self, version: int) -> None:
        """Delete older versions written by this instance. Versions from earlier runs are left untouched."""
        for existing_version in self.versions():
            if existing_version < version:
                self._created.discard(self.path(existing_version))


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read Parquet directories into one DataFrame, which is empty if ``paths`` is empty."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def get_latest_version_path(spark: SparkSession, directory: str) -> str:
    """Return the path of the latest version in ``directory``, or ``directory`` itself if it has no versions."""
    versioned_dir = VersionedDirectory(spark, str(directory))
    latest_version = versioned_dir.latest()
    return directory if latest_version is None else versioned_dir.path(latest_version)
