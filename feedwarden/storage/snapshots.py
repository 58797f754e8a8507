"""Versioned Parquet tables, where each update writes a new version alongside the previous one.

A version is committed once its marker file exists. The marker is written last, so a job that fails
midway leaves the previous version readable. Assumes a single writer per table.
"""

import json
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedwarden.storage import files
from feedwarden.storage.parquet import create_empty_df

_COMMIT_MARKER = "_COMPLETE"

# Retain the current version, plus the previous one for in-flight readers.
_RETAINED_VERSIONS = 2


@dataclass(frozen=True)
class Version:
    """A committed table version and its commit metadata (`notes`)."""

    number: int
    path: str
    notes: dict[str, Any]


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        map(int, files.list_partition_values(spark, path, "version")), reverse=True
    )


def get_version_path(path: str, number: int) -> str:
    """Return the path of version `number` of the table at `path`."""
    return f"{path}/version={number}"


def get_current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version under `path`, if any."""
    for number in _list_version_numbers(spark, path):
        version_path = get_version_path(path, number)
        if files.exists(spark, f"{version_path}/{_COMMIT_MARKER}"):
            metadata = json.loads(
                files.read_text(spark, f"{version_path}/{_COMMIT_MARKER}")
            )
            return Version(number, version_path, metadata)
    return None


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List the version paths of a `SnapshotTable` that a retention policy may expire."""
    current = get_current_version(spark, path)
    older_versions = [
        n for n in _list_version_numbers(spark, path) if current and n < current.number
    ]
    return [
        get_version_path(path, number)
        for number in older_versions[_RETAINED_VERSIONS - 1 :]
    ]


def begin_version(spark: SparkSession, path: str) -> files.OwnedFolder:
    """Create an empty folder for the next version under `path`."""
    next_version = max(_list_version_numbers(spark, path), default=0) + 1
    return files.OwnedFolder(spark, get_version_path(path, next_version))


def commit_version(
    spark: SparkSession, folder: files.OwnedFolder, metadata: dict[str, Any]
) -> None:
    """Commit `folder` as the latest version by writing `metadata` to its marker file."""
    files.create_text(spark, f"{folder.path}/{_COMMIT_MARKER}", json.dumps(metadata))


def write_version(
    df: DataFrame, path: str, metadata: dict[str, Any], partition_by: Sequence[str] = ()
) -> files.OwnedFolder:
    """Write `df` as a new version under `path` and commit it with `metadata`."""
    folder = begin_version(df.sparkSession, path)
    df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    commit_version(df.sparkSession, folder, metadata)
    return folder


class SnapshotTable:
    """A table in which every version is a full snapshot.

    Superseded versions are deleted only if this instance wrote them. The folder's owner is
    responsible for expiring versions from earlier runs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._written: deque[files.OwnedFolder] = deque()

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return get_current_version(self._spark, self._path)

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the current version."""
        version = self.current()
        return version.notes if version else {}

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame before the first commit."""
        version = self.current()
        if version is None:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(version.path)

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Replace the table's contents with `df`, which may be derived from `read()`."""
        self._written.append(write_version(df, self._path, metadata))
        if len(self._written) > _RETAINED_VERSIONS:
            self._written.popleft().remove()
