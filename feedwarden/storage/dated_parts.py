"""Date-partitioned tables built from incremental parts, each written by a single version."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden.storage import files
from feedwarden.storage.parquet import create_empty_df
from feedwarden.storage.snapshots import Version


@dataclass(frozen=True)
class DatePartitionedTable:
    """A versioned table with partitions stored at `<path>/<version>/<name>/date=<date>`."""

    spark: SparkSession
    path: str
    name: str
    schema: str
    versions: Mapping[str, list[str]]
    """Maps each partition date to the versions that contain a part of it."""

    @classmethod
    def listed_in(
        cls,
        spark: SparkSession,
        path: str,
        version: Version | None,
        name: str,
        schema: str,
    ) -> Self:
        """Load the table from the commit metadata of `version`; empty if `version` is None."""
        return cls(spark, path, name, schema, version.notes[name] if version else {})

    def notes(self) -> dict[str, Any]:
        """Return the metadata to commit with a version to make these parts visible."""
        return {self.name: self.versions}

    def dates(self, more_parts_than: int = 0) -> list[str]:
        """Return the partition dates whose part count exceeds `more_parts_than`."""
        return [
            day for day, parts in self.versions.items() if len(parts) > more_parts_than
        ]

    def folders(self, dates: Iterable[str]) -> list[str]:
        """Return the paths of all parts for `dates`."""
        parts = ((version, day) for day in dates for version in self.versions[day])
        return [
            f"{self.path}/{version}/{self.name}/date={day}" for version, day in parts
        ]

    def read(self, dates: Iterable[str]) -> DataFrame:
        """Read the partitions for `dates` without listing or opening any others."""
        return self._read_folders(self.folders(dates))

    def read_largest_apart(self, dates: Iterable[str]) -> tuple[DataFrame, DataFrame]:
        """Read `dates` as two DataFrames: each date's largest part, and all remaining parts."""
        get_size = partial(files.total_bytes, self.spark)
        by_size = [sorted(self.folders([day]), key=get_size) for day in dates]
        other_paths = [path for parts in by_size for path in parts[:-1]]
        return self._read_folders([parts[-1] for parts in by_size]), self._read_folders(
            other_paths
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return create_empty_df(self.spark, self.schema)

    def with_part(self, version_path: str, df: DataFrame, date_column: str) -> Self:
        """Write `df` to a version, partitioned by the date of the non-null `date_column`."""
        table_path = f"{version_path}/{self.name}"
        version = version_path.rpartition("/")[2]
        partition_date = F.col(date_column).cast("date").alias("date")
        df.select(*StructType.fromDDL(self.schema).names, partition_date).write.parquet(
            table_path, partitionBy="date"
        )
        written_dates = files.list_partition_values(self.spark, table_path, "date")
        updated_versions = {
            day: [*self.versions.get(day, []), version] for day in written_dates
        }
        return replace(self, versions={**self.versions, **updated_versions})

    def without(self, dates: Iterable[str]) -> Self:
        """Return a copy of the table that excludes all parts for `dates`."""
        retained_dates = self.versions.keys() - set(dates)
        return replace(
            self, versions={day: self.versions[day] for day in sorted(retained_dates)}
        )
