"""Data sources that supply readings to the hourly checks."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators.readings import filter_received_between, filter_scan_window
from feedwarden.schemas import READINGS_SCHEMA
from feedwarden.sources.tables import read_validated_parquet
from feedwarden.sources.yearly import read_yearly
from feedwarden.storage import files


class ReadingSource(Protocol):
    """A source of readings queryable by event or arrival time. Also implemented by `Database`."""

    def readings(self, as_of: datetime, until: datetime | None = None) -> DataFrame:
        """Return the readings in the scan window for `as_of`."""

    def arrivals(
        self, after: datetime | None, through: datetime | None = None
    ) -> DataFrame:
        """Return the readings received in the given time range; a None bound is unbounded."""


@dataclass(frozen=True)
class ParquetReadings:
    """Readings in Parquet: unpartitioned, partitioned by `reading_date`, or in yearly tables."""

    spark: SparkSession
    path: str

    def readings(self, as_of: datetime, until: datetime | None = None) -> DataFrame:
        """Return the readings in the scan window for `as_of`, pruning date or year partitions."""
        if files.list_partition_values(self.spark, self.path, "table_year"):
            return read_yearly(self.spark, self.path, as_of, until)
        return filter_scan_window(
            read_validated_parquet(self.spark, self.path, READINGS_SCHEMA), as_of, until
        )

    def arrivals(
        self, after: datetime | None, through: datetime | None = None
    ) -> DataFrame:
        """Return the readings received in the range, skipping older files via Parquet stats."""
        return filter_received_between(
            read_validated_parquet(self.spark, self.path, READINGS_SCHEMA),
            after,
            through,
        )
