"""A per-job copy of the readings, partitioned by date and loaded incrementally."""

from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.clock import reading_date
from feedwarden.operators.readings import filter_received_between, filter_scan_window
from feedwarden.periods import SCAN_HOURS
from feedwarden.schemas import READINGS_SCHEMA
from feedwarden.sources.readings import ReadingSource
from feedwarden.storage.dated_parts import DatePartitionedTable
from feedwarden.storage.parquet import create_empty_df
from feedwarden.storage.snapshots import (
    begin_version,
    commit_version,
    get_current_version,
)


class ReadingStore:
    """A `ReadingSource` that prunes parts outside the requested time range.

    Each incremental load is committed atomically with its arrival-time watermark, so a failed or
    retried load neither loses nor duplicates rows. Readings with a null timestamp are dropped
    because no check uses them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def top_up(self, source: ReadingSource, through: datetime) -> None:
        """Append rows received since the watermark. `source` must be complete up to `through`."""
        table, metadata = self._contents()
        watermark = metadata["through"] and datetime.fromisoformat(metadata["through"])
        if watermark and watermark >= through:
            return
        version = begin_version(self._spark, self._folder)
        arrivals = source.arrivals(watermark, through).where(F.col("ts").isNotNull())
        table = table.with_part(version.path, arrivals, "ts")
        written = self._spark.read.schema(READINGS_SCHEMA).parquet(
            f"{version.path}/{table.name}"
        )
        for day, max_received_at in (
            written.groupBy(reading_date()).agg(F.max("received_at")).collect()
        ):
            metadata["newest"][
                table.folders([str(day)])[-1].removeprefix(self._folder)
            ] = str(max_received_at)
        metadata |= {**table.notes(), "through": str(through)}
        commit_version(self._spark, version, metadata)

    def readings(self, as_of: datetime, until: datetime | None = None) -> DataFrame:
        """Return the readings in the scan window for `as_of`."""
        table, _ = self._contents()
        start_date = (as_of - timedelta(hours=SCAN_HOURS)).date().isoformat()
        return filter_scan_window(
            table.read(day for day in table.dates() if day >= start_date), as_of, until
        )

    def arrivals(
        self, after: datetime | None, through: datetime | None = None
    ) -> DataFrame:
        """Return the readings received in the interval (`after`, `through`]."""
        _, metadata = self._contents()
        paths = [
            self._folder + part
            for part, max_received_at in metadata["newest"].items()
            if after is None or datetime.fromisoformat(max_received_at) > after
        ]
        if not paths:
            return create_empty_df(self._spark, READINGS_SCHEMA)
        return filter_received_between(
            self._spark.read.schema(READINGS_SCHEMA).parquet(*paths), after, through
        )

    def _contents(self) -> tuple[DatePartitionedTable, dict[str, Any]]:
        """Return the table and its metadata: the watermark and each part's max `received_at`."""
        current = get_current_version(self._spark, self._folder)
        table = DatePartitionedTable.listed_in(
            self._spark, self._folder, current, "readings", READINGS_SCHEMA
        )
        return table, current.notes if current else {"through": None, "newest": {}}
