"""State that the silence check persists between runs."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.clock import instant
from feedwarden.operators.readings import filter_liveness_readings
from feedwarden.schemas import STATION, STATUS_LOG_SCHEMA
from feedwarden.storage.parquet import append_missing, read_or_empty
from feedwarden.storage.snapshots import SnapshotTable

LOG_COLUMNS = (STATION, "gap_level", "last_data_ts", "notified_at")

# An outage is notified at most once per level.
NOTIFICATION_KEY = (STATION, "last_data_ts", "gap_level")

# Returns the readings received after a watermark, or all readings for `None`.
ArrivalsReader = Callable[[datetime | None], DataFrame]


def with_notified_at(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Add a `notified_at` column set to the run time `as_of`."""
    return alerts.withColumn("notified_at", instant(as_of))


class LastSeenTable:
    """Each station's latest timestamps, stored so that only the first run scans the full history.

    Later runs merge in newly received rows, regardless of event time. The max aggregation is
    idempotent, so they look back by `overlap` to catch rows that became visible out of order.
    """

    _SCHEMA = (
        "substation_id STRING, last_data_ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    )

    def __init__(
        self, spark: SparkSession, path: str, overlap: timedelta = timedelta(minutes=15)
    ) -> None:
        self._table = SnapshotTable(spark, path, self._SCHEMA)
        self._overlap = overlap

    def updated(self, read_arrivals: ArrivalsReader) -> DataFrame:
        """Return the table merged with newly received readings, without writing anything."""
        stored, watermark = self._table.read(), None
        if metadata := self._table.notes():
            # Use the earlier bound, in case the source lagged or a row is future-dated.
            (max_received_at,) = stored.agg(F.max("received_at")).first()
            watermark = (
                max_received_at
                and min(max_received_at, datetime.fromisoformat(metadata["as_of"]))
                - self._overlap
            )
        new_readings = filter_liveness_readings(read_arrivals(watermark)).select(
            STATION, "ts", "received_at"
        )
        max_exprs = (
            F.max(column).alias(column) for column in ("last_data_ts", "received_at")
        )
        return stored.union(new_readings).groupBy(STATION).agg(*max_exprs)

    def update(self, read_arrivals: ArrivalsReader, as_of: datetime) -> DataFrame:
        """Store the `updated` table for the run at `as_of`, and return it."""
        self._table.replace(self.updated(read_arrivals), as_of=as_of.isoformat())
        return self._table.read()


class StatusLog:
    """Append-only notification log: an imported history plus the notifications sent since."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._history = SnapshotTable(spark, f"{path}/history", STATUS_LOG_SCHEMA)
        self._sent = f"{path}/sent"

    def is_started(self) -> bool:
        """Return whether a history has been imported."""
        return self._history.current() is not None

    def start_from(self, history: DataFrame) -> None:
        """Import `history` unchanged, unless the log is already initialized."""
        if not self.is_started():
            self._history.replace(history.select(*LOG_COLUMNS))

    def read(self) -> DataFrame:
        """Read the full log, including the imported history."""
        return self._history.read().unionByName(
            read_or_empty(self._spark, self._sent, STATUS_LOG_SCHEMA)
        )

    def save(self, notifications: DataFrame) -> None:
        """Append the `notifications` that have not been saved yet."""
        append_missing(notifications.select(*LOG_COLUMNS), self._sent, NOTIFICATION_KEY)


class PublishedStatus:
    """One row per station with its latest notification, for dashboards to read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, STATUS_LOG_SCHEMA)

    def is_started(self) -> bool:
        """Return whether a snapshot has been published."""
        return self._table.current() is not None

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._table.read()

    def upsert(self, notifications: DataFrame) -> None:
        """Upsert log rows, keeping the latest per station. Idempotent and order-independent."""
        latest = F.max(F.struct("notified_at", "gap_level", "last_data_ts")).alias(
            "latest"
        )
        candidates = self.read().unionByName(notifications.select(*LOG_COLUMNS))
        merged = candidates.groupBy(STATION).agg(latest).select(STATION, "latest.*")
        self._table.replace(merged.select(*LOG_COLUMNS))
