"""Incrementally merge batches of readings into a table with one row per feed and timestamp."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.concurrency import run_concurrently
from feedwarden.operators.batches import stage_batches
from feedwarden.operators.readings import filter_usable_readings
from feedwarden.operators.screens import (
    split_candidate_matches,
    split_candidate_duplicates,
)
from feedwarden.schemas import SERIES_KEY
from feedwarden.storage.dated_parts import DatePartitionedTable
from feedwarden.storage.snapshots import (
    begin_version,
    commit_version,
    get_current_version,
)
from feedwarden.storage.workspace import materialize, temporary_stages

_KEY = [*SERIES_KEY, "ts"]
_ARRIVAL_COLUMNS = ("auto_index", *_KEY, "attribute_1", "received_at")
_STORED_SCHEMA = """
    substation_id STRING, source_tag STRING, ts TIMESTAMP_NTZ, num_readings BIGINT,
    total_power DOUBLE, last_received_at TIMESTAMP_NTZ, last_index BIGINT, latest_power DOUBLE
"""


def _aggregate_by_key(df: DataFrame) -> DataFrame:
    """Aggregate to one row per feed and timestamp."""
    latest = F.max(F.struct("last_received_at", "last_index", "latest_power"))
    return (
        df.groupBy(*_KEY)
        .agg(
            F.sum("num_readings").alias("num_readings"),
            F.sum("total_power").alias("total_power"),
            latest.alias("latest"),
        )
        .select(*_KEY, "num_readings", "total_power", "latest.*")
    )


def _to_stored_schema(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(
        *_KEY,
        F.lit(1).cast("long").alias("num_readings"),
        F.col("attribute_1").alias("total_power"),
        F.col("received_at").alias("last_received_at"),
        F.col("auto_index").alias("last_index"),
        F.col("attribute_1").alias("latest_power"),
    )


def _merge_duplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Merge to one row per feed and timestamp. Most keys are unique and skip the shuffle."""
    candidates, unique = split_candidate_duplicates(arrivals, _KEY)
    return _to_stored_schema(unique).unionByName(
        _aggregate_by_key(_to_stored_schema(candidates.distinct()))
    )


class MergedReadingsTable:
    """A merge-on-read table keyed by feed and timestamp, partitioned by reading date.

    Each batch appends a part to every affected partition, so late-arriving rows need no rewrite.
    Parts are merged on read, and a partition is compacted once it exceeds `max_parts`.

    A ledger of merged row IDs, partitioned by arrival date, is committed atomically with the parts.
    Each reading is therefore counted exactly once, even if batches overlap, fail or are replayed.
    """

    def __init__(self, spark: SparkSession, folder: str, max_parts: int = 8) -> None:
        self._spark = spark
        self._folder = folder
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the reading count, mean power and latest reading per feed and timestamp."""
        data_table, _ = self._contents()
        fragmented_dates = data_table.dates(more_parts_than=1)
        merged = data_table.read(set(data_table.dates()) - set(fragmented_dates))
        if fragmented_dates:
            base, deltas = data_table.read_largest_apart(fragmented_dates)
            candidates, unmatched = split_candidate_matches(base, deltas, _KEY)
            merged = merged.unionByName(unmatched).unionByName(
                _aggregate_by_key(candidates.unionByName(deltas))
            )
        mean_power = (F.col("total_power") / F.col("num_readings")).alias("mean_power")
        return merged.select(
            *_KEY, "num_readings", mean_power, "latest_power", "last_received_at"
        )

    def merge(self, readings: DataFrame) -> None:
        """Upsert `readings`, skipping rows that have already been merged."""
        data_table, ledger = self._contents()
        arrivals = filter_usable_readings(readings).select(*_ARRIVAL_COLUMNS)
        arrival_date = F.col("received_at").cast("date").cast("string")
        dates = {day for (day,) in arrivals.select(arrival_date).distinct().collect()}
        with temporary_stages():
            if seen_dates := dates.intersection(ledger.dates()):
                arrivals = materialize(
                    arrivals.join(ledger.read(seen_dates), "auto_index", "anti")
                )
            if not dates or seen_dates and arrivals.isEmpty():
                return
            version = begin_version(self._spark, self._folder)
            data_table, ledger = run_concurrently(
                self._spark,
                partial(
                    data_table.with_part,
                    version.path,
                    _merge_duplicate_arrivals(arrivals),
                    "ts",
                ),
                partial(ledger.with_part, version.path, arrivals, "received_at"),
            )
            commit_version(self._spark, version, data_table.notes() | ledger.notes())
        self.compact(data_table.dates(more_parts_than=self._max_parts))

    def compact(self, dates: Iterable[str]) -> None:
        """Rewrite each partition in `dates` as a single part."""
        if dates := list(dates):
            data_table, ledger = self._contents()
            version = begin_version(self._spark, self._folder)
            combined = data_table.read(dates)
            data_table = data_table.without(dates).with_part(
                version.path, _aggregate_by_key(combined), "ts"
            )
            commit_version(self._spark, version, data_table.notes() | ledger.notes())

    def live_folders(self) -> list[str]:
        """List the data directories still in use. Others can be expired once readers finish."""
        return [
            path for table in self._contents() for path in table.folders(table.dates())
        ]

    def _contents(self) -> tuple[DatePartitionedTable, DatePartitionedTable]:
        current = get_current_version(self._spark, self._folder)
        load_table = partial(
            DatePartitionedTable.listed_in, self._spark, self._folder, current
        )
        return load_table("instants", _STORED_SCHEMA), load_table(
            "ledger", "auto_index BIGINT"
        )


def split_by_arrival_date(readings: DataFrame) -> list[DataFrame]:
    """Split the readings into one batch per arrival date, oldest first."""
    arrivals = readings.select(*_ARRIVAL_COLUMNS)
    num_days = F.datediff(F.max("received_at"), F.min("received_at")) + 1
    (rows_per_day,) = arrivals.agg(F.ceil(F.count("*") / num_days)).first()
    batch_paths = stage_batches(
        arrivals, F.col("received_at").cast("date"), rows_per_day or 0
    )
    reader = readings.sparkSession.read.schema(arrivals.schema)
    return [reader.parquet(path) for path in batch_paths.values()]
