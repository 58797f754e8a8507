"""Intermediate results of each silence check step, for tracing why a notification was sent."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators.readings import filter_by_station_ids
from feedwarden.periods import DEFAULT_AS_OF
from feedwarden.plans.silence import check
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.schemas import STATION
from feedwarden.sources.tables import Tables, load_telemetry


def filter_stations(
    spark: SparkSession, data_dir: str, station_ids: Collection[str] | None = None
) -> DataFrame:
    """Return the readings for `station_ids`, or all readings if no list is given."""
    readings = filter_by_station_ids(Tables(spark, data_dir).readings(), station_ids)
    return readings.select("auto_index", STATION, "source_tag", "ts", "attribute_1")


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamp at which each station reported a value."""
    readings, stations = load_telemetry(spark, data_dir)
    return check.get_last_data_ts(readings, stations.select(STATION))


def gap_new_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return alerts for silent stations whose current level has not been notified yet."""
    tables = Tables(spark, data_dir)
    policy = Ladder.from_table(tables.escalation_levels())
    levels = check.with_gap_levels(last_seen(spark, data_dir), policy, as_of)
    return check.filter_due_alerts(levels, tables.status_log())


def assign_contacts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the due alerts with their recipients."""
    contacts = Tables(spark, data_dir).contacts()
    return check.with_recipients(gap_new_alerts(spark, data_dir, as_of), contacts)


def cap_notifications(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    max_messages: int = 5,
) -> DataFrame:
    """Return the most urgent due alerts, up to `max_messages`."""
    return check.rank_by_urgency(gap_new_alerts(spark, data_dir, as_of), max_messages)
