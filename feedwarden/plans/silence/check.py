"""Detect which stations are silent at a given time and which of them are due a notification.

An outage is identified by its station and last data timestamp. It is notified once per level,
so a station that recovers and fails again restarts at the lowest escalation level.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import instant, minutes_between
from feedwarden.functions.text import normalize_email
from feedwarden.operators.ranking import with_page, with_position
from feedwarden.operators.readings import (
    filter_liveness_readings,
    filter_usable_readings,
)
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.schemas import METER, SCADA, STATION

ALERT_COLUMNS = (STATION, "last_data_ts", "gap_minutes", "gap_level")


def get_last_data_ts(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `last_data_ts` to every row of `stations`, null if the station never reported.

    Scans the full history, because a lookback window would miss the longest outages.
    """
    latest = (
        filter_liveness_readings(readings)
        .groupBy(STATION)
        .agg(F.max("ts").alias("last_data_ts"))
    )
    return stations.join(latest, STATION, "left")


def with_gap_levels(last_seen: DataFrame, policy: Ladder, as_of: datetime) -> DataFrame:
    """Add `gap_minutes` since `last_data_ts` and the corresponding `gap_level`."""
    gap = minutes_between(F.col("last_data_ts"), instant(as_of))
    level = policy.station_level(F.col("gap_minutes"))
    return last_seen.withColumn("gap_minutes", gap).withColumn("gap_level", level)


def compute_station_levels(
    readings: DataFrame, stations: DataFrame, policy: Ladder, as_of: datetime
) -> DataFrame:
    """Return the `ALERT_COLUMNS` for every station."""
    return with_gap_levels(
        get_last_data_ts(readings, stations.select(STATION)), policy, as_of
    )


def mark_due(levels: DataFrame, log: DataFrame) -> DataFrame:
    """Add `is_due`, true if the level exceeds both 0 and every level logged for the same outage."""
    notified = log.groupBy(
        F.col(STATION).alias("_station"), F.col("last_data_ts").alias("_last_data_ts")
    ).agg(F.max("gap_level").alias("_level"))
    same_outage = (F.col(STATION) == F.col("_station")) & F.col(
        "last_data_ts"
    ).eqNullSafe(F.col("_last_data_ts"))
    is_due = F.col("gap_level") > F.greatest("_level", F.lit(0))
    joined = levels.join(notified, same_outage, "left")
    return joined.select(*levels.columns, is_due.alias("is_due"))


def filter_due_alerts(levels: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows of `levels` that are due a notification."""
    return mark_due(levels, log).where("is_due").drop("is_due")


def _urgency_order() -> list[Column]:
    return [F.desc("gap_level"), F.asc_nulls_first("last_data_ts"), F.asc(STATION)]


def rank_by_urgency(alerts: DataFrame, max_messages: int | None = None) -> DataFrame:
    """Rank the alerts by level and then age, keeping only the top `max_messages` if set."""
    if max_messages is not None and max_messages < 0:
        raise ValueError(f"the message cap cannot be negative: {max_messages}")
    ranked = with_position(alerts, _urgency_order())
    return (
        ranked
        if max_messages is None
        else ranked.where(F.col("position") <= max_messages)
    )


def route_alerts(alerts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return one row per alert and distinct `email` subscribed to its level (null if none is)."""
    subscribers = (
        contacts.select(F.col(STATION).alias("_station"), "gap_level", "email")
        .withColumn("email", normalize_email(F.col("email")))
        .dropna()
        .groupBy("_station", "email")
        .agg(F.min("gap_level").alias("_from_level"))
    )
    is_subscribed = (F.col(STATION) == F.col("_station")) & (
        F.col("_from_level") <= F.col("gap_level")
    )
    return alerts.join(subscribers, is_subscribed, "left").select(
        *alerts.columns, "email"
    )


def with_recipients(alerts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add the sorted list of `recipients`, which may be empty, to each alert."""
    recipients = F.sort_array(F.collect_list("email")).alias("recipients")
    return route_alerts(alerts, contacts).groupBy(*alerts.columns).agg(recipients)


def build_digests(
    alerts: DataFrame, contacts: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Build one digest per recipient, plus one with a null email for alerts with no recipient.

    If `page_size` is set, digests are paginated into one row per `page`.
    """
    routed = route_alerts(alerts, contacts)
    group_keys = ["email"]
    if page_size:
        routed = with_page(routed, group_keys, [STATION], page_size)
        group_keys = ["email", "page"]
    return routed.groupBy(*group_keys).agg(
        F.count("*").alias("num_stations"),
        F.max("gap_level").alias("top_level"),
        F.sort_array(F.collect_list(STATION)).alias("substation_ids"),
    )


def find_stale_feeds(
    readings: DataFrame, as_of: datetime, stale_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return SCADA and meter feeds silent for at least `stale_after` at stations still reporting."""
    latest_by_source = (
        F.max(F.when(F.col("source_tag") == source, F.col("ts"))).alias(source)
        for source in (SCADA, METER)
    )
    cutoff = instant(as_of - stale_after)
    return (
        filter_usable_readings(readings)
        .groupBy(STATION)
        .agg(F.max("ts").alias("station_last_ts"), *latest_by_source)
        .unpivot(
            [STATION, "station_last_ts"], [SCADA, METER], "source_tag", "last_data_ts"
        )
        .where((F.col("last_data_ts") <= cutoff) & (F.col("station_last_ts") > cutoff))
        .select(STATION, "source_tag", "last_data_ts", "station_last_ts")
        .withColumn(
            "gap_minutes", minutes_between(F.col("last_data_ts"), instant(as_of))
        )
    )
