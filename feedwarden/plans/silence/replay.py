"""Replay many hourly runs of the silence check in one batch.

To avoid a cross join of stations and hours, each station's history is split into *intervals* with
a constant `last_data_ts`. The hours an interval spends at each level are computed directly from
the policy's thresholds. Each such *escalation* is due exactly one notification.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.clock import (
    HOUR,
    ceil_div,
    ceil_hour_index,
    hour_index_to_timestamp,
    minutes_between,
    to_micros,
)
from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.ordered import running_count, with_window_columns
from feedwarden.operators.readings import filter_liveness_readings
from feedwarden.periods import HourlyRuns
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.schemas import STATION
from feedwarden.storage.workspace import materialize, materialize_result

_ESCALATION = "array<struct<gap_level:bigint,hour:bigint,last_hour:bigint>>"
_BEFORE_ALL_TIME = -(2**63)


def get_observations(readings: DataFrame, known_from: str = "ts") -> DataFrame:
    """Return each liveness reading with the first run `hour` it is visible in, based on `known_from`."""
    hour = ceil_hour_index(F.col(known_from)).alias("hour")
    return filter_liveness_readings(readings).select(STATION, hour, "ts")


def build_last_seen_intervals(
    observations: DataFrame, stations: DataFrame, runs: HourlyRuns
) -> DataFrame:
    """Return each listed station's intervals (`first_hour` to `last_hour`) of constant `last_data_ts`.

    `observations` is pre-aggregated to one row per station and run before the window sort.
    """
    station_keys = stations.select(STATION)
    per_run = (
        observations.where(F.col("hour") <= runs.last_hour)
        .unionByName(station_keys, allowMissingColumns=True)
        .groupBy(
            STATION, F.greatest("hour", F.lit(runs.first_hour)).alias("first_hour")
        )
        .agg(F.max("ts").alias("last_data_ts"))
    )
    window = Window.partitionBy(STATION).orderBy("first_hour")
    prev_max_ts = F.max("last_data_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_hour = F.coalesce(F.lead("first_hour").over(window) - 1, F.lit(runs.last_hour))
    return (
        per_run.withColumn(
            "is_news", F.coalesce(F.col("last_data_ts") > prev_max_ts, F.lit(True))
        )
        .where("is_news")
        .select(STATION, "last_data_ts", "first_hour", last_hour.alias("last_hour"))
        .join(station_keys, STATION, "left_semi")
    )


def compute_escalations(intervals: DataFrame, policy: Ladder) -> DataFrame:
    """Return one row per interval and observed level above 0, spanning `hour` through `last_hour`."""
    last_data_micros = F.col("since")
    first_hour = F.col("first_hour")
    last_hour = F.col("last_hour")
    # The first run at or above each level. A station that never reported starts at the top level.
    start_hours = [
        F.greatest(first_hour, ceil_div(last_data_micros + level.min_gap_micros, HOUR))
        for level in policy.rungs
    ]
    level_ranges = [
        F.struct(F.lit(level.gap_level), start, F.least(last_hour, next_start - 1))
        for level, (start, next_start) in zip(
            policy.rungs, itertools.pairwise([*start_hours, last_hour + 1])
        )
    ]
    return (
        intervals.withColumn("since", to_micros(F.col("last_data_ts")))
        .select(
            STATION, "last_data_ts", F.inline(F.array(*level_ranges).cast(_ESCALATION))
        )
        .where((F.col("gap_level") > 0) & (F.col("hour") <= F.col("last_hour")))
    )


def to_notifications(sent: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert escalations to notification rows, using `hour` as the send time."""
    as_of = hour_index_to_timestamp(F.col("hour"))
    gap = minutes_between(F.col("last_data_ts"), as_of)
    return sent.select(
        as_of.alias("as_of"),
        *extra_columns,
        STATION,
        "last_data_ts",
        gap.alias("gap_minutes"),
        "gap_level"
    )


def apply_message_cap(escalations: DataFrame, max_messages: int) -> DataFrame:
    """Return the escalations sent when each run is capped at its `max_messages` most urgent ones.

    Each run depends on earlier runs, but hours can still be ranked in parallel. Every escalation
    is queued at its first hour. Each hour keeps its most urgent rows and defers the rest to the
    next hour, where they may displace others, or expire if they no longer apply. Urgency is
    constant, so this converges to the result of processing the hours sequentially. The number of
    iterations equals the duration of the longest backlog in hours, regardless of the length of
    the period, and each iteration re-ranks only the hours that gained rows.
    """
    sort_keys = {
        "_level": -F.col("gap_level"),
        "_age": F.coalesce(to_micros(F.col("last_data_ts")), F.lit(_BEFORE_ALL_TIME)),
    }
    hour = F.col("hour")
    exceeds_cap = F.col("position") > max_messages
    # Each iteration's ranking and the hours it is still valid for (those not re-ranked since).
    rankings: list[tuple[DataFrame, set[int]]] = []

    def get_rows_within_cap(hours: set[int]) -> list[DataFrame]:
        matches = (
            (ranked, sorted(valid_hours & hours)) for ranked, valid_hours in rankings
        )
        return [
            ranked.where(~exceeds_cap & hour.isin(valid_hours))
            for ranked, valid_hours in matches
            if valid_hours
        ]

    queued = materialize(escalations.withColumns(sort_keys))
    while True:
        blocks = BlockPartitioning.plan(queued, ["hour"], [*sort_keys, STATION])
        ranked = materialize(
            with_window_columns(queued, blocks, position=running_count())
        )
        is_deferred = exceeds_cap & (hour < F.col("last_hour"))
        has_backlog = dict(ranked.groupBy("hour").agg(F.max(is_deferred)).collect())
        rankings = [
            (prev_ranked, valid_hours - has_backlog.keys())
            for prev_ranked, valid_hours in rankings
        ]
        rankings.append((ranked, set(has_backlog)))
        hours_to_rerank = {
            hour_index + 1 for hour_index, backlog in has_backlog.items() if backlog
        }
        if not hours_to_rerank:
            sent = get_rows_within_cap(
                set().union(*(valid_hours for _, valid_hours in rankings))
            )
            return reduce(DataFrame.unionByName, sent, ranked.limit(0)).drop(*sort_keys)
        deferred = ranked.where(is_deferred).withColumn("hour", hour + 1)
        queued = reduce(
            DataFrame.unionByName, get_rows_within_cap(hours_to_rerank), deferred
        ).drop("position")


def hourly_notifications(
    readings: DataFrame,
    stations: DataFrame,
    policy: Ladder,
    runs: HourlyRuns,
    max_messages: int | None = None,
) -> DataFrame:
    """Return the notifications `runs` would send, assuming an initially empty log and no late data.

    If `max_messages` is set, each notification also includes its `position` within its run.
    """
    escalations = compute_escalations(
        build_last_seen_intervals(get_observations(readings), stations, runs), policy
    )
    if max_messages is None:
        return to_notifications(escalations)
    sent = materialize_result(lambda: apply_message_cap(escalations, max_messages))
    return to_notifications(sent, "position")


def compute_expected_notifications(
    readings: DataFrame, stations: DataFrame, policy: Ladder, runs: HourlyRuns
) -> DataFrame:
    """Return the notifications `runs` should have sent, given the readings received by each run."""
    observations = get_observations(readings, known_from="received_at")
    return to_notifications(
        compute_escalations(
            build_last_seen_intervals(observations, stations, runs), policy
        )
    )


def find_unsent_notifications(expected: DataFrame, log: DataFrame) -> DataFrame:
    """Return `expected` notifications missing from `log`, unless a higher level was already sent.

    `escalated_at` is when a higher level of the same outage was first notified, if ever.
    """
    first_per_level = (
        log.groupBy(STATION, "last_data_ts", "gap_level")
        .agg(F.min("notified_at"))
        .toDF("_station", "_last_data_ts", "_level", "notified_at")
    )
    same_outage = (F.col(STATION) == F.col("_station")) & F.col(
        "last_data_ts"
    ).eqNullSafe(F.col("_last_data_ts"))
    level = F.col("gap_level")
    escalated_at = F.col("escalated_at")
    return (
        expected.join(first_per_level, same_outage, "left")
        .groupBy(*expected.columns)
        .agg(
            F.min(F.when(F.col("_level") > level, F.col("notified_at"))).alias(
                "escalated_at"
            ),
            (F.count_if(F.col("_level") == level) > 0).alias("was_sent"),
        )
        .where(
            ~F.col("was_sent")
            & (escalated_at.isNull() | (escalated_at > F.col("as_of")))
        )
        .drop("was_sent")
    )
