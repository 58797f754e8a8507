"""Replay many historical hourly runs of the source check in one batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.clock import (
    ceil_hour_index,
    floor_hour_index,
    hour_index_to_timestamp,
    instant,
)
from feedwarden.functions.power import round2
from feedwarden.operators import pairs as paired
from feedwarden.operators.aggregates import aggregate_by_name, threshold_counts
from feedwarden.operators.blocks import materialize_and_plan_blocks
from feedwarden.operators.readings import (
    semi_join_stations,
    filter_scan_window,
    filter_lookback_window,
)
from feedwarden.periods import COPY_DELAY, SCAN_HOURS, HourlyRuns
from feedwarden.plans.discrepancy.check import find_alerts_from_counts
from feedwarden.plans.discrepancy.rules import HOURLY_RULE, DiscrepancyRule
from feedwarden.schemas import STATION


def _with_anchor(
    run_pairs: DataFrame, timestamps: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Add an `anchor` column to `run_pairs` holding each run's latest `ts` in `timestamps`."""
    # Safe to broadcast: one row per run, so its size depends on the period, not the data volume.
    return run_pairs.join(
        F.broadcast(timestamps.groupBy(*run_keys).agg(F.max("ts").alias("anchor"))),
        list(run_keys),
    )


def build_anchored_pairs(pairs: DataFrame, runs: HourlyRuns) -> DataFrame:
    """Return each pair once per run that scans it, with the lookback `anchor` for that `hour`."""
    hourly_max_ts = pairs.groupBy(ceil_hour_index(F.col("ts"))).agg(
        F.max("ts").alias("ts")
    )
    return _with_anchor(runs.spread(pairs), runs.spread(hourly_max_ts), ["hour"])


def replay_hourly_alerts(
    readings: DataFrame,
    stations: DataFrame,
    runs: HourlyRuns,
    rule: DiscrepancyRule = HOURLY_RULE,
) -> DataFrame:
    """Return the alerts that each of `runs` would raise if all readings had arrived on time.

    Sources are paired once, then each pair is replicated to the four or five runs that scan it.
    """
    pairs = paired.build_solar_pairs(
        filter_scan_window(readings, runs.first, runs.last), stations
    )
    recent_pairs = filter_lookback_window(
        build_anchored_pairs(pairs, runs), F.col("anchor"), rule.last_n_hours
    )
    keys = [STATION, "hour"]
    counts = threshold_counts(
        recent_pairs, keys, "pct", rule.diff_func, rule.threshold_pct
    )
    return find_alerts_from_counts(
        *materialize_and_plan_blocks(counts, keys, ["pct"]), rule
    ).select(
        hour_index_to_timestamp(F.col("hour")).alias("as_of"),
        STATION,
        "diff_pct",
        "num_pairs",
    )


def group_alerts_into_episodes(alerts: DataFrame, runs: HourlyRuns) -> DataFrame:
    """Group `replay_hourly_alerts` output into one episode per station and streak of consecutive runs."""
    # Gaps and islands: a station has at most one alert per run, so the hour minus the row number
    # is constant within a streak.
    station_window = Window.partitionBy(STATION).orderBy("as_of")
    streak_id = floor_hour_index(F.col("as_of")) - F.row_number().over(station_window)
    return (
        alerts.withColumn("streak", streak_id)
        .groupBy(STATION, "streak")
        .agg(
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
            F.count("*").alias("num_alerts"),
            F.max("diff_pct").alias("peak_pct"),
            (F.max("as_of") == instant(runs.last)).alias("is_open"),
        )
        .drop("streak")
    )


def _build_live_and_final_pairs(readings: DataFrame, runs: HourlyRuns) -> DataFrame:
    """Build two snapshots of each run's pairs: as of run time (`is_live`) and including late data.

    A timestamp is scanned by at most five runs, so a single aggregation can compute its source
    means as of each run along with the final means.
    """
    first_hour = ceil_hour_index(F.col("ts"))
    hours_late = ceil_hour_index(F.col("received_at") - F.lit(COPY_DELAY)) - first_hour
    power = F.col("attribute_1")
    means_by_offset = [
        F.struct(
            *paired.source_means(F.when(F.col("hours_late") <= hour_offset, power))
        )
        for hour_offset in range(SCAN_HOURS + 1)
    ]
    timestamp_means = (
        paired.filter_compared_readings(readings)
        .withColumn("hours_late", hours_late)
        .groupBy(STATION, "ts")
        .agg(
            F.array(*means_by_offset).alias("live"),
            F.struct(*paired.source_means(power)).alias("final"),
        )
    )
    hour_offset = (F.col("hour") - F.col("first_hour")).cast("int")
    means = F.when(F.col("is_live"), F.get("live", hour_offset)).otherwise(
        F.col("final")
    )
    snapshots = (
        runs.spread(timestamp_means.withColumn("first_hour", first_hour))
        .withColumn("is_live", F.explode(F.lit([True, False])))
        .withColumn("means", means)
        .select("hour", "is_live", STATION, "ts", "means.*")
    )
    return paired.with_differences(paired.only_paired(snapshots))


def find_alerts_changed_by_late_data(
    readings: DataFrame,
    stations: DataFrame,
    runs: HourlyRuns,
    rule: DiscrepancyRule = HOURLY_RULE,
) -> DataFrame:
    """Return alerts that live runs `missed`, or that are `withdrawn` once late readings are included."""
    scanned_readings = filter_scan_window(readings, runs.first, runs.last)
    run_pairs = _build_live_and_final_pairs(
        semi_join_stations(scanned_readings, paired.filter_eligible_stations(stations)),
        runs,
    )
    anchored_pairs = _with_anchor(run_pairs, run_pairs, ["hour", "is_live"])
    recent_pairs = filter_lookback_window(
        anchored_pairs, F.col("anchor"), rule.last_n_hours
    )
    is_live = F.col("is_live")
    statistic = F.col(rule.diff_func)
    comparison = (
        aggregate_by_name(
            recent_pairs, [STATION, "hour", "is_live"], "pct", [rule.diff_func]
        )
        .groupBy("hour", STATION)
        .agg(
            F.max(F.when(is_live, statistic)).alias("live"),
            F.max(F.when(~is_live, statistic)).alias("final"),
        )
    )
    alerted_live, alerted_final = (
        F.coalesce(F.col(snapshot) >= rule.threshold_pct, F.lit(False))
        for snapshot in ("live", "final")
    )
    return comparison.where(alerted_live != alerted_final).select(
        hour_index_to_timestamp(F.col("hour")).alias("as_of"),
        STATION,
        F.when(alerted_final, "missed").otherwise("withdrawn").alias("change"),
        round2(F.col("live")).alias("live_pct"),
        round2(F.col("final")).alias("final_pct"),
    )
