"""Backtest the source and repeat check rules against technicians' verdicts.

A case is an inspected station-day or feed-day. A rule flags a case if it alerts in any of that
day's hourly runs. Rules with the same lookback share all computation up to the threshold filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import (
    ceil_hour_index,
    floor_hour_index,
    hour_index_to_timestamp,
    reading_date,
)
from feedwarden.operators.joins import join_lookup
from feedwarden.operators.pairs import build_solar_pairs
from feedwarden.operators.readings import filter_scan_window, filter_lookback_window
from feedwarden.periods import HourlyRuns
from feedwarden.plans.discrepancy.check import explode_lookbacks, aggregate_by_rule
from feedwarden.plans.discrepancy.replay import build_anchored_pairs
from feedwarden.plans.discrepancy.rules import DiscrepancyRule
from feedwarden.plans.repeats.check import build_series_findings, filter_unsuppressed
from feedwarden.plans.repeats.history import label_history
from feedwarden.plans.repeats.rules import RepeatRule
from feedwarden.schemas import (
    DIFF_RULES_SCHEMA,
    REPEAT_RULES_SCHEMA,
    SERIES_KEY,
    STATION,
)
from feedwarden.sources.tables import create_settings_df


def _build_labelled_cases(
    inspections: DataFrame, entity_key: Sequence[str], fault: str
) -> DataFrame:
    return (
        inspections.where(F.col("verdict").isNotNull())
        .groupBy(*entity_key, "reading_date")
        .agg(F.max(F.col("verdict") == fault).alias("is_faulty"))
    )


def _join_labelled_cases(
    hourly_df: DataFrame, cases: DataFrame, spread_by: str
) -> DataFrame:
    """Inner-join rows to cases by key and date of `hour`, adding `reading_date` and `is_faulty`."""
    dated_df = hourly_df.select(
        "*", reading_date(hour_index_to_timestamp(F.col("hour")))
    )
    return join_lookup(
        dated_df, cases, cases.drop("is_faulty").columns, "inner", spread_by
    )


def _compute_rule_metrics(
    alerts: DataFrame, cases: DataFrame, rules_df: DataFrame
) -> DataFrame:
    hits = F.col("hits")
    false_alarms = F.col("false_alarms")
    is_faulty = F.col("is_faulty")
    counts = (
        alerts.select(*rules_df.columns, *cases.columns)
        .distinct()
        .groupBy(*rules_df.columns)
        .agg(
            F.count_if(is_faulty).alias("hits"),
            F.count_if(~is_faulty).alias("false_alarms"),
        )
    )
    num_faulty = F.lit(cases.where(is_faulty).count())
    return (
        rules_df.join(counts, rules_df.columns, "left")
        .fillna(0, ["hits", "false_alarms"])
        .withColumn("misses", num_faulty - hits)
        .withColumn("precision", F.try_divide(hits, hits + false_alarms))
        .withColumn("recall", F.try_divide(hits, num_faulty))
    )


def score_source_rules(
    readings: DataFrame,
    stations: DataFrame,
    inspections: DataFrame,
    rules: Sequence[DiscrepancyRule],
    runs: HourlyRuns,
) -> DataFrame:
    """Compute each rule's precision and recall for detecting `miscalibrated` station-days."""
    cases = _build_labelled_cases(inspections, [STATION], "miscalibrated")
    pairs = build_solar_pairs(
        filter_scan_window(readings, runs.first, runs.last), stations
    )
    labelled_pairs = _join_labelled_cases(
        build_anchored_pairs(pairs, runs), cases, spread_by="ts"
    )
    labelled_pairs = labelled_pairs.withColumn("last_n_hours", explode_lookbacks(rules))
    recent_pairs = filter_lookback_window(
        labelled_pairs, F.col("anchor"), F.col("last_n_hours")
    )
    statistics = aggregate_by_rule(recent_pairs, [*cases.columns, "hour"], rules)
    alerts = statistics.where(F.col("statistic") >= F.col("threshold_pct"))
    return _compute_rule_metrics(
        alerts,
        cases,
        create_settings_df(readings.sparkSession, rules, DIFF_RULES_SCHEMA),
    )


def score_repeat_rules(
    readings: DataFrame,
    stations: DataFrame,
    inspections: DataFrame,
    rules: Sequence[RepeatRule],
    runs: HourlyRuns,
) -> DataFrame:
    """Compute each rule's precision and recall for detecting `frozen` feed-days.

    Repeat runs are detected once and counted per hour. Only those counts are exploded per scan.
    """
    cases = _build_labelled_cases(inspections, SERIES_KEY, "frozen")
    rules_df = create_settings_df(readings.sparkSession, rules, REPEAT_RULES_SCHEMA)
    lookback_hours = sorted({rule.last_hours for rule in rules})
    min_run_length = min((rule.min_repeating_ts for rule in rules), default=1)

    scanned = filter_scan_window(
        readings, runs.first, runs.last, max(lookback_hours, default=0)
    )
    inspected = join_lookup(
        scanned, cases.select(*SERIES_KEY), SERIES_KEY, "left_semi", "auto_index"
    )
    ts = F.col("ts")
    first_hour = F.greatest("next_hour", F.lit(runs.first_hour))
    last_hour = F.least(F.col("own_hour") + F.col("last_hours"), F.lit(runs.last_hour))
    run_aggs = F.max("power").alias("power"), F.min("ts").alias("ts")
    run_segments = (
        label_history(inspected, stations, min_run_length)
        .withColumns(
            {"own_hour": floor_hour_index(ts), "next_hour": ceil_hour_index(ts)}
        )
        .groupBy(*SERIES_KEY, "repeat_group", "own_hour", "next_hour")
        .agg(*run_aggs, F.count("*").alias("num_repeats"))
        .withColumn("last_hours", F.explode(F.lit(lookback_hours).cast("array<int>")))
        .withColumn(
            "hour",
            F.explode(
                F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour))
            ),
        )
    )
    scan_cols = ["hour", "reading_date", "is_faulty"]
    clipped_runs = (
        _join_labelled_cases(run_segments, cases, spread_by="repeat_group")
        .groupBy("last_hours", *scan_cols, *SERIES_KEY, "repeat_group")
        .agg(*run_aggs, F.sum("num_repeats").alias("num_repeats"))
    )
    runs_by_rule = join_lookup(
        clipped_runs, rules_df, ["last_hours"], "inner", spread_by="ts"
    )
    qualifying_runs = runs_by_rule.where(
        F.col("num_repeats") >= F.col("min_repeating_ts")
    )
    alerts = filter_unsuppressed(
        build_series_findings(qualifying_runs, by=[*rules_df.columns, *scan_cols])
    )
    return _compute_rule_metrics(alerts, cases, rules_df)
