"""Intermediate results of each step of the repeated-value check, for debugging findings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.clock import hours, micros_since_midnight
from feedwarden.functions.power import is_daylight
from feedwarden.operators.ranking import with_position
from feedwarden.operators.readings import (
    has_reading_key,
    latest_timestamp,
    filter_scan_window,
    select_power,
    filter_lookback_window,
    drop_solar_night_readings,
)
from feedwarden.operators.runs import check_runs
from feedwarden.periods import DEFAULT_AS_OF
from feedwarden.plans.repeats import check
from feedwarden.plans.repeats.history import MIN_RUN, label_history
from feedwarden.plans.repeats.job import find_repeats
from feedwarden.plans.repeats.rules import HOURLY_RULE
from feedwarden.schemas import SERIES_KEY, SERIES_ORDER
from feedwarden.sources.tables import Tables, load_telemetry


def project_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all readings to the columns used by the check."""
    return select_power(Tables(spark, data_dir).readings())


def round_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw value with the rounded power used for comparison."""
    power_df = select_power(Tables(spark, data_dir).readings(), "attribute_1")
    return power_df.select("auto_index", "attribute_1", "power")


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's time of day, daylight flag and lookback start time."""
    ts = F.col("ts")
    readings = Tables(spark, data_dir).readings()
    return readings.select(
        "auto_index",
        ts,
        micros_since_midnight(ts).alias("micros_since_midnight"),
        is_daylight(ts).alias("is_daylight"),
        (ts - hours(HOURLY_RULE.last_hours)).alias("look_back_start"),
    )


def filter_recent(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the readings in the scan window for `as_of`."""
    return filter_scan_window(project_power(spark, data_dir), as_of)


def filter_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in the lookback window ending at the latest timestamp."""
    power_df = project_power(spark, data_dir)
    return filter_lookback_window(
        power_df, latest_timestamp(power_df), HOURLY_RULE.last_hours
    )


def filter_solar_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop night readings from solar stations."""
    return select_power(drop_solar_night_readings(*load_telemetry(spark, data_dir)))


def value_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each historical reading differs from the previous one in its series."""
    labelled_df = label_history(*load_telemetry(spark, data_dir))
    return labelled_df.select(*check.READING_COLUMNS, "value_changed")


def run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its run ID within the series."""
    labelled_df = label_history(*load_telemetry(spark, data_dir))
    return labelled_df.select(*check.READING_COLUMNS, "repeat_group")


def run_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the length of its run."""
    labelled_df = label_history(*load_telemetry(spark, data_dir))
    return labelled_df.select(*check.READING_COLUMNS, "num_repeats")


def filter_min_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical readings in runs that meet the minimum length."""
    run_rows = label_history(*load_telemetry(spark, data_dir), MIN_RUN)
    return run_rows.select(*check.READING_COLUMNS, *check.RUN_COLUMNS)


def validate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invariant check results for each run from `filter_min_run`."""
    return check_runs(filter_min_run(spark, data_dir), SERIES_KEY, "power", MIN_RUN)


def repeat_context(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the scanned readings for all series, marked with run membership."""
    result = find_repeats(*load_telemetry(spark, data_dir), as_of)
    return check.mark_runs(
        select_power(result.scanned.where(has_reading_key())), result.run_rows
    )


def series_with_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the `repeat_context` rows for series that contain a run, before zero suppression."""
    result = find_repeats(*load_telemetry(spark, data_dir), as_of)
    series_readings = check.get_series_readings(
        result.scanned, check.build_series_findings(result.run_rows)
    )
    return check.mark_runs(series_readings, result.run_rows)


def suppress_zero_series(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the series with runs, excluding those whose first run has zero power."""
    reported_series = find_repeats(*load_telemetry(spark, data_dir), as_of).reported
    return reported_series.select(*SERIES_KEY, "num_runs", "longest_run")


def rank_repeats(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank the evidence rows by descending run length."""
    evidence = (
        find_repeats(*load_telemetry(spark, data_dir), as_of)
        .evidence()
        .drop("substation_name")
    )
    return with_position(
        evidence, [*check.report_order(), *SERIES_ORDER, "repeat_group"]
    )


def repeat_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the distinct run lengths for each reported series."""
    return find_repeats(*load_telemetry(spark, data_dir), as_of).run_lengths()
