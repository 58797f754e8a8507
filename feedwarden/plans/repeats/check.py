"""Transformations that detect stuck feeds and build their evidence and chart data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.power import normalize_negative_zero
from feedwarden.functions.text import (
    format_axis_label,
    format_time,
    format_repeat_title,
)
from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.joins import join_large, join_lookup
from feedwarden.operators.ranking import with_position
from feedwarden.operators.readings import (
    has_reading_key,
    latest_timestamp,
    select_power,
    filter_lookback_window,
    with_station_columns,
    with_station_name,
    drop_solar_night_readings,
)
from feedwarden.operators.runs import (
    filter_runs_by_min_length,
    label_runs,
    require_valid_runs,
)
from feedwarden.plans.notifications.reports import paginate_chart_points
from feedwarden.plans.repeats.rules import RULE_COLUMNS, RepeatRule
from feedwarden.schemas import REPEAT_RULES_SCHEMA, SERIES_KEY, SERIES_ORDER, STATION
from feedwarden.sources.tables import create_settings_df

READING_COLUMNS = ("auto_index", *SERIES_KEY, "ts", "power")
RUN_COLUMNS = ("repeat_group", "num_repeats")


def report_order() -> list[Column]:
    """Return the report sort order: longest runs first, rows outside any run last."""
    return [F.desc_nulls_last("num_repeats"), *map(F.desc, SERIES_KEY)]


def find_run_rows(
    readings: DataFrame, stations: DataFrame, rules: Sequence[RepeatRule]
) -> DataFrame:
    """Return one row per rule and reading in a run that meets the rule's minimum length.

    Lookback windows end at the latest timestamp in `readings`, before any filtering. Runs are
    computed once per distinct lookback and shared by rules that differ only in minimum length.
    """
    lookbacks = F.lit(sorted({rule.last_hours for rule in rules})).cast("array<int>")
    candidates = readings.where(has_reading_key()).withColumn(
        "last_hours", F.explode(lookbacks)
    )
    partitioning = BlockPartitioning.plan(
        candidates, [*SERIES_KEY, "last_hours"], SERIES_ORDER
    )

    recent_df = filter_lookback_window(
        candidates, latest_timestamp(readings), F.col("last_hours")
    )
    power_df = select_power(
        drop_solar_night_readings(recent_df, stations), "last_hours"
    )
    rules_df = create_settings_df(readings.sparkSession, rules, REPEAT_RULES_SCHEMA)
    min_run_length = min((rule.min_repeating_ts for rule in rules), default=1)
    labelled_df = label_runs(power_df, partitioning, "power", min_run_length)
    joined_df = join_lookup(
        labelled_df, rules_df, ["last_hours"], "inner", spread_by="auto_index"
    )
    return filter_runs_by_min_length(joined_df, F.col("min_repeating_ts")).select(
        *RULE_COLUMNS, *READING_COLUMNS, *RUN_COLUMNS
    )


def validate_run_rows(run_rows: DataFrame) -> None:
    """Raise an error if any run is inconsistent.

    Each run must have a single value and a single length. That length must match its row count
    and meet its rule's minimum.
    """
    require_valid_runs(
        run_rows, [*RULE_COLUMNS, *SERIES_KEY], "power", F.col("min_repeating_ts")
    )


def count_runs(run_rows: DataFrame, rules: Sequence[RepeatRule]) -> DataFrame:
    """Count runs and affected series per rule, with zeros for rules that have no matches."""
    counts = (
        run_rows.groupBy(*RULE_COLUMNS, *SERIES_KEY)
        .agg(F.count_distinct("repeat_group").alias("num_runs"))
        .groupBy(*RULE_COLUMNS)
        .agg(F.sum("num_runs").alias("num_alerts"), F.count("*").alias("num_series"))
    )
    rules_df = create_settings_df(run_rows.sparkSession, rules, REPEAT_RULES_SCHEMA)
    return rules_df.join(counts, list(RULE_COLUMNS), "left").fillna(0)


def build_series_findings(run_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate run statistics by series and any additional grouping columns in `by`.

    A feed idling at zero is not stuck, so `is_suppressed` is set when a series' first run has
    zero power. Only the first run is considered, which can hide a real fault later in the series.
    """
    runs = run_rows.groupBy(*by, *SERIES_KEY, "repeat_group").agg(
        normalize_negative_zero(F.max("power")).alias("power"),
        F.min("ts").alias("start_ts"),
        F.max("num_repeats").alias("length"),
    )
    is_zero = F.col("power") == 0
    length = F.col("length")
    return runs.groupBy(*by, *SERIES_KEY).agg(
        F.min_by(is_zero, "repeat_group").alias("is_suppressed"),
        F.count("*").alias("num_runs"),
        F.count_if(is_zero).alias("zero_runs"),
        F.max(length).alias("longest_run"),
        F.max(F.when(~is_zero, length)).alias("longest_nonzero"),
        F.min(F.struct(-length, "start_ts"))["start_ts"].alias("longest_start_ts"),
    )


def filter_unsuppressed(findings: DataFrame) -> DataFrame:
    """Drop suppressed series from the output of `build_series_findings`."""
    return findings.where(~F.col("is_suppressed"))


def get_series_readings(readings: DataFrame, series: DataFrame) -> DataFrame:
    """Return all readings for the given series with rounded power, including night readings."""
    power_df = select_power(readings.where(has_reading_key()))
    return join_lookup(
        power_df, series.select(*SERIES_KEY), SERIES_KEY, "left_semi", "auto_index"
    )


def mark_runs(readings: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Left join the run columns onto the readings, leaving nulls outside runs.

    The join key is series and timestamp, so all readings with a matching timestamp are marked.
    If two runs share a timestamp, its readings appear once per run.
    """
    run_timestamps = run_rows.select(*SERIES_KEY, "ts", *RUN_COLUMNS).distinct()
    joined_df = join_large(
        readings, run_timestamps, [*SERIES_KEY, "ts"], "left", spread_by="auto_index"
    )
    return joined_df.select(*READING_COLUMNS, *RUN_COLUMNS)


def build_run_evidence(
    readings: DataFrame, run_rows: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add run columns and station names to the `get_series_readings` output for reported series."""
    enriched_df = with_station_columns(
        mark_runs(readings, run_rows), stations.select(STATION, "substation_name")
    )
    return enriched_df.select(
        "auto_index",
        STATION,
        "substation_name",
        "source_tag",
        "ts",
        "power",
        *RUN_COLUMNS
    )


def run_lengths(
    readings: DataFrame, run_rows: DataFrame, reported_series: DataFrame
) -> DataFrame:
    """Return one row per reported series and distinct run length.

    A series with readings outside its runs gets an extra row with a null length. This is
    equivalent to deduplicating the evidence by series and run length, but avoids building it.
    """
    max_length_per_ts = (
        readings.unionByName(run_rows, allowMissingColumns=True)
        .groupBy(*SERIES_KEY, "ts")
        .agg(F.max("num_repeats").alias("num_repeats"))
    )
    return (
        run_rows.select(*SERIES_KEY, "num_repeats")
        .unionByName(max_length_per_ts.where(F.col("num_repeats").isNull()).drop("ts"))
        .distinct()
        .join(reported_series, list(SERIES_KEY))
        .select(STATION, "substation_name", "source_tag", "num_repeats")
    )


def rank_run_lengths(lengths: DataFrame) -> DataFrame:
    """Add row numbers to the output of `run_lengths` in report order."""
    return with_position(lengths, report_order())


def with_labels(findings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station name, `title` and `x_label` to the output of `build_series_findings`.

    The axis label uses the start date of the longest run.
    """
    title = format_repeat_title(
        *map(F.col, (STATION, "substation_name", "source_tag", "longest_run"))
    )
    labels = {"title": title, "x_label": format_axis_label(F.col("longest_start_ts"))}
    return with_station_name(findings, stations).withColumns(labels)


def build_series_charts(
    readings: DataFrame, reported_series: DataFrame, paged: bool = True
) -> DataFrame:
    """Build the chart labels and points for each reported series.

    If `paged` is set, the points of a hot series are split across multiple rows.
    """
    partitioning = (
        BlockPartitioning.plan(readings, SERIES_KEY, SERIES_ORDER)
        if paged
        else BlockPartitioning(SERIES_KEY, SERIES_ORDER)
    )
    chart_pages = paginate_chart_points(
        readings, partitioning, F.struct(*SERIES_ORDER, "power")
    )

    def with_tick_label(point: Column) -> Column:
        return point.dropFields("auto_index").withField(
            "tick", format_time(point["ts"])
        )

    return chart_pages.join(reported_series, list(SERIES_KEY)).select(
        *SERIES_KEY,
        "page",
        "title",
        "x_label",
        F.transform("points", with_tick_label).alias("points")
    )
