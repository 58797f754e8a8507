"""Queries that run the repeated-value check on a directory of input tables.

Queries that publish files write to `output`, which defaults to a new workspace scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.per_series import SeriesJob, map_series
from feedwarden.operators.readings import filter_scan_window, filter_usable_readings
from feedwarden.periods import DEFAULT_AS_OF, DEFAULT_RUNS, HourlyRuns, resolve_run_time
from feedwarden.plans.repeats import check, job
from feedwarden.plans.repeats.flat_stretches import build_flat_stretch_job
from feedwarden.plans.repeats.rules import HOURLY_RULE, RepeatRule, load_rules
from feedwarden.schemas import SERIES_KEY, SERIES_ORDER
from feedwarden.sources.tables import Tables, load_telemetry
from feedwarden.storage.parquet import overwrite_hours
from feedwarden.storage.workspace import materialize, new_scratch_path


def repeat_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    rule: RepeatRule = HOURLY_RULE,
    output: str | None = None,
) -> DataFrame:
    """Report stuck feeds: by default, four consecutive equal power values within four hours."""
    as_of = resolve_run_time(as_of, DEFAULT_AS_OF, output)
    output = output or new_scratch_path(spark, "reports")
    return job.run_repeat_check(*load_telemetry(spark, data_dir), as_of, output, rule)


def repeat_evidence(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return all scanned readings for each reported feed, marked with run membership."""
    return job.find_repeats(*load_telemetry(spark, data_dir), as_of).evidence()


def repeat_chart_data(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return unpaginated chart data, one row per reported feed."""
    result = job.find_repeats(*load_telemetry(spark, data_dir), as_of)
    return check.build_series_charts(
        result.context(), result.reported, paged=False
    ).drop("page")


def repeat_chart_pages(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return chart data for each reported feed, paginating the points of high-frequency feeds."""
    result = job.find_repeats(*load_telemetry(spark, data_dir), as_of)
    return check.build_series_charts(result.context(), result.reported)


def repeat_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find and validate the runs for each rule in `repeat_rules`, and return their readings."""
    tables = Tables(spark, data_dir)
    scanned_readings = filter_scan_window(tables.readings(), as_of)
    rules = load_rules(tables.repeat_rules())
    run_rows = materialize(
        check.find_run_rows(scanned_readings, tables.stations(), rules)
    )
    check.validate_run_rows(run_rows)
    return run_rows


def runs_per_rule(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the runs each rule would report, to help choose one with a manageable alert volume."""
    tables = Tables(spark, data_dir)
    rules = load_rules(tables.repeat_rules())
    run_rows = check.find_run_rows(
        filter_scan_window(tables.readings(), as_of), tables.stations(), rules
    )
    return check.count_runs(run_rows, rules)


def zero_suppression_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List feeds suppressed by an initial zero-power run and count the nonzero runs this hides."""
    readings, stations = load_telemetry(spark, data_dir)
    run_rows = check.find_run_rows(
        filter_scan_window(readings, as_of), stations, [HOURLY_RULE]
    )
    return (
        check.build_series_findings(run_rows)
        .where("is_suppressed")
        .select(
            *SERIES_KEY,
            "zero_runs",
            (F.col("num_runs") - F.col("zero_runs")).alias("hidden_runs"),
            F.col("longest_nonzero").alias("longest_hidden"),
        )
    )


def apply_per_series(
    spark: SparkSession, data_dir: str, series_job: SeriesJob | None = None
) -> DataFrame:
    """Apply `series_job`, a pandas function and its output schema, to each feed's ordered readings.

    The default job detects nearly flat stretches.
    """
    readings = filter_usable_readings(Tables(spark, data_dir).readings())
    values = readings.select(*SERIES_KEY, *SERIES_ORDER, "attribute_1")
    return map_series(
        values, SERIES_KEY, SERIES_ORDER, *(series_job or build_flat_stretch_job())
    )
