"""Predefined source check jobs that run on a directory of input tables.

Jobs that publish files write them under `output`, which defaults to a new workspace directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.pairs import build_solar_pairs
from feedwarden.operators.readings import filter_scan_window, with_station_name
from feedwarden.periods import DEFAULT_AS_OF, DEFAULT_RUNS, HourlyRuns, resolve_run_time
from feedwarden.plans.discrepancy import check, history, job, replay
from feedwarden.plans.discrepancy.rules import (
    AD_HOC_RULES,
    HOURLY_RULE,
    RULE_COLUMNS,
    DiscrepancyRule,
    load_rules,
)
from feedwarden.schemas import STATION
from feedwarden.sources.tables import Tables, get_history_session, load_telemetry
from feedwarden.storage.parquet import overwrite_hours
from feedwarden.storage.workspace import new_scratch_path


def discrepancy_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    rule: DiscrepancyRule = HOURLY_RULE,
    output: str | None = None,
) -> DataFrame:
    """Report solar stations that trigger `rule` (default: three-hour median difference >= 15%)."""
    as_of = resolve_run_time(as_of, DEFAULT_AS_OF, output)
    output = output or new_scratch_path(spark, "reports")
    return job.run_source_check(*load_telemetry(spark, data_dir), as_of, output, [rule])


def discrepancy_adhoc_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Alert on the median and maximum difference, and export the supporting pairs as CSV."""
    as_of = resolve_run_time(as_of, DEFAULT_AS_OF, output)
    output = output or new_scratch_path(spark, "reports")
    return job.run_ad_hoc_report(*load_telemetry(spark, data_dir), as_of, output)


def discrepancy_chart_data(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return one unpaginated chart per station alerted on the median or maximum difference."""
    findings = job.compare_sources(
        *load_telemetry(spark, data_dir), as_of, AD_HOC_RULES
    )
    return check.build_alert_charts(findings.pairs, findings.summary, paged=False).drop(
        "page"
    )


def discrepancy_chart_pages(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the `discrepancy_chart_data` charts, paginated for stations with high sampling rates."""
    findings = job.compare_sources(
        *load_telemetry(spark, data_dir), as_of, AD_HOC_RULES
    )
    return check.build_alert_charts(findings.pairs, findings.summary)


def _find_alerts_for_all_rules(tables: Tables, as_of: datetime) -> DataFrame:
    pairs = build_solar_pairs(
        filter_scan_window(tables.readings(), as_of), tables.stations()
    )
    return check.find_alerts(pairs, load_rules(tables.diff_rules()))


def discrepancy_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the alerts that each rule in `diff_rules` would raise."""
    tables = Tables(spark, data_dir)
    alerts = with_station_name(
        _find_alerts_for_all_rules(tables, as_of), tables.stations()
    )
    return alerts.select(*RULE_COLUMNS, STATION, "substation_name", "diff_pct")


def stations_per_rule(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the stations that trigger each rule, to help choose one with a manageable alert volume."""
    alerts = _find_alerts_for_all_rules(Tables(spark, data_dir), as_of)
    return alerts.groupBy(*RULE_COLUMNS).agg(F.count("*").alias("num_pss"))


def discrepancy_hourly_replay(
    spark: SparkSession,
    data_dir: str,
    runs: HourlyRuns = DEFAULT_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the alerts of every hourly run into a date-partitioned table."""
    spark = get_history_session(spark, data_dir)
    output = output or new_scratch_path(spark, "backfill")
    alerts = replay.replay_hourly_alerts(*load_telemetry(spark, data_dir), runs)
    return overwrite_hours(alerts, f"{output}/hourly_source_alerts", runs)


def discrepancy_episodes(
    spark: SparkSession, data_dir: str, runs: HourlyRuns = DEFAULT_RUNS
) -> DataFrame:
    """Group consecutive hourly alerts into episodes, so that each fault produces a single ticket."""
    spark = get_history_session(spark, data_dir)
    return replay.group_alerts_into_episodes(
        replay.replay_hourly_alerts(*load_telemetry(spark, data_dir), runs), runs
    )


def late_data_alert_changes(
    spark: SparkSession, data_dir: str, runs: HourlyRuns = DEFAULT_RUNS
) -> DataFrame:
    """Return the hourly alerts whose outcome changed because of late-arriving readings."""
    spark = get_history_session(spark, data_dir)
    return replay.find_alerts_changed_by_late_data(
        *load_telemetry(spark, data_dir), runs
    )


def pivot_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full history with one row per station and timestamp, sorted by both."""
    path = f"{output or new_scratch_path(spark, 'history')}/wide_readings"
    wide_readings = history.build_wide_table(*load_telemetry(spark, data_dir))
    wide_readings.write.mode("overwrite").parquet(path)
    return spark.read.schema(wide_readings.schema).parquet(path)


def paired_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCADA/meter difference for every solar pair in the full history."""
    return history.build_numbered_pairs(*load_telemetry(spark, data_dir))


def discrepancy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every aggregate that rules support, per solar station and day."""
    return history.compute_daily_statistics(
        build_solar_pairs(*load_telemetry(spark, data_dir))
    )


def worst_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top ten stations by daylight discrepancy, for field staff to investigate."""
    return history.rank_worst_stations_per_day(
        build_solar_pairs(*load_telemetry(spark, data_dir))
    )


def approx_discrepancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fleet-wide quantiles of the percentage difference, for threshold tuning."""
    return history.estimate_fleet_quantiles(
        build_solar_pairs(*load_telemetry(spark, data_dir))
    )


def energy_reconciliation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile SCADA and meter energy in MWh, per station and day."""
    return history.compute_daily_energy(Tables(spark, data_dir).readings())
