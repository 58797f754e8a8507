"""Intermediate results of the source discrepancy check, for tracing how an alert was produced."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators import pairs as paired
from feedwarden.operators.aggregates import AGGREGATES, aggregate_by_name
from feedwarden.operators.ranking import with_position
from feedwarden.operators.readings import (
    semi_join_stations,
    filter_by_energy_type,
    filter_scan_window,
)
from feedwarden.periods import DEFAULT_AS_OF
from feedwarden.plans.discrepancy import check
from feedwarden.plans.discrepancy.job import (
    SourceFindings,
    compare_sources,
    run_ad_hoc_report,
)
from feedwarden.plans.discrepancy.rules import AD_HOC_RULES, HOURLY_RULE, load_rules
from feedwarden.plans.notifications.reports import publish
from feedwarden.schemas import SOLAR, STATION
from feedwarden.sources.csv_files import read_csv
from feedwarden.sources.tables import Tables, load_telemetry
from feedwarden.storage.workspace import new_scratch_path


def _load_scanned_pairs(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    readings, stations = load_telemetry(spark, data_dir)
    return paired.build_solar_pairs(filter_scan_window(readings, as_of), stations)


def _compare_with_all_rules(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> SourceFindings:
    rules = load_rules(Tables(spark, data_dir).diff_rules())
    return compare_sources(*load_telemetry(spark, data_dir), as_of, rules)


def filter_energy_type(
    spark: SparkSession, data_dir: str, energy_type: str = SOLAR
) -> DataFrame:
    """Return all readings from stations of the given energy type."""
    readings, stations = load_telemetry(spark, data_dir)
    filtered = semi_join_stations(
        readings, filter_by_energy_type(stations, energy_type)
    )
    return filtered.select("auto_index", STATION, "source_tag", "ts", "attribute_1")


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot both sources over the full history and number the rows by station, then timestamp."""
    wide = paired.pivot_sources_by_timestamp(Tables(spark, data_dir).readings())
    return with_position(wide, [STATION, "ts"])


def filter_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps where both sources have a value, for stations of any type."""
    return paired.only_paired(
        paired.pivot_sources_by_timestamp(Tables(spark, data_dir).readings())
    )


def abs_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute difference in MW for each SCADA/meter pair."""
    return paired.with_differences(filter_paired(spark, data_dir)).drop("pct")


def pct_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's difference as a percentage of the SCADA value."""
    return paired.with_differences(filter_paired(spark, data_dir)).drop("abs_diff")


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per solar station and supported rule aggregate, over the full history."""
    pairs = paired.build_solar_pairs(*load_telemetry(spark, data_dir))
    wide = aggregate_by_name(pairs, [STATION], "pct", list(AGGREGATES))
    return wide.unpivot(STATION, list(AGGREGATES), "diff_func", "statistic")


def rule_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the per-station statistic each rule in `diff_rules` compares with its threshold."""
    rules = load_rules(Tables(spark, data_dir).diff_rules())
    return check.compute_rule_statistics(
        _load_scanned_pairs(spark, data_dir, as_of), rules
    )


def filter_threshold(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the stations that reach the hourly rule's threshold, tagged with the rule."""
    return check.find_alerts(_load_scanned_pairs(spark, data_dir, as_of), [HOURLY_RULE])


def union_rule_results(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the two ad hoc rules separately and union their alerts."""
    pairs = _load_scanned_pairs(spark, data_dir, as_of)
    results = [check.find_alerts(pairs, [rule]) for rule in AD_HOC_RULES]
    return reduce(DataFrame.unionByName, results)


def rank_discrepancies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the alerts for all rules in `diff_rules`, ranked in report order."""
    return _compare_with_all_rules(spark, data_dir, as_of).summary


def headline_finding(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each station's top-ranked alert, which is the one used in its title."""
    return check.get_top_alert_per_station(
        _compare_with_all_rules(spark, data_dir, as_of).summary
    ).drop("funcs")


def discrepancy_evidence(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the scanned pairs that support each alert from the hourly rule."""
    readings, stations = load_telemetry(spark, data_dir)
    findings = compare_sources(readings, stations, as_of)
    return check.build_alert_evidence(findings.pairs, findings.summary, stations)


def sink_summary_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish the ad hoc rules' summary as CSV and read it back as a recipient would."""
    findings = compare_sources(*load_telemetry(spark, data_dir), as_of, AD_HOC_RULES)
    path = publish(findings.report(), output or new_scratch_path(spark, "reports"))
    return read_csv(spark, path, findings.summary.schema) if path else findings.summary


def sink_evidence_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Export the hourly rule's evidence as CSV and read it back."""
    output = output or new_scratch_path(spark, "reports")
    return run_ad_hoc_report(
        *load_telemetry(spark, data_dir), as_of, output, [HOURLY_RULE]
    )
