"""Audit queries that run against a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden.periods import DEFAULT_AS_OF, DEFAULT_START
from feedwarden.plans.audits import combined, coverage, deliveries, fleet_counts, ranges
from feedwarden.sources.tables import Tables, get_history_session, load_telemetry


def feed_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of filled 15-minute slots and the longest gap per feed and day."""
    return coverage.compute_daily_completeness(Tables(spark, data_dir).readings())


def fleet_availability_rollup(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_START,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Report data availability by energy type and day, including stations with no readings."""
    return coverage.compute_fleet_availability(
        *load_telemetry(spark, data_dir), start, as_of
    )


def unchecked_stations_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source check coverage, since a station with no alerts may not have been checked."""
    return coverage.audit_source_check_coverage(*load_telemetry(spark, data_dir))


def duplicate_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings, which one check averages and another counts as repeats."""
    spark = get_history_session(spark, data_dir)
    return deliveries.find_duplicate_readings(Tables(spark, data_dir).readings())


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per feed and count readings too late for any hourly scan."""
    return deliveries.compute_arrival_delays(Tables(spark, data_dir).readings())


def copied_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misrouted feeds, where a station duplicates another station's curve for a whole day."""
    spark = get_history_session(spark, data_dir)
    return deliveries.find_duplicate_curves(Tables(spark, data_dir).readings())


def out_of_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a feed reported power outside the valid range for its station capacity."""
    return ranges.find_out_of_range_days(*load_telemetry(spark, data_dir))


def discrepancy_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many source discrepancies are attributable to a stuck feed."""
    spark = get_history_session(spark, data_dir)
    return combined.attribute_discrepancy_causes(*load_telemetry(spark, data_dir))


def station_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily station scorecard of missing data, stuck readings and source discrepancies."""
    return combined.build_daily_scorecard(*load_telemetry(spark, data_dir))


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting stations per source over time; a drop means a fleet-wide source outage."""
    return fleet_counts.estimate_reporting_stations(Tables(spark, data_dir).readings())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fleet's most frequent power values, which tend to be error codes and defaults."""
    return fleet_counts.find_frequent_power_values(Tables(spark, data_dir).readings())
