"""Model entry points over a directory of input tables. Each retrains its model, then predicts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedwarden.plans.models import anomalies, energy_types, faults, infill, profiles
from feedwarden.plans.models.feed_days import compute_daily_signals
from feedwarden.sources.tables import Tables, load_telemetry

# By default, inspections before this date train the fault model and later ones are predicted.
DEFAULT_CUTOFF = date(2025, 1, 1)


def energy_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which stations are solar, so those with no energy type can get the right checks."""
    return energy_types.predict_solar_probabilities(*load_telemetry(spark, data_dir))


def feed_fault_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict verdicts for inspections on or after `cutoff` to help prioritise them."""
    signals = compute_daily_signals(*load_telemetry(spark, data_dir))
    return faults.predict_verdicts(
        signals, Tables(spark, data_dir).feed_inspections(), cutoff
    )


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all feed-days, most anomalous first, to catch faults that the checks do not cover."""
    readings, stations = load_telemetry(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        compute_daily_signals(readings, stations), stations
    )


def daily_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-day's cluster and centroid distance; large distances mark outliers."""
    return profiles.cluster_profiles(
        profiles.build_daily_profiles(*load_telemetry(spark, data_dir))
    )


def missing_power_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate power for missing SCADA slots and for known slots held out for evaluation."""
    return infill.impute_missing_power(*load_telemetry(spark, data_dir))
