"""Calibration queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.plans.calibration import alignment, baselines, change_points, fits
from feedwarden.sources.tables import Tables, get_history_session, load_telemetry


def nearest_source_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the sources by nearest timestamp to tolerate small clock skew."""
    return alignment.pair_nearest_readings(Tables(spark, data_dir).readings())


def clock_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's best clock shift to distinguish clock errors from value errors."""
    spark = get_history_session(spark, data_dir)
    return alignment.find_best_clock_shifts(Tables(spark, data_dir).readings())


def meter_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per station to distinguish scale errors from constant offsets."""
    return fits.fit_linear_calibration(
        fits.get_pairs_in_load_range(*load_telemetry(spark, data_dir))
    )


def clipped_difference_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline difference between sources, for setting per-station thresholds."""
    return baselines.compute_clipped_baselines(Tables(spark, data_dir).readings())


def discrepancy_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with a stable source ratio, to show when a station's calibration changed."""
    return change_points.find_stable_segments(
        fits.get_pairs_in_load_range(*load_telemetry(spark, data_dir))
    )
