"""Per-station baselines of the SCADA-meter difference, using iterative sigma clipping.

Each iteration is a single aggregation over the stations that still have outliers, so no task has
to hold all of a station's differences in memory.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.power import IDLE_MW
from feedwarden.operators.joins import join_lookup
from feedwarden.operators.pairs import pivot_sources_by_timestamp
from feedwarden.schemas import STATION
from feedwarden.storage.workspace import materialize, materialize_result


class SigmaClippingConfig(NamedTuple):
    """Clipping settings: each pass drops values more than `sigmas * std + slack` from the mean."""

    sigmas: float = 3.0
    max_passes: int = 10
    # Tolerance that stops floating-point error from flagging identical differences as outliers.
    slack: float = 1e-9


def _compute_baseline_stats(
    df: DataFrame, inliers: Column, iteration: int, config: SigmaClippingConfig
) -> DataFrame:
    """Compute each station's baseline from `inliers`, plus the bounds for the next iteration."""
    mean, std = F.avg(inliers), F.stddev_samp(inliers)
    max_deviation = config.sigmas * std + config.slack
    low = F.greatest(F.min(inliers), mean - max_deviation)
    high = F.least(F.max(inliers), mean + max_deviation)
    return df.groupBy(STATION).agg(
        F.count("*").alias("num_pairs"),
        F.count(inliers).alias("num_kept"),
        F.lit(iteration).alias("num_rounds"),
        mean.alias("mean_diff"),
        std.alias("std_diff"),
        low.alias("low"),
        high.alias("high"),
        ((low > F.min(inliers)) | (high < F.max(inliers))).alias("has_outliers"),
    )


def _sigma_clip(diffs: DataFrame, config: SigmaClippingConfig) -> DataFrame:
    """Clip outliers iteratively. Inliers form an interval, so its bounds replace per-row state."""
    diff = F.col("diff")
    inliers = F.when(diff.between(F.col("low"), F.col("high")), diff)
    state = materialize(
        _compute_baseline_stats(diffs, diff, 0, config).where(F.col("num_pairs") >= 2)
    )
    for iteration in range(1, config.max_passes + 1):
        bounds = state.where("has_outliers").select(STATION, "low", "high")
        if bounds.isEmpty():
            break
        unconverged = join_lookup(diffs, bounds, [STATION], "inner", spread_by="diff")
        clipped_stats = _compute_baseline_stats(unconverged, inliers, iteration, config)
        state = materialize(
            state.where(~F.col("has_outliers")).unionByName(clipped_stats)
        )
    return state.drop("low", "high", "has_outliers")


def compute_clipped_baselines(
    readings: DataFrame, config: SigmaClippingConfig = SigmaClippingConfig()
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of `scada - meter` per station.

    Only timestamps where both sources exceed `IDLE_MW` are used.
    """
    scada, meter = F.col("scada"), F.col("meter")
    diffs = (
        pivot_sources_by_timestamp(readings)
        .where((scada > IDLE_MW) & (meter > IDLE_MW))
        .select(STATION, (scada - meter).alias("diff"))
    )
    return materialize_result(lambda: _sigma_clip(materialize(diffs), config))
