"""Per-station linear regression of meter readings on SCADA readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.power import IDLE_MW
from feedwarden.operators.joins import join_lookup
from feedwarden.operators.pairs import pivot_sources_by_timestamp
from feedwarden.operators.readings import select_valid_capacities
from feedwarden.schemas import STATION

# Below this fraction of capacity, noise dominates the relationship between the sources.
MIN_LOAD = 0.05


def get_pairs_in_load_range(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the pairs where both sources are between `MIN_LOAD * capacity` and `capacity`."""
    capacity = F.col("capacity")
    scada_in_range, meter_in_range = (
        F.col(name).between(MIN_LOAD * capacity, capacity)
        for name in ("scada", "meter")
    )
    pairs = join_lookup(
        pivot_sources_by_timestamp(readings),
        select_valid_capacities(stations),
        [STATION],
        "inner",
        "ts",
    )
    return pairs.where(scada_in_range & meter_in_range).drop("capacity")


def fit_linear_calibration(pairs: DataFrame, min_pairs: int = 12) -> DataFrame:
    """Fit `meter = gain * scada + offset_mw` by least squares per station where both vary."""
    scada_varies, meter_varies = (
        F.max(name) - F.min(name) > IDLE_MW for name in ("scada", "meter")
    )
    return (
        pairs.groupBy(STATION)
        .agg(
            F.count("*").alias("num_pairs"),
            F.regr_slope("meter", "scada").alias("gain"),
            F.regr_intercept("meter", "scada").alias("offset_mw"),
            F.regr_r2("meter", "scada").alias("r_squared"),
            (scada_varies & meter_varies).alias("both_vary"),
        )
        .where(F.col("both_vary") & (F.col("num_pairs") >= min_pairs))
        .drop("both_vary")
    )
