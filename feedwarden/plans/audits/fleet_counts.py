"""Fleet-wide counts for detecting faults that per-station checks miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import floor_hour_index, hour_index_to_timestamp
from feedwarden.functions.power import round_power
from feedwarden.operators.readings import filter_usable_readings
from feedwarden.schemas import STATION

# A sketch of 2**14 hashes is exact up to that many stations, with about 1% error above that.
_SKETCH_LOG_SIZE = 14


def estimate_reporting_stations(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct stations per source at `hour`, `day` and `all` grain.

    Only hourly sketches are built from the readings; coarser grains union those sketches. A theta
    sketch depends only on the set of stations, so duplicate readings never change an estimate.
    """
    hourly_sketches = (
        filter_usable_readings(readings)
        .groupBy("source_tag", floor_hour_index(F.col("ts")).alias("hour"))
        .agg(
            F.count("*").alias("num_readings"),
            F.theta_sketch_agg(STATION, _SKETCH_LOG_SIZE).alias("stations"),
        )
    )
    hour_start = hour_index_to_timestamp(F.col("hour"))
    period_starts = F.map_from_arrays(
        F.lit(["hour", "day", "all"]),
        F.array(hour_start, hour_start.cast("date").cast("timestamp_ntz"), F.lit(None)),
    )
    approx_stations = F.theta_sketch_estimate(
        F.theta_union_agg("stations", _SKETCH_LOG_SIZE)
    )
    return (
        hourly_sketches.select(
            "*", F.explode(period_starts).alias("grain", "period_start")
        )
        .groupBy("grain", "source_tag", "period_start")
        .agg(
            F.sum("num_readings").alias("num_readings"),
            approx_stations.alias("approx_stations"),
        )
    )


def find_frequent_power_values(
    readings: DataFrame, support_denominator: int = 2000
) -> DataFrame:
    """Find power values that make up at least `1 / support_denominator` of non-zero readings.

    Zeros are excluded. Cardinality is so low after rounding that exact map-side counting is
    cheaper than a sketch, so `approx_count` is exact.
    """
    counts = (
        readings.select(round_power(F.col("attribute_1")).alias("power"))
        .where(F.col("power") != 0)
        .groupBy("power")
        .agg(F.count("*").alias("approx_count"))
    )
    with_total = counts.withColumn(
        "total_readings", counts.agg(F.sum("approx_count")).scalar()
    )
    return with_total.where(
        F.col("approx_count") * support_denominator >= F.col("total_readings")
    )
