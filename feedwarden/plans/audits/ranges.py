"""Range validation of power readings against station capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import reading_date
from feedwarden.operators.joins import join_lookup
from feedwarden.operators.readings import (
    select_valid_capacities,
    filter_usable_readings,
)
from feedwarden.schemas import SERIES_KEY, STATION


def find_out_of_range_days(
    readings: DataFrame, stations: DataFrame, margin: float = 0.1
) -> DataFrame:
    """Find feed-days with a reading outside `[-margin * capacity, (1 + margin) * capacity]`.

    Isolated violations indicate spikes or error codes; a whole day of them indicates a wrong unit
    or sign. The source check misses both for non-solar stations and those with a single source.
    """
    power = F.col("attribute_1")
    capacity = F.col("capacity")
    return (
        join_lookup(
            filter_usable_readings(readings),
            select_valid_capacities(stations),
            [STATION],
            "inner",
            spread_by="auto_index",
        )
        .groupBy(*SERIES_KEY, reading_date(), capacity)
        .agg(
            F.count("*").alias("num_readings"),
            F.count_if(power < -margin * capacity).alias("num_too_low"),
            F.count_if(power > (1 + margin) * capacity).alias("num_too_high"),
            F.min(power).alias("min_power"),
            F.max(power).alias("max_power"),
        )
        .where(F.col("num_too_low") + F.col("num_too_high") > 0)
    )
