"""Pivot and compare each station's SCADA and meter readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import to_slot_index
from feedwarden.functions.power import abs_diff, is_finite, pct_diff
from feedwarden.operators.readings import (
    semi_join_stations,
    filter_by_energy_type,
    filter_usable_readings,
)
from feedwarden.schemas import METER, SCADA, SOLAR, STATION

# Maps each pivoted column name to its source tag.
SOURCE_COLUMNS = {"scada": SCADA, "meter": METER}


def is_compared_source() -> Column:
    """Return whether a reading comes from SCADA or the meter."""
    return F.col("source_tag").isin(SCADA, METER)


def source_mean(source: str, value: Column) -> Column:
    """Return an aggregate that averages `value` over the readings of one source."""
    return F.avg(F.when(F.col("source_tag") == source, value))


def source_means(value: Column) -> list[Column]:
    """Return the `scada` and `meter` aggregates. Duplicate readings are averaged."""
    return [
        source_mean(source, value).alias(name)
        for name, source in SOURCE_COLUMNS.items()
    ]


def filter_compared_readings(readings: DataFrame) -> DataFrame:
    """Keep the usable SCADA and meter readings."""
    return filter_usable_readings(readings).where(is_compared_source())


def pivot_sources_by_timestamp(readings: DataFrame) -> DataFrame:
    """Pivot to `scada` and `meter` per station and exact `ts`; one of the two may be null."""
    by_timestamp = filter_compared_readings(readings).groupBy(STATION, "ts")
    return by_timestamp.agg(*source_means(F.col("attribute_1")))


def pivot_sources_by_slot(readings: DataFrame) -> DataFrame:
    """Pivot to `scada` and `meter` per station and 15-minute `slot` index."""
    by_slot = filter_compared_readings(readings).groupBy(
        STATION, to_slot_index(F.col("ts")).alias("slot")
    )
    return by_slot.agg(*source_means(F.col("attribute_1")))


def only_paired(pivoted: DataFrame) -> DataFrame:
    """Keep the rows in which both sources are non-null."""
    return pivoted.where(F.col("scada").isNotNull() & F.col("meter").isNotNull())


def with_differences(pairs: DataFrame) -> DataFrame:
    """Add the difference in MW (`abs_diff`) and as a percentage of the SCADA value (`pct`)."""
    scada, meter = F.col("scada"), F.col("meter")
    return pairs.withColumns(
        {"abs_diff": abs_diff(scada, meter), "pct": pct_diff(scada, meter)}
    )


def has_complete_master_data() -> Column:
    """Return whether a station has a name, an energy type and a finite capacity; never null."""
    return (
        F.col("substation_name").isNotNull()
        & F.col("energy_type").isNotNull()
        & F.coalesce(is_finite(F.col("capacity")), F.lit(False))
    )


def filter_eligible_stations(stations: DataFrame) -> DataFrame:
    """Keep the stations eligible for the discrepancy check: solar, with complete master data."""
    return filter_by_energy_type(stations, SOLAR).where(has_complete_master_data())


def build_solar_pairs(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return paired SCADA and meter values and their difference per eligible station and `ts`.

    The shuffle key includes the timestamp, so a high-frequency station is spread over all tasks.
    """
    eligible_readings = semi_join_stations(readings, filter_eligible_stations(stations))
    return with_differences(only_paired(pivot_sources_by_timestamp(eligible_readings)))
