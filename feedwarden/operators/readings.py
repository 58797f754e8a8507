"""Reading filters and station joins: the first steps of nearly every job."""

from collections.abc import Collection
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import hours, instant
from feedwarden.functions.power import (
    DAY_END,
    DAY_START,
    is_finite,
    is_solar_night,
    round_power,
)
from feedwarden.operators.joins import join_lookup
from feedwarden.periods import SCAN_HOURS
from feedwarden.schemas import SERIES_KEY, SOLAR, STATION


def has_reading_key() -> Column:
    """Return whether a reading has a non-null station, source and timestamp."""
    return (
        F.col(STATION).isNotNull()
        & F.col("source_tag").isNotNull()
        & F.col("ts").isNotNull()
    )


def has_value() -> Column:
    """Return whether a reading has a finite power value; never null."""
    return F.col("attribute_1").isNotNull() & is_finite(F.col("attribute_1"))


def filter_usable_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a complete key and a finite value."""
    return readings.where(has_reading_key() & has_value())


def filter_liveness_readings(readings: DataFrame) -> DataFrame:
    """Keep readings that show a station is reporting: a value and a timestamp, from any source."""
    return readings.where(
        F.col(STATION).isNotNull() & F.col("ts").isNotNull() & has_value()
    )


def select_power(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each reading's identifying columns and rounded `power`, plus `extra_cols`."""
    power = round_power(F.col("attribute_1")).alias("power")
    return readings.select("auto_index", *SERIES_KEY, "ts", power, *extra_cols)


def filter_scan_window(
    readings: DataFrame,
    as_of: datetime,
    until: datetime | None = None,
    scan_hours: int = SCAN_HOURS,
) -> DataFrame:
    """Keep the readings from `scan_hours` before `as_of` onward, through `until` if given.

    A live run sets no upper bound, so readings that are future-dated by clock skew are included.
    If the table is partitioned by `reading_date`, partitions outside the window are pruned.
    """
    start = as_of - timedelta(hours=scan_hours)
    has_date_column = "reading_date" in readings.columns
    in_window = F.col("ts") >= instant(start)
    if has_date_column:
        in_window &= F.col("reading_date") >= start.date()
    if until is not None:
        in_window &= F.col("ts") <= instant(until)
        if has_date_column:
            in_window &= F.col("reading_date") <= until.date()
    return readings.where(in_window)


def filter_received_between(
    readings: DataFrame, after: datetime | None, through: datetime | None = None
) -> DataFrame:
    """Keep the readings with `after < received_at <= through`. Either bound may be `None`."""
    if after is not None:
        readings = readings.where(F.col("received_at") > instant(after))
    if through is not None:
        readings = readings.where(F.col("received_at") <= instant(through))
    return readings


def latest_timestamp(df: DataFrame) -> Column:
    """Return the maximum `ts` of `df` as a scalar subquery."""
    return df.agg(F.max("ts")).scalar()


def filter_lookback_window(
    df: DataFrame, anchor: Column, lookback_hours: Column | int
) -> DataFrame:
    """Keep the rows from `lookback_hours` before `anchor` onward."""
    return df.where(F.col("ts") >= anchor - hours(lookback_hours))


def filter_by_station_ids(
    df: DataFrame, station_ids: Collection[str] | None
) -> DataFrame:
    """Keep the rows of the given stations, or all rows if `station_ids` is `None`."""
    return (
        df if station_ids is None else df.where(F.col(STATION).isin(list(station_ids)))
    )


def filter_by_energy_type(stations: DataFrame, energy_type: str) -> DataFrame:
    """Keep the stations whose type is exactly `energy_type`."""
    return stations.where(F.col("energy_type") == energy_type)


def select_valid_capacities(stations: DataFrame) -> DataFrame:
    """Select the ID and capacity of the stations whose capacity is finite and positive."""
    capacity = F.col("capacity")
    return stations.where(is_finite(capacity) & (capacity > 0)).select(
        STATION, "capacity"
    )


def semi_join_stations(
    df: DataFrame, stations: DataFrame, spread_by: str = "auto_index"
) -> DataFrame:
    """Keep the rows whose station appears in `stations`."""
    return join_lookup(df, stations.select(STATION), [STATION], "left_semi", spread_by)


def with_station_columns(
    df: DataFrame, stations: DataFrame, spread_by: str = "auto_index"
) -> DataFrame:
    """Left join the columns of `stations` to each row; they are null for unknown stations."""
    return join_lookup(df, stations, [STATION], "left", spread_by)


def with_station_name(findings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `substation_name` to a result with few rows per station.

    Names can be thousands of characters long, so they are joined last and never shuffled along
    with readings.
    """
    return findings.join(stations.select(STATION, "substation_name"), STATION, "left")


def drop_solar_night_readings(
    readings: DataFrame,
    stations: DataFrame,
    day_start: time = DAY_START,
    day_end: time = DAY_END,
) -> DataFrame:
    """Drop solar station readings taken at night, when constant output is expected."""
    solar_stations = filter_by_energy_type(stations, SOLAR).select(
        STATION, F.col("energy_type").alias("_type")
    )
    is_excluded = is_solar_night(F.col("_type"), F.col("ts"), day_start, day_end)
    return (
        with_station_columns(readings, solar_stations)
        .where(~is_excluded)
        .select(readings.columns)
    )
