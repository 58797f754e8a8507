"""Arithmetic on wall-clock timestamps.

Readings have timezone-naive local timestamps. Several Spark functions (`date_trunc`,
`timestampdiff`, `date_format`) convert such values through the session time zone, which shifts
those that fall in a daylight-saving gap. These expressions avoid that conversion, so results are
independent of the session time zone.

Hours and 15-minute intervals ("slots") are indexed from the epoch, so time ranges can be expressed
as integer ranges.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
SLOT = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

SLOTS_PER_HOUR = HOUR // SLOT
SLOTS_PER_DAY = DAY // SLOT


def instant(moment: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    if moment.tzinfo is not None:
        raise ValueError(
            f"expected a local wall-clock time without a zone, got {moment}"
        )
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def hours(count: Column | int) -> Column:
    """Return an interval of `count` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of minutes from `start` to `end`, truncated toward zero."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MINUTE"))


def to_micros(ts: Column) -> Column:
    """Convert a wall-clock timestamp to microseconds since the epoch."""
    return micros_between(instant(EPOCH), ts)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a wall-clock timestamp."""
    return instant(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    # `div` truncates toward zero, which equals flooring once the dividend is offset to be positive.
    offset = 2**62 // divisor
    return F.call_function("div", dividend + offset * divisor, F.lit(divisor)) - offset


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward positive infinity."""
    return floor_div(dividend + (divisor - 1), divisor)


def to_slot_index(ts: Column) -> Column:
    """Return the index of the 15-minute slot containing `ts`."""
    return floor_div(to_micros(ts), SLOT)


def slot_start(slot_index: Column) -> Column:
    """Return the start timestamp of the given 15-minute slot."""
    return from_micros(slot_index.cast("long") * SLOT)


def floor_hour_index(ts: Column) -> Column:
    """Return the index of the hour boundary at or before `ts`."""
    return floor_div(to_micros(ts), HOUR)


def ceil_hour_index(ts: Column) -> Column:
    """Return the index of the hour boundary at or after `ts`."""
    return ceil_div(to_micros(ts), HOUR)


def hour_index_to_timestamp(hour_index: Column) -> Column:
    """Return the start timestamp of the given hour."""
    return from_micros(hour_index.cast("long") * HOUR)


def datetime_to_hour_index(moment: datetime) -> int:
    """Return the index of the hour containing a Python datetime."""
    return (moment - EPOCH) // timedelta(hours=1)


def ceil_to_hour(moment: datetime) -> datetime:
    """Return the hour boundary at or after a Python datetime."""
    return moment + (EPOCH - moment) % timedelta(hours=1)


def micros_since_midnight(ts: Column) -> Column:
    """Return the time of day of `ts` in microseconds since midnight."""
    return F.pmod(to_micros(ts), F.lit(DAY))


def time_to_micros(moment: time) -> int:
    """Convert a Python time to microseconds, for comparison with `micros_since_midnight`."""
    return (datetime.combine(EPOCH, moment) - EPOCH) // timedelta(microseconds=1)


def reading_date(ts: Column | None = None) -> Column:
    """Return the date of `ts` (default: the `ts` column), aliased as `reading_date`."""
    return (F.col("ts") if ts is None else ts).cast("date").alias("reading_date")
