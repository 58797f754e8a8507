"""Column expressions for power values."""

import math
from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwarden.functions.clock import time_to_micros, micros_since_midnight
from feedwarden.schemas import SOLAR

# Added to the control-system value in the denominator to avoid division by zero at zero output.
BASELINE_EPSILON = 1e-5

# A station is considered idle at or below this threshold, which rounds to zero.
IDLE_MW = 0.005

# Daylight window for solar stations. Both bounds are exclusive.
DAY_START = time(6, 30)
DAY_END = time(17, 45)


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def round2(value: Column) -> Column:
    """Round to two decimals, half to even on the binary value: 1.015 becomes 1.01.

    Spark's `round` and `bround` use the decimal representation and would return 1.02.
    """
    return F.rint(value * 100) / 100


def round_power(value: Column) -> Column:
    """Round a reading to two decimals for the repeated-value check; return null if not finite."""
    return round2(finite_or_null(value))


def normalize_negative_zero(value: Column) -> Column:
    """Replace -0.0 with 0.0."""
    return value + 0.0


def null_if_idle(value: Column) -> Column:
    """Return `value` if it exceeds `IDLE_MW`, otherwise null."""
    return F.when(value > IDLE_MW, value)


def load_factor(value: Column, capacity: Column) -> Column:
    """Return a non-null power value as a fraction of a positive `capacity`, clamped to [0, 1]."""
    return F.least(F.greatest(value / capacity, F.lit(0.0)), F.lit(1.0))


def abs_diff(baseline: Column, other: Column) -> Column:
    """Return the absolute difference between two sources, in MW."""
    return F.abs(baseline - other)


def pct_diff(baseline: Column, other: Column) -> Column:
    """Return the absolute difference between two sources as a whole percentage of `baseline`.

    The ratio is rounded before it is scaled, so 14.6% becomes 15. The result has the sign of
    the baseline and is null where the divisor is exactly zero.
    """
    return (
        round2(F.try_divide(abs_diff(baseline, other), baseline + BASELINE_EPSILON))
        * 100
    )


def is_daylight(ts: Column, start: time = DAY_START, end: time = DAY_END) -> Column:
    """Check whether the time of day is strictly between `start` and `end`."""
    time_micros = micros_since_midnight(ts)
    return (time_micros > time_to_micros(start)) & (time_micros < time_to_micros(end))


def is_solar_night(
    energy_type: Column, ts: Column, start: time = DAY_START, end: time = DAY_END
) -> Column:
    """Flag nighttime readings from solar stations; false if the type or timestamp is null."""
    return F.coalesce(
        (energy_type == SOLAR) & ~is_daylight(ts, start, end), F.lit(False)
    )
