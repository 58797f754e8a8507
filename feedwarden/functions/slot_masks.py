"""Bitmasks that track which of a day's 15-minute slots contain data.

A distinct count would shuffle one row per slot. A day's 96 slots fit in two integers that support
map-side aggregation, so each day costs one shuffled row regardless of the feed's sampling rate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwarden.functions.clock import SLOTS_PER_DAY

_BITS_PER_MASK = SLOTS_PER_DAY // 2
_MASK_COLUMNS = ("_morning_slots", "_afternoon_slots")


def mask_aggregates(slot_index: Column) -> list[Column]:
    """Build aggregates that combine a day's slot indices into bitmasks, ignoring nulls."""
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(slot_index, _BITS_PER_MASK).cast("int"),
    )
    is_morning = F.pmod(slot_index, SLOTS_PER_DAY) < _BITS_PER_MASK
    return [
        F.bit_or(F.when(in_half_day, bit).otherwise(0)).alias(name)
        for name, in_half_day in zip(_MASK_COLUMNS, (is_morning, ~is_morning))
    ]


def count_filled_slots() -> Column:
    """Count the filled slots in the columns produced by `mask_aggregates`."""
    morning_count, afternoon_count = (F.bit_count(name) for name in _MASK_COLUMNS)
    return (morning_count + afternoon_count).cast("long")


def format_slot_bitmap() -> Column:
    """Format the masks as 96 characters starting at midnight: `1` for filled, `0` for empty."""
    return F.concat(
        *(F.reverse(F.lpad(F.bin(name), _BITS_PER_MASK, "0")) for name in _MASK_COLUMNS)
    )
