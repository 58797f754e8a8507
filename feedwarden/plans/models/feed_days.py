"""Compute the daily per-feed signals used as features by the fault models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.clock import (
    SLOTS_PER_DAY,
    reading_date,
    to_slot_index,
    slot_start,
)
from feedwarden.functions.power import finite_or_null
from feedwarden.operators.readings import (
    has_reading_key,
    select_valid_capacities,
    with_station_columns,
)
from feedwarden.schemas import METER, SCADA, SERIES_KEY, STATION

FEED_DAY_KEY = (*SERIES_KEY, "reading_date")

# Values that differ by less than this are treated as equal.
_STUCK_TOLERANCE_MW = 1e-6

# Sources are compared only above this power, and disagree beyond this relative deviation.
_MIN_COMPARABLE_MW = 0.5
_DEVIATION_TOLERANCE = 0.1


def _build_slot_context(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the mean power of each feed and its `peer` per slot, with lagged values of both.

    SCADA and meter are each other's peers. They share a row until the window functions have run,
    halving the rows to shuffle and sort. Any other source has its own rows and no peer.
    """
    power = finite_or_null(F.col("attribute_1"))
    is_meter = F.col("source_tag") == METER
    first_tag = (
        F.when(is_meter, SCADA).otherwise(F.col("source_tag")).alias("first_tag")
    )
    slots = (
        readings.where(has_reading_key())
        .groupBy(STATION, first_tag, to_slot_index(F.col("ts")).alias("slot"))
        .agg(
            F.max(~is_meter).alias("first_sent"),
            F.max(is_meter).alias("second_sent"),
            F.avg(F.when(~is_meter, power)).alias("first"),
            F.avg(F.when(is_meter, power)).alias("second"),
        )
    )

    # One row per 15-minute slot keeps window partitions small regardless of sampling rate.
    window = Window.partitionBy(STATION, "first_tag").orderBy("slot")
    lag_cols = {
        f"last_{side}": F.lag(side).over(window) for side in ("first", "second")
    }
    for side in ("first", "second"):
        last_slot = F.expr(f"lag(if({side}_sent, slot, NULL)) IGNORE NULLS")
        lag_cols[f"last_{side}_slot"] = last_slot.over(window)

    def to_feed_struct(tag: Column, side: str, peer_side: str) -> Column:
        fields = {
            "sent": f"{side}_sent",
            "value": side,
            "peer": peer_side,
            "last_value": f"last_{side}",
            "last_peer": f"last_{peer_side}",
            "last_slot": f"last_{side}_slot",
        }
        return F.struct(
            tag.alias("source_tag"), *(F.col(c).alias(n) for n, c in fields.items())
        )

    feeds = to_feed_struct(F.col("first_tag"), "first", "second"), to_feed_struct(
        F.lit(METER), "second", "first"
    )
    return (
        with_station_columns(
            slots.withColumns(lag_cols),
            select_valid_capacities(stations),
            spread_by="slot",
        )
        .select(STATION, "slot", "capacity", F.inline(F.array(*feeds)))
        .where("sent")
    )


def _signal_aggregates() -> dict[str, Column]:
    """Return aggregate expressions over a feed-day's slots, each a ratio roughly from 0 to 1."""
    value = F.col("value")
    peer = F.col("peer")
    capacity = F.col("capacity")
    abs_change = F.abs(value - F.col("last_value"))
    is_flat = abs_change < _STUCK_TOLERANCE_MW
    peer_changed = F.abs(peer - F.col("last_peer")) >= _STUCK_TOLERANCE_MW
    max_abs = F.greatest(F.abs(value), F.abs(peer))
    deviation = F.when(
        ~is_flat & peer_changed & (max_abs > _MIN_COMPARABLE_MW),
        (value - peer) / max_abs,
    )
    is_plausible = value.between(-_MIN_COMPARABLE_MW, F.coalesce(1.1 * capacity, value))
    gap = F.least(F.col("slot") - F.col("last_slot") - 1, F.pmod("slot", SLOTS_PER_DAY))
    trailing_gap = SLOTS_PER_DAY - 1 - F.pmod(F.max("slot"), SLOTS_PER_DAY)

    def fraction_of_day(condition: Column) -> Column:
        return F.count_if(condition) / SLOTS_PER_DAY

    return {
        "filled": fraction_of_day(value.isNotNull()),
        "blank": fraction_of_day(value.isNull()),
        "unmatched": fraction_of_day(peer.isNull()),
        "longest_hole": F.greatest(F.max(gap), trailing_gap) / SLOTS_PER_DAY,
        "stuck": fraction_of_day(is_flat & (F.abs(value) > _STUCK_TOLERANCE_MW)),
        "stuck_alone": fraction_of_day(
            is_flat & peer_changed & (F.abs(value - peer) > _MIN_COMPARABLE_MW)
        ),
        "above_peer": fraction_of_day(deviation > _DEVIATION_TOLERANCE),
        "below_peer": fraction_of_day(deviation < -_DEVIATION_TOLERANCE),
        "bias": F.avg(deviation),
        "mismatch": F.avg(F.abs(deviation)),
        "implausible": fraction_of_day(~is_plausible),
        "load": F.avg(F.when(is_plausible, value / capacity)),
        "roughness": F.avg(F.when(abs_change <= capacity, abs_change / capacity)),
    }


def compute_daily_signals(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row of signals for each feed and `reading_date` with at least one reading.

    A signal that cannot be computed, such as the bias of a feed without a peer, is null.
    """
    feed_days = _build_slot_context(readings, stations).groupBy(
        *SERIES_KEY, reading_date(slot_start(F.col("slot")))
    )
    return feed_days.agg(
        *(
            finite_or_null(signal).alias(name)
            for name, signal in _signal_aggregates().items()
        )
    )
