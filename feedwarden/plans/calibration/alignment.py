"""Time alignment of sources with unsynchronized clocks."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.clock import MINUTE, SLOT
from feedwarden.functions.power import abs_diff, null_if_idle
from feedwarden.operators.aggregates import FREQUENCY, aggregate_counts
from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.ordered import next_non_null, running_max, with_window_columns
from feedwarden.operators.pairs import pivot_sources_by_timestamp, pivot_sources_by_slot
from feedwarden.schemas import STATION


def pair_nearest_readings(
    readings: DataFrame, tolerance: timedelta = timedelta(seconds=450)
) -> DataFrame:
    """Match each SCADA timestamp to the nearest meter timestamp within `tolerance`.

    Unmatched rows get nulls, and ties go to the earlier timestamp. Both sources are merged into
    one ordered sequence, so each row needs only the previous and next meter values. This avoids
    a range join.
    """
    ts = F.col("ts")
    meter_reading = F.when(F.col("meter").isNotNull(), F.struct(ts, "meter"))
    with_neighbours = with_window_columns(
        pivot_sources_by_timestamp(readings).withColumn("metered", meter_reading),
        BlockPartitioning.plan(readings, [STATION], ["ts"]),
        before=running_max(F.col("metered")),
        after=next_non_null("metered"),
    )

    prev_meter = F.col("before")
    next_meter = F.col("after")
    nearest = F.col("nearest")
    next_is_nearer = prev_meter.isNull() | (
        next_meter["ts"] - ts < ts - prev_meter["ts"]
    )
    return (
        with_neighbours.where(F.col("scada").isNotNull())
        .withColumn("nearest", F.when(next_is_nearer, next_meter).otherwise(prev_meter))
        .withColumn(
            "nearest", F.when(F.abs(nearest["ts"] - ts) <= F.lit(tolerance), nearest)
        )
        .select(
            STATION,
            ts,
            "scada",
            nearest["ts"].alias("meter_ts"),
            nearest["meter"].alias("meter"),
            abs_diff(F.col("scada"), nearest["meter"]).alias("abs_diff"),
        )
    )


def find_best_clock_shifts(
    readings: DataFrame, max_slots: int = 4, min_matches: int = 24
) -> DataFrame:
    """Find the clock shift that best aligns each station's meter with its SCADA readings.

    Shifts are tested in 15-minute steps, up to `max_slots` in either direction. Each is scored by
    the median absolute difference over slots where neither source is idle. Ties go to the smaller
    absolute shift, then to the negative one.
    """
    slots = pivot_sources_by_slot(readings).withColumns(
        {name: null_if_idle(F.col(name)) for name in ("scada", "meter")}
    )
    # One row per 15-minute slot keeps window partitions small at any sampling rate.
    shift_window = (
        Window.partitionBy(STATION).orderBy("slot").rangeBetween(-max_slots, max_slots)
    )
    meter_reading = F.when(F.col("meter").isNotNull(), F.struct("slot", "meter"))
    match = F.col("match")
    matches = (
        slots.dropna(how="all", subset=["scada", "meter"])
        .withColumn("matches", F.collect_list(meter_reading).over(shift_window))
        .where(F.col("scada").isNotNull())
        .withColumn("match", F.explode("matches"))
        .select(
            STATION,
            ((match["slot"] - F.col("slot")) * (SLOT // MINUTE))
            .cast("int")
            .alias("shift"),
            abs_diff(F.col("scada"), match["meter"]).alias("distance"),
            F.lit(1).alias(FREQUENCY),
        )
    )
    scores = (
        aggregate_counts(
            matches,
            BlockPartitioning([STATION, "shift"], ["distance"]),
            ["median", "count"],
        )
        .where(F.col("count") >= min_matches)
        .withColumn("score", F.round("median", 9))
    )

    shift, best = F.col("shift"), F.col("best")
    return (
        scores.groupBy(STATION)
        .agg(
            F.min(F.struct("score", F.abs(shift), shift, "count")).alias("best"),
            F.max(F.when(shift == 0, F.col("score"))).alias("unshifted_diff"),
        )
        .select(
            STATION,
            best["shift"].alias("shift_minutes"),
            best["score"].alias("best_diff"),
            best["count"].alias("num_matches"),
            "unshifted_diff",
        )
    )
