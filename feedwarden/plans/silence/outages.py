"""Historical outage analysis: outage intervals, correlated outages and recovery times."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import (
    HOUR,
    MINUTE,
    floor_div,
    floor_hour_index,
    instant,
    micros_between,
    minutes_between,
    to_slot_index,
    to_micros,
)
from feedwarden.operators.blocks import BlockPartitioning, materialize_and_plan_blocks
from feedwarden.operators.graph import (
    connected_components,
    edges_from_shared_item_pairs,
)
from feedwarden.operators.joins import join_lookup
from feedwarden.operators.ordered import next_non_null, running_min, with_window_columns
from feedwarden.operators.readings import filter_liveness_readings
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.schemas import STATION


def _find_gaps(readings: DataFrame, min_gap_micros: int) -> DataFrame:
    """Successive instants of a station, `last_data_ts` and `resumed_ts` (null after the last).

    Pauses under `shortest_micros` may be left out. No longer one fits inside a time bucket of
    that width, so a bucket's first and last instants are all that has to be shuffled.
    """
    liveness = filter_liveness_readings(readings)
    bucket = floor_div(to_micros(F.col("ts")), max(min_gap_micros, 1))
    buckets = liveness.groupBy(STATION, bucket).agg(
        F.min("ts").alias("ts"), F.max("ts").alias("last_data_ts")
    )
    # Buckets of a minute or more yield few rows per station, regardless of the sampling rate.
    is_coarse = min_gap_micros >= MINUTE
    blocks = (
        BlockPartitioning([STATION], ["ts"])
        if is_coarse
        else BlockPartitioning.plan(liveness, [STATION], ["ts"])
    )
    gaps = with_window_columns(buckets, blocks, resumed_ts=next_non_null("ts"))
    return gaps.select(STATION, "last_data_ts", "resumed_ts")


def find_outages(readings: DataFrame, policy: Ladder, as_of: datetime) -> DataFrame:
    """Return every gap that reached an escalation level, measuring open gaps up to `as_of`."""
    min_gap_micros = policy.rungs[0].min_gap_micros if policy.rungs else HOUR
    gap = minutes_between(
        F.col("last_data_ts"), F.coalesce("resumed_ts", instant(as_of))
    )
    return (
        _find_gaps(readings, min_gap_micros)
        .withColumn("gap_minutes", gap)
        .withColumn("gap_level", policy.level_reached(F.col("gap_minutes")))
        .where(F.col("gap_level").isNotNull())
    )


def find_outage_groups(readings: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Group stations into connected components, linking those that share at least two outages.

    Two outages match if they have the same 15-minute start and end slots.
    """
    start = F.col("last_data_ts")
    end = F.col("resumed_ts")
    signatures = (
        _find_gaps(readings, min_minutes * MINUTE)
        .where(micros_between(start, end) >= min_minutes * MINUTE)
        .select(
            STATION,
            F.concat_ws(":", to_slot_index(start), to_slot_index(end)).alias(
                "signature"
            ),
        )
        .distinct()
    )
    edges = edges_from_shared_item_pairs(signatures, STATION, "signature")
    members = connected_components(edges).toDF(STATION, "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    joined = join_lookup(members, group_sizes, ["group_id"], "inner", spread_by=STATION)
    return joined.select(STATION, "group_id", "group_size")


def compute_recovery_times(log: DataFrame, readings: DataFrame) -> DataFrame:
    """Return when newer data first arrived for each notified outage, and how long after its first alert.

    Joining each outage to all later readings would cause a row explosion. Instead, both are
    unioned and ordered newest first per station, with a running minimum of the arrival time.
    """
    outages = log.groupBy(STATION, "last_data_ts").agg(
        F.min("notified_at").alias("first_notified_at"),
        F.max("gap_level").alias("top_level"),
        F.count_distinct("gap_level").alias("num_levels"),
    )
    outages = outages.where(F.col("last_data_ts") >= readings.agg(F.min("ts")).scalar())

    # An hour with no outage start is entirely before or after each start, so aggregate it to one row.
    start_hours = log.select(
        STATION,
        floor_hour_index(F.col("last_data_ts")).alias("hour"),
        F.lit(True).alias("exact"),
    ).distinct()
    hourly = filter_liveness_readings(readings).withColumn(
        "hour", floor_hour_index(F.col("ts"))
    )
    arrivals = (
        join_lookup(
            hourly, start_hours, [STATION, "hour"], "left", spread_by="auto_index"
        )
        .groupBy(STATION, "hour", F.when(F.col("exact"), F.col("ts")))
        .agg(F.min("ts").alias("first_ts"), F.min("received_at").alias("received_at"))
        .select(STATION, "received_at", (-to_micros(F.col("first_ts"))).alias("age"))
    )

    # On ties in `age` the outage sorts first, so its window excludes its own last reading.
    events = outages.withColumn("age", -to_micros(F.col("last_data_ts"))).unionByName(
        arrivals, allowMissingColumns=True
    )
    events = events.withColumn("is_reading", F.col("received_at").isNotNull())
    events, blocks = materialize_and_plan_blocks(
        events, [STATION], ["age", "is_reading"]
    )
    recovery_minutes = minutes_between(
        F.col("first_notified_at"), F.col("recovered_at")
    )
    return (
        with_window_columns(
            events, blocks, recovered_at=running_min(F.col("received_at"))
        )
        .where(~F.col("is_reading"))
        .select(
            *outages.columns, "recovered_at", recovery_minutes.alias("recovery_minutes")
        )
    )
