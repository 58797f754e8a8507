"""Delivery audits: duplicate readings, late arrivals and feeds sent under the wrong station ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import HOUR, SECOND, micros_between, reading_date
from feedwarden.functions.power import finite_or_null, round2, normalize_negative_zero
from feedwarden.operators.aggregates import aggregate_by_name
from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.joins import join_lookup
from feedwarden.operators.ordered import running_max, with_window_columns
from feedwarden.operators.readings import has_reading_key, filter_usable_readings
from feedwarden.operators.screens import split_candidate_duplicates
from feedwarden.periods import SCAN_HOURS
from feedwarden.schemas import SCADA, SERIES_KEY, SERIES_ORDER, STATION
from feedwarden.storage.workspace import materialize


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find duplicate timestamps within each feed and flag conflicting values.

    Duplicates are rare, so a first pass shuffles only a hash of each key. Only the candidate
    duplicates are then grouped by the full key.
    """
    candidates, _ = split_candidate_duplicates(
        readings.where(has_reading_key()), [*SERIES_KEY, "ts"]
    )
    value = normalize_negative_zero(finite_or_null(F.col("attribute_1")))
    return (
        candidates.withColumn("value", value)
        .groupBy(*SERIES_KEY, "ts")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_if(F.col("value").isNull()).alias("num_missing"),
            F.count_distinct("value").alias("num_values"),
            F.min("value").alias("min_power"),
            F.max("value").alias("max_power"),
            (F.count_distinct("value") > 1).alias("is_conflict"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("num_rows") > 1)
    )


def compute_arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute arrival delay statistics and count out-of-order readings per feed."""
    delay = F.col("delay")
    keyed_readings = readings.where(has_reading_key()).select(
        *SERIES_KEY, "received_at", *SERIES_ORDER
    )
    delay_seconds = micros_between(F.col("ts"), F.col("received_at")) / SECOND
    arrivals = keyed_readings.withColumn("delay", delay_seconds)

    # Break ties by event time so simultaneous arrivals do not mark each other as out of order.
    partitioning = BlockPartitioning.plan(
        readings, SERIES_KEY, ["received_at", *SERIES_ORDER]
    )
    counts = (
        with_window_columns(
            arrivals, partitioning, newest_so_far=running_max(F.col("ts"))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("num_readings"),
            F.count_if(delay < 0).alias("num_future"),
            F.count_if(delay > SCAN_HOURS * HOUR / SECOND).alias("num_missed"),
            F.count_if(F.col("newest_so_far") > F.col("ts")).alias("num_out_of_order"),
        )
    )
    delay_stats = aggregate_by_name(arrivals, SERIES_KEY, "delay", ["median", "max"])
    delay_columns = (
        F.col(name).alias(f"{name}_delay_seconds") for name in ("median", "max")
    )
    return counts.join(
        delay_stats.select(*SERIES_KEY, *delay_columns), list(SERIES_KEY)
    )


def find_duplicate_curves(
    readings: DataFrame, min_distinct_powers: int = 8
) -> DataFrame:
    """Find stations whose daily SCADA curve is identical to another station's.

    A curve is a set of (timestamp, rounded power) points. Curves are matched on point count and
    an incrementally computed 128-bit fingerprint, which avoids collecting a curve into one row
    or comparing stations pairwise. Flat curves are excluded because they match by chance.
    """
    power = normalize_negative_zero(round2(F.col("attribute_1"))).alias("power")
    points = (
        filter_usable_readings(readings)
        .where(F.col("source_tag") == SCADA)
        .select(STATION, "ts", power)
    )
    hash_columns = ("first_half", "second_half")
    curves = materialize(
        points.distinct()
        .groupBy(reading_date(), STATION)
        .agg(
            F.count("*").alias("num_points"),
            F.count_distinct("power").alias("num_powers"),
            *(
                F.bit_xor(F.xxhash64(F.lit(name), "ts", "power")).alias(name)
                for name in hash_columns
            ),
        )
        .where(F.col("num_powers") >= min_distinct_powers)
    )
    curve_key = ["reading_date", "num_points", *hash_columns]
    duplicate_groups = (
        curves.groupBy(*curve_key)
        .agg(F.min(STATION).alias("group_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    duplicates = join_lookup(
        curves, duplicate_groups, curve_key, "inner", spread_by=STATION
    )
    return duplicates.select(
        "reading_date", STATION, "group_id", "group_size", "num_points"
    )
