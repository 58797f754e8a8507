"""Data completeness and coverage audits, with completeness measured in 15-minute slots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.clock import (
    SLOTS_PER_DAY,
    instant,
    reading_date,
    to_slot_index,
    slot_start,
)
from feedwarden.functions.slot_masks import (
    count_filled_slots,
    format_slot_bitmap,
    mask_aggregates,
)
from feedwarden.functions.text import normalize_code
from feedwarden.operators.pairs import (
    SOURCE_COLUMNS,
    has_complete_master_data,
    is_compared_source,
)
from feedwarden.operators.readings import (
    has_value,
    filter_liveness_readings,
    filter_usable_readings,
)
from feedwarden.schemas import SERIES_KEY, SOLAR, STATION


def compute_daily_completeness(readings: DataFrame) -> DataFrame:
    """Compute the expected slots, filled slots and longest gap per feed and day.

    A feed is expected to report from its first filled slot through its last, so days in that
    range with no readings also get a row.
    """
    # Aggregate to one row per day so window partitions stay small at any sampling rate.
    feed_window = Window.partitionBy(*SERIES_KEY).orderBy("reading_date")
    date = F.col("reading_date")
    next_date = F.col("next_date")
    daily_bitmaps = (
        filter_usable_readings(readings)
        .groupBy(*SERIES_KEY, reading_date())
        .agg(*mask_aggregates(to_slot_index(F.col("ts"))))
        .select(
            *SERIES_KEY,
            date,
            format_slot_bitmap().alias("pattern"),
            F.lag(date).over(feed_window).isNull().alias("is_first"),
            F.lead(date).over(feed_window).alias("next_date"),
        )
    )

    bitmap = F.col("pattern")
    left_trimmed = F.when(
        F.col("is_first"), F.regexp_replace(bitmap, "^0+", "")
    ).otherwise(bitmap)
    right_trimmed = F.when(
        next_date.isNull(), F.regexp_replace(bitmap, "0+$", "")
    ).otherwise(bitmap)
    day_offsets = F.sequence(
        F.lit(0), F.coalesce(F.datediff(next_date, date), F.lit(1)) - 1
    )
    expected = (
        daily_bitmaps.withColumn("pattern", left_trimmed)
        .withColumn("pattern", right_trimmed)
        .withColumn("offset", F.explode(day_offsets))
        .withColumn(
            "pattern",
            F.when(F.col("offset") == 0, bitmap).otherwise("0" * SLOTS_PER_DAY),
        )
    )
    gap_lengths = F.transform(F.split(bitmap, "1+"), lambda gap: F.length(gap))
    return expected.select(
        *SERIES_KEY,
        F.date_add(date, F.col("offset")).alias("reading_date"),
        F.length(bitmap).cast("long").alias("expected_slots"),
        F.regexp_count(bitmap, F.lit("1")).cast("long").alias("filled_slots"),
        F.array_max(gap_lengths).cast("long").alias("longest_hole"),
    )


def compute_fleet_availability(
    readings: DataFrame, stations: DataFrame, start: datetime, as_of: datetime
) -> DataFrame:
    """Compute the fraction of station-slots with data by energy type and day, with all subtotals.

    Every station in `stations` is expected to report in each slot, from the one containing
    `start` through the one containing `as_of`.
    """
    first_slot = to_slot_index(instant(start))
    last_slot = to_slot_index(instant(as_of))
    ts = F.col("ts")
    filled = (
        filter_liveness_readings(readings)
        .where((ts >= slot_start(first_slot)) & (ts < slot_start(last_slot + 1)))
        .groupBy(STATION, reading_date())
        .agg(*mask_aggregates(to_slot_index(ts)))
        .join(stations.select(STATION, "energy_type"), STATION)
        .select("energy_type", "reading_date", count_filled_slots().alias("filled"))
    )

    day_start_slot = F.unix_date("reading_date").cast("long") * SLOTS_PER_DAY
    slots_in_range = (
        F.least(day_start_slot + SLOTS_PER_DAY - 1, last_slot)
        - F.greatest(day_start_slot, first_slot)
        + 1
    )
    expected = (
        stations.groupBy("energy_type")
        .agg(F.count("*").alias("station_days"))
        .withColumn(
            "reading_date",
            F.explode(F.sequence(F.lit(start.date()), F.lit(as_of.date()))),
        )
        .withColumn("expected", F.col("station_days") * slots_in_range)
    )

    all_types = F.grouping("energy_type") == 1
    all_dates = F.grouping("reading_date") == 1
    grain = (
        F.when(all_types & all_dates, "all")
        .when(all_types, "date")
        .when(all_dates, "type")
        .otherwise("type_date")
    )
    num_days = F.when(all_dates, (as_of.date() - start.date()).days + 1).otherwise(1)
    totals = (
        expected.unionByName(filled, allowMissingColumns=True)
        .cube("energy_type", "reading_date")
        .agg(
            grain.alias("grain"),
            (F.sum("station_days") / num_days).cast("long").alias("num_stations"),
            F.sum("expected").alias("expected_slots"),
            F.coalesce(F.sum("filled"), F.lit(0)).alias("filled_slots"),
        )
    )
    count_columns = ("num_stations", "expected_slots", "filled_slots")
    availability = (F.col("filled_slots") / F.col("expected_slots")).alias(
        "availability"
    )
    return totals.select(
        "grain", "energy_type", "reading_date", *count_columns, availability
    )


def _coverage_status() -> Column:
    energy_type = F.col("energy_type")
    return (
        F.when(F.col("is_listed").isNull(), "no_master")
        .when(~has_complete_master_data(), "incomplete_master")
        .when(
            (energy_type != SOLAR) & (normalize_code(energy_type) == SOLAR),
            "misspelt_solar",
        )
        .when(energy_type != SOLAR, "not_solar")
        .when(F.col("scada_instants") == 0, "no_scada")
        .when(F.col("meter_instants") == 0, "no_meter")
        .when(F.col("paired_instants") == 0, "never_paired")
        .otherwise("checked")
    )


def audit_source_check_coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Report whether the source check covers each station in either input, and if not, why."""
    # Group unpairable readings under a null timestamp so their station still appears in the output.
    pairable_ts = F.when(has_value() & is_compared_source(), F.col("ts"))
    source_flags = (
        F.max(pairable_ts.isNotNull() & (F.col("source_tag") == source)).alias(name)
        for name, source in SOURCE_COLUMNS.items()
    )
    counts = {
        "scada_instants": F.count_if("scada"),
        "meter_instants": F.count_if("meter"),
        "paired_instants": F.count_if(F.col("scada") & F.col("meter")),
    }
    return (
        readings.where(F.col(STATION).isNotNull())
        .groupBy(STATION, pairable_ts)
        .agg(*source_flags)
        .groupBy(STATION)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(stations.withColumn("is_listed", F.lit(True)), STATION, "full")
        .fillna(0, subset=list(counts))
        .select(STATION, *counts, _coverage_status().alias("outcome"))
    )
