"""Reports that combine the findings of several checks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import reading_date, to_slot_index
from feedwarden.functions.power import is_daylight
from feedwarden.functions.slot_masks import count_filled_slots, mask_aggregates
from feedwarden.operators import pairs as paired
from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.readings import (
    semi_join_stations,
    has_value,
    has_reading_key,
    select_power,
)
from feedwarden.operators.runs import label_runs
from feedwarden.plans.discrepancy.rules import HOURLY_RULE
from feedwarden.plans.repeats.history import MIN_RUN, label_history
from feedwarden.schemas import SERIES_KEY, SERIES_ORDER, STATION


def attribute_discrepancy_causes(
    readings: DataFrame,
    stations: DataFrame,
    threshold_pct: float = HOURLY_RULE.threshold_pct,
) -> DataFrame:
    """Count large daylight discrepancies per station and day, by which source was stuck."""
    daylight_readings = readings.where(
        has_reading_key() & paired.is_compared_source() & is_daylight(F.col("ts"))
    )
    power_readings = select_power(
        semi_join_stations(
            daylight_readings, paired.filter_eligible_stations(stations)
        ),
        "attribute_1",
    )
    is_stuck = F.col("num_repeats") >= MIN_RUN
    stuck_flags = (
        F.max(is_stuck & (F.col("source_tag") == source)).alias(f"{name}_stuck")
        for name, source in paired.SOURCE_COLUMNS.items()
    )
    pivoted = (
        label_runs(
            power_readings,
            BlockPartitioning.plan(readings, SERIES_KEY, SERIES_ORDER),
            "power",
        )
        .where(has_value())
        .groupBy(STATION, "ts")
        .agg(*paired.source_means(F.col("attribute_1")), *stuck_flags)
    )
    cause = (
        F.when(F.col("scada_stuck") & F.col("meter_stuck"), "both_stuck")
        .when(F.col("scada_stuck"), "scada_stuck")
        .when(F.col("meter_stuck"), "meter_stuck")
        .otherwise("unexplained")
    )
    return (
        paired.with_differences(pivoted)
        .where(F.col("pct") >= threshold_pct)
        .groupBy(STATION, reading_date(), cause.alias("cause"))
        .agg(
            F.count("*").alias("num_pairs"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def build_daily_scorecard(
    readings: DataFrame,
    stations: DataFrame,
    threshold_pct: float = HOURLY_RULE.threshold_pct,
) -> DataFrame:
    """Summarize completeness, stuck readings and source discrepancies per station and day."""
    station_day = (STATION, reading_date())
    completeness = (
        readings.dropna(subset=[STATION, "ts"])
        .groupBy(*station_day)
        .agg(
            F.count("*").alias("num_readings"),
            *mask_aggregates(F.when(has_value(), to_slot_index(F.col("ts")))),
        )
        .select(
            STATION,
            "reading_date",
            "num_readings",
            count_filled_slots().alias("filled_slots"),
        )
    )
    stuck_counts = (
        label_history(readings, stations, MIN_RUN)
        .where(F.col("power") != 0)
        .groupBy(*station_day)
        .agg(F.count("*").alias("stuck_readings"))
    )
    num_breaches = F.count_if(F.col("pct") >= threshold_pct)
    discrepancy_counts = (
        paired.build_solar_pairs(readings, stations)
        .groupBy(*station_day)
        .agg(F.count("*").alias("num_pairs"), num_breaches.alias("num_breaches"))
    )
    return reduce(
        lambda acc, df: acc.join(df, [STATION, "reading_date"], "left"),
        (stuck_counts, discrepancy_counts),
        completeness,
    ).fillna(0)
