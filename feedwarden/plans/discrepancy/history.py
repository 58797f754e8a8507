"""Reports comparing SCADA and meter readings over the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import SLOTS_PER_HOUR, reading_date, slot_start
from feedwarden.functions.power import abs_diff, is_daylight, round2
from feedwarden.operators import pairs as paired
from feedwarden.operators.aggregates import AGGREGATES, aggregate_by_name
from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.joins import join_lookup
from feedwarden.operators.ordered import running_count, with_window_columns
from feedwarden.operators.ranking import top_per_group
from feedwarden.operators.readings import filter_usable_readings
from feedwarden.operators.sizes import fits_broadcast
from feedwarden.plans.discrepancy.rules import HOURLY_RULE
from feedwarden.schemas import STATION, STATION_DETAIL_COLUMNS

# The fleet quantiles, and a sketch accuracy that keeps their rank error within 1/10,000.
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_SKETCH_ACCURACY = 10_000


def build_wide_table(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Pivot sources into columns, with one row per station and timestamp, sorted by both.

    Only stations with complete master data are included. Sources other than `scada` and `meter` go
    into the `other_sources` array, so the schema does not depend on which tags are present. One
    shuffle serves both the pivot and the sort. If the stations table can be broadcast, its long
    names are joined afterwards and are never shuffled.
    """
    keys = [STATION, "ts"]
    other_source = F.when(~paired.is_compared_source(), F.struct("source_tag", "power"))
    other_sources = F.sort_array(F.collect_list(other_source)).alias("other_sources")
    pivoted = (
        filter_usable_readings(readings)
        .groupBy(*keys, "source_tag")
        .agg(F.avg("attribute_1").alias("power"))
        .repartitionByRange(*keys)
        .groupBy(*keys)
        .agg(*paired.source_means(F.col("power")), other_sources)
    )
    complete_stations = stations.where(paired.has_complete_master_data())
    if fits_broadcast(complete_stations):
        enriched = pivoted.join(
            F.broadcast(complete_stations), STATION
        ).sortWithinPartitions(*keys)
    else:
        enriched = join_lookup(
            pivoted, complete_stations, [STATION], "inner", spread_by="ts"
        ).orderBy(*keys)
    return enriched.select(
        *keys, *STATION_DETAIL_COLUMNS, "scada", "meter", "other_sources"
    )


def build_numbered_pairs(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return all solar pairs with `seq`, a 1-based row number per station in timestamp order."""
    blocks = BlockPartitioning.plan(readings, [STATION], ["ts"])
    numbered = with_window_columns(
        paired.build_solar_pairs(readings, stations), blocks, seq=running_count()
    )
    return numbered.select(STATION, "ts", "seq", "scada", "meter", "abs_diff", "pct")


def compute_daily_statistics(pairs: DataFrame) -> DataFrame:
    """Compute every supported aggregate of the percentage difference per station and day."""
    keys = [STATION, "reading_date"]
    pairs_with_date = pairs.select(STATION, reading_date(), "pct")
    return aggregate_by_name(pairs_with_date, keys, "pct", list(AGGREGATES)).select(
        *keys,
        F.col("count").alias("num_pairs"),
        *(F.col(name).alias(f"{name}_pct") for name in AGGREGATES if name != "count"),
    )


def rank_worst_stations_per_day(
    pairs: DataFrame, top_n: int = 10, threshold_pct: float = HOURLY_RULE.threshold_pct
) -> DataFrame:
    """Return each day's `top_n` stations by median daylight difference, at or above the threshold."""
    daylight_pairs = pairs.where(is_daylight(F.col("ts"))).select(
        STATION, reading_date(), "pct"
    )
    breaches = (
        aggregate_by_name(
            daylight_pairs, [STATION, "reading_date"], "pct", ["median", "count"]
        )
        .where(F.col("median") >= threshold_pct)
        .withColumns({"diff_pct": round2(F.col("median")), "num_pairs": F.col("count")})
    )
    ranked = top_per_group(
        breaches, ["reading_date"], [F.desc("diff_pct"), F.desc(STATION)], top_n
    )
    return ranked.select("reading_date", "position", STATION, "diff_pct", "num_pairs")


def estimate_fleet_quantiles(pairs: DataFrame) -> DataFrame:
    """Compute approximate daily `QUANTILES` of the percentage difference across all stations."""
    estimates = F.percentile_approx("pct", list(QUANTILES.values()), _SKETCH_ACCURACY)
    return (
        pairs.where(F.col("pct").isNotNull())
        .groupBy(reading_date())
        .agg(F.count("*").alias("num_pairs"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def compute_daily_energy(readings: DataFrame) -> DataFrame:
    """Compute daily SCADA, meter and mismatch MWh per station, over slots that have both sources."""
    scada, meter = F.col("scada"), F.col("meter")
    power_columns = {
        "scada_mwh": scada,
        "meter_mwh": meter,
        "mismatch_mwh": abs_diff(scada, meter),
    }
    return (
        paired.only_paired(paired.pivot_sources_by_slot(readings))
        .groupBy(STATION, reading_date(slot_start(F.col("slot"))))
        .agg(
            F.count("*").alias("paired_slots"),
            *(
                (F.sum(power) / SLOTS_PER_HOUR).alias(name)
                for name, power in power_columns.items()
            ),
        )
    )
