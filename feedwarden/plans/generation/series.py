"""Build a validated power series with one value per station and 15-minute slot."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.clock import instant, to_slot_index, slot_start
from feedwarden.functions.power import BASELINE_EPSILON, abs_diff, is_finite
from feedwarden.operators.joins import join_lookup
from feedwarden.operators.pairs import (
    filter_compared_readings,
    is_compared_source,
    source_means,
)
from feedwarden.operators.screens import split_candidate_matches
from feedwarden.plans.discrepancy.rules import HOURLY_RULE
from feedwarden.plans.repeats.history import MIN_RUN, label_history
from feedwarden.schemas import SERIES_KEY, STATION
from feedwarden.storage.workspace import materialize

# Lower and upper bounds on plausible power, as fractions of station capacity.
POSSIBLE_LOAD = (-0.05, 1.1)

MAX_BRIDGED_SLOTS = 3


def flag_invalid_readings(
    readings: DataFrame, stations: DataFrame, first: datetime, last: datetime
) -> DataFrame:
    """Add a rejection `reason` to SCADA and meter readings in slots `first` through `last`.

    The reason is `stuck` within a run of repeated non-zero values, otherwise `impossible` if the
    value is out of range for the station's capacity. It is null for valid readings.
    """
    capacity = F.col("capacity")
    value = F.col("attribute_1")
    valid_capacity = F.when(is_finite(capacity) & (capacity > 0), capacity).alias(
        "capacity"
    )
    in_period = to_slot_index(F.col("ts")).between(
        to_slot_index(instant(first)), to_slot_index(instant(last))
    )
    filtered = filter_compared_readings(readings).where(in_period)
    stuck = materialize(
        label_history(readings.where(is_compared_source()), stations, MIN_RUN)
        .where(F.col("power") != 0)
        .select("auto_index", F.lit("stuck").alias("reason"))
    )
    low, high = (fraction * capacity for fraction in POSSIBLE_LOAD)
    reason = F.coalesce("reason", F.when(~value.between(low, high), "impossible"))
    with_capacity = join_lookup(
        filtered,
        stations.select(STATION, valid_capacity),
        [STATION],
        "inner",
        "auto_index",
    )
    # Few readings are stuck, so join only the candidate matches.
    candidates, unmatched = split_candidate_matches(
        with_capacity, stuck, ["auto_index"]
    )
    return (
        candidates.join(stuck, "auto_index", "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .select("auto_index", *SERIES_KEY, "ts", "attribute_1", reason.alias("reason"))
    )


def build_power_series(
    flagged_readings: DataFrame, stations: DataFrame, first: datetime, last: datetime
) -> DataFrame:
    """Compute `power` and its `origin` for every station and slot.

    Prefers SCADA, then the meter, then linear interpolation across short gaps. Readings are
    aggregated to one row per slot before windowing, so high-frequency stations cause no skew.
    """
    slots = F.sequence(to_slot_index(instant(first)), to_slot_index(instant(last)))
    grid = stations.select(STATION, F.explode(slots).alias("slot"))
    valid_power = F.when(F.col("reason").isNull(), F.col("attribute_1"))
    means = (
        flagged_readings.withColumn("slot", to_slot_index(F.col("ts")))
        .unionByName(grid, allowMissingColumns=True)
        .groupBy(STATION, "slot")
        .agg(*source_means(valid_power), F.count("reason").alias("num_rejected"))
    )

    scada, meter, before, after = map(F.col, ("scada", "meter", "before", "after"))
    measured = F.coalesce(scada, meter)
    observation = F.when(
        measured.isNotNull(), F.struct("slot", measured.alias("power"))
    )
    window_spec = Window.partitionBy(STATION).orderBy("slot")
    neighbours = {
        "before": F.last(observation, True).over(
            window_spec.rowsBetween(-MAX_BRIDGED_SLOTS, -1)
        ),
        "after": F.first(observation, True).over(
            window_spec.rowsBetween(1, MAX_BRIDGED_SLOTS)
        ),
    }
    slot_delta = after["slot"] - before["slot"]
    power_delta = after["power"] - before["power"]
    interpolated = (
        before["power"] + power_delta * (F.col("slot") - before["slot"]) / slot_delta
    )
    power_by_origin = {
        "scada": scada,
        "meter": meter,
        "interpolated": F.when(slot_delta <= MAX_BRIDGED_SLOTS + 1, interpolated),
    }
    origins = (
        F.when(power.isNotNull(), name) for name, power in power_by_origin.items()
    )
    pct = F.rint(F.try_divide(abs_diff(scada, meter), scada + BASELINE_EPSILON) * 100)
    return means.withColumns(neighbours).select(
        STATION,
        slot_start(F.col("slot")).alias("slot_start"),
        F.coalesce(*power_by_origin.values()).alias("power"),
        F.coalesce(*origins, F.lit("missing")).alias("origin"),
        F.coalesce(pct >= HOURLY_RULE.threshold_pct, F.lit(False)).alias("is_disputed"),
        "num_rejected",
    )
