"""Impute missing 15-minute SCADA slots.

The baseline is a linear interpolation between the nearest known values. A regression predicts the
residual from the other sources' deviations from that baseline, weighted by how closely they track
SCADA nearby. Every known slot is a training example, with features that exclude its own SCADA
value. Power is normalised by capacity, so one model covers all stations.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.clock import SLOTS_PER_HOUR, to_slot_index, slot_start
from feedwarden.functions.power import load_factor
from feedwarden.operators.pairs import is_compared_source, source_means
from feedwarden.operators.readings import (
    select_valid_capacities,
    filter_usable_readings,
)
from feedwarden.plans.models.training import build_feature_vector
from feedwarden.schemas import STATION
from feedwarden.storage.workspace import materialize

# Hold out the slots at 00:30, 03:30 and so on.
_HOLD_OUT_EVERY = 3 * SLOTS_PER_HOUR
_FIRST_HELD_OUT = 2

_AUXILIARY_SOURCES = ("meter", "other")

# Differences between sources, as fractions of capacity, that halve an auxiliary source's weight.
_TRUST_SCALES = (0.02, 0.2)


def _compute_slot_load_factors(
    readings: DataFrame, stations: DataFrame, hold_out: bool
) -> DataFrame:
    """Compute each source's load factor per station and slot, masking held-out values."""
    value = F.col("attribute_1")
    capacity = F.col("capacity")
    is_held_out = F.lit(hold_out) & (F.pmod("slot", _HOLD_OUT_EVERY) == _FIRST_HELD_OUT)
    return (
        filter_usable_readings(readings)
        .groupBy(STATION, to_slot_index(F.col("ts")).alias("slot"))
        .agg(
            *source_means(value),
            F.avg(F.when(~is_compared_source(), value)).alias("other"),
        )
        .join(select_valid_capacities(stations), STATION)
        .select(
            STATION,
            "slot",
            "capacity",
            F.when(F.col("scada").isNull(), "missing")
            .when(is_held_out, "held_out")
            .otherwise("known")
            .alias("kind"),
            F.when(~is_held_out, _valid_load_factor(F.col("scada"), capacity)).alias(
                "scada"
            ),
            *(
                _valid_load_factor(F.col(name), capacity).alias(name)
                for name in _AUXILIARY_SOURCES
            ),
        )
    )


def _valid_load_factor(power: Column, capacity: Column) -> Column:
    """Return `power` as a fraction of capacity, or null for spikes and error codes."""
    return F.when(power.between(-0.1 * capacity, 1.5 * capacity), power / capacity)


def _with_neighbours(slots: DataFrame) -> DataFrame:
    """Densify each station's known slot range and add the `before` and `after` neighbours."""
    # One row per 15-minute slot keeps window partitions small regardless of sampling rate.
    window = Window.partitionBy(STATION).orderBy("slot")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slot, offset = F.col("slot"), F.col("offset")
    known_slot = F.when(F.col("kind") == "known", slot)
    anchor = F.when(
        F.col("scada").isNotNull(), F.struct("slot", "scada", *_AUXILIARY_SOURCES)
    )
    bounded_slots = (
        slots.withColumn("anchor", anchor)
        .withColumns(
            {
                "before": F.expr("lag(anchor) IGNORE NULLS").over(window),
                "after": F.expr("lead(anchor) IGNORE NULLS").over(window),
                "next_slot": F.lead("slot").over(window),
                "first_known": F.min(known_slot).over(unbounded_window),
                "last_known": F.max(known_slot).over(unbounded_window),
            }
        )
        .where((slot >= F.col("first_known")) & (slot < F.col("last_known")))
    )

    # Slots in which no source reported have no row yet, so generate them from the preceding row.
    is_original = offset == 0
    return bounded_slots.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("next_slot") - slot - 1))
    ).select(
        STATION,
        (slot + offset).alias("slot"),
        "capacity",
        F.when(is_original, F.col("kind")).otherwise("missing").alias("kind"),
        *(
            F.when(is_original, F.col(name)).alias(name)
            for name in ("scada", *_AUXILIARY_SOURCES)
        ),
        F.coalesce(F.when(~is_original, F.col("anchor")), "before").alias("before"),
        "after",
    )


def _interpolate(source: str) -> Column:
    """Linearly interpolate `source` between its neighbours, or use the only one available."""
    before, after = F.col("before"), F.col("after")
    fraction = (F.col("slot") - before["slot"]) / (after["slot"] - before["slot"])
    interpolated = before[source] + fraction * (after[source] - before[source])
    return F.coalesce(interpolated, before[source], after[source])


def _correction_features() -> list[Column]:
    """Return each auxiliary source's baseline correction, both raw and weighted by reliability."""
    before = F.col("before")
    after = F.col("after")
    baseline = F.col("line")
    # Equal neighbours indicate an idle or frozen feed, regardless of the other sources.
    is_changing = ~before["scada"].eqNullSafe(after["scada"])
    feature_cols = []
    for source in _AUXILIARY_SOURCES:
        diff_before, diff_after = (
            neighbour["scada"] - neighbour[source] for neighbour in (before, after)
        )
        offset = F.coalesce((diff_before + diff_after) / 2, diff_before, diff_after)
        correction = F.when(
            is_changing, F.col(source) + F.coalesce(offset, F.lit(0.0)) - baseline
        )
        uncertainty = F.abs(correction) / 4 + F.coalesce(
            F.abs(diff_before - diff_after), F.abs(offset)
        )
        feature_cols += [
            correction,
            *(correction / (1 + uncertainty / s) for s in _TRUST_SCALES),
        ]
    return feature_cols


def impute_missing_power(
    readings: DataFrame, stations: DataFrame, hold_out: bool = True
) -> DataFrame:
    """Return an `estimate` in MW for each `missing` SCADA slot.

    With `hold_out`, some known slots are masked and estimated as `held_out` to measure the error.
    """
    features = build_feature_vector(_correction_features())
    dataset = materialize(
        _with_neighbours(_compute_slot_load_factors(readings, stations, hold_out))
        .withColumn(
            "line", F.coalesce(_interpolate("scada"), *_AUXILIARY_SOURCES, F.lit(0.0))
        )
        .withColumn("label", F.col("scada") - F.col("line"))
        .select(STATION, "slot", "kind", "capacity", "line", "label", features)
    )
    train_df = dataset.where(F.col("label").isNotNull())
    inference_df = dataset.where(F.col("kind") != "known")
    if train_df.where(F.col("label") != 0).isEmpty():
        predictions = inference_df.withColumn("prediction", F.lit(0.0))
    else:
        estimator = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-6)
        predictions = estimator.fit(train_df).transform(inference_df)

    capacity = F.col("capacity")
    estimate = (
        load_factor((F.col("line") + F.col("prediction")) * capacity, capacity)
        * capacity
    )
    return predictions.select(
        STATION,
        slot_start(F.col("slot")).alias("slot_start"),
        "kind",
        estimate.alias("estimate"),
    )
