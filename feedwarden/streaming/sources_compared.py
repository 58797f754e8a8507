"""Streaming comparison of SCADA and meter readings using watermarked aggregations.

Each state row covers the timestamps of one station and hour that share a quarter-hour offset. A
typical station needs one row per hour, while a high-frequency one is distributed across all tasks.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwarden.functions.clock import (
    SLOT,
    SLOTS_PER_HOUR,
    from_micros,
    floor_hour_index,
    hour_index_to_timestamp,
    to_slot_index,
    to_micros,
)
from feedwarden.operators import pairs as paired
from feedwarden.operators.aggregates import threshold_counts
from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.readings import (
    has_value,
    has_reading_key,
    with_station_columns,
)
from feedwarden.operators.sizes import fits_broadcast
from feedwarden.plans.discrepancy.check import find_alerts_from_counts
from feedwarden.plans.discrepancy.rules import HOURLY_RULE, DiscrepancyRule
from feedwarden.schemas import METER, SCADA, STATION
from feedwarden.storage.workspace import materialize
from feedwarden.streaming import inbox
from feedwarden.streaming.jobs import OTHER_ATTRIBUTES, StreamJob


def _group_by_hour(readings: DataFrame) -> GroupedData:
    """Group SCADA and meter readings by station, hour and `offset` within their `quarter`.

    The hour is the `event_time`, so a group is emitted once all of its timestamps are final.
    """
    is_valid = (
        has_reading_key()
        & has_value()
        & paired.is_compared_source()
        & inbox.is_timely()
    )
    ts = F.col("ts")
    # Keep heartbeats to advance the watermark. They match neither source, so act as empty slots.
    bucketed = readings.where(is_valid | inbox.is_heartbeat()).withColumns(
        {
            "quarter": F.pmod(to_slot_index(ts), F.lit(SLOTS_PER_HOUR)),
            "offset": F.pmod(to_micros(ts), F.lit(SLOT)),
            "ts": hour_index_to_timestamp(floor_hour_index(ts)),
        }
    )
    return inbox.with_event_time(bucketed).groupBy(STATION, "event_time", "offset")


def _get_finalized_pairs(readings: DataFrame) -> DataFrame:
    """Return mean `scada` and `meter` per station and timestamp, with the hour as `event_time`."""
    quarters = (
        F.struct(
            *paired.source_means(
                F.when(F.col("quarter") == quarter, F.col("attribute_1"))
            )
        )
        for quarter in range(SLOTS_PER_HOUR)
    )
    hourly = _group_by_hour(readings).agg(F.array(*quarters).alias("quarters"))
    return hourly.select(STATION, "event_time", F.inline("quarters"))


class DiscrepancyStream(StreamJob):
    """Runs the source discrepancy check over windows of the rule's duration, sliding hourly."""

    result_schema = """
        window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, substation_id STRING,
        diff_pct DOUBLE, num_pairs BIGINT
    """
    unused_columns = OTHER_ATTRIBUTES

    def __init__(
        self, stations: DataFrame, folder: str, rule: DiscrepancyRule = HOURLY_RULE
    ):
        super().__init__(stations.sparkSession, folder)
        self.checked = paired.filter_eligible_stations(stations).select(
            STATION, "energy_type"
        )
        self.rule = rule

    def start(self, readings: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        if fits_broadcast(self.checked):
            # Dropping ineligible stations early only reduces state, so it is not worth a shuffle.
            is_needed = F.col("energy_type").isNotNull() | inbox.is_heartbeat()
            readings = with_station_columns(readings, self.checked).where(is_needed)
        pairs = _get_finalized_pairs(readings)
        threshold, window_hours, agg_name = self.rule
        keys = [STATION, F.window("event_time", f"{window_hours} hours", "1 hour")]
        # An open window stores a few counts instead of a list of values. All rows of a window are
        # emitted in the same micro-batch.
        counts = threshold_counts(
            paired.with_differences(pairs), keys, "pct", agg_name, threshold
        )
        return self._for_each_batch(counts, self._alert, trigger)

    def _alert(self, counts: DataFrame, batch_id: int) -> None:
        # Spark has no size statistics for rows emitted from state until they are materialized.
        materialized = materialize(counts)
        partitioning = BlockPartitioning.plan(
            materialized, [STATION, "window"], ["pct"]
        )
        alerts = find_alerts_from_counts(materialized, partitioning, self.rule).select(
            inbox.to_wall_clock(F.col("window.start")).alias("window_start"),
            inbox.to_wall_clock(F.col("window.end")).alias("window_end"),
            STATION,
            "diff_pct",
            "num_pairs",
        )
        self._write_batch(alerts.join(self.checked, STATION, "left_semi"), batch_id)


class UnpairedStream(StreamJob):
    """Emits the timestamps for which only one of the two sources reported on time."""

    result_schema = "substation_id STRING, ts TIMESTAMP_NTZ, missing_source STRING"
    unused_columns = OTHER_ATTRIBUTES

    def start(self, readings: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        def has_reading(quarter: int, source: str) -> Column:
            return F.max(
                (F.col("quarter") == quarter) & F.col("source_tag").eqNullSafe(source)
            )

        quarters = (
            F.struct(
                F.lit(quarter * SLOT).cast("long").alias("start"),
                has_reading(quarter, SCADA).alias("has_scada"),
                has_reading(quarter, METER).alias("has_meter"),
            )
            for quarter in range(SLOTS_PER_HOUR)
        )
        ts = from_micros(F.unix_micros("event_time") + F.col("start") + F.col("offset"))
        unpaired = (
            _group_by_hour(readings)
            .agg(F.array(*quarters).alias("quarters"))
            .select(STATION, "event_time", "offset", F.inline("quarters"))
            .where(F.col("has_scada") != F.col("has_meter"))
            .select(
                STATION,
                ts.alias("ts"),
                F.when(F.col("has_meter"), SCADA)
                .otherwise(METER)
                .alias("missing_source"),
            )
        )
        return [
            self._writer(unpaired, "table", trigger).start(self.table, format="parquet")
        ]
