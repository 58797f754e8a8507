"""Streaming detection of runs of repeated values."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import instant
from feedwarden.functions.power import normalize_negative_zero
from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.readings import (
    has_reading_key,
    select_power,
    drop_solar_night_readings,
)
from feedwarden.operators.runs import label_runs
from feedwarden.plans.repeats.history import MIN_RUN
from feedwarden.schemas import SERIES_KEY
from feedwarden.storage.workspace import materialize
from feedwarden.streaming import inbox
from feedwarden.streaming.jobs import TableStateJob


class StuckRunStream(TableStateJob):
    """Emits each run of equal readings once it has ended and no late reading can split it.

    The state holds the readings that late data could still precede, each as a run of length one,
    plus the run in each series that was still open when older readings were evicted.
    """

    result_schema = state_schema = """
        substation_id STRING, source_tag STRING, first_index BIGINT, start_ts TIMESTAMP_NTZ,
        end_ts TIMESTAMP_NTZ, power DOUBLE, num_repeats BIGINT
    """

    def __init__(
        self, stations: DataFrame, folder: str, min_run: int = MIN_RUN
    ) -> None:
        super().__init__(stations.sparkSession, folder)
        self.stations = stations
        self.min_run = min_run

    def advance(
        self,
        state: DataFrame,
        batch: DataFrame,
        previous_time: datetime | None,
        now: datetime,
    ) -> tuple[DataFrame, DataFrame]:
        on_time = batch.where(has_reading_key() & inbox.is_timely())
        singleton_runs = select_power(
            drop_solar_night_readings(on_time, self.stations)
        ).select(
            *SERIES_KEY,
            F.col("auto_index").alias("first_index"),
            F.col("ts").alias("start_ts"),
            F.col("ts").alias("end_ts"),
            normalize_negative_zero(F.col("power")).alias("power"),
            F.lit(1).cast("long").alias("num_repeats"),
        )
        partial_runs = materialize(state.unionByName(singleton_runs))
        is_finalized = F.col("start_ts") < instant(now - inbox.MAX_DELAY)

        meets_min_run = F.col("num_repeats") >= self.min_run
        is_open = F.col("is_last") & F.lit(now < inbox.END_OF_INPUT)
        runs = materialize(
            _merge_adjacent_runs(partial_runs.where(is_finalized)).where(
                meets_min_run | is_open
            )
        )
        new_state = (
            runs.where(is_open)
            .drop("is_last")
            .unionByName(partial_runs.where(~is_finalized))
        )
        return runs.where(~is_open).drop("is_last"), new_state


def _merge_adjacent_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge adjacent runs with equal power and flag the last run of each series as `is_last`."""
    partitioning = BlockPartitioning.plan(
        partial_runs, SERIES_KEY, ["start_ts", "first_index"]
    )
    return (
        label_runs(
            partial_runs.withColumnRenamed("num_repeats", "length"),
            partitioning,
            "power",
        )
        .groupBy(*SERIES_KEY, "repeat_group")
        .agg(
            F.max(F.when(F.col("value_changed"), F.col("first_index"))).alias(
                "first_index"
            ),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.max("power").alias("power"),
            F.sum("length").alias("num_repeats"),
            F.max(F.col("next_ts").isNull()).alias("is_last"),
        )
        .drop("repeat_group")
    )
