"""Exactly-once ingestion of streaming readings into a landing table."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwarden.functions.clock import instant, reading_date
from feedwarden.functions.power import normalize_negative_zero
from feedwarden.operators.readings import (
    has_value,
    has_reading_key,
    filter_usable_readings,
)
from feedwarden.schemas import READINGS_SCHEMA, SERIES_KEY
from feedwarden.storage.parquet import read_or_empty
from feedwarden.streaming import inbox
from feedwarden.streaming.jobs import TableStateJob


class LandingStream(TableStateJob):
    """Writes readings deduplicated by feed, timestamp and value, partitioned by reading date.

    Resent duplicates are dropped, while corrections have a different value and are kept.
    Deduplication state is retained only while a timely duplicate could still arrive.
    """

    result_schema = state_schema = """
        substation_id STRING, source_tag STRING, ts TIMESTAMP_NTZ, attribute_1 DOUBLE
    """
    # Rejected rows are quarantined with all of their columns.
    unused_columns = ()

    def start(self, readings: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        is_usable = has_reading_key() & has_value()
        is_accepted = is_usable & inbox.is_timely()
        reason = F.when(is_usable, "untimely").otherwise("unusable")
        rejected_df = readings.where(~is_accepted & ~inbox.is_heartbeat()).withColumn(
            "reason", reason
        )

        quarantine_writer = self._writer(rejected_df, "set_aside", trigger)
        return [
            *super().start(readings, **trigger),
            quarantine_writer.start(f"{self.folder}/set_aside", format="parquet"),
        ]

    def advance(
        self,
        state: DataFrame,
        batch_df: DataFrame,
        prev_time: datetime | None,
        now: datetime,
    ) -> tuple[DataFrame, DataFrame]:
        value = normalize_negative_zero(F.col("attribute_1")).alias("attribute_1")
        valid_df = filter_usable_readings(batch_df.where(inbox.is_timely())).select(
            *SERIES_KEY, "ts", value
        )
        deduped_df = (
            state.withColumn("is_new", F.lit(False))
            .unionByName(valid_df.withColumn("is_new", F.lit(True)))
            .groupBy(*valid_df.columns)
            .agg(F.min("is_new").alias("is_new"))
        )
        in_dedup_window = F.col("ts") >= instant(now - inbox.MAX_DELAY)
        return deduped_df.where("is_new").drop("is_new"), deduped_df.where(
            in_dedup_window
        ).drop("is_new")

    def _write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write results partitioned by date and batch id; a retry overwrites its own partitions."""
        (
            df.select("*", reading_date(), F.lit(batch_id).alias("batch"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("reading_date", "batch")
            .parquet(self.table)
        )

    def results(self) -> DataFrame:
        return super().results().drop("reading_date")

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows with their rejection `reason`: `unusable` or `untimely`."""
        return read_or_empty(
            self.spark, f"{self.folder}/set_aside", f"{READINGS_SCHEMA}, reason STRING"
        )
