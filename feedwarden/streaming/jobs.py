"""Base classes and helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedwarden.storage.parquet import read_or_empty
from feedwarden.storage.snapshots import SnapshotTable
from feedwarden.storage.workspace import temporary_stages

OTHER_ATTRIBUTES = ("attribute_2", "attribute_3", "attribute_4", "attribute_5")


class StreamJob(ABC):
    """A streaming job that stores its checkpoints, state and result table under one folder.

    Restarting a job on the same folder resumes from its checkpoint without losing or
    duplicating output.
    """

    result_schema: str
    unused_columns: tuple[str, ...] = ()
    """Input columns that a replay can omit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = f"{folder}/table"

    @abstractmethod
    def start(self, readings: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the job on a stream of readings, passing `trigger` to `DataStreamWriter.trigger`."""

    def results(self) -> DataFrame:
        """Return all rows written to the result table so far."""
        return read_or_empty(self.spark, self.table, self.result_schema).drop("batch")

    def _writer(
        self, df: DataFrame, name: str, trigger: dict[str, Any]
    ) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        return writer.trigger(**trigger) if trigger else writer

    def _for_each_batch(
        self,
        df: DataFrame,
        process: Callable[[DataFrame, int], None],
        trigger: dict[str, Any],
    ) -> list[StreamingQuery]:
        def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages():
                process(batch_df, batch_id)

        return [
            self._writer(df, "table", trigger)
            .foreachBatch(process_and_clean_up)
            .start()
        ]

    def _write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's results idempotently; a retry overwrites the previous attempt."""
        df.write.mode("overwrite").parquet(f"{self.table}/batch={batch_id}")


class TableStateJob(StreamJob):
    """A job that keeps its state in a table, updated per micro-batch with DataFrame operations.

    Spark's keyed state would send all rows of a hot feed to one task. A state table is partitioned
    like any other data, and lets a stream reuse the operators of the batch checks.
    """

    state_schema: str
    unused_columns = OTHER_ATTRIBUTES

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.state = SnapshotTable(spark, f"{folder}/state", self.state_schema)

    @abstractmethod
    def advance(
        self,
        state: DataFrame,
        batch_df: DataFrame,
        prev_time: datetime | None,
        now: datetime,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the new results and state as arrival time advances from `prev_time` to `now`."""

    def start(self, readings: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        columns = (
            "auto_index",
            "substation_id",
            "source_tag",
            "ts",
            "attribute_1",
            "received_at",
        )
        return self._for_each_batch(readings.select(*columns), self._process, trigger)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is committed last and records its batch id, so a retried batch either sees the
        # same state as its first attempt or is skipped as already committed.
        metadata = self.state.notes()
        if metadata and metadata["batch"] >= batch_id:
            return
        max_received_at = batch_df.agg(F.max("received_at")).first()[0]
        if max_received_at is None:
            return
        prev_time = datetime.fromisoformat(metadata["clock"]) if metadata else None
        now = max(max_received_at, prev_time or max_received_at)
        results, new_state = self.advance(self.state.read(), batch_df, prev_time, now)
        self._write_batch(results, batch_id)
        self.state.replace(new_state, batch=batch_id, clock=now.isoformat())


def drain(job: StreamJob, readings: DataFrame) -> list[StreamingQuery]:
    """Run `job` until all available input is processed, and return its stopped queries."""
    queries = job.start(readings, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return queries
