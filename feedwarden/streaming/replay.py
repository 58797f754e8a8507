"""Replay stored readings through a streaming job, for backfills or testing on historical data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.clock import DAY, to_micros
from feedwarden.operators.batches import stage_batches
from feedwarden.operators.sizes import SHUFFLE_PARTITIONS_SETTING
from feedwarden.session import RECOMMENDED_SETTINGS, with_small_tasks
from feedwarden.storage import files
from feedwarden.storage.workspace import new_scratch_path
from feedwarden.streaming import inbox
from feedwarden.streaming.jobs import StreamJob, drain

# Every micro-batch scans the job's entire state, which grows with the number of stations. So scale
# the number of batches with the time range, and the tasks per batch with the number of stations.
_MAX_DELIVERY_SPAN = 2 * DAY
_DELIVERY_ROWS_PER_STORE = 1_000_000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_COUNT_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)


def _stage_deliveries(readings: DataFrame, min_batches: int) -> tuple[list[str], int]:
    """Stage readings in equal-width arrival-time batches; return their paths and mean row count.

    The last batch also contains the end-of-input heartbeat.
    """
    received_at = F.col("received_at")
    start_us, end_us, num_rows = readings.agg(
        to_micros(F.min(received_at)), to_micros(F.max(received_at)) + 1, F.count("*")
    ).first()
    num_batches = math.ceil(
        max(min_batches, num_rows and (end_us - start_us) / _MAX_DELIVERY_SPAN)
    )
    bucket = F.width_bucket(
        to_micros(received_at), F.lit(start_us), F.lit(end_us), num_batches
    )
    final_heartbeat = inbox.create_heartbeat(readings.sparkSession, inbox.END_OF_INPUT)
    input_df = readings.unionByName(final_heartbeat.select(readings.columns))
    paths = stage_batches(
        input_df, F.least(bucket, F.lit(num_batches)), num_rows // num_batches
    )
    return [
        paths[batch_id] for batch_id in sorted(paths, key=int)
    ], num_rows // num_batches


def _streaming_session(spark: SparkSession, delivery_rows: int) -> SparkSession:
    """Copy the session, sizing state partitions for one batch and defaulting to off-heap state.

    AQE cannot coalesce state store partitions, and each one writes files in every micro-batch. So
    unless shuffle partitions are set explicitly, the minimum is one per core rather than 200.
    """
    session = with_small_tasks(spark)
    minimum = spark.conf.get(
        SHUFFLE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    required = math.ceil(delivery_rows / _DELIVERY_ROWS_PER_STORE)
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, max(int(minimum), required))
    if not spark.conf.get(_STATE_STORE_SETTING, None):
        session.conf.set(
            _STATE_STORE_SETTING, RECOMMENDED_SETTINGS[_STATE_STORE_SETTING]
        )
        # Tracking the state row count costs an extra lookup on every write.
        session.conf.set(_COUNT_STATE_ROWS_SETTING, False)
    return session


def replay(job: StreamJob, readings: DataFrame, min_batches: int = 3) -> DataFrame:
    """Stream `readings` through a new `job` in arrival order and return its results.

    The job is restarted from its checkpoint for every batch.
    """
    batch_paths, rows_per_batch = _stage_deliveries(
        readings.drop(*job.unused_columns), min_batches
    )
    session = _streaming_session(job.spark, rows_per_batch)
    inbox_dir = files.OwnedFolder(job.spark, new_scratch_path(job.spark, "inbox"))
    for batch_id, batch_path in enumerate(batch_paths):
        files.move(job.spark, batch_path, f"{inbox_dir.path}/{batch_id}")
        drain(job, inbox.read_inbox(session, inbox_dir.path))
    inbox_dir.remove()
    return job.results()
