"""The streaming file source for readings, and its ordering and lateness assumptions.

Parquet files arrive in `received_at` order. A reading is processed only if it is *timely*, meaning
received within `MAX_DELAY` of its event time. Once the stream reaches a given arrival time, no
timely reading more than `MAX_DELAY` older can still arrive, so older state can be evicted.

An idle source produces no rows and does not advance arrival time. A *heartbeat*, a row with only
timestamps, signals that all arrivals up to that time have been delivered. A heartbeat at
`END_OF_INPUT` marks the end of the stream and flushes all pending state.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.clock import from_micros, instant, to_micros
from feedwarden.periods import SCAN_HOURS
from feedwarden.schemas import READINGS_SCHEMA
from feedwarden.storage.parquet import create_empty_df

MAX_DELAY = timedelta(hours=SCAN_HOURS)
END_OF_INPUT = datetime(9000, 1, 1)

# The maximum event time seen may be `MAX_DELAY` ahead of arrival time, and the next reading
# `MAX_DELAY` behind it. The extra second is needed because Spark drops rows *at* the watermark.
_WATERMARK_DELAY = 2 * MAX_DELAY + timedelta(seconds=1)


def read_inbox(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream readings and heartbeats from `path` and its subfolders.

    `max_batch_bytes` limits the micro-batch size so that state is evicted while processing a
    backlog. When it is set, every file must be later in arrival time than the files before it.
    """
    reader = spark.readStream.schema(READINGS_SCHEMA).option(
        "recursiveFileLookup", True
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def create_heartbeat(spark: SparkSession, timestamp: datetime) -> DataFrame:
    """Create a heartbeat row that advances the stream's arrival time to `timestamp`."""
    heartbeat_df = spark.range(1, numPartitions=1).select(
        instant(timestamp).alias("ts"), instant(timestamp).alias("received_at")
    )
    return create_empty_df(spark, READINGS_SCHEMA).unionByName(
        heartbeat_df, allowMissingColumns=True
    )


def is_heartbeat() -> Column:
    """Return whether a row is a heartbeat. Real readings always have a row id."""
    return F.col("auto_index").isNull()


def is_timely() -> Column:
    """Return whether a row arrived within `MAX_DELAY` before or after its `ts`; never null."""
    delay = F.abs(F.col("received_at") - F.col("ts"))
    return F.col("ts").isNotNull() & (delay <= F.lit(MAX_DELAY))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add an `event_time` column with a watermark that never drops timely readings.

    Watermarks need a timezone-aware type. Wall-clock time is treated as UTC to avoid DST shifts.
    """
    events_df = df.withColumn("event_time", F.timestamp_micros(to_micros(F.col("ts"))))
    return events_df.withWatermark(
        "event_time", f"{_WATERMARK_DELAY.total_seconds():.0f} seconds"
    )


def to_wall_clock(event_time: Column) -> Column:
    """Convert an event time back to a wall-clock timestamp."""
    return from_micros(F.unix_micros(event_time))
