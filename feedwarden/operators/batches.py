"""Split a stored table into consecutive batches for replay through an incremental job."""

import itertools
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import instant
from feedwarden.storage import files
from feedwarden.storage.workspace import new_scratch_path

_MIN_ROWS_PER_FILE = 60_000
_MAX_ROWS_PER_FILE = 1_000_000


def split_into_batches(
    df: DataFrame,
    column: str,
    num_batches: int,
    to_literal: Callable[[Any], Column] = F.lit,
) -> list[DataFrame]:
    """Split `df` into `num_batches` ascending, equal-width ranges of a non-null integer `column`.

    Each row belongs to exactly one batch. An empty DataFrame yields no batches.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    value = F.col(column)
    starts = [
        to_literal(min_value + (max_value - min_value) * i // num_batches)
        for i in range(num_batches)
    ]
    range_filters = [
        (value >= start) & (value < stop) for start, stop in itertools.pairwise(starts)
    ]
    return [df.where(in_range) for in_range in [*range_filters, value >= starts[-1]]]


def split_into_time_batches(
    df: DataFrame, column: str, num_batches: int
) -> list[DataFrame]:
    """Apply `split_into_batches` to a wall-clock timestamp column."""
    return split_into_batches(df, column, num_batches, instant)


def stage_batches(
    df: DataFrame, batch_key: Column, rows_per_batch: int
) -> dict[str, str]:
    """Write `df` to the workspace, partitioned by `batch_key`, and return the path for each key.

    For a large table, this single shuffle-free pass is faster than filtering once per batch.
    Files are sized from the expected `rows_per_batch` so all cores can read a batch in parallel.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "batches")
    rows_per_file = max(
        rows_per_batch // spark.sparkContext.defaultParallelism, _MIN_ROWS_PER_FILE
    )
    rows_per_file = min(rows_per_file, _MAX_ROWS_PER_FILE)
    writer = df.withColumn("batch", batch_key).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("batch").parquet(staging_dir)
    partition_values = files.list_partition_values(spark, staging_dir, "batch")
    return {value: f"{staging_dir}/batch={value}" for value in partition_values}
