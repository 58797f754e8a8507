"""Split hot keys into consecutive blocks so that ordered operations on them run in parallel.

A window partitioned by series sends a whole series to one task, and a single high-frequency
station can hold a third of all readings. `BlockPartitioning` adds a block number to the partition
key: ordinary keys stay unsplit, while hot keys are split into ranges of their sort order. Operators
then process each block and correct for block boundaries using one summary row per block.

Split points are chosen from a small sample, as in range partitioning. They only affect load
balancing: every row is processed, and any choice gives the same result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedwarden.operators.sizes import estimate_size_bytes, get_shuffle_partitions
from feedwarden.storage.workspace import materialize

BLOCK = "_block"

# Overrides the block size, which by default is a quarter of an average shuffle partition.
BLOCK_ROWS_SETTING = "spark.feedwarden.blockRows"

# Caps the split points and block summaries sent to every executor, regardless of input size.
MAX_BLOCKS = 100_000

_MIN_BYTES_TO_PLAN = 512 * 1024
_MIN_BLOCK_ROWS = 50_000
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 40
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _should_plan_blocks(df: DataFrame) -> bool:
    is_configured = df.sparkSession.conf.get(BLOCK_ROWS_SETTING, None) is not None
    return is_configured or estimate_size_bytes(df) >= _MIN_BYTES_TO_PLAN


def _target_rows_per_block(spark: SparkSession, total_rows: int) -> int:
    """Return the target number of rows per block for an input of `total_rows`."""
    if configured := spark.conf.get(BLOCK_ROWS_SETTING, None):
        target_rows = int(configured)
    else:
        num_blocks = get_shuffle_partitions(spark) * _BLOCKS_PER_PARTITION
        target_rows = max(_MIN_BLOCK_ROWS, total_rows // num_blocks)
    return max(target_rows, math.ceil(total_rows / MAX_BLOCKS))


def _bisect_right(points: Column, num_points: int, target: Column) -> Column:
    """Count the sorted `points` less than or equal to `target`, using binary search."""
    strides = [2**power for power in reversed(range(num_points.bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(points, count + stride - 1) <= target, count + stride
        ).otherwise(count)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


@dataclass(frozen=True, eq=False)
class BlockPartitioning:
    """Range partitioning of each key's rows into blocks, in ascending `order`.

    Key and order columns must not be null. `BlockPartitioning(keys, order)` splits no keys, which
    suits data with a bounded number of rows per key, for example one per hour.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None = None
    number: Column | None = None

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Plan splits for keys in `df` that have at least two blocks' worth of rows.

        This counts `df` and samples its key and order columns, ignoring nulls. Pass the cheapest
        table with the same distribution as the one to be processed, such as the raw readings.
        """
        if not _should_plan_blocks(df):
            return cls(keys, order)
        total_rows = df.count()
        rows_per_block = _target_rows_per_block(df.sparkSession, total_rows)
        if total_rows < 2 * rows_per_block:
            return cls(keys, order)
        samples_per_block = min(rows_per_block, _SAMPLES_PER_BLOCK)
        key_window = Window.partitionBy(*keys).orderBy(*order)
        is_block_end = F.pmod(F.row_number().over(key_window), samples_per_block) == 0
        has_full_next_block = (
            F.lead(order[0], samples_per_block).over(key_window).isNotNull()
        )
        split_points = (
            df.select(*keys, *order)
            .sample(fraction=samples_per_block / rows_per_block, seed=0)
            .dropna()
            .withColumn("_is_cut", is_block_end & has_full_next_block)
            .where("_is_cut")
        )
        return cls.starting_at(split_points, keys, order)

    @classmethod
    def starting_at(
        cls, split_points: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Start a block at each row of `split_points`, which has at most about `MAX_BLOCKS` rows.

        The split points are embedded as a literal, so block assignment is deterministic: a row
        gets the same block in every branch of the query plan and on every task retry.
        """
        point = F.struct(*keys, *order)
        key_hash = F.xxhash64(*keys)
        summary = split_points.agg(
            F.count("*").alias("num_points"),
            F.to_json(
                F.sort_array(F.collect_list(point)), _MICROSECOND_TIMESTAMP_OPTIONS
            ).alias("points"),
            F.collect_set(key_hash).alias("hot_keys"),
        ).first()
        if not summary.num_points:
            return cls(keys, order)
        points_type = ArrayType(split_points.select(*keys, *order).schema)
        points = F.from_json(
            F.lit(summary.points), points_type, _MICROSECOND_TIMESTAMP_OPTIONS
        )
        is_hot = key_hash.isin(summary.hot_keys)
        block_number = F.when(
            is_hot, _bisect_right(points, summary.num_points, point)
        ).otherwise(0)
        return cls(keys, order, is_hot, block_number)

    @property
    def is_split(self) -> bool:
        """Whether any key has more than one block."""
        return self.number is not None

    @property
    def partitioning(self) -> list[str]:
        """The columns that identify a block in the output of `assign`."""
        return [*self.keys, BLOCK] if self.is_split else list(self.keys)

    @property
    def within(self) -> WindowSpec:
        """The ordered window over the rows of each block."""
        return Window.partitionBy(*self.partitioning).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """The window over each key's block summaries, ordered by block number."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's block number, if any key is split."""
        return df.withColumn(BLOCK, self.number) if self.is_split else df

    def summarize(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate hot keys to one summary row per block."""
        return df.where(self.is_hot).groupBy(*self.partitioning).agg(*aggregates)

    def attach(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Broadcast-join the block summaries (null for unsplit keys) and drop the block number."""
        return df.join(F.broadcast(summaries), self.partitioning, "left").drop(BLOCK)


def materialize_and_plan_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, BlockPartitioning]:
    """Plan blocks for a DataFrame that is expensive to recompute, materializing it first if needed."""
    if not _should_plan_blocks(df):
        return df, BlockPartitioning(keys, order)
    materialized_df = materialize(df)
    return materialized_df, BlockPartitioning.plan(materialized_df, keys, order)
