"""Row numbering, pagination and top-N selection for reports."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.operators.blocks import materialize_and_plan_blocks
from feedwarden.operators.ordered import running_count, with_window_columns
from feedwarden.storage.workspace import materialize

# `monotonically_increasing_id` puts the row number in these low bits and the partition ID above.
_ROW_NUMBER_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Prepend `position`, the global 1-based row number when sorted by `order`.

    An unpartitioned window would do this in one task. Here the sort is distributed, each
    partition numbers its own rows, and only the partition sizes are collected. The result is
    materialized, so it is cheap to reuse.
    """
    numbered = materialize(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_NUMBER_BITS).cast("int")
    position = F.col("_id").bitwiseAND(2**_ROW_NUMBER_BITS - 1) + 1
    if len(numbered.inputFiles()) > 1:
        partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
        ordered_sizes = (partition_sizes.get(i, 0) for i in range(max(partition_sizes)))
        position += F.get(
            F.lit([0, *itertools.accumulate(ordered_sizes)]), partition_id
        )
    return numbered.select(position.alias("position"), *df.columns)


def with_page(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], page_size: int
) -> DataFrame:
    """Add a 0-based `page` number per group, sorted by `order` with `page_size` rows per page."""
    # Wrap the keys in a struct so that block planning also handles null keys.
    materialized, blocks = materialize_and_plan_blocks(
        df.withColumn("_group", F.struct(*keys)), ["_group"], order
    )
    numbered = with_window_columns(materialized, blocks, page=running_count())
    return numbered.withColumn("page", F.floor((F.col("page") - 1) / page_size)).drop(
        "_group"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered in `position`.

    Spark keeps only that many rows per group and task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("position", rank)
        .where(F.col("position") <= limit)
        .withColumn("position", F.col("position").cast("long"))
    )
