"""Aggregates selected by name, including an exact median that never collects a group in memory.

Rows are first counted per distinct value with map-side aggregation. Every aggregate is computed
from those counts, the median from their cumulative sum. Counting alone reduces most hot keys to a
few rows; hot keys with high-cardinality values are processed in blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.blocks import BlockPartitioning, materialize_and_plan_blocks
from feedwarden.operators.ordered import key_total, running_sum, with_window_columns

FREQUENCY = "frequency"


def _count(_: Column) -> Column:
    return F.sum(FREQUENCY)


def _sum(value: Column) -> Column:
    return F.sum(value * F.col(FREQUENCY))


def _median(value: Column) -> Column:
    twice_running_count = 2 * F.col("_reached")
    total_count = F.col("_size")
    lower = F.min(F.when(twice_running_count >= total_count, value))
    upper = F.min(F.when(twice_running_count > total_count, value))
    return (lower + upper) / 2


def _variance(value: Column) -> Column:
    deviation = value - F.col("_total") / F.col("_size")
    # Force zero variance for a constant group, even if its mean has floating-point error.
    sum_of_squares = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        _sum(deviation * deviation)
    )
    return F.try_divide(sum_of_squares, _count(value) - 1)


# `std` and `var` are sample statistics, null for a single value.
AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "median": _median,
    "max": F.max,
    "mean": lambda value: _sum(value) / _count(value),
    "min": F.min,
    "sum": _sum,
    "count": _count,
    "std": lambda value: F.sqrt(_variance(value)),
    "var": _variance,
}


def value_counts(df: DataFrame, keys: Sequence[Column | str], value: str) -> DataFrame:
    """Count the occurrences of each non-null `value` per key, in a `frequency` column."""
    non_null_df = df.where(F.col(value).isNotNull())
    return non_null_df.groupBy(*keys, value).agg(F.count("*").alias(FREQUENCY))


def threshold_counts(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: str,
    agg_name: str,
    threshold: float,
) -> DataFrame:
    """Compute `value_counts` for an aggregate that is only needed at or above `threshold`.

    A median at or above the threshold depends only on the count and maximum of the values below it,
    so those are collapsed into their maximum. A median below the threshold stays below it.
    Since most values are low, this leaves little more than one row per key.
    """
    if agg_name not in ("median", "max", "min", "count"):
        return value_counts(df, keys, value)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(
            *keys, F.when(F.col(value) >= threshold, F.col(value)).alias("_if_high")
        )
        .agg(F.max(value).alias(value), F.count("*").alias(FREQUENCY))
        .drop("_if_high")
    )


def aggregate_counts(
    counts_df: DataFrame, blocks: BlockPartitioning, agg_names: Sequence[str]
) -> DataFrame:
    """Compute the named aggregates, weighted by `frequency`. A value may appear in several rows.

    `blocks` supplies the grouping keys and must have the value as its only order column.
    """
    unknown = [name for name in agg_names if name not in AGGREGATES]
    if unknown:
        raise ValueError(
            f"unknown aggregate(s) {unknown}; choose from {list(AGGREGATES)}"
        )
    value = F.col(blocks.order[0])
    frequency = F.col(FREQUENCY)
    cumulative_df = with_window_columns(
        counts_df,
        blocks,
        _reached=running_sum(frequency),
        _size=key_total(frequency),
        _total=key_total(value.cast("double") * frequency),
    )
    return cumulative_df.groupBy(*blocks.keys).agg(
        *(AGGREGATES[name](value).alias(name) for name in agg_names)
    )


def aggregate_by_name(
    df: DataFrame, keys: Sequence[str], value: str, agg_names: Sequence[str]
) -> DataFrame:
    """Return one row per key with a non-null `value`, and one column per entry in `agg_names`."""
    counts_df, blocks = materialize_and_plan_blocks(
        value_counts(df, keys, value), keys, [value]
    )
    return aggregate_counts(counts_df, blocks, agg_names)
