"""Skew-tolerant window functions: running aggregates, per-key totals and lead values."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedwarden.operators.blocks import BlockPartitioning

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class BlockWindowFunction:
    """A window function, split into the parts needed to compute it block by block."""

    local: Callable[[WindowSpec], Column]
    """Computes the partial result within a row's own block."""
    summary: Column
    """The aggregate that summarizes a whole block."""
    carried: Callable[[str, WindowSpec], Column]
    """Computes a block's carry-over from the named summary column across blocks."""
    merge: Callable[[Column, Column], Column]
    """Combines the local and the carried value; the latter may be null."""


def _running_aggregate(
    value: Column,
    aggregate: Callable[[Column | str], Column],
    merge: Callable[[Column, Column], Column],
) -> BlockWindowFunction:
    return BlockWindowFunction(
        local=lambda window: aggregate(value).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=aggregate(value),
        carried=lambda name, window: aggregate(name).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=merge,
    )


def running_sum(value: Column) -> BlockWindowFunction:
    """Return the cumulative sum of a non-null `value`, including the current row."""
    return _running_aggregate(
        value, F.sum, lambda local, carried: local + F.coalesce(carried, F.lit(0))
    )


def running_count() -> BlockWindowFunction:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> BlockWindowFunction:
    """Return the cumulative maximum of `value`, including the current row."""
    return _running_aggregate(value, F.max, F.greatest)


def running_min(value: Column) -> BlockWindowFunction:
    """Return the cumulative minimum of `value`, including the current row."""
    return _running_aggregate(value, F.min, F.least)


def key_total(value: Column) -> BlockWindowFunction:
    """Return the sum of `value` over all rows of each key."""
    return BlockWindowFunction(
        local=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=F.sum(value),
        carried=lambda name, window: F.sum(name).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        merge=lambda local, carried: F.coalesce(carried, local),
    )


def next_non_null(column: str) -> BlockWindowFunction:
    """Return the first non-null value after each row. `column` must ascend with the sort order."""

    def lead_ignore_nulls(name: str, window: WindowSpec) -> Column:
        return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    return BlockWindowFunction(
        local=lambda window: lead_ignore_nulls(column, window),
        summary=F.min(column),
        carried=lead_ignore_nulls,
        merge=F.coalesce,
    )


def with_window_columns(
    df: DataFrame, blocks: BlockPartitioning, **funcs: BlockWindowFunction
) -> DataFrame:
    """Add one column per keyword, as if each key of `blocks` were a single window partition."""
    assigned = blocks.assign(df)
    local = assigned.withColumns(
        {name: fn.local(blocks.within) for name, fn in funcs.items()}
    )
    if not blocks.is_split:
        return local

    summaries = blocks.summarize(
        assigned, *(fn.summary.alias(name) for name, fn in funcs.items())
    )
    carried = F.struct(
        *(fn.carried(name, blocks.across).alias(name) for name, fn in funcs.items())
    )
    carry_overs = summaries.select(*blocks.partitioning, carried.alias("_carried"))
    merged = {
        name: fn.merge(F.col(name), F.col("_carried")[name])
        for name, fn in funcs.items()
    }
    return blocks.attach(local, carry_overs).withColumns(merged).drop("_carried")
