"""Detect runs: maximal sequences of consecutive rows with the same value (gaps and islands).

A null never compares equal, so it ends a run and forms a run of length one. -0 equals 0.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.operators.blocks import BlockPartitioning

# Resolves a column name against the current row, an adjacent row, or a row stored in a struct.
_ColumnAccessor = Callable[[str], Column]

RUN_INVARIANTS = ("has_one_value", "has_one_length", "is_complete", "is_long_enough")


class InvalidRunError(RuntimeError):
    """Raised when rows labelled as a run do not form one."""


def label_runs(
    df: DataFrame,
    blocks: BlockPartitioning,
    value_col: str,
    min_length: int = 1,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Return the rows in runs of at least `min_length` equal values, each labelled with its run.

    The first order column of `blocks` is the timestamp. If `max_gap` is set, a longer gap also
    ends a run. The added columns are:

    - `value_changed`: whether the row is the first of its run;
    - `repeat_group`: the run's 1-based index among all runs of its key;
    - `num_repeats`: the run's length;
    - `next_ts`: the timestamp of the key's next row.

    The rows are shuffled once. Hot keys are read a second time to merge runs across blocks.
    """
    time_col = blocks.order[0]
    block_window = blocks.within

    def is_same_run(before: _ColumnAccessor, after: _ColumnAccessor) -> Column:
        condition = before(value_col) == after(value_col)
        if max_gap is not None:
            condition &= after(time_col) - before(time_col) <= F.lit(max_gap)
        return F.coalesce(condition, F.lit(False))

    neighbour_cols = {
        "value_changed": ~is_same_run(
            lambda column: F.lag(column).over(block_window), F.col
        ),
        "_goes_on": is_same_run(
            F.col, lambda column: F.lead(column).over(block_window)
        ),
        "next_ts": F.lead(time_col).over(block_window),
    }
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = (
        blocks.assign(df)
        .withColumns(neighbour_cols)
        .withColumn("repeat_group", F.count_if("value_changed").over(cumulative_window))
    )
    if min_length > 1:
        # Most rows are single-row runs. Drop them before counting, except at block boundaries.
        is_boundary = (F.col("repeat_group") == 1) | F.col("next_ts").isNull()
        numbered = numbered.where(
            ~F.col("value_changed") | F.col("_goes_on") | is_boundary
        )

    run_window = Window.partitionBy(*blocks.partitioning, "repeat_group")
    labelled = numbered.drop("_goes_on").withColumn(
        "num_repeats", F.count("*").over(run_window)
    )
    if blocks.is_split:
        row_struct = F.struct(*blocks.order, value_col, "repeat_group", "num_repeats")
        boundaries = blocks.summarize(
            labelled, F.min(row_struct).alias("head"), F.max(row_struct).alias("tail")
        )
        labelled = _apply_boundary_corrections(
            blocks.attach(
                labelled, _compute_boundary_corrections(boundaries, blocks, is_same_run)
            )
        )
    return (
        filter_runs_by_min_length(labelled, min_length) if min_length > 1 else labelled
    )


def _compute_boundary_corrections(
    boundaries: DataFrame,
    blocks: BlockPartitioning,
    is_same_run: Callable[[_ColumnAccessor, _ColumnAccessor], Column],
) -> DataFrame:
    """Compute cross-block run label corrections from each block's first and last row."""
    head, tail = F.col("head"), F.col("tail")
    continues_previous = is_same_run(
        lambda column: F.lag(tail[column]).over(blocks.across), head.getField
    )
    num_new_runs = tail["repeat_group"] - F.col("is_glued").cast("long")
    block_offsets = boundaries.withColumns(
        {
            "is_glued": continues_previous,
            "next_ts": F.lead(head[blocks.order[0]]).over(blocks.across),
        }
    ).withColumn(
        "shift", F.sum(num_new_runs).over(blocks.across) - tail["repeat_group"]
    )

    # Only a block's first and last run can span other blocks, and they may be the same run.
    boundary_runs = F.array_distinct(
        F.array(
            *(
                F.struct(
                    row["repeat_group"].alias("run"), row["num_repeats"].alias("length")
                )
                for row in (head, tail)
            )
        )
    )
    run_window = Window.partitionBy(*blocks.keys, F.col("run") + F.col("shift"))
    return (
        block_offsets.select("*", F.inline(boundary_runs))
        .withColumn("length", F.sum("length").over(run_window))
        .groupBy(*blocks.partitioning)
        .agg(
            F.struct(
                *(
                    F.first(name).alias(name)
                    for name in ("is_glued", "shift", "next_ts")
                ),
                F.max("run").alias("last_run"),
                F.min_by("length", "run").alias("first_length"),
                F.max_by("length", "run").alias("last_length"),
            ).alias("_seam")
        )
    )


def _apply_boundary_corrections(labelled: DataFrame) -> DataFrame:
    """Convert block-local run labels into labels for the whole key."""
    correction = F.col("_seam")
    run_id = F.col("repeat_group")
    continues_previous = F.coalesce(
        correction["is_glued"] & (run_id == 1), F.lit(False)
    )
    boundary_run_length = F.when(run_id == 1, correction["first_length"]).when(
        run_id == correction["last_run"], correction["last_length"]
    )
    return labelled.withColumns(
        {
            "value_changed": F.col("value_changed") & ~continues_previous,
            "repeat_group": run_id + F.coalesce(correction["shift"], F.lit(0)),
            "num_repeats": F.coalesce(boundary_run_length, "num_repeats"),
            "next_ts": F.coalesce("next_ts", correction["next_ts"]),
        }
    ).drop("_seam")


def filter_runs_by_min_length(
    labelled: DataFrame, min_length: Column | int
) -> DataFrame:
    """Keep the rows of runs that have at least `min_length` rows."""
    return labelled.where(F.col("num_repeats") >= min_length)


def check_runs(
    run_rows: DataFrame, keys: Sequence[str], value_col: str, min_length: Column | int
) -> DataFrame:
    """Return one row per run, with one flag for each of `RUN_INVARIANTS`."""
    row_count = F.count("*")
    expected_length = F.max("num_repeats")
    all_equal = (F.count(value_col) == row_count) & (
        F.min(value_col) == F.max(value_col)
    )
    return run_rows.groupBy(*keys, "repeat_group").agg(
        ((row_count == 1) | all_equal).alias("has_one_value"),
        (F.min("num_repeats") == expected_length).alias("has_one_length"),
        (row_count == expected_length).alias("is_complete"),
        (row_count >= F.max(F.lit(min_length))).alias("is_long_enough"),
    )


def require_valid_runs(
    run_rows: DataFrame, keys: Sequence[str], value_col: str, min_length: Column | int
) -> None:
    """Raise `InvalidRunError` unless every run passes `check_runs`."""
    flags = check_runs(run_rows, keys, value_col, min_length)
    invalid_run = flags.where(F.array_contains(F.array(*RUN_INVARIANTS), False)).first()
    if invalid_run is not None:
        raise InvalidRunError(f"inconsistent run: {invalid_run.asDict()}")
