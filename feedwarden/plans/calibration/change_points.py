"""Detection of calibration change points by binary segmentation of the meter-to-SCADA ratio.

Given row numbers and cumulative sums, the means on both sides of any split can be computed from
that row and the segment boundaries. The split that minimizes squared error is the one that
maximizes `step**2 * left_count * right_count / (left_count + right_count)`, where `step` is the
difference between the two means.

Each level of splits is a single aggregation over the segments that are not yet final, so no task
has to hold all of a station's ratios in memory.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.blocks import BlockPartitioning, materialize_and_plan_blocks
from feedwarden.operators.joins import join_lookup
from feedwarden.operators.ordered import (
    key_total,
    running_count,
    running_sum,
    with_window_columns,
)
from feedwarden.schemas import STATION
from feedwarden.storage.workspace import materialize, materialize_result

# A segment contains the rows with `from_seq < seq <= to_seq`. `from_total` and `to_total` are the
# cumulative sums at those boundaries.
_SEGMENT_KEY = (STATION, "from_seq")


class SegmentationConfig(NamedTuple):
    """Split criteria: at least `min_size` ratios per side, with means at least `min_step` apart."""

    min_size: int = 12
    min_step: float = 0.15


def _compute_segment_stats(df: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Return one row per segment with its best split and whether to apply it (`is_cut`)."""
    seq, total = F.col("seq"), F.col("total")
    left_count = seq - F.col("from_seq")
    right_count = F.col("to_seq") - seq
    left_mean = (total - F.col("from_total")) / left_count
    step = F.abs(left_mean - F.try_divide(F.col("to_total") - total, right_count))
    candidate = F.struct(
        -step * step * left_count * right_count, seq, total, step.alias("step")
    )
    best_split = F.min(
        F.when(F.least(left_count, right_count) >= config.min_size, candidate)
    )
    return df.groupBy(*_SEGMENT_KEY).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("num_pairs"),
        F.avg("ratio").alias("mean_ratio"),
        F.coalesce(best_split["step"] >= config.min_step, F.lit(False)).alias("is_cut"),
        best_split["seq"].alias("cut_seq"),
        best_split["total"].alias("cut_total"),
    )


def _apply_splits(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Return only the rows of split segments, reassigned to their left or right subsegment."""
    is_left = F.col("seq") <= F.col("cut_seq")
    bounds = {}
    for name in ("seq", "total"):
        split_value = F.col(f"cut_{name}")
        bounds[f"from_{name}"] = F.when(is_left, F.col(f"from_{name}")).otherwise(
            split_value
        )
        bounds[f"to_{name}"] = F.when(is_left, split_value).otherwise(
            F.col(f"to_{name}")
        )
    split_points = splits.select(*_SEGMENT_KEY, "cut_seq", "cut_total")
    return (
        join_lookup(df, split_points, _SEGMENT_KEY, "inner", "seq")
        .withColumns(bounds)
        .select(df.columns)
    )


def _run_binary_segmentation(
    ratios: DataFrame, partitioning: BlockPartitioning, config: SegmentationConfig
) -> DataFrame:
    active_rows = with_window_columns(
        ratios.withColumns(
            {"from_seq": F.lit(0).cast("long"), "from_total": F.lit(0.0)}
        ),
        partitioning,
        seq=running_count(),
        total=running_sum(F.col("ratio")),
        to_seq=key_total(F.lit(1)),
        to_total=key_total(F.col("ratio")),
    )
    final_segments = []
    while True:
        active_rows = materialize(active_rows)
        segments = materialize(_compute_segment_stats(active_rows, config))
        final_segments.append(segments.where(~F.col("is_cut")))
        splits = segments.where("is_cut")
        if splits.isEmpty():
            return reduce(DataFrame.unionByName, final_segments).select(
                STATION, "start_ts", "end_ts", "num_pairs", "mean_ratio"
            )
        active_rows = _apply_splits(active_rows, splits)


def find_stable_segments(
    pairs: DataFrame, config: SegmentationConfig = SegmentationConfig()
) -> DataFrame:
    """Split each station's meter-to-SCADA ratios into segments with a stable mean.

    Each segment is split at the point that most reduces its squared error, provided the split
    meets the criteria in `config`. The process then repeats on both subsegments.
    """
    ratios = pairs.select(
        STATION, "ts", (F.col("meter") / F.col("scada")).alias("ratio")
    )
    return materialize_result(
        lambda: _run_binary_segmentation(
            *materialize_and_plan_blocks(ratios, [STATION], ["ts"]), config
        )
    )
