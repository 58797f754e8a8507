"""Detect nearly flat stretches, such as a frozen sensor whose last digit still jitters.

Whether a reading belongs to a stretch depends on the stretch's first value (its baseline), which
in turn depends on the previous stretch. Window functions cannot express this sequential
dependency, so the check is implemented as a per-series function.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from feedwarden.operators.per_series import SeriesFunction, SeriesJob

STRETCHES_SCHEMA = """
    substation_id STRING, source_tag STRING, first_index BIGINT, start_ts TIMESTAMP_NTZ,
    end_ts TIMESTAMP_NTZ, base_power DOUBLE, num_readings BIGINT
"""

# Every value is within the tolerance of its baseline, so a step of more than twice the tolerance
# (plus a small margin) always starts a new stretch, regardless of the baseline.
_GUARANTEED_SPLIT_FACTOR = 2.01


def make_stretch_splitter(tolerance: float, min_readings: int) -> SeriesFunction:
    """Return a function that splits a series where a value is out of `tolerance` of its baseline.

    Each input row represents `num_rows` readings, the last of which has timestamp `through`.
    """
    jump_threshold = _GUARANTEED_SPLIT_FACTOR * tolerance
    input_columns = ("auto_index", "ts", "through", "attribute_1", "num_rows")

    def find_stretch_starts(values: np.ndarray) -> np.ndarray:
        # Jumps always start a stretch and repeats never do. Only small steps need the baseline.
        deltas = np.abs(np.diff(values, prepend=np.inf))
        is_start = deltas > jump_threshold
        last_jumps = np.maximum.accumulate(
            np.where(is_start, np.arange(len(values)), 0)
        )
        candidates = np.flatnonzero(~is_start & (deltas > 0))
        value_list = values.tolist()
        baseline_idx = 0
        for idx, last_jump_idx in zip(
            candidates.tolist(), last_jumps[candidates].tolist()
        ):
            if (
                abs(value_list[idx] - value_list[max(baseline_idx, last_jump_idx)])
                > tolerance
            ):
                is_start[idx], baseline_idx = True, idx
        return np.flatnonzero(is_start)

    def split_series(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, carryover = next(chunks), None
        while chunk is not None:
            next_chunk = next(chunks, None)
            columns = [chunk[name].to_numpy() for name in input_columns]
            if carryover:
                columns = list(map(np.concatenate, zip(carryover, columns)))
            auto_indexes, start_times, end_times, values, counts = columns
            starts = find_stretch_starts(values)
            ends = np.append(starts[1:], len(values)) - 1
            lengths = np.add.reduceat(counts, starts)
            stretches = [
                auto_indexes[starts],
                start_times[starts],
                end_times[ends],
                values[starts],
                lengths,
            ]
            # The last stretch may continue, so carry it over as the first row of the next chunk.
            carryover, emit_mask = [
                column[-1:] for column in stretches
            ], lengths >= min_readings
            emit_mask[-1] &= next_chunk is None
            if emit_mask.any():
                series_key = chunk["substation_id"].iat[0], chunk["source_tag"].iat[0]
                yield pd.DataFrame(
                    dict(enumerate([*series_key, *(c[emit_mask] for c in stretches)]))
                )
            chunk = next_chunk

    return split_series


def build_flat_stretch_job(tolerance: float = 0.05, min_readings: int = 4) -> SeriesJob:
    """Build a job that finds nearly flat stretches of at least `min_readings` readings.

    Every value in a stretch is within `tolerance` MW of its first value.
    """
    value = F.col("attribute_1")

    def is_guaranteed_split(window: WindowSpec) -> Column:
        return (
            F.abs(value - F.lag(value).over(window))
            > _GUARANTEED_SPLIT_FACTOR * tolerance
        )

    def is_guaranteed_continuation(window: WindowSpec) -> Column:
        # While a block's value range is within the tolerance, only a new minimum or maximum can
        # start a stretch, regardless of the baseline.
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        prev_min = F.min(value).over(preceding_window)
        prev_max = F.max(value).over(preceding_window)
        is_jitter = (prev_max - prev_min <= tolerance) & value.between(
            prev_min, prev_max
        )
        return is_jitter | (value == F.lag(value).over(window))

    return SeriesJob(
        make_stretch_splitter(tolerance, min_readings),
        STRETCHES_SCHEMA,
        is_guaranteed_split,
        is_guaranteed_continuation,
    )
