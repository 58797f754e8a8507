"""Compare the iterative calibration reports with simple NumPy reference implementations."""

import itertools

import numpy as np
import pytest

from feedwarden.plans.calibration import queries
from feedwarden.plans.calibration.duckdb_sql import LOADED_RATIOS, PRODUCING_DIFFERENCES
from tests.comparison import assert_rows, fetch_sql_rows


@pytest.fixture(
    params=[("strained", "odd_dir"), ("spark", "sample_dir")], ids=lambda p: p[1]
)
def inputs(request):
    return tuple(map(request.getfixturevalue, request.param))


def fetch_by_station(data_dir, sql):
    for station, rows in itertools.groupby(
        fetch_sql_rows(data_dir, sql), key=lambda row: row[0]
    ):
        yield station, *list(zip(*rows))[1:]


def test_clipped_baselines_match_numpy_reference(inputs):
    expected = []
    for station, diffs in fetch_by_station(inputs[1], PRODUCING_DIFFERENCES):
        if len(diffs) < 2:
            continue
        inliers, iterations = np.array(diffs), 0
        while iterations < 10:
            is_outlier = abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1) + 1e-9
            if not is_outlier.any():
                break
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        expected.append(
            (
                station,
                len(diffs),
                len(inliers),
                iterations,
                inliers.mean(),
                inliers.std(ddof=1),
            )
        )
    assert_rows(queries.clipped_difference_baseline(*inputs), expected)


def segments(timestamps, ratios):
    def compute_squared_error(split):
        return sum(
            segment.var() * len(segment) for segment in (ratios[:split], ratios[split:])
        )

    split = min(range(12, len(ratios) - 11), key=compute_squared_error, default=None)
    if split is None or abs(ratios[:split].mean() - ratios[split:].mean()) < 0.15:
        return [(timestamps[0], timestamps[-1], len(ratios), ratios.mean())]
    return segments(timestamps[:split], ratios[:split]) + segments(
        timestamps[split:], ratios[split:]
    )


def test_change_points_match_numpy_reference(inputs):
    expected = [
        (station, *segment)
        for station, timestamps, ratios in fetch_by_station(inputs[1], LOADED_RATIOS)
        for segment in segments(timestamps, np.array(ratios))
    ]
    assert len(expected) > len({station for station, *_ in expected})
    assert_rows(queries.discrepancy_change_points(*inputs), expected)
