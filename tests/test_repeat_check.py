"""Tests for the repeated-value check and its job output, using hand-computed cases."""

import itertools
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.per_series import collapse_consecutive_rows
from feedwarden.plans.notifications.reports import publish, read_outbox
from feedwarden.plans.repeats import job
from feedwarden.plans.repeats.duckdb_sql import ORDERED_VALUES
from feedwarden.plans.repeats.flat_stretches import build_flat_stretch_job
from feedwarden.plans.repeats.queries import apply_per_series
from feedwarden.plans.repeats.rules import build_rule_grid
from feedwarden.schemas import (
    READINGS_SCHEMA,
    SERIES_KEY,
    SERIES_ORDER,
    STATIONS_SCHEMA,
)
from tests.builders import at, make_feed, make_df, write_tables
from tests.comparison import assert_rows, fetch_sql_rows

AS_OF = at("09:30")

# Station ID -> (energy type, start time, values, expected {run ID: length}, summary run lengths).
CASES = {
    "exact minimum": ("WIND", "08:30", "5 5 5 5 6", {1: 4}, [4, None]),
    "one short": ("WIND", "08:00", "5 5 5 6", {}, []),
    "equal when rounded": ("WIND", "08:00", "5.001 5.004 4.996 5", {1: 4}, [4]),
    "broken by null": ("WIND", "08:00", "5 5 null 5 5", {}, []),
    "only nulls": ("WIND", "08:00", "null null null null", {}, []),
    "only nan": ("WIND", "08:00", "nan nan nan nan", {}, []),
    "zero first": ("WIND", "07:00", "0 0 0 0 7 7 7 7 7", {1: 4, 2: 5}, []),
    "zero later": ("WIND", "07:00", "7 7 7 7 0 0 -0 0 0", {1: 4, 2: 5}, [5, 4]),
    "dawn": ("SOLAR", "06:15", "3 3 3 3 3", {}, []),
    "not listed": (None, "05:30", "3 3 3 3", {1: 4}, [4]),
    "across a hole": ("WIND", "07:00", "2 2 - - 2 2", {1: 4}, [4]),
    "equal lengths": ("WIND", "07:00", "1 1 1 1 9 2 2 2 2", {1: 4, 3: 4}, [4, None]),
    "night as context": ("SOLAR", "06:30", "3 3 3 3 3", {1: 4}, [4, None]),
    "binary rounding": ("WIND", "08:00", "1.01 1.015 1.01 1.01", {1: 4}, [4]),
    "shared instant": ("WIND", "08:00", "1 1 1 1+2+2 2 2+9", {1: 4, 2: 4}, [4]),
}


@pytest.fixture(scope="module")
def fleet(spark):
    readings = [
        row
        for s, (_, start, v, *_) in CASES.items()
        for row in make_feed(s, at(start), v)
    ]
    stations = [
        (s, s.title(), energy_type, 10.0)
        for s, (energy_type, *_) in CASES.items()
        if energy_type
    ]
    return make_df(spark, READINGS_SCHEMA, readings), make_df(
        spark, STATIONS_SCHEMA, stations
    )


def test_find_repeats_returns_runs_summary_and_evidence(fleet):
    result = job.find_repeats(*fleet, AS_OF)
    assert_rows(
        result.run_rows.select(
            "substation_id", "repeat_group", "num_repeats"
        ).distinct(),
        [
            (station, *run)
            for station, (*_, runs, _) in CASES.items()
            for run in runs.items()
        ],
    )
    assert_rows(
        result.run_lengths().select("substation_id", "num_repeats"),
        [
            (station, length)
            for station, (*_, lengths) in CASES.items()
            for length in lengths
        ],
    )
    duplicate_ts_evidence = result.evidence().where(
        F.col("substation_id") == "shared instant"
    )
    assert_rows(duplicate_ts_evidence.groupBy("repeat_group").count(), [(1, 6), (2, 6)])


def test_message_spans_suppressed_runs_but_requires_reported_run(
    spark, fleet, tmp_path
):
    readings, stations = fleet
    output_dir = str(tmp_path)

    mixed_readings = readings.where(
        F.col("substation_id").isin("zero first", "exact minimum")
    )
    job.run_repeat_check(mixed_readings, stations, AS_OF, output_dir)
    (message,) = read_outbox(spark, output_dir).collect()
    assert message.subject == "DATA ALERTS: REPEATED TIMESTAMPS (07:00 to 09:15)"
    assert message.num_findings == 1

    publish(
        job.find_repeats(mixed_readings, stations, AS_OF).report(),
        output_dir,
        list_findings=True,
    )
    (message,) = read_outbox(spark, output_dir).collect()
    assert message.findings == [
        "exact minimum_Exact Minimum: PSS_SCADA_CLT (4 repeats)"
    ]

    suppressed_readings = readings.where(F.col("substation_id") == "zero first")
    job.run_repeat_check(suppressed_readings, stations, AS_OF, output_dir)
    assert read_outbox(spark, output_dir).isEmpty()


def test_rule_grid_skips_rules_requiring_more_readings_than_hours_by_default():
    assert build_rule_grid([2, 3], [3]) == [(3, 3)]
    assert build_rule_grid([2, 3], [3], keep_demanding=True) == [(2, 3), (3, 3)]


def test_flat_stretches_handle_extreme_timestamps(spark, tmp_path):
    starts = {
        "past": datetime(1, 1, 1),
        "present": at("08:00"),
        "future": datetime(9999, 12, 31),
    }
    rows = [
        row
        for station, start in starts.items()
        for row in make_feed(station, start, "1 1.04 1 1")
    ]
    stretches = apply_per_series(spark, write_tables(tmp_path, readings=rows))
    assert_rows(stretches.select("substation_id", "start_ts"), starts.items())


@pytest.fixture
def frozen_dir(tmp_path):
    """Write hot-key feeds with no step changes: constant, jittering, and drifting with jitter."""
    rng = random.Random(1)
    series = {
        "constant": [5.0] * 300,
        "jittering": [5 + rng.random() / 50 for _ in range(300)],
        "drifting": [round(i / 400 + rng.random() / 30, 2) for i in range(300)],
    }
    feeds = (
        make_feed(name, at("00:00"), " ".join(map(str, values)))
        for name, values in series.items()
    )
    return write_tables(tmp_path, readings=[row for feed in feeds for row in feed])


def test_constant_hot_key_feed_collapses_to_one_row_per_block(strained):
    readings = make_df(
        strained, READINGS_SCHEMA, make_feed("A", at("00:00"), "5 " * 700)
    )
    blocks = BlockPartitioning.plan(readings, SERIES_KEY, SERIES_ORDER)
    collapsed = collapse_consecutive_rows(
        readings, blocks, build_flat_stretch_job().follows
    )
    sizes, partition_ids = zip(
        *collapsed.selectExpr("num_rows", "spark_partition_id()").collect()
    )
    assert (len(sizes), sum(sizes), len(set(partition_ids))) == (100, 700, 3)


@pytest.mark.parametrize(
    ("session", "data"),
    [("strained", "odd_dir"), ("strained", "frozen_dir"), ("spark", "sample_dir")],
)
def test_flat_stretches_match_python_reference(request, session, data):
    data_dir = request.getfixturevalue(data)
    rows = fetch_sql_rows(data_dir, ORDERED_VALUES)
    stretches = []
    for _, series in itertools.groupby(rows, key=lambda row: row[:2]):
        stretches.append([next(series)])
        for row in series:
            if abs(row[4] - stretches[-1][0][4]) > 0.05:
                stretches.append([])
            stretches[-1].append(row)
    expected = [
        (*first[:2], first[3], first[2], rest[-1][2], first[4], len(rest) + 1)
        for first, *rest in stretches
        if len(rest) >= 3
    ]
    assert_rows(apply_per_series(request.getfixturevalue(session), data_dir), expected)
