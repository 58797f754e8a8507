"""Tests for the SCADA/meter discrepancy check on hand-computed cases, and for its job outputs."""

import logging
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedwarden.operators.pairs import build_solar_pairs
from feedwarden.plans.discrepancy import check, job
from feedwarden.plans.discrepancy.queries import pivot_sources
from feedwarden.plans.discrepancy.rules import AD_HOC_RULES, build_rule_grid, load_rules
from feedwarden.plans.notifications.reports import read_outbox
from feedwarden.schemas import (
    DIFF_RULES_SCHEMA,
    METER,
    READINGS_SCHEMA,
    STATIONS_SCHEMA,
)
from feedwarden.sources.csv_files import read_csv
from tests.builders import at, make_feed, make_df
from tests.comparison import assert_rows

NOON = at("12:00")

# Station ID -> (type, capacity, start time, SCADA values, meter values, expected alerts).
CASES = {
    "plain breach": (
        "SOLAR",
        50,
        "11:15",
        "10 10 10 10",
        "8 8 8 8",
        {"median": 20, "max": 20},
    ),
    "one spike": ("SOLAR", 50, "11:15", "10 10 10 10", "10 10 10 5", {"max": 50}),
    "rounds up": ("SOLAR", 200, "12:00", "100", "85.4", {"median": 15, "max": 15}),
    "rounds down": ("SOLAR", 200, "12:00", "100", "85.5", {}),
    "not solar": ("WIND", 50, "12:00", "10", "5", {}),
    "zero baseline": (
        "SOLAR",
        50,
        "12:00",
        "0",
        "0.01",
        {"median": 100_000, "max": 100_000},
    ),
    "negative baseline": ("SOLAR", 50, "12:00", "-1", "1", {}),
    "zero divisor": ("SOLAR", 50, "12:00", "-0.00001", "1", {}),
    "no capacity": ("SOLAR", None, "12:00", "10", "5", {}),
    "unpaired": ("SOLAR", 50, "11:30", "10 10 10", "- null nan", {}),
    "averaged": ("SOLAR", 50, "12:00", "8+12", "10", {}),
    "look-back": ("SOLAR", 50, "08:45", "10 10 10", "1 7 9", {"median": 20, "max": 30}),
    "not listed": (None, None, "12:00", "10", "5", {}),
}


def make_fleet(spark):
    readings = [
        row
        for station, (_, _, start, scada, meter, _) in CASES.items()
        for row in make_feed(station, at(start), scada)
        + make_feed(station, at(start), meter, METER)
    ]
    stations = [
        (s, s.title(), station_type, capacity)
        for s, (station_type, capacity, *_) in CASES.items()
        if station_type
    ]
    return make_df(spark, READINGS_SCHEMA, readings), make_df(
        spark, STATIONS_SCHEMA, stations
    )


def test_alerts_and_evidence(spark):
    readings, stations = make_fleet(spark)
    result = job.compare_sources(readings, stations, NOON, AD_HOC_RULES)
    assert_rows(
        result.summary.select("substation_id", "diff_func", "diff_pct"),
        [
            (s, diff_func, pct)
            for s, (*_, alerts) in CASES.items()
            for diff_func, pct in alerts.items()
        ],
    )
    evidence = check.build_alert_evidence(result.pairs, result.summary, stations)
    expected_counts = {
        "plain breach": 8,
        "one spike": 4,
        "rounds up": 2,
        "zero baseline": 2,
        "look-back": 6,
    }
    assert_rows(evidence.groupBy("substation_id").count(), expected_counts.items())


def test_rule_grid_equals_union_of_rules_and_higher_thresholds_add_no_alerts(spark):
    pairs = build_solar_pairs(*make_fleet(spark))
    rules = build_rule_grid([15, 25], [3, 4], ["mean"])
    alerts_by_rule = {
        rule: check.find_alerts(pairs, [rule]).collect() for rule in rules
    }
    assert_rows(
        check.find_alerts(pairs, rules),
        [row for rows in alerts_by_rule.values() for row in rows],
    )

    low_threshold_ids, high_threshold_ids = (
        {row.substation_id for row in alerts_by_rule[pct, 3, "mean"]}
        for pct in (15, 25)
    )
    assert high_threshold_ids < low_threshold_ids


def test_future_reading_shifts_lookback_for_all_stations_unless_run_is_bounded(spark):
    readings, stations = make_fleet(spark)
    future_rows = make_feed("averaged", at("15:15"), "9") + make_feed(
        "averaged", at("15:15"), "9", METER
    )
    readings = readings.union(make_df(spark, READINGS_SCHEMA, future_rows))
    assert job.compare_sources(readings, stations, NOON).summary.isEmpty()
    assert (
        job.compare_sources(readings, stations, NOON, until=NOON).summary.count() == 4
    )


def test_run_publishes_once_and_rerun_overwrites_output(spark, tmp_path):
    readings, stations = make_fleet(spark)
    output = str(tmp_path)
    run_dir = tmp_path / "source_check" / "run=20240130_120000"

    # The email address is synthetic test data.
    summary = job.run_source_check(
        readings, stations, NOON, output, recipients=["ops@x.example"]
    )
    (message,) = read_outbox(spark, output).collect()
    assert message.subject == "DATA ALERTS: SCADA METER DIFFERENCE (08:45 to 12:00)"
    assert message.recipients == ["ops@x.example"]
    assert message.summary_path.endswith("span=20240130_0845_to_20240130_1200")
    assert_rows(
        read_csv(spark, message.summary_path, summary.schema), summary.collect()
    )
    titles = sorted(
        chart.title for chart in spark.read.parquet(str(run_dir / "charts")).collect()
    )
    assert len(titles) == message.num_findings == 4
    assert titles[0] == "look-back Look-Back 20.0% [median]"

    without_meter = readings.where(F.col("source_tag") != METER)
    assert job.run_source_check(without_meter, stations, NOON, output).isEmpty()
    assert read_outbox(spark, output).isEmpty()
    assert spark.read.parquet(str(run_dir / "charts")).isEmpty()
    assert not list(run_dir.rglob("*.csv"))


def test_chart_pagination_preserves_all_points_for_hot_key(strained):
    start = datetime(2024, 1, 30, 8)
    values = " ".join(map(str, range(10, 70)))
    rows = make_feed("hot", start, values) + make_feed("hot", start, "1 " * 60, METER)
    stations = make_df(strained, STATIONS_SCHEMA, [("hot", "Hot", "SOLAR", 99.0)])
    result = job.compare_sources(
        make_df(strained, READINGS_SCHEMA, rows), stations, NOON
    )
    pages = (
        check.build_alert_charts(result.pairs, result.summary).orderBy("page").collect()
    )
    assert len(pages) > 1
    assert [point.scada for page in pages for point in page.points] == list(
        range(10, 70)
    )


def test_wide_table_is_sorted_across_files(strained, odd_dir, tmp_path):
    pivot_sources(strained, odd_dir, output=str(tmp_path))
    part_files = sorted((tmp_path / "wide_readings").glob("*.parquet"))
    rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    keys = [(row["substation_id"], row["ts"]) for row in rows]
    assert len(part_files) > 1 and keys == sorted(keys)


def test_rules_with_unknown_aggregate_are_logged_and_skipped(spark, caplog):
    rules_df = make_df(
        spark,
        DIFF_RULES_SCHEMA,
        [(15.0, 3, "max"), (15.0, 3, "middle"), (15.0, 3, "max")],
    )
    with caplog.at_level(logging.WARNING):
        assert load_rules(rules_df) == build_rule_grid([15], [3], ["max"])
    assert "middle" in caplog.text
