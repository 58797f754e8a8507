"""Tests for the silence check, covering hand-computed cases and behaviour across runs."""

import itertools
import math
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedwarden.periods import HourlyRuns
from feedwarden.plans.silence import duckdb_sql, queries, replay
from feedwarden.plans.silence.job import SilenceCheck
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.plans.silence.status import PublishedStatus, StatusLog
from feedwarden.plans.silence.steps import filter_stations
from feedwarden.schemas import CONTACTS_SCHEMA
from feedwarden.sources.tables import Tables
from feedwarden.storage.workspace import materialize
from tests.builders import at, make_df, make_reading, write_tables
from tests.comparison import assert_matches_sql, assert_rows, fetch_sql_rows
from tests.odd_fleet import generate_edge_case_tables

NOON = at("12:00")

# Station ID -> (last data time, prior notification as (level, last data time), level, is_due).
CASES = {
    "fresh": ("11:15", None, 0, False),
    "on the bound": ("11:00", None, 1, True),
    "told already": ("10:30", (1, at("10:30")), 1, False),
    "escalated": ("09:30", (1, at("09:30")), 2, True),
    "failed again": ("10:45", (3, at("02:00")), 1, True),
    "never": (None, None, 3, True),
    "never, told": (None, (3, None), 3, False),
}
EARLIER_LOG = [
    (s, *prior_alert, at("11:00"))
    for s, (_, prior_alert, *_) in CASES.items()
    if prior_alert
]
EXPECTED_URGENCY_ORDER = ["never", "escalated", "failed again", "on the bound"]


@pytest.fixture
def silence(spark, tmp_path):
    # These email addresses are fictitious test data.
    contacts = [
        ("escalated", 1, " Desk@x.example"),
        ("escalated", 2, "desk@x.example"),
        ("escalated", 2, "chief@x.example"),
        ("escalated", 3, "board@x.example"),
        ("escalated", None, "nobody@x.example"),
        ("never", 1, " "),
    ]
    data_dir = write_tables(
        tmp_path / "input",
        readings=[
            make_reading(s, at(last_seen), 0.0)
            for s, (last_seen, *_) in CASES.items()
            if last_seen
        ]
        + [make_reading("never", at("11:59"), None)],
        stations=[(station, None, None, None) for station in CASES],
        status_log=EARLIER_LOG,
        escalation_levels=[(1, 60), (2, 120), (3, 180)],
        contacts=contacts,
    )
    return SilenceCheck(Tables(spark, data_dir), str(tmp_path / "output"))


def collect_station_ids(alerts):
    return [row.substation_id for row in sorted(alerts.collect())]


def test_computes_gap_level_and_due_flag(silence):
    assert_rows(
        silence.board(NOON).select("substation_id", "gap_level", "is_due"),
        [(station, level, is_due) for station, (*_, level, is_due) in CASES.items()],
    )


def test_dev_mode_routes_selected_stations_without_writing_output(silence, tmp_path):
    station_ids = ["escalated", "never", "never", "fresh", "unknown"]
    alerts = silence.run(NOON, station_ids=station_ids, dev_mode=True)
    assert_rows(
        alerts.select("position", "substation_id", "recipients"),
        [(1, "never", []), (2, "escalated", ["chief@x.example", "desk@x.example"])],
    )
    assert not (tmp_path / "output").exists()


def test_contacts_source_can_be_overridden(spark, silence):
    # This email address is fictitious test data.
    contacts = make_df(spark, CONTACTS_SCHEMA, [("never", 3, "new@x.example")])
    alerts = replace(silence, read_contacts=lambda: contacts).run(
        NOON, ["never"], dev_mode=True
    )
    assert_rows(alerts.select("recipients"), [(["new@x.example"],)])


def test_capped_runs_drain_backlog_without_duplicate_notifications(silence):
    assert (
        collect_station_ids(silence.run(NOON, max_messages=3))
        == EXPECTED_URGENCY_ORDER[:3]
    )
    assert (
        collect_station_ids(silence.run(NOON, max_messages=3))
        == EXPECTED_URGENCY_ORDER[3:]
    )
    assert silence.outbox().count() == len(EXPECTED_URGENCY_ORDER)
    assert silence.log().read().count() == len(EARLIER_LOG) + len(
        EXPECTED_URGENCY_ORDER
    )


@pytest.mark.parametrize("step", [(StatusLog, "save"), (PublishedStatus, "upsert")])
def test_next_run_recovers_from_failure_after_outbox_write(silence, monkeypatch, step):
    def fail(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(*step, fail)
        silence.run(NOON)

    assert silence.run(NOON).isEmpty()
    assert collect_station_ids(silence.outbox()) == EXPECTED_URGENCY_ORDER
    assert silence.log().read().count() == len(EARLIER_LOG) + len(
        EXPECTED_URGENCY_ORDER
    )
    assert_rows(
        silence.published().read().select("substation_id", "gap_level"),
        [(station, level) for station, (*_, level, _) in CASES.items() if level],
    )


def test_later_runs_publish_latest_log_record_per_station(silence):
    silence.run(NOON, max_messages=1)
    silence.run(at("13:00"), max_messages=2)
    log = silence.log().read().orderBy("notified_at").collect()
    latest_by_station = {row.substation_id: tuple(row) for row in log}
    assert {row[-1] for row in latest_by_station.values()} == {
        at("11:00"),
        NOON,
        at("13:00"),
    }
    assert_rows(silence.published().read(), list(latest_by_station.values()))


def test_escalation_policy_drops_levels_superseded_by_higher_levels(spark):
    policy = Ladder([(1, 60), (2, 200), (3, 120), (4, 120)])
    assert policy.rungs == [(1, 60), (4, 120)]
    levels = [policy.station_level(F.lit(gap)) for gap in (59, 60, 500, None)]
    assert_rows(spark.range(1).select(*levels), [(0, 1, 4, 4)])


def test_handles_zero_and_negative_escalation_thresholds(strained, tmp_path):
    levels = [(0, -20), (1, 0), (2, 9)]
    data_dir = write_tables(
        tmp_path, **generate_edge_case_tables() | {"escalation_levels": levels}
    )
    for query in (queries.outage_intervals, queries.gap_hourly_replay):
        statement = getattr(duckdb_sql, query.__name__.upper())
        assert_matches_sql(query(strained, data_dir), data_dir, statement)


@pytest.mark.parametrize(
    ("session", "data"), [("strained", "odd_dir"), ("spark", "larger_sample_dir")]
)
def test_capped_replay_matches_hourly_simulation(request, session, data):
    data_dir = request.getfixturevalue(data)
    hourly_levels = fetch_sql_rows(data_dir, duckdb_sql.HOURLY_LEVELS)
    max_messages = math.ceil(len({station for _, station, *_ in hourly_levels}) / 50)

    notified_levels, expected = {}, []
    for as_of, stations in itertools.groupby(hourly_levels, key=lambda row: row[0]):
        due_alerts = [
            row for row in stations if row[4] > notified_levels.get(row[1:3], 0)
        ]
        due_alerts.sort(key=lambda row: (-row[4], row[2] or datetime.min, row[1]))
        for position, row in enumerate(due_alerts[:max_messages], start=1):
            notified_levels[row[1:3]] = row[4]
            expected.append((as_of, position, *row[1:]))
    assert_rows(
        queries.gap_capped_replay(request.getfixturevalue(session), data_dir), expected
    )


@pytest.mark.parametrize(
    ("listed", "num_readings"),
    [(["fresh", "never", "fresh", "unknown"], 2), ([], 0), (None, 6)],
)
def test_filters_readings_by_station_ids(spark, silence, listed, num_readings):
    assert filter_stations(spark, silence.tables.folder, listed).count() == num_readings


def test_persisted_run_requires_as_of_and_dry_run_defaults_to_all_stations(
    spark, silence
):
    with pytest.raises(ValueError, match="its time"):
        queries.gap_alerts(spark, silence.tables.folder, output=silence.output)
    assert queries.gap_check_dry_run(spark, silence.tables.folder).count() == len(CASES)


def test_backlog_does_not_rerank_unaffected_hours(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(replay, "materialize", materialize_and_count)
    schema = "substation_id STRING, last_data_ts TIMESTAMP_NTZ, gap_level BIGINT, hour BIGINT"
    rows = [
        (f"S{n}", None, 1, hour) for n, hour in enumerate([*range(50), 60, 60, 60, 62])
    ]
    pending = make_df(spark, schema, rows).withColumn("last_hour", F.lit(99))
    sent = replay.apply_message_cap(pending, max_messages=1)
    assert sorted(row.hour for row in sent.collect()) == [*range(50), 60, 61, 62, 63]
    assert row_counts == [54, 54, 2, 2, 1]


def test_missed_notifications(spark, tmp_path):
    last_ts = at("08:00")
    logs = {
        "all sent": [(1, last_ts, at("23:00")), (2, last_ts, at("10:00"))],
        "skipped a level": [(2, last_ts, at("10:00")), (2, last_ts, at("11:00"))],
        "told early": [(2, last_ts, at("09:00"))],
        "other outage": [(1, at("02:00"), at("03:00")), (2, None, at("01:00"))],
    }
    late_reading = make_reading("late row", last_ts, 1.0, received_at=at("09:30"))
    data_dir = write_tables(
        tmp_path,
        readings=[
            *(make_reading(station, last_ts, 1.0) for station in logs),
            late_reading,
        ],
        stations=[(station, None, None, None) for station in [*logs, "late row"]],
        status_log=[(station, *row) for station, rows in logs.items() for row in rows],
        escalation_levels=[(1, 60), (2, 120)],
    )
    assert_rows(
        queries.missed_notifications(spark, data_dir, HourlyRuns(at("09:00"), NOON)),
        [
            (at("09:00"), "skipped a level", last_ts, 60, 1, at("10:00")),
            (at("09:00"), "other outage", last_ts, 60, 1, None),
            (at("10:00"), "other outage", last_ts, 120, 2, None),
            (at("09:00"), "late row", None, None, 2, None),
            (at("10:00"), "late row", last_ts, 120, 2, None),
        ],
    )
