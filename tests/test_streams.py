"""Tests for streaming jobs: late data, state eviction, idle periods and failure recovery."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedwarden.periods import HourlyRuns
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.schemas import METER, READINGS_SCHEMA, SCADA, STATIONS_SCHEMA
from feedwarden.storage.snapshots import SnapshotTable
from feedwarden.streaming import inbox, replay
from feedwarden.streaming.jobs import drain
from feedwarden.streaming.landing import LandingStream
from feedwarden.streaming.sessions import SessionStream
from feedwarden.streaming.silence import SilenceStream
from feedwarden.streaming.sources_compared import DiscrepancyStream, UnpairedStream
from feedwarden.streaming.stuck_runs import StuckRunStream
from tests.builders import at, make_feed, make_df, make_reading
from tests.comparison import assert_rows


@pytest.fixture
def stations(strained):
    return make_df(strained, STATIONS_SCHEMA, [("A", "Alpha", "WIND", 10.0)])


@pytest.fixture
def send(strained, tmp_path):
    """Return a helper that appends readings or a heartbeat to the inbox and drains it with a job."""

    def append_and_drain(job, rows_or_heartbeat_ts):
        if isinstance(rows_or_heartbeat_ts, list):
            batch_df = make_df(strained, READINGS_SCHEMA, rows_or_heartbeat_ts)
        else:
            batch_df = inbox.create_heartbeat(strained, rows_or_heartbeat_ts)
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        return drain(job, inbox.read_inbox(strained, str(tmp_path / "inbox")))

    return append_and_drain


def test_late_reading_splits_stuck_run_and_finalized_readings_are_evicted(
    stations, send, tmp_path
):
    job = StuckRunStream(stations, str(tmp_path / "job"))
    send(job, make_feed("A", at("01:00"), "5 5 5 5 5 5 5 6"))
    send(job, [make_reading("A", at("01:50"), 9.0, received_at=at("05:50"))])
    assert job.results().isEmpty()

    send(job, at("09:00"))
    runs = job.results().select("start_ts", "end_ts", "num_repeats")
    assert_rows(runs, [(at("01:00"), at("01:45"), 4)])
    assert_rows(job.state.read().select("power", "num_repeats"), [(6.0, 1)])


def test_running_query_processes_new_input_files(strained, stations, tmp_path):
    job = StuckRunStream(stations, str(tmp_path / "job"))
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (query,) = job.start(
        inbox.read_inbox(strained, str(inbox_dir)), processingTime="1 second"
    )
    readings = make_df(
        strained, READINGS_SCHEMA, make_feed("A", at("01:00"), "5 5 5 5 6")
    )
    try:
        for batch_df in (readings, inbox.create_heartbeat(strained, at("09:00"))):
            batch_df.coalesce(1).write.mode("append").parquet(str(inbox_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.results().select("power", "num_repeats"), [(5.0, 4)])


def test_sessions_merged_by_late_reading_are_recovered_after_failure(
    strained, send, tmp_path, monkeypatch
):
    def fail(*_, **__):
        raise OSError("stopped")

    job = SessionStream(strained, str(tmp_path / "job"))
    send(
        job, [make_reading("A", at("01:00"), 1.0), make_reading("A", at("03:00"), 1.0)]
    )
    late_row = make_reading("A", at("02:00"), 1.0, received_at=at("04:00"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(SnapshotTable, "replace", fail)
        send(job, [late_row, make_reading("A", at("20:00"), 1.0)])

    restarted_job = SessionStream(strained, job.folder)
    send(restarted_job, inbox.END_OF_INPUT)
    assert_rows(
        restarted_job.results(),
        [
            ("A", SCADA, at("01:00"), at("03:00"), 3),
            ("A", SCADA, at("20:00"), at("20:00"), 1),
        ],
    )


def test_heartbeats_trigger_escalation_when_no_readings_arrive(
    stations, send, tmp_path
):
    runs = HourlyRuns(at("01:00"), at("23:00"))
    job = SilenceStream(
        stations, str(tmp_path / "job"), Ladder([(1, 60), (2, 240)]), runs
    )
    send(job, [make_reading("A", at("00:30"), 1.0)])
    send(job, at("03:00"))
    first_alert = (at("02:00"), "A", at("00:30"), 90, 1)
    assert_rows(job.results(), [first_alert])

    send(job, at("09:00"))
    assert_rows(job.results(), [first_alert, (at("05:00"), "A", at("00:30"), 270, 2)])


def test_watermark_does_not_drop_readings_within_max_delay(strained, send, tmp_path):
    job = UnpairedStream(strained, str(tmp_path / "job"))
    now = at("12:00")
    min_ts = now - inbox.MAX_DELAY
    max_ts = now + inbox.MAX_DELAY
    finalized_ts = min_ts - timedelta(minutes=1)
    send(
        job,
        [
            make_reading("A", ts, 1.0, received_at=min(ts, now))
            for ts in (finalized_ts, min_ts, max_ts)
        ],
    )
    assert_rows(job.results(), [("A", finalized_ts, METER)])

    send(job, [make_reading("A", min_ts, 1.0, METER, received_at=now)])
    send(job, inbox.END_OF_INPUT)
    assert_rows(job.results(), [("A", finalized_ts, METER), ("A", max_ts, METER)])


def test_landing_drops_duplicates_and_quarantines_invalid_or_late_readings(
    strained, send, tmp_path
):
    job = LandingStream(strained, str(tmp_path / "job"))
    ts = at("08:00")
    send(
        job, [make_reading("A", ts, 0.0), make_reading("A", None, 1.0, received_at=ts)]
    )
    send(
        job,
        [
            make_reading("A", ts, -0.0, received_at=at("12:00")),
            make_reading("A", ts, 2.0, received_at=at("12:00")),
            make_reading("A", ts, 3.0, received_at=at("12:01")),
        ],
    )
    assert_rows(job.results(), [("A", SCADA, ts, 0.0), ("A", SCADA, ts, 2.0)])
    quarantined_df = job.set_aside().select("attribute_1", "reason")
    assert_rows(quarantined_df, [(1.0, "unusable"), (3.0, "untimely")])
    assert (tmp_path / "job" / "table" / "reading_date=2024-01-30").is_dir()


def _make_silence_stream(stations, folder):
    return SilenceStream(
        stations, folder, Ladder([(1, 60)]), HourlyRuns(at("01:00"), at("23:00"))
    )


NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"

JOBS = {
    "discrepancy": DiscrepancyStream,
    "stuck runs": StuckRunStream,
    "silence": _make_silence_stream,
    "unpaired": lambda stations, folder: UnpairedStream(stations.sparkSession, folder),
    "landing": lambda stations, folder: LandingStream(stations.sparkSession, folder),
    "sessions": lambda stations, folder: SessionStream(stations.sparkSession, folder),
}


@pytest.mark.parametrize("name", JOBS)
def test_restart_after_uncommitted_batch_matches_single_batch(
    strained, send, tmp_path, name
):
    stations = make_df(strained, STATIONS_SCHEMA, [("A", "Alpha", "SOLAR", 10.0)])
    morning_rows = [
        *make_feed("A", at("07:00"), "5 5 5 5 6"),
        *make_feed("A", at("07:00"), "1 2 - 3", METER),
    ]
    duplicate_row = make_reading("A", at("08:00"), 6.0, received_at=at("09:00"))
    evening_rows = [
        duplicate_row,
        *make_feed("A", at("17:00"), "7 8"),
        *make_feed("A", at("22:00"), "0"),
    ]
    all_readings = make_df(strained, READINGS_SCHEMA, morning_rows + evening_rows)
    expected = replay.replay(
        JOBS[name](stations, str(tmp_path / "whole")), all_readings, 1
    ).collect()

    make_job = partial(JOBS[name], stations, str(tmp_path / "job"))
    send(make_job(), morning_rows)
    # Simulate a crash after a batch writes its output: no commit and no follow-up batch to evict state.
    strained.conf.set(NO_DATA_BATCHES_SETTING, "false")
    try:
        send(make_job(), evening_rows)
    finally:
        strained.conf.unset(NO_DATA_BATCHES_SETTING)
    for commits_dir in tmp_path.glob("job/checkpoints/*/commits"):
        for commit_file in commits_dir.glob(f"*{max(commits_dir.glob('[0-9]')).name}*"):
            commit_file.unlink()
    send(job := make_job(), inbox.END_OF_INPUT)
    assert expected
    assert_rows(job.results(), expected)


def test_peak_state_size_does_not_grow_with_history_length(
    spark, tmp_path, monkeypatch
):
    state_row_counts = []

    def drain_and_record_state_size(job, stream):
        for progress in drain(job, stream)[0].recentProgress:
            (state_operator,) = progress.stateOperators
            state_row_counts.append(
                state_operator.numRowsTotal + state_operator.numRowsRemoved
            )

    monkeypatch.setattr(replay, "drain", drain_and_record_state_size)
    readings = make_df(
        spark, READINGS_SCHEMA, make_feed("A", at("00:00"), "1 - - - " * 24 * 10)
    )
    assert (
        replay.replay(UnpairedStream(spark, str(tmp_path)), readings, 1).count() == 240
    )
    # One two-day batch, the nine timestamps within the watermark, and the final heartbeat.
    assert max(state_row_counts) == 2 * 24 + 9 + 1


def test_default_session_uses_one_state_store_per_core_and_leaves_config_unset(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    stations = make_df(session, STATIONS_SCHEMA, [("A", "Alpha", "SOLAR", 10.0)])
    rows = [
        make_reading("A", at("08:00"), 10.0),
        make_reading("A", at("08:00"), 5.0, METER),
    ]
    job = DiscrepancyStream(stations, str(tmp_path))
    assert replay.replay(job, make_df(session, READINGS_SCHEMA, rows), 1).count() == 3

    state_store_dirs = list(tmp_path.glob("checkpoints/table/state/0/[0-9]*"))
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def test_more_readings_in_same_time_range_do_not_increase_batch_count(
    spark, tmp_path, monkeypatch
):
    batches = []
    monkeypatch.setattr(replay, "drain", lambda job, stream: batches.append(stream))
    copies = spark.range(300_000 * spark.sparkContext.defaultParallelism)
    readings = copies.crossJoin(
        make_df(spark, READINGS_SCHEMA, [make_reading("A", at("08:00"), 1.0)])
    )
    received_at = F.col("ts") + F.make_dt_interval(secs=F.col("id") % 60)
    job = LandingStream(spark, str(tmp_path))
    replay.replay(job, readings.withColumn("received_at", received_at).drop("id"), 1)
    assert len(batches) == 1


def test_landing_retains_deduplication_state_only_within_max_delay(
    strained, send, tmp_path
):
    job = LandingStream(strained, str(tmp_path / "job"))
    boundary_row = make_reading("A", at("08:00"), 2.0, received_at=at("12:00"))
    send(job, [make_reading("A", at("07:59"), 1.0), boundary_row])
    assert_rows(job.state.read(), [("A", SCADA, at("08:00"), 2.0)])

    send(job, [make_reading("A", at("08:00"), 2.0, received_at=at("12:00"))])
    assert_rows(
        job.results(), [("A", SCADA, at("07:59"), 1.0), ("A", SCADA, at("08:00"), 2.0)]
    )


def test_discrepancy_stream_keeps_one_state_row_per_station_hour(
    strained, send, tmp_path
):
    stations = make_df(strained, STATIONS_SCHEMA, [("A", "Alpha", "SOLAR", 10.0)])
    job = DiscrepancyStream(stations, str(tmp_path / "job"))
    rows = [
        *make_feed("A", at("08:00"), "10 8+12 10 10"),
        *make_feed("A", at("08:00"), "8 7 - 4", METER),
    ]
    (query,) = send(job, rows)
    assert query.lastProgress.stateOperators[-1].numRowsTotal == 1

    send(job, inbox.END_OF_INPUT)
    assert_rows(job.results().select("diff_pct", "num_pairs"), [(30.0, 3)] * 3)


def test_unpaired_timestamps_at_15_minute_intervals_share_state_row(
    strained, send, tmp_path
):
    job = UnpairedStream(strained, str(tmp_path / "job"))
    rows = [
        *make_feed("A", at("08:00"), "1 1 1 -"),
        *make_feed("A", at("08:00"), "1 - 1 1", METER),
    ]
    (query,) = send(job, [*rows, make_reading("A", at("08:15:00.000001"), 1.0, METER)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2

    send(job, inbox.END_OF_INPUT)
    expected = [
        (at("08:15"), METER),
        (at("08:15:00.000001"), SCADA),
        (at("08:45"), SCADA),
    ]
    assert_rows(job.results().select("ts", "missing_source"), expected)


def test_replay_prunes_columns_unused_by_job(spark, stations, tmp_path, monkeypatch):
    def record_batch_columns(_, source, target):
        batch_columns.append(spark.read.parquet(source).columns)

    batch_columns = []
    monkeypatch.setattr(replay.files, "move", record_batch_columns)
    monkeypatch.setattr(replay, "drain", lambda job, stream: None)
    readings = make_df(spark, READINGS_SCHEMA, [make_reading("A", at("08:00"), 1.0)])
    for job in (
        StuckRunStream(stations, str(tmp_path)),
        LandingStream(spark, str(tmp_path)),
    ):
        replay.replay(job, readings, 1)
    assert batch_columns == [[*readings.columns[:5], "received_at"], readings.columns]
