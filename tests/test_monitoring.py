"""Tests for the hourly production job and the rule backtest, using hand-computed cases."""

import pytest

from feedwarden.periods import HourlyRuns
from feedwarden.plans.monitoring.cycle import MonitoringCycle
from feedwarden.plans.monitoring.queries import rule_backtest
from feedwarden.plans.silence.status import StatusLog
from feedwarden.schemas import METER, SCADA
from feedwarden.sources.readings import ParquetReadings
from feedwarden.sources.tables import Tables
from tests.builders import at, make_feed, make_reading, write_tables
from tests.comparison import assert_rows


def test_incremental_runs_include_late_data_skip_old_files_and_resume(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("stopped")

    old_ts = at("08:00", "2024-01-20")
    late_row_ts = at("08:00", "2024-01-21")
    data_dir = write_tables(
        tmp_path / "data",
        readings=[
            make_reading("quiet", old_ts, 1.0),
            make_reading("quiet", late_row_ts, 1.0, received_at=at("10:05")),
            *make_feed("stuck", at("08:30"), "8 8 8 8 8"),
            make_reading("stuck", at("08:30"), 4.0, METER, received_at=at("09:05")),
            make_reading("stuck", at("08:30"), 12.0, METER, received_at=at("09:06")),
        ],
        stations=[("quiet", None, None, None), ("stuck", "Stuck", "SOLAR", 10.0)],
        escalation_levels=[(1, 60)],
        status_log=[("quiet", 1, old_ts, at("09:00"))],
    )
    source = ParquetReadings(spark, f"{data_dir}/readings.parquet")
    job = MonitoringCycle(Tables(spark, data_dir), source, str(tmp_path / "output"))
    expected_first_run = [
        (at("09:00"), "discrepancy", "stuck", None, 50.0, None, None, None, None),
        (at("09:00"), "silence", "quiet", None, None, None, old_ts, 1, []),
    ]
    assert_rows(job.run(at("09:00")), expected_first_run)

    (old_file,) = tmp_path.glob("output/readings/*/*/date=2024-01-20/*.parquet")
    old_file.write_text("deliberately corrupted for the test")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StatusLog, "save", fail)
        job.run(at("10:00"))
    expected_second_run = [
        (at("10:00"), "repeat", "stuck", SCADA, None, 5, None, None, None),
        (at("10:00"), "silence", "quiet", None, None, None, late_row_ts, 1, []),
    ]
    assert_rows(job.run(at("10:00")), expected_second_run)
    assert_rows(job.run(at("09:00")), expected_first_run)


def test_backtest_scores_rules_against_inspection_verdicts(spark, tmp_path):
    start, day = at("08:00"), at("08:00").date()
    verdicts = [
        *[("A", "frozen"), ("A", "healthy"), ("A", "miscalibrated")],
        *[("B", "healthy"), ("unseen", "frozen"), ("pending", None)],
    ]
    data_dir = write_tables(
        tmp_path,
        readings=make_feed("A", start, "8 8 8 8")
        + make_feed("A", start, "6 6", METER)
        + make_feed("B", start, "1 1 2 3")
        + make_feed("pending", start, "1 1 1 1"),
        stations=[("A", "Alpha", "SOLAR", 10.0)],
        feed_inspections=[
            (i, station, SCADA, day, verdict)
            for i, (station, verdict) in enumerate(verdicts)
        ],
        diff_rules=[(25.0, 3, "median"), (26.0, 3, "max"), (1.0, 3, "unknown")],
        repeat_rules=[(4, 4), (2, 2), (2, 2), (1, 4)],
    )
    assert_rows(
        rule_backtest(spark, data_dir, HourlyRuns(at("01:00"), at("23:00"))),
        [
            ("discrepancy", 25.0, 3, "median", None, None, 1, 0, 0, 1.0, 1.0),
            ("discrepancy", 26.0, 3, "max", None, None, 0, 0, 1, None, 0.0),
            ("repeat", None, None, None, 4, 4, 1, 0, 1, 1.0, 0.5),
            ("repeat", None, None, None, 2, 2, 1, 1, 1, 0.5, 0.5),
        ],
    )
