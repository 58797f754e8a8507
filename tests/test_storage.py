"""Tests for failure recovery and idempotent writes in the storage layer."""

from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedwarden.concurrency import run_concurrently
from feedwarden.operators.readings import filter_scan_window
from feedwarden.operators.sizes import fits_broadcast
from feedwarden.periods import HourlyRuns
from feedwarden.plans.contacts.book import ContactStore
from feedwarden.plans.ingest.load import load_readings
from feedwarden.plans.ingest.merge import MergedReadingsTable
from feedwarden.schemas import CONTACT_EDITS_SCHEMA, CONTACTS_SCHEMA, READINGS_SCHEMA
from feedwarden.storage import files
from feedwarden.storage.parquet import append_missing, overwrite_hours
from feedwarden.storage.snapshots import SnapshotTable, list_superseded_versions
from feedwarden.storage.workspace import (
    materialize,
    get_shared_folder,
    temporary_stages,
)
from tests.builders import at, make_df, make_reading
from tests.comparison import assert_rows


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_only_temporary_stages_are_cleaned_up(spark):
    persistent_path, *_ = materialize(spark.range(3)).inputFiles()
    with temporary_stages():
        ((temporary_path, *_),) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert files.exists(spark, persistent_path) and not files.exists(
        spark, temporary_path
    )


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.OwnedFolder(spark, str(tmp_path))


def test_cluster_without_checkpoint_dir_raises_error():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_failed_update_leaves_previous_snapshot_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(5).where(F.assert_true(F.col("id") < 4).isNull()))
    assert_rows(table.read(), [(0,), (1,)])
    table.replace(table.read().where("id > 0"))
    assert_rows(table.read(), [(1,)])


def test_snapshot_cleanup_only_removes_versions_written_by_same_instance(
    spark, tmp_path
):
    SnapshotTable(spark, str(tmp_path), "id BIGINT").replace(spark.range(1))
    reopened_table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    for _ in range(3):
        reopened_table.replace(reopened_table.read())
    assert files.list_partition_values(spark, str(tmp_path), "version") == [
        "1",
        "3",
        "4",
    ]
    assert list_superseded_versions(spark, str(tmp_path)) == [f"{tmp_path}/version=1"]


def test_append_missing_skips_existing_keys(spark, tmp_path):
    path = str(tmp_path / "log")
    rows = [("a", None), ("a", 1), ("b", 1)]
    append_missing(
        make_df(spark, "key STRING, part INT", rows[:2]), path, ["key", "part"]
    )
    append_missing(make_df(spark, "key STRING, part INT", rows), path, ["key", "part"])
    assert_rows(spark.read.parquet(path), rows)


def test_backfill_overwrites_only_hours_in_range(spark, tmp_path):
    def make_ts(day, hour):
        return datetime(2024, 1, day, hour)

    def backfill(start, end, alerts):
        alerts_df = make_df(spark, "as_of TIMESTAMP_NTZ, note STRING", alerts)
        return overwrite_hours(
            alerts_df, str(tmp_path / "alerts"), HourlyRuns(start, end)
        )

    old_rows = [(make_ts(day, hour), "old") for day in (1, 2, 3, 4) for hour in (5, 20)]
    backfill(make_ts(1, 0), make_ts(4, 23), old_rows)
    new_rows = [(make_ts(1, 21), "new")]
    assert_rows(backfill(make_ts(1, 12), make_ts(3, 12), new_rows), new_rows)
    stored_df = spark.read.parquet(str(tmp_path / "alerts")).drop("as_of_date")
    assert_rows(stored_df, [old_rows[0], *new_rows, *old_rows[5:]])


def test_merge_is_idempotent_across_failures_and_retries(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    evening = at("23:45")
    morning = at("08:00", "2024-01-31")
    earlier = at("12:00", "2024-01-29")
    first_batch = make_df(
        spark,
        READINGS_SCHEMA,
        [make_reading("A", earlier, 7.0), make_reading("A", evening, 1.0)],
    )
    late_rows = [
        make_reading("A", evening, 4.0, received_at=morning),
        make_reading("A", morning, 2.0),
    ]
    second_batch = make_df(spark, READINGS_SCHEMA, late_rows)

    table = MergedReadingsTable(spark, str(tmp_path))
    table.merge(first_batch)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "create_text", fail)
        table.merge(second_batch)
    assert table.read().count() == 2

    for batch in (second_batch, first_batch, second_batch):
        MergedReadingsTable(spark, str(tmp_path)).merge(batch)
    assert_rows(
        table.read().select("ts", "num_readings", "mean_power", "latest_power"),
        [(earlier, 1, 7.0, 7.0), (evening, 2, 2.5, 4.0), (morning, 1, 2.0, 2.0)],
    )


def test_merge_upserts_late_readings_into_table_too_large_to_broadcast(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    timestamps = [at("00:00") + timedelta(seconds=second) for second in range(3000)]
    table = MergedReadingsTable(session, str(tmp_path))
    table.merge(
        make_df(
            session,
            READINGS_SCHEMA,
            [make_reading("A", ts, 1.0) for ts in timestamps[1:]],
        )
    )
    assert not fits_broadcast(table.read())

    table.merge(
        make_df(
            session,
            READINGS_SCHEMA,
            [make_reading("A", ts, 3.0) for ts in timestamps[:2]],
        )
    )
    expected = [
        (timestamps[0], 1, 3.0),
        (timestamps[1], 2, 2.0),
        *((ts, 1, 1.0) for ts in timestamps[2:]),
    ]
    assert_rows(table.read().select("ts", "num_readings", "mean_power"), expected)
    assert spark.read.parquet(str(tmp_path / "version=2" / "instants")).count() == 2


def test_cumulative_and_overlapping_batches_match_single_batch(spark, tmp_path):
    morning, afternoon = at("09:00"), at("15:00")
    rows = [
        make_reading("A", morning, 1.0),
        make_reading("A", afternoon, 5.0),
        make_reading("A", morning, 3.0),
    ]
    table = MergedReadingsTable(spark, str(tmp_path), max_parts=2)
    for batch in (rows[:1] * 2, rows[:2], rows[1:]):
        table.merge(make_df(spark, READINGS_SCHEMA, batch))
    assert_rows(
        table.read().select("ts", "num_readings", "mean_power", "latest_power"),
        [(morning, 2, 2.0, 3.0), (afternoon, 1, 5.0, 5.0)],
    )
    assert sum("/instants/" in folder for folder in table.live_folders()) == 1


def test_reload_overwrites_previous_load_and_scans_prune_date_partitions(
    spark, tmp_path
):
    daily_rows = [
        make_reading("A", at("09:00", f"2024-01-{day}"), 1.0) for day in (28, 29, 30)
    ]
    null_station_row = make_reading(None, at("09:00"), 1.0)
    load_readings(
        make_df(spark, READINGS_SCHEMA, [*daily_rows, null_station_row]), str(tmp_path)
    )
    loaded_df = load_readings(
        make_df(spark, READINGS_SCHEMA, [*daily_rows[1:], null_station_row]),
        str(tmp_path),
    )
    assert_rows(
        loaded_df.groupBy("outcome").count(), [("accepted", 2), ("no_station", 1)]
    )

    stored_df = spark.read.parquet(str(tmp_path / "accepted_readings"))
    for path in (tmp_path / "accepted_readings" / "reading_date=2024-01-29").glob(
        "*.parquet"
    ):
        path.write_text("deliberately corrupted for the test")
    assert filter_scan_window(stored_df, at("12:00")).count() == 1


def test_out_of_order_add_does_not_restore_removed_contact(spark, tmp_path):
    # The email address is synthetic test data.
    contact = ("SS1", 1, "desk@x.example")
    store = ContactStore(spark, str(tmp_path))
    store.apply_edits(
        make_df(spark, CONTACT_EDITS_SCHEMA, [(1, at("10:00"), "remove", *contact)])
    )
    store.apply_edits(
        make_df(spark, CONTACT_EDITS_SCHEMA, [(2, at("09:00"), "add", *contact)])
    )
    store.add_sheet(make_df(spark, CONTACTS_SCHEMA, [contact]))
    assert store.read().isEmpty()
