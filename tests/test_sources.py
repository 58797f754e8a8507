"""Tests for reading from Parquet, CSV, yearly tables and a database."""

import math
import uuid
from datetime import datetime, timedelta

import pytest

from feedwarden.plans.contacts.sheet import load_sheet
from feedwarden.plans.discrepancy.job import compare_sources
from feedwarden.schemas import (
    ESCALATION_LEVELS_SCHEMA,
    READINGS_SCHEMA,
    STATIONS_SCHEMA,
)
from feedwarden.sources.csv_files import read_csv, write_csv
from feedwarden.sources.tables import MAX_SETTINGS_ROWS, Tables, collect_settings
from feedwarden.sources.yearly import read_yearly, write_yearly
from tests.builders import make_df, make_reading
from tests.comparison import assert_rows

NEW_YEAR_RUN = datetime(2025, 1, 1, 2)

# The first reading is a microsecond before the `NEW_YEAR_RUN` scan window; the last is after the run.
NEW_YEAR_READINGS = [
    make_reading(
        station, NEW_YEAR_RUN + timedelta(hours=hours, microseconds=micros), 1.5
    )
    for station, hours, micros in [
        ("SS1", -4, -1),
        ("SS1", -4, 0),
        ("SS1 ", -3.5, 0),
        (None, -2, -1),
        ("SSx", -2, 0),
        ("SS1", 0, 0),
        ("SS1", 0.5, 123_456),
    ]
]


def test_missing_column_raises_error(spark, tmp_path):
    make_df(spark, READINGS_SCHEMA, []).drop("source_tag").write.parquet(
        str(tmp_path / "readings.parquet")
    )
    with pytest.raises(ValueError, match="source_tag"):
        Tables(spark, str(tmp_path), checked=True).readings()


def test_duplicates_do_not_count_toward_settings_row_limit(spark):
    assert collect_settings(
        spark.range(MAX_SETTINGS_ROWS + 1).selectExpr("id % 2")
    ) == [(0,), (1,)]


def test_small_settings_table_is_collected_in_one_spark_job(spark, sample_dir):
    sc = spark.sparkContext
    levels = Tables(spark, sample_dir).escalation_levels()
    sc.setLocalProperty("spark.jobGroup.id", "settings")
    try:
        assert len(collect_settings(levels)) == 4
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup("settings")) == 1


def test_csv_round_trip_preserves_values(strained, tmp_path):
    # Synthetic names that cover CSV edge cases.
    names = [
        *(
            None,
            "",
            " ",
            "  padded ",
            "a,b",
            '"',
            '""',
            'say "hi"',
            "back\\",
            '\\"',
            "\\N",
            "null",
        ),
        *(
            "two\nlines",
            "cr\rlf\r\nmixed\n",
            "\r",
            "# not a comment",
            "tab\t",
            "変電所 🔆",
            "x" * 9000,
        ),
    ]
    numbers = [None, 0.1 + 0.2, -0.0, 1e-300, 2.5e17, math.nan, math.inf]
    ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [(name, numbers[i % len(numbers)], ts, name) for i, name in enumerate(names)]
    schema = "first STRING, value DOUBLE, ts TIMESTAMP_NTZ, last STRING"
    write_csv(make_df(strained, schema, rows), str(tmp_path / "out"))
    assert_rows(read_csv(strained, str(tmp_path / "out"), schema), rows)


def test_spreadsheet_export_is_split_into_valid_and_rejected_contacts(spark, tmp_path):
    # Synthetic CSV with the byte order mark and CRLF line endings that spreadsheet programs write.
    lines = [
        "substation_id,gap_level,email",
        " ss1,1, Desk@x.example ",
        "SS1,first,desk@x.example",
    ]
    lines.append('SS1,1,"a@x.example,\nb@x.example"')
    (tmp_path / "sheet.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    stations = make_df(spark, STATIONS_SCHEMA, [("SS1", None, None, None)])
    levels = make_df(spark, ESCALATION_LEVELS_SCHEMA, [(1, 60)])

    validation_df = load_sheet(
        str(tmp_path / "sheet.csv"), stations, levels, str(tmp_path)
    )
    assert_rows(Tables(spark, str(tmp_path)).contacts(), [("SS1", 1, "desk@x.example")])
    rejected_df = read_csv(
        spark, str(tmp_path / "rejected_contacts"), validation_df.schema
    )
    assert_rows(rejected_df.select("outcome"), [("unknown_level",), ("bad_email",)])


def test_read_yearly_prunes_years_outside_scan_window(spark, tmp_path):
    yearly_dir = str(tmp_path / "years")
    rows = [make_reading("SS1", datetime(2022, 6, 1), 1.0), *NEW_YEAR_READINGS]
    write_yearly(make_df(spark, READINGS_SCHEMA, rows), yearly_dir)

    scanned_df = read_yearly(spark, yearly_dir, NEW_YEAR_RUN)
    assert_rows(scanned_df.drop("table_year"), NEW_YEAR_READINGS[1:])
    assert not any("table_year=2022" in path for path in scanned_df.inputFiles())
    year_without_table = datetime(2023, 6, 1)
    assert read_yearly(
        spark, yearly_dir, year_without_table, until=year_without_table
    ).isEmpty()
