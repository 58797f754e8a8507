import json
import uuid

import pytest

from feedwarden.cli import main
from feedwarden.plans.ingest.load import load_readings
from feedwarden.plans.notifications.reports import read_outbox
from feedwarden.plans.silence.job import SilenceCheck
from feedwarden.schemas import METER, READINGS_SCHEMA
from feedwarden.sources.tables import Tables
from feedwarden.sources.yearly import write_yearly
from tests.builders import at, make_feed, make_df, write_tables
from tests.comparison import assert_rows

EIGHT_AM = at("08:00", "2025-01-03")


def run(command: str, data_dir: str, output_dir, *options: str) -> None:
    path_args = ["--data", data_dir, "--output", str(output_dir)]
    main([command, *path_args, "--as-of", "2025-01-03T10:00", *options])


def test_source_and_repeat_checks_share_outbox(spark, odd_dir, tmp_path):
    run("sources", odd_dir, tmp_path, "--aggregate", "median", "max", "--evidence")
    run("repeats", odd_dir, tmp_path, "--min-repeats", "5")
    messages = read_outbox(spark, str(tmp_path)).collect()
    assert sorted(message.check for message in messages) == [
        "repeat_check",
        "source_check_ad_hoc",
    ]
    assert list(tmp_path.glob("source_check_ad_hoc/*/evidence/*.csv"))


def test_silence_dry_run_prints_alerts(spark, odd_dir, tmp_path, capsys):
    run("silence", odd_dir, tmp_path, "--dev-mode", "--stations", "SS00012", "SS00001")
    stdout = capsys.readouterr().out
    assert "SS00012" in stdout and "SS00001" not in stdout
    assert not list(tmp_path.iterdir())


def test_contacts_command_imports_sheet_into_contacts_table(spark, odd_dir, tmp_path):
    # The sheet contains synthetic test data.
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_text("substation_id,gap_level,email\nss00001,1,desk@x.example\n")
    main(
        [
            "contacts",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--sheet",
            str(sheet_path),
        ]
    )
    assert_rows(
        Tables(spark, str(tmp_path)).contacts(), [("SS00001", 1, "desk@x.example")]
    )


def test_dry_run_writes_all_due_alerts_to_result_path(spark, tmp_path):
    stations = [(f"SS{number}", None, None, None) for number in range(30)]
    data_dir = write_tables(
        tmp_path / "data", stations=stations, escalation_levels=[(1, 60)]
    )
    run(
        "silence",
        data_dir,
        tmp_path / "output",
        "--dev-mode",
        "--result",
        str(tmp_path / "due"),
    )
    assert spark.read.csv(str(tmp_path / "due"), header=True).count() == 30
    assert not (tmp_path / "output").exists()


def test_silence_check_uses_imported_and_edited_contacts(spark, tmp_path):
    # The email addresses are synthetic test data.
    edits = [
        ("remove", "left@x.example"),
        ("add", "new@x.example"),
        ("add", "ask the desk"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        stations=[("SS1", None, None, None)],
        escalation_levels=[(1, 60)],
        contacts=[("SS1", 1, "old@x.example")],
        contact_edits=[
            (i, EIGHT_AM, action, "SS1", 1, email)
            for i, (action, email) in enumerate(edits)
        ],
    )
    sheet_path = tmp_path / "sheet.csv"
    output_dir = str(tmp_path / "output")
    sheet_path.write_text(
        "substation_id,gap_level,email\nSS1,1,desk@x.example\nSS1,1,left@x.example\n"
    )
    main(
        [
            "contacts",
            "--data",
            data_dir,
            "--output",
            output_dir,
            "--sheet",
            str(sheet_path),
        ]
    )
    main(["edits", "--data", data_dir, "--output", output_dir])
    run("silence", data_dir, output_dir)
    (message,) = SilenceCheck(Tables(spark, data_dir), output_dir).outbox().collect()
    assert message.recipients == ["desk@x.example", "new@x.example"]


@pytest.mark.parametrize("layout", ["dated", "yearly", "database"])
def test_checks_read_from_each_storage_layout(spark, tmp_path, layout):
    rows = [
        *make_feed("SS1", EIGHT_AM, "8 8 8 8"),
        *make_feed("SS1", EIGHT_AM, "4", METER),
    ]
    readings_df = make_df(spark, READINGS_SCHEMA, rows)
    source_path = tmp_path / "accepted_readings"
    source_args = ["--readings", str(source_path)]
    if layout == "dated":
        load_readings(readings_df, str(tmp_path))
    elif layout == "yearly":
        write_yearly(readings_df, str(source_path))
    else:
        url, source_args[0] = (
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
            "--database",
        )
        readings_df.write.jdbc(url, "readings_2025")
        source_path.write_text(
            json.dumps({"url": url, "readings_table": "readings_{year}"})
        )

    stations = [("SS1", "One", "SOLAR", 10.0)]
    data_dir = write_tables(
        tmp_path / "data", stations=stations, escalation_levels=[(1, 60)]
    )
    for command in ("sources", "silence"):
        run(command, data_dir, tmp_path / "output", *source_args)
    assert read_outbox(spark, str(tmp_path / "output")).first().num_findings == 1
    silence_check = SilenceCheck(Tables(spark, data_dir), str(tmp_path / "output"))
    assert silence_check.outbox().first().gap_minutes == 75
