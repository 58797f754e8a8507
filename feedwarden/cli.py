"""The command line for running the checks, for example from an hourly scheduler."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.aggregates import AGGREGATES
from feedwarden.periods import COPY_DELAY
from feedwarden.plans.contacts.book import ContactStore, current_contacts
from feedwarden.plans.contacts.sheet import load_sheet
from feedwarden.plans.discrepancy import rules as source_rules
from feedwarden.plans.discrepancy.job import run_ad_hoc_report, run_source_check
from feedwarden.plans.monitoring.cycle import MonitoringCycle
from feedwarden.plans.repeats import rules as repeat_rules
from feedwarden.plans.repeats.job import run_repeat_check
from feedwarden.plans.silence.job import SilenceCheck
from feedwarden.session import build_session
from feedwarden.sources.csv_files import write_csv
from feedwarden.sources.database import Database
from feedwarden.sources.readings import ParquetReadings, ReadingSource
from feedwarden.sources.tables import Tables
from feedwarden.storage.workspace import temporary_stages

_PREVIEW_ROWS = 20


def _create_reading_source(tables: Tables, args: argparse.Namespace) -> ReadingSource:
    if args.database:
        return Database(tables.spark, **json.loads(args.database.read_text("utf-8")))
    return ParquetReadings(
        tables.spark, args.readings or f"{tables.folder}/readings.parquet"
    )


def _run_sources_command(tables: Tables, args: argparse.Namespace) -> DataFrame:
    rules = source_rules.build_rule_grid(args.threshold_pct, args.hours, args.aggregate)
    run_job = run_ad_hoc_report if args.evidence else run_source_check
    readings = _create_reading_source(tables, args).readings(args.as_of, args.until)
    stations = tables.stations()
    return run_job(
        readings, stations, args.as_of, args.output, rules, args.recipients, args.until
    )


def _run_repeats_command(tables: Tables, args: argparse.Namespace) -> DataFrame:
    rule = repeat_rules.RepeatRule(args.hours, args.min_repeats)
    readings = _create_reading_source(tables, args).readings(args.as_of, args.until)
    stations = tables.stations()
    return run_repeat_check(
        readings, stations, args.as_of, args.output, rule, args.recipients, args.until
    )


def _run_silence_command(tables: Tables, args: argparse.Namespace) -> DataFrame:
    check = SilenceCheck(
        tables, args.output, source=_create_reading_source(tables, args)
    )
    return check.run(args.as_of, args.stations, args.max_messages, args.dev_mode)


def _run_cycle_command(tables: Tables, args: argparse.Namespace) -> DataFrame:
    job = MonitoringCycle(
        tables, _create_reading_source(tables, args), args.output, args.recipients
    )
    return job.run(args.as_of)


def _run_edits_command(tables: Tables, args: argparse.Namespace) -> DataFrame:
    ContactStore.under(tables.spark, args.output).apply_edits(tables.contact_edits())
    return current_contacts(tables, args.output)


def _run_contacts_command(tables: Tables, args: argparse.Namespace) -> DataFrame:
    return load_sheet(
        args.sheet, tables.stations(), tables.escalation_levels(), args.output
    )


def _build_time_parser(
    path_parser: argparse.ArgumentParser, default_as_of: datetime
) -> argparse.ArgumentParser:
    time_parser = argparse.ArgumentParser(add_help=False, parents=[path_parser])
    time_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=default_as_of,
        help="local time of the run (default: %(default)s)",
    )
    source_group = time_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--readings", help="a plain or dated table, or a folder of yearly tables"
    )
    source_group.add_argument(
        "--database", type=Path, help="JSON with url, properties, readings_table"
    )
    return time_parser


def _build_parser() -> argparse.ArgumentParser:
    path_parser = argparse.ArgumentParser(add_help=False)
    path_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    path_parser.add_argument(
        "--output", required=True, help="folder for reports and state"
    )
    path_parser.add_argument(
        "--result", help="a new folder that gets the whole result as CSV"
    )

    now = datetime.now().replace(second=0, microsecond=0)
    time_parser = _build_time_parser(path_parser, now)
    report_parser = argparse.ArgumentParser(add_help=False, parents=[time_parser])
    report_parser.add_argument(
        "--until", type=datetime.fromisoformat, help="ignore later readings"
    )
    report_parser.add_argument(
        "--recipients", nargs="+", default=[], help="stored with the message"
    )

    parser = argparse.ArgumentParser(prog="feedwarden", description=__doc__)
    commands = parser.add_subparsers(required=True)

    rule = source_rules.HOURLY_RULE
    sources = commands.add_parser(
        "sources", parents=[report_parser], help="compare the two sources"
    )
    sources.add_argument(
        "--threshold-pct", type=float, nargs="+", default=[rule.threshold_pct]
    )
    sources.add_argument("--hours", type=int, nargs="+", default=[rule.last_n_hours])
    sources.add_argument(
        "--aggregate", nargs="+", choices=AGGREGATES, default=[rule.diff_func]
    )
    sources.add_argument(
        "--evidence", action="store_true", help="also export the paired readings"
    )
    sources.set_defaults(run=_run_sources_command)

    hours, min_repeats = repeat_rules.HOURLY_RULE
    repeats = commands.add_parser(
        "repeats", parents=[report_parser], help="find stuck feeds"
    )
    repeats.add_argument("--hours", type=int, default=hours)
    repeats.add_argument("--min-repeats", type=int, default=min_repeats)
    repeats.set_defaults(run=_run_repeats_command)

    silence = commands.add_parser(
        "silence", parents=[time_parser], help="notify silent stations"
    )
    silence.add_argument("--stations", nargs="+", help="check only these ids")
    silence.add_argument(
        "--max-messages", type=int, help="leave the rest for the next run"
    )
    silence.add_argument(
        "--dev-mode", action="store_true", help="record and send nothing"
    )
    silence.set_defaults(run=_run_silence_command)

    # The cycle persists ingested readings permanently, so its snapshot time must not be in the future.
    hourly_parser = _build_time_parser(
        path_parser, (now - COPY_DELAY).replace(minute=0)
    )
    cycle = commands.add_parser(
        "cycle", parents=[hourly_parser], help="run all three on new arrivals"
    )
    cycle.add_argument(
        "--recipients", nargs="+", default=[], help="stored with the messages"
    )
    cycle.set_defaults(run=_run_cycle_command)

    edits = commands.add_parser(
        "edits", parents=[path_parser], help="apply the contact edits"
    )
    edits.set_defaults(run=_run_edits_command)

    contacts = commands.add_parser(
        "contacts", parents=[path_parser], help="load the contact sheet"
    )
    contacts.add_argument("--sheet", required=True, help="the sheet's CSV export")
    contacts.set_defaults(run=_run_contacts_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in `argv` and print a preview of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    with temporary_stages():
        result = args.run(Tables(build_session(), args.data, checked=True), args)
        result = result.orderBy(result.columns[0])
        result.show(_PREVIEW_ROWS, truncate=False)
        if args.result:
            array_cols = [
                name for name, dtype in result.dtypes if dtype.startswith("array")
            ]
            write_csv(
                result.withColumns({name: F.to_json(name) for name in array_cols}),
                args.result,
            )
        elif (row_count := result.count()) > _PREVIEW_ROWS:
            print(
                f"There are {row_count} rows in all; --result writes every one of them."
            )
