"""End-to-end job for the repeated-value check, from input tables to published report."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from feedwarden.concurrency import run_concurrently
from feedwarden.operators.readings import filter_scan_window
from feedwarden.plans.notifications.reports import REPEAT_CHECK, Report, publish
from feedwarden.plans.repeats import check
from feedwarden.plans.repeats.rules import HOURLY_RULE, RepeatRule
from feedwarden.schemas import SERIES_KEY, SERIES_ORDER
from feedwarden.storage.workspace import materialize

# Display name used in message subjects.
CHECK_NAME = "REPEATED TIMESTAMPS"


@dataclass(frozen=True)
class RepeatCheckResult:
    """The results of one check run, materialized so that they are cheap to reuse."""

    as_of: datetime
    stations: DataFrame
    scanned: DataFrame
    run_rows: DataFrame
    """The readings in runs that meet the minimum length."""
    reported: DataFrame
    """One row per series that is reported as stuck, with its labels."""

    def context(self) -> DataFrame:
        """Return all scanned readings for the reported series."""
        return check.get_series_readings(self.scanned, self.reported)

    def evidence(self) -> DataFrame:
        """Return the `context` readings with run columns and station names."""
        return check.build_run_evidence(self.context(), self.run_rows, self.stations)

    def run_lengths(self) -> DataFrame:
        """Return the unranked summary of distinct run lengths per reported series."""
        return check.run_lengths(self.context(), self.run_rows, self.reported)

    def report(self) -> Report:
        """Build the `Report` for `publish`. Its time span includes suppressed runs."""
        return Report(
            check=REPEAT_CHECK,
            check_name=CHECK_NAME,
            as_of=self.as_of,
            summary=check.rank_run_lengths(self.run_lengths()),
            charts=check.build_series_charts(self.context(), self.reported),
            titles=self.reported,
            spanned=self.run_rows,
        )


def find_repeats(
    readings: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    rule: RepeatRule = HOURLY_RULE,
    until: datetime | None = None,
) -> RepeatCheckResult:
    """Apply `rule` to the scan window for `as_of`. Set `until` to replay a past check run.

    Raises `InvalidRunError` if any run of repeated values is inconsistent.
    """
    window_df = filter_scan_window(readings, as_of, until)
    scanned_readings = materialize(
        window_df.select(*SERIES_KEY, *SERIES_ORDER, "attribute_1")
    )
    run_rows = materialize(check.find_run_rows(scanned_readings, stations, [rule]))
    stuck_series = check.with_labels(
        check.filter_unsuppressed(check.build_series_findings(run_rows)), stations
    )
    reported_series, _ = run_concurrently(
        readings.sparkSession,
        lambda: materialize(stuck_series),
        lambda: check.validate_run_rows(run_rows),
    )
    return RepeatCheckResult(
        as_of, stations, scanned_readings, run_rows, reported_series
    )


def run_repeat_check(
    readings: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    output: str,
    rule: RepeatRule = HOURLY_RULE,
    recipients: Sequence[str] = (),
    until: datetime | None = None,
) -> DataFrame:
    """Run the check, publish its summary, charts and message, and return the summary."""
    report = find_repeats(readings, stations, as_of, rule, until).report()
    publish(report, output, recipients)
    return report.summary
