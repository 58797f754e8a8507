"""Run the source check end to end, from input tables to published report."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from feedwarden.operators.pairs import build_solar_pairs
from feedwarden.operators.readings import filter_scan_window
from feedwarden.plans.discrepancy import check
from feedwarden.plans.discrepancy.rules import (
    AD_HOC_RULES,
    HOURLY_RULE,
    DiscrepancyRule,
)
from feedwarden.plans.notifications.reports import SOURCE_CHECK, Report, publish
from feedwarden.sources.csv_files import read_csv, write_csv
from feedwarden.storage.workspace import materialize

# The name of this check in message subjects.
CHECK_NAME = "SCADA METER DIFFERENCE"


@dataclass(frozen=True)
class SourceFindings:
    """Scanned pairs and ranked alerts for one run. Both are materialized, so reuse is cheap."""

    as_of: datetime
    pairs: DataFrame
    summary: DataFrame

    def report(self) -> Report:
        """Convert the findings to a `Report` for `publish`."""
        return Report(
            check=SOURCE_CHECK,
            check_name=CHECK_NAME,
            as_of=self.as_of,
            summary=self.summary,
            charts=check.build_alert_charts(self.pairs, self.summary),
            titles=check.build_alert_titles(self.summary),
            spanned=check.filter_alerted_pairs(self.pairs, self.summary),
        )


def compare_sources(
    readings: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    rules: Sequence[DiscrepancyRule] = (HOURLY_RULE,),
    until: datetime | None = None,
) -> SourceFindings:
    """Apply `rules` to the scan window for `as_of`. Set `until` to reproduce a past run."""
    pairs = materialize(
        build_solar_pairs(filter_scan_window(readings, as_of, until), stations)
    )
    summary = check.summarize_alerts(check.find_alerts(pairs, rules), stations)
    return SourceFindings(as_of, pairs, summary)


def run_source_check(
    readings: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    output: str,
    rules: Sequence[DiscrepancyRule] = (HOURLY_RULE,),
    recipients: Sequence[str] = (),
    until: datetime | None = None,
) -> DataFrame:
    """Run the check, publish its summary, charts and message, and return the summary."""
    findings = compare_sources(readings, stations, as_of, rules, until)
    publish(findings.report(), output, recipients)
    return findings.summary


def run_ad_hoc_report(
    readings: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    output: str,
    rules: Sequence[DiscrepancyRule] = AD_HOC_RULES,
    recipients: Sequence[str] = (),
    until: datetime | None = None,
) -> DataFrame:
    """Run an ad hoc check and also export the supporting pairs for every alert.

    Output is stored separately from the hourly check's. Returns the evidence read back from CSV.
    """
    findings = compare_sources(readings, stations, as_of, rules, until)
    report = replace(findings.report(), check="source_check_ad_hoc")
    evidence = check.build_alert_evidence(
        findings.pairs, findings.summary, stations, numbered=True
    )
    path = f"{report.folder(output)}/evidence"
    write_csv(evidence, path, mode="overwrite")
    publish(report, output, recipients)
    return read_csv(readings.sparkSession, path, evidence.schema)
