"""The hourly production job: ingest new readings, run all three checks, write their messages.

The output directory holds `readings/`, a date-partitioned copy of the input, and `completed/`, one
marker per completed run, alongside the checks' reports, outboxes and state. Runs after the first
are incremental, reading only newly arrived data and the dates in the scan window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.concurrency import run_concurrently
from feedwarden.functions.clock import instant
from feedwarden.periods import COPY_DELAY, format_run_folder
from feedwarden.plans.discrepancy.job import run_source_check
from feedwarden.plans.ingest.store import ReadingStore
from feedwarden.plans.notifications.attachments import read_summary
from feedwarden.plans.notifications.reports import (
    REPEAT_CHECK,
    SOURCE_CHECK,
    read_run_messages,
)
from feedwarden.plans.repeats.job import run_repeat_check
from feedwarden.plans.silence.job import SilenceCheck
from feedwarden.schemas import SERIES_KEY, STATION
from feedwarden.sources.readings import ReadingSource
from feedwarden.sources.tables import Tables
from feedwarden.storage import files
from feedwarden.storage.parquet import create_empty_df
from feedwarden.storage.workspace import temporary_stages

FINDINGS_SCHEMA = """
    as_of TIMESTAMP_NTZ, check_name STRING, substation_id STRING, source_tag STRING,
    diff_pct DOUBLE, num_repeats BIGINT, last_data_ts TIMESTAMP_NTZ, gap_level BIGINT,
    recipients ARRAY<STRING>
"""


@dataclass(frozen=True)
class MonitoringCycle:
    """Hourly job over `source` readings and the other `tables`. Runs must be chronological."""

    tables: Tables
    source: ReadingSource
    output: str
    recipients: Sequence[str] = ()
    """Recipients of the source and repeat checks' messages."""

    def run(self, as_of: datetime) -> DataFrame:
        """Check the data received by `as_of + COPY_DELAY` and return the run's `findings`.

        An interrupted run is resumed, and a completed run is not reprocessed.
        """
        spark = self.tables.spark
        marker_path = f"{self.output}/completed/{format_run_folder(as_of)}"
        if not files.exists(spark, marker_path):
            with temporary_stages():
                self._check(as_of)
            files.create_text(spark, marker_path, "")
        return self.findings(as_of)

    def findings(self, as_of: datetime) -> DataFrame:
        """Return one row per finding, read from the published output of the run at `as_of`."""
        spark = self.tables.spark
        silence_alerts = (
            self._silence_check().outbox().where(F.col("notified_at") == instant(as_of))
        )
        findings_by_check = {
            "silence": silence_alerts.select(
                STATION, "last_data_ts", "gap_level", "recipients"
            )
        }
        for message in (
            read_run_messages(spark, self.output, as_of).drop("findings").collect()
        ):
            summary = read_summary(spark, message)
            if message.check == SOURCE_CHECK:
                findings_by_check["discrepancy"] = summary.select(STATION, "diff_pct")
            if message.check == REPEAT_CHECK:
                max_repeats = F.max("num_repeats").alias("num_repeats")
                findings_by_check["repeat"] = summary.groupBy(*SERIES_KEY).agg(
                    max_repeats
                )

        findings = create_empty_df(spark, FINDINGS_SCHEMA)
        for check_name, df in findings_by_check.items():
            tagged_df = df.withColumns(
                {"as_of": instant(as_of), "check_name": F.lit(check_name)}
            )
            findings = findings.unionByName(tagged_df, allowMissingColumns=True)
        return findings

    def _check(self, as_of: datetime) -> None:
        store = self._store()
        silence_check = self._silence_check()
        store.top_up(self.source, as_of + COPY_DELAY)
        is_before_run = F.col("notified_at") < instant(as_of)
        silence_check.log().start_from(self.tables.status_log().where(is_before_run))
        inputs = store.readings(as_of), self.tables.stations(), as_of, self.output
        run_concurrently(
            self.tables.spark,
            lambda: run_source_check(*inputs, recipients=self.recipients),
            lambda: run_repeat_check(*inputs, recipients=self.recipients),
            lambda: silence_check.run(as_of),
        )

    def _store(self) -> ReadingStore:
        return ReadingStore(self.tables.spark, f"{self.output}/readings")

    def _silence_check(self) -> SilenceCheck:
        return SilenceCheck(self.tables, self.output, source=self._store())
