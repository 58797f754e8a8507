"""End-to-end silence check job, from input tables to persisted status.

The job writes these tables under the output directory::

    silence_check/outbox/       one message per notification, for a mailer to send
    silence_check/status_log/   the job's own copy of the status log
    silence_check/status/       each notified station's current status
    silence_check/last_seen/    each station's latest timestamps, for incremental reads

The outbox is the source of truth for sent notifications. The log and status tables are updated
from it afterwards, so a run that fails at any point is safe to retry.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.concurrency import run_concurrently
from feedwarden.operators.readings import filter_by_station_ids, filter_received_between
from feedwarden.plans.contacts.book import current_contacts
from feedwarden.plans.silence import check
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.plans.silence.status import (
    LOG_COLUMNS,
    LastSeenTable,
    PublishedStatus,
    StatusLog,
    with_notified_at,
)
from feedwarden.schemas import STATION
from feedwarden.sources.readings import ReadingSource
from feedwarden.sources.tables import Tables
from feedwarden.storage.parquet import read_or_empty
from feedwarden.storage.workspace import materialize

OUTBOX_SCHEMA = """
    position BIGINT, substation_id STRING, last_data_ts TIMESTAMP_NTZ, gap_minutes BIGINT,
    gap_level BIGINT, recipients ARRAY<STRING>, notified_at TIMESTAMP_NTZ, subject STRING
"""
SUBJECT_TEMPLATE = "DATA ALERTS: NO DATA FROM %s (level %d)"


@dataclass(frozen=True)
class SilenceCheck:
    """Silence check over one set of input tables, with its state stored under `output`.

    `station_ids` restricts a run to the listed stations; by default, all are checked.
    """

    tables: Tables
    output: str
    read_contacts: Callable[[], DataFrame] | None = None
    """Called on each run in place of `current_contacts`."""
    source: ReadingSource | None = None
    """Optional source of readings, used instead of `tables`."""

    def outbox(self) -> DataFrame:
        """Return all messages written to the outbox so far."""
        return read_or_empty(self.tables.spark, self._path("outbox"), OUTBOX_SCHEMA)

    def log(self) -> StatusLog:
        """Return the job's own copy of the status log."""
        return StatusLog(self.tables.spark, self._path("status_log"))

    def published(self) -> PublishedStatus:
        """Return the published status table."""
        return PublishedStatus(self.tables.spark, self._path("status"))

    def board(
        self, as_of: datetime, station_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Return each checked station's level and `is_due` flag, without writing anything."""
        return self._board(
            self._last_seen().updated(self._arrivals), as_of, station_ids
        )

    def run(
        self,
        as_of: datetime,
        station_ids: Collection[str] | None = None,
        max_messages: int | None = None,
        dev_mode: bool = False,
    ) -> DataFrame:
        """Send the due alerts and return them, ranked by urgency.

        Alerts beyond `max_messages` are not saved, so they are still due on the next run. In
        `dev_mode` the same rows are returned, but nothing is written under `output`.
        """
        if dev_mode:
            station_levels = self.board(as_of, station_ids)
        else:
            station_levels = self._board(
                self._last_seen().update(self._arrivals, as_of), as_of, station_ids
            )
        ranked = check.rank_by_urgency(
            station_levels.where("is_due").drop("is_due"), max_messages
        )
        contacts = (
            self.read_contacts or partial(current_contacts, self.tables, self.output)
        )()
        alerts = materialize(check.with_recipients(ranked, contacts))
        if not dev_mode:
            self._send(with_notified_at(alerts, as_of))
        return alerts

    def _last_seen(self) -> LastSeenTable:
        return LastSeenTable(self.tables.spark, self._path("last_seen"))

    def _arrivals(self, watermark: datetime | None) -> DataFrame:
        if self.source is None:
            return filter_received_between(self.tables.readings(), watermark)
        return self.source.arrivals(watermark)

    def _board(
        self, last_seen: DataFrame, as_of: datetime, station_ids: Collection[str] | None
    ) -> DataFrame:
        stations = filter_by_station_ids(
            self.tables.stations().select(STATION), station_ids
        )
        joined = stations.join(
            last_seen.select(STATION, "last_data_ts"), STATION, "left"
        )
        levels = check.with_gap_levels(
            joined, Ladder.from_table(self.tables.escalation_levels()), as_of
        )
        log = self.log().read() if self.log().is_started() else self.tables.status_log()
        return check.mark_due(
            levels, log.unionByName(self.outbox().select(*LOG_COLUMNS))
        )

    def _send(self, alerts: DataFrame) -> None:
        spark, log = self.tables.spark, self.log()
        messages = alerts.withColumn(
            "subject", F.format_string(SUBJECT_TEMPLATE, STATION, "gap_level")
        )
        run_concurrently(
            spark,
            lambda: messages.write.mode("append").parquet(self._path("outbox")),
            lambda: log.start_from(self.tables.status_log()),
        )
        sent = self.outbox().select(*LOG_COLUMNS)
        status_table = self.published()
        # The imported history is immutable, so only the initial upsert needs to include it.
        updates = sent if status_table.is_started() else log.read().unionByName(sent)
        run_concurrently(
            spark, lambda: log.save(sent), lambda: status_table.upsert(updates)
        )

    def _path(self, name: str) -> str:
        return f"{self.output}/silence_check/{name}"
