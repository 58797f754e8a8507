"""Entry points for running silence check jobs on a directory of input tables.

Stateful jobs store their state under `output`, which defaults to a new scratch directory.
"""

import math
from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.batches import split_into_time_batches
from feedwarden.periods import (
    DEFAULT_AS_OF,
    DEFAULT_PAST_RUNS,
    DEFAULT_RUNS,
    HourlyRuns,
    format_run_folder,
    resolve_run_time,
)
from feedwarden.plans.silence import check, outages, replay
from feedwarden.plans.silence.job import SilenceCheck
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.plans.silence.status import PublishedStatus, StatusLog, with_notified_at
from feedwarden.schemas import STATION
from feedwarden.sources.tables import Tables
from feedwarden.storage.workspace import materialize, new_scratch_path


def _load_escalation_policy(tables: Tables) -> Ladder:
    return Ladder.from_table(tables.escalation_levels())


def _load_station_levels(tables: Tables, as_of: datetime) -> DataFrame:
    return check.compute_station_levels(
        tables.readings(), tables.stations(), _load_escalation_policy(tables), as_of
    )


def _init_status_log(tables: Tables, output: str | None) -> StatusLog:
    log = StatusLog(
        tables.spark,
        f"{output or new_scratch_path(tables.spark, 'silence')}/status_log",
    )
    log.start_from(tables.status_log())
    return log


def gap_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    station_ids: Collection[str] | None = None,
    max_messages: int | None = None,
    dev_mode: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Send and log alerts for stations whose data gap has reached a new level."""
    as_of = resolve_run_time(as_of, DEFAULT_AS_OF, output)
    job = SilenceCheck(
        Tables(spark, data_dir), output or new_scratch_path(spark, "silence")
    )
    return job.run(as_of, station_ids, max_messages, dev_mode)


def gap_check_dry_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    station_ids: Collection[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Show which of the listed stations a run would notify, without writing anything."""
    job = SilenceCheck(
        Tables(spark, data_dir), output or new_scratch_path(spark, "silence")
    )
    return job.board(as_of, station_ids)


def gap_alerts_capped(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    max_messages: int = 5,
    num_runs: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Process an alert backlog in capped runs, each resuming from the saved status log."""
    as_of = resolve_run_time(as_of, DEFAULT_AS_OF, output)
    tables = Tables(spark, data_dir)
    levels = materialize(_load_station_levels(tables, as_of))
    log = _init_status_log(tables, output)
    run_results = []
    for run_number in range(1, num_runs + 1):
        sent = check.rank_by_urgency(
            check.filter_due_alerts(levels, log.read()), max_messages
        )
        log.save(with_notified_at(sent, as_of))
        run_results.append(sent.select(F.lit(run_number).alias("run_number"), "*"))
    return reduce(DataFrame.unionByName, run_results)


def gap_levels(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last data timestamp and gap level of every station, including healthy ones."""
    tables = Tables(spark, data_dir)
    last_seen = check.get_last_data_ts(
        tables.readings(), tables.stations().select(STATION, "substation_name")
    )
    return check.with_gap_levels(last_seen, _load_escalation_policy(tables), as_of)


def status_save(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    num_runs: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Append the due notifications to the status log and return it. Reruns are idempotent."""
    as_of = resolve_run_time(as_of, DEFAULT_AS_OF, output)
    tables = Tables(spark, data_dir)
    levels = materialize(_load_station_levels(tables, as_of))
    log = _init_status_log(tables, output)
    for _ in range(num_runs):
        log.save(with_notified_at(check.filter_due_alerts(levels, log.read()), as_of))
    return log.read()


def status_publish(
    spark: SparkSession, data_dir: str, num_batches: int = 3, output: str | None = None
) -> DataFrame:
    """Build the table of each station's latest status by upserting the log batch by batch."""
    status_table = PublishedStatus(
        spark, f"{output or new_scratch_path(spark, 'silence')}/status"
    )
    log = Tables(spark, data_dir).status_log()
    for batch in split_into_time_batches(log, "notified_at", num_batches):
        status_table.upsert(batch)
    return status_table.read()


def recipient_digest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write one digest per recipient to an outbox, listing all their stations with due alerts."""
    as_of = resolve_run_time(as_of, DEFAULT_AS_OF, output)
    tables = Tables(spark, data_dir)
    due_alerts = check.filter_due_alerts(
        _load_station_levels(tables, as_of), tables.status_log()
    )
    digests = check.build_digests(due_alerts, tables.contacts())
    path = f"{output or new_scratch_path(spark, 'silence')}/digest_outbox/{format_run_folder(as_of)}"
    digests.write.mode("overwrite").parquet(path)
    return spark.read.schema(digests.schema).parquet(path)


def recipient_digest_pages(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    page_size: int = 100,
) -> DataFrame:
    """Paginate each recipient's digest, so control room messages do not grow with the fleet."""
    tables = Tables(spark, data_dir)
    due_alerts = check.filter_due_alerts(
        _load_station_levels(tables, as_of), tables.status_log()
    )
    return check.build_digests(due_alerts, tables.contacts(), page_size)


def silent_feeds(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find stale feeds, which the station-level check misses while another source still reports."""
    return check.find_stale_feeds(Tables(spark, data_dir).readings(), as_of)


def gap_hourly_replay(
    spark: SparkSession, data_dir: str, runs: HourlyRuns = DEFAULT_RUNS
) -> DataFrame:
    """Return the notifications that hourly runs would have sent over a past period."""
    tables = Tables(spark, data_dir)
    return replay.hourly_notifications(
        tables.readings(), tables.stations(), _load_escalation_policy(tables), runs
    )


def missed_notifications(
    spark: SparkSession, data_dir: str, runs: HourlyRuns = DEFAULT_PAST_RUNS
) -> DataFrame:
    """Return notifications expected from past hourly runs but missing from the status log."""
    tables = Tables(spark, data_dir)
    expected = replay.compute_expected_notifications(
        tables.readings(), tables.stations(), _load_escalation_policy(tables), runs
    )
    return replay.find_unsent_notifications(expected, tables.status_log())


def gap_capped_replay(
    spark: SparkSession,
    data_dir: str,
    runs: HourlyRuns = DEFAULT_RUNS,
    stations_per_message: int = 50,
) -> DataFrame:
    """Replay hourly runs, capping each at one message per `stations_per_message` stations."""
    tables = Tables(spark, data_dir)
    stations = tables.stations()
    max_messages = math.ceil(stations.count() / stations_per_message)
    return replay.hourly_notifications(
        tables.readings(), stations, _load_escalation_policy(tables), runs, max_messages
    )


def outage_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each station's past and ongoing outages, with the level that they reached."""
    tables = Tables(spark, data_dir)
    return outages.find_outages(
        tables.readings(), _load_escalation_policy(tables), as_of
    )


def shared_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations with repeated simultaneous outages, which suggest a shared data link."""
    return outages.find_outage_groups(Tables(spark, data_dir).readings())


def notification_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from first notification to recovery for each notified outage."""
    tables = Tables(spark, data_dir)
    return outages.compute_recovery_times(tables.status_log(), tables.readings())
