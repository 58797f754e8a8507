"""Streaming version of the silence (data freshness) check."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import ceil_to_hour
from feedwarden.periods import HourlyRuns
from feedwarden.plans.silence import replay
from feedwarden.plans.silence.check import filter_due_alerts
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.schemas import STATION
from feedwarden.storage.parquet import create_empty_df
from feedwarden.storage.workspace import materialize
from feedwarden.streaming.jobs import TableStateJob


class SilenceStream(TableStateJob):
    """Evaluates each hourly run on the data received by then, once arrival time has passed it.

    The result table is the notification log. The state has one row per station that has reported
    or been notified, with its latest reading time and the last notified outage and level. If all
    feeds stop, only heartbeats advance arrival time, so the inbox should get one at least hourly.
    """

    result_schema = """
        as_of TIMESTAMP_NTZ, substation_id STRING, last_data_ts TIMESTAMP_NTZ, gap_minutes BIGINT,
        gap_level BIGINT
    """
    state_schema = """
        substation_id STRING, last_seen_ts TIMESTAMP_NTZ,
        notified STRUCT<as_of: TIMESTAMP_NTZ, last_data_ts: TIMESTAMP_NTZ, gap_level: BIGINT>
    """

    def __init__(
        self, stations: DataFrame, folder: str, policy: Ladder, runs: HourlyRuns
    ) -> None:
        super().__init__(stations.sparkSession, folder)
        self.stations = stations
        self.ladder = policy
        self.runs = runs

    def advance(
        self,
        state: DataFrame,
        batch: DataFrame,
        previous_time: datetime | None,
        now: datetime,
    ) -> tuple[DataFrame, DataFrame]:
        observations = materialize(
            replay.get_observations(batch, known_from="received_at")
            .groupBy(STATION, "hour")
            .agg(F.max("ts").alias("ts"))
        )
        # More rows may still arrive at exactly `now`, so only earlier hours are complete.
        first_run = max(self.runs.first, ceil_to_hour(previous_time or self.runs.first))
        last_run = min(self.runs.last, ceil_to_hour(now) - timedelta(hours=1))
        if first_run <= last_run:
            alerts = materialize(
                self._notifications(
                    state, observations, HourlyRuns(first_run, last_run)
                )
            )
        else:
            alerts = create_empty_df(self.spark, self.result_schema)

        last_seen = observations.groupBy(STATION).agg(F.max("ts").alias("last_seen_ts"))
        notified = F.struct("as_of", "last_data_ts", "gap_level").alias("notified")
        new_state = (
            state.unionByName(last_seen, allowMissingColumns=True)
            .unionByName(alerts.select(STATION, notified), allowMissingColumns=True)
            .groupBy(STATION)
            .agg(
                F.max("last_seen_ts").alias("last_seen_ts"),
                F.max("notified").alias("notified"),
            )
        )
        return alerts, new_state

    def _notifications(
        self, state: DataFrame, observations: DataFrame, runs: HourlyRuns
    ) -> DataFrame:
        # All data from earlier batches had arrived by the first hour still to be evaluated.
        prior = state.select(
            STATION,
            F.lit(runs.first_hour).alias("hour"),
            F.col("last_seen_ts").alias("ts"),
        )
        intervals = replay.build_last_seen_intervals(
            prior.unionByName(observations), self.stations, runs
        )
        escalations = replay.to_notifications(
            replay.compute_escalations(intervals, self.ladder)
        )
        return filter_due_alerts(escalations, state.select(STATION, "notified.*"))
