"""Streaming sessionization of each feed's readings into continuous reporting periods."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.clock import floor_div, instant, to_micros
from feedwarden.operators.readings import filter_usable_readings
from feedwarden.schemas import SERIES_KEY
from feedwarden.storage.workspace import materialize
from feedwarden.streaming import inbox
from feedwarden.streaming.jobs import TableStateJob

# Maximum gap between consecutive readings in the same session.
SESSION_GAP = timedelta(hours=1)


class SessionStream(TableStateJob):
    """Emits each session once no on-time reading can extend it. Open sessions are kept in state.

    Readings in the same `SESSION_GAP`-wide time bucket always share a session, so they are
    pre-aggregated before the shuffle. Spark's session windows would not do this for a hot key.
    """

    result_schema = state_schema = """
        substation_id STRING, source_tag STRING, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ,
        num_readings BIGINT
    """

    def advance(
        self,
        state: DataFrame,
        batch: DataFrame,
        previous_time: datetime | None,
        now: datetime,
    ) -> tuple[DataFrame, DataFrame]:
        bucket = floor_div(
            to_micros(F.col("ts")), SESSION_GAP // timedelta(microseconds=1)
        )
        partial_sessions = (
            filter_usable_readings(batch.where(inbox.is_timely()))
            .groupBy(*SERIES_KEY, bucket.alias("bucket"))
            .agg(
                F.min("ts").alias("start_ts"),
                F.max("ts").alias("end_ts"),
                F.count("*").alias("num_readings"),
            )
            .drop("bucket")
        )
        sessions = materialize(_merge_sessions(state.unionByName(partial_sessions)))
        is_closed = F.col("end_ts") < instant(now - inbox.MAX_DELAY - SESSION_GAP)
        return sessions.where(is_closed), sessions.where(~is_closed)


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions of the same series that overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("start_ts")
    max_prev_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "follows_pause", F.col("start_ts") > max_prev_end + F.lit(SESSION_GAP)
        )
        .withColumn("session", F.count_if("follows_pause").over(window))
        .groupBy(*SERIES_KEY, "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("num_readings").alias("num_readings"),
        )
        .drop("session")
    )
