"""Entry points that replay stored readings through each streaming job in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.periods import DEFAULT_RUNS, HourlyRuns
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.sources.tables import Tables, get_history_session, load_telemetry
from feedwarden.storage.workspace import new_scratch_path
from feedwarden.streaming.landing import LandingStream
from feedwarden.streaming.replay import replay
from feedwarden.streaming.sessions import SessionStream
from feedwarden.streaming.silence import SilenceStream
from feedwarden.streaming.sources_compared import DiscrepancyStream, UnpairedStream
from feedwarden.streaming.stuck_runs import StuckRunStream


def stream_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source discrepancy alerts over three-hour windows with a one-hour slide."""
    readings, stations = load_telemetry(spark, data_dir)
    return replay(
        DiscrepancyStream(stations, new_scratch_path(spark, "discrepancy")), readings
    )


def stream_unpaired_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamps the discrepancy check skips because one source has no timely reading."""
    job = UnpairedStream(spark, new_scratch_path(spark, "unpaired"))
    return replay(job, Tables(spark, data_dir).readings())


def stream_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of stuck values across micro-batches, tolerating out-of-order readings."""
    spark = get_history_session(spark, data_dir)
    readings, stations = load_telemetry(spark, data_dir)
    return replay(
        StuckRunStream(stations, new_scratch_path(spark, "stuck-runs")), readings
    )


def stream_gaps(
    spark: SparkSession, data_dir: str, runs: HourlyRuns = DEFAULT_RUNS
) -> DataFrame:
    """Return silence notifications based on the readings received as of each hourly run."""
    spark = get_history_session(spark, data_dir)
    tables = Tables(spark, data_dir)
    policy = Ladder.from_table(tables.escalation_levels())
    job = SilenceStream(
        tables.stations(), new_scratch_path(spark, "silence"), policy, runs
    )
    return replay(job, tables.readings())


def stream_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table: timely readings with duplicates removed and corrections kept."""
    spark = get_history_session(spark, data_dir)
    job = LandingStream(spark, new_scratch_path(spark, "landing"))
    return replay(job, Tables(spark, data_dir).readings())


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uptime sessions: the periods in which each feed reported at least hourly."""
    spark = get_history_session(spark, data_dir)
    job = SessionStream(spark, new_scratch_path(spark, "sessions"))
    return replay(job, Tables(spark, data_dir).readings())
