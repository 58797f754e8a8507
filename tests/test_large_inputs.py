"""Test that full-history jobs keep input and shuffle partitions small for a large readings table."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedwarden.operators.sizes import get_conf_bytes, get_shuffle_partitions
from feedwarden.plans.audits import queries as audits
from feedwarden.plans.calibration import queries as calibration
from feedwarden.plans.discrepancy import queries as discrepancy
from feedwarden.plans.generation import queries as generation
from feedwarden.plans.ingest import queries as ingest
from feedwarden.plans.monitoring import queries as monitoring
from feedwarden.session import get_session_for_table
from feedwarden.streaming import queries as streams
from tests.builders import write_tables
from tests.comparison import assert_matches_sql
from tests.odd_fleet import generate_edge_case_tables
from tests.test_queries_match_sql import CASES

HISTORY_QUERIES = [
    streams.stream_readings_dedup,
    streams.stream_gaps,
    discrepancy.late_data_alert_changes,
    streams.stream_repeats,
    audits.duplicate_readings_audit,
    monitoring.rule_backtest,
    ingest.readings_incremental_merge,
    discrepancy.discrepancy_episodes,
    discrepancy.discrepancy_hourly_replay,
    streams.stream_reporting_sessions,
    calibration.clock_shift_detection,
    generation.validated_generation_series,
    audits.discrepancy_causes,
    audits.copied_feeds,
]


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write the edge-case tables, padding readings to 20 MB with a synthetic column that no job reads."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("large"), **generate_edge_case_tables()
    )
    readings = pq.read_table(f"{data_dir}/readings.parquet")
    rng = random.Random(0)
    padding = pa.array(
        rng.randbytes(20 * 2**20 // len(readings)) for _ in range(len(readings))
    )
    pq.write_table(
        readings.append_column("padding", padding), f"{data_dir}/readings.parquet", 200
    )
    return data_dir


@pytest.mark.parametrize("query", HISTORY_QUERIES, ids=lambda query: query.__name__)
def test_large_readings_table_is_processed_in_small_partitions(spark, large_dir, query):
    original_conf = spark.conf.getAll
    result_df = query(spark, large_dir)
    query_session = result_df.sparkSession
    assert (
        get_conf_bytes(query_session, "spark.sql.files.maxPartitionBytes") == 16 * 2**20
    )
    assert (
        get_conf_bytes(query_session, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
        == 8 * 2**20
    )
    assert spark.conf.getAll == original_conf
    reference_sql = next(case.statement for case in CASES if case.query is query)
    assert assert_matches_sql(result_df, large_dir, reference_sql)


def test_shuffle_partitions_scale_with_table_size(strained):
    sessions = [
        get_session_for_table(strained.range(scale * 2**20)) for scale in (1, 100, 1000)
    ]
    assert [get_shuffle_partitions(session) for session in sessions] == [3, 100, 1000]
    assert sessions[-1].conf.get("spark.sql.session.timeZone") == "America/St_Johns"
