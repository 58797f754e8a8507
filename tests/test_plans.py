"""Tests for physical plan properties that keep the jobs fast on large tables."""

import re

import pytest

from feedwarden.operators.joins import join_lookup
from feedwarden.plans.audits import queries as audits
from feedwarden.plans.calibration import queries as calibration
from feedwarden.plans.discrepancy import queries as discrepancy
from feedwarden.plans.discrepancy.history import build_wide_table
from feedwarden.plans.ingest import queries as ingest
from feedwarden.plans.repeats import queries as repeats
from feedwarden.plans.silence import queries as silence
from feedwarden.sources.tables import load_telemetry
from tests.comparison import get_physical_plan


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        audits.fleet_availability_rollup,
        audits.station_quality_scorecard,
        calibration.nearest_source_pairing,
        discrepancy.discrepancy_sweep,
        discrepancy.late_data_alert_changes,
        repeats.runs_per_rule,
        silence.gap_hourly_replay,
    ],
)
def test_checks_avoid_python_udfs_and_cross_joins(strained, odd_dir, query):
    operators = " ".join(
        parse_plan_operators(get_physical_plan(query(strained, odd_dir)))
    )
    assert "Scan" in operators
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", operators)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(discrepancy.stations_per_rule(spark, sample_dir))
    assert "GreaterThanOrEqual(ts,2025-01-03T06:00)" in plan
    assert "EqualTo(energy_type,SOLAR)" in plan
    assert "attribute_2" not in plan and "received_at" not in plan


def test_stations_are_broadcast_only_below_size_threshold(spark, strained, sample_dir):
    operators = parse_plan_operators(
        get_physical_plan(ingest.enrich_readings(spark, sample_dir))
    )
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators

    salted_plan = get_physical_plan(ingest.enrich_readings(strained, sample_dir))
    assert "Broadcast" not in salted_plan and "_salt" in salted_plan


def test_wide_table_scans_inputs_once_and_does_not_shuffle_station_names(
    spark, sample_dir
):
    plan = get_physical_plan(build_wide_table(*load_telemetry(spark, sample_dir)))
    assert (
        parse_plan_operators(plan).count("Scan")
        == parse_plan_operators(plan).count("Exchange")
        == 2
    )
    assert not re.search(r"\) Exchange\nInput .*substation_name", plan)


def test_lookup_gets_one_salt_per_partition_when_small_relative_to_facts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "500")
    for lookup_size, num_salts in ((100, 500), (10_000, 100)):
        joined = join_lookup(
            session.range(10**6), session.range(lookup_size), ["id"], "left", "id"
        )
        assert re.search(
            rf"pmod\(xxhash64\(.*\), {num_salts}\)", get_physical_plan(joined)
        )
