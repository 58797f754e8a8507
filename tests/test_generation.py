"""Test the validated power series against hand-computed values and peer search against brute force."""

from collections import defaultdict

import pytest

from feedwarden.plans.generation.duckdb_sql import ALL_PEER_DISTANCES
from feedwarden.plans.generation.peers import PeerSearchConfig
from feedwarden.plans.generation.queries import (
    peer_stations,
    validated_generation_series,
)
from feedwarden.schemas import METER
from tests.builders import QUARTER_HOUR, at, make_feed, write_tables
from tests.comparison import assert_rows, fetch_sql_rows

# Per slot: SCADA and meter inputs, then the expected power, origin, disputed flag and rejected reading count.
SLOT_CASES = [
    ("-", "-", None, "missing", False, 0),
    ("11+11.1", "9.4", 11.0, "scada", True, 1),
    ("-0.6", "2", 2.0, "meter", False, 1),
    ("7+7", "-", 3.0, "interpolated", False, 2),
    ("7", "nan", 4.0, "interpolated", False, 1),
    ("7", "-", 5.0, "interpolated", False, 1),
    ("6", "5.2", 6.0, "scada", False, 0),
    *[("null", "-", None, "missing", False, 0)] * 4,
    ("0+0+0+0", "-", 0.0, "scada", False, 0),
]


def test_series_rejects_invalid_readings_falls_back_to_meter_and_interpolates(
    spark, tmp_path
):
    start = at("08:00")
    output_dir = str(tmp_path / "output")
    scada, meter = (
        " ".join(case[source_index] for case in SLOT_CASES) for source_index in (0, 1)
    )
    data_dir = write_tables(
        tmp_path / "data",
        readings=make_feed("A", start, scada)
        + make_feed("A", start, meter, METER)
        + make_feed("?", start, "1"),
        stations=[("A", None, "WIND", 10.0)],
    )
    end = start + (len(SLOT_CASES) - 1) * QUARTER_HOUR
    for _ in range(2):
        series_df = validated_generation_series(spark, data_dir, start, end, output_dir)
    assert_rows(
        series_df,
        [
            ("A", start + i * QUARTER_HOUR, *case[2:])
            for i, case in enumerate(SLOT_CASES)
        ],
    )
    reason_counts_df = (
        spark.read.parquet(f"{output_dir}/rejected_readings").groupBy("reason").count()
    )
    assert_rows(reason_counts_df, [("impossible", 2), ("stuck", 4)])


@pytest.mark.parametrize(
    "search", [PeerSearchConfig(), PeerSearchConfig(neighbourhood=16)]
)
def test_peer_search_returns_exact_distances_and_near_optimal_peers(
    spark, larger_sample_dir, search
):
    exact_metrics = defaultdict(dict)
    distances = defaultdict(list)
    for station, peer, *metrics in fetch_sql_rows(
        larger_sample_dir, ALL_PEER_DISTANCES
    ):
        exact_metrics[station][peer] = metrics
    peers = (
        peer_stations(spark, larger_sample_dir, search=search)
        .orderBy("position")
        .collect()
    )
    for station, peer, rank, *metrics in peers:
        assert metrics == pytest.approx(exact_metrics[station][peer])
        distances[station].append(metrics[0])
        assert rank == len(distances[station]) and distances[station] == sorted(
            distances[station]
        )

    nearest = {
        station: sorted(exact_metrics[station].values())[:5]
        for station in exact_metrics
    }
    is_near_optimal = [
        sum(distances[s]) <= 1.1 * sum(distance for distance, _ in nearest[s])
        for s in exact_metrics
    ]
    assert len(peers) == 5 * len(exact_metrics) and sum(is_near_optimal) >= 0.9 * len(
        exact_metrics
    )


def test_empty_fleet_has_no_peers(spark, empty_dir):
    assert peer_stations(spark, empty_dir).isEmpty()
