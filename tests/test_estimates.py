"""Test that the sketch-based reports stay within their error bounds."""

import bisect

from pyspark.sql import functions as F

from feedwarden.functions.clock import instant
from feedwarden.periods import DEFAULT_AS_OF
from feedwarden.plans.audits.duckdb_sql import EXACT_REPORTING_STATIONS
from feedwarden.plans.audits.fleet_counts import estimate_reporting_stations
from feedwarden.plans.audits.queries import approx_reporting_stations
from feedwarden.plans.discrepancy.duckdb_sql import SORTED_DAILY_PERCENTAGES
from feedwarden.plans.discrepancy.history import QUANTILES
from feedwarden.plans.discrepancy.queries import approx_discrepancy_quantiles
from tests.comparison import assert_matches_sql, fetch_sql_rows


def test_approx_quantiles_are_within_rank_error_bound(
    spark, larger_sample_dir, odd_dir
):
    for data_dir in (larger_sample_dir, odd_dir):
        values_by_date = dict(fetch_sql_rows(data_dir, SORTED_DAILY_PERCENTAGES))
        daily_quantiles = approx_discrepancy_quantiles(spark, data_dir).collect()
        assert {row.reading_date: row.num_pairs for row in daily_quantiles} == {
            date: len(values) for date, values in values_by_date.items()
        }
        for row in daily_quantiles:
            values = values_by_date[row.reading_date]
            for name, quantile in QUANTILES.items():
                assert (
                    bisect.bisect_left(values, row[name]) / len(values)
                    <= quantile + 0.001
                )
                assert (
                    bisect.bisect_right(values, row[name]) / len(values)
                    >= quantile - 0.001
                )


def test_station_counts_are_exact_for_small_fleet(strained, odd_dir):
    estimates_df = approx_reporting_stations(strained, odd_dir)
    assert_matches_sql(estimates_df, odd_dir, EXACT_REPORTING_STATIONS)


def test_large_fleet_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    readings_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("substation_id"),
        F.lit("any").alias("source_tag"),
        instant(DEFAULT_AS_OF).alias("ts"),
        F.lit(1.0).alias("attribute_1"),
    )
    estimates, estimates_with_duplicates = (
        {row.approx_stations for row in estimate_reporting_stations(df).collect()}
        for df in (readings_df, readings_df.union(readings_df).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    assert all(abs(estimate - 100_000) < 5_000 for estimate in estimates)
