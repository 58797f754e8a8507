import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedwarden.functions import clock, power, text
from feedwarden.periods import HourlyRuns
from tests.builders import at, make_df
from tests.comparison import assert_rows


def test_round_power_rounds_binary_value_half_to_even(spark):
    cases = [
        (1.015, 1.01),
        (0.125, 0.12),
        (0.375, 0.38),
        (math.nan, None),
        (-math.inf, None),
    ]
    df = make_df(spark, "value DOUBLE", [(value,) for value, _ in cases])
    assert_rows(df.select("value", power.round_power(F.col("value"))), cases)


def test_pct_diff_is_rounded_signed_and_null_on_division_by_zero(spark):
    cases = [
        (100.0, 85.4, 15.0),
        (100.0, 85.5, 14.0),
        (0.0, 0.01, 100_000.0),
        (-1.0, 1.0, -200.0),
        (-1e-5, 1.0, None),
    ]
    df = make_df(spark, "scada DOUBLE, meter DOUBLE", [case[:2] for case in cases])
    assert_rows(df.select("*", power.pct_diff(F.col("scada"), F.col("meter"))), cases)


def test_is_solar_night_has_inclusive_bounds_and_is_false_for_unknown_types(spark):
    cases = [
        ("SOLAR", at("06:30"), True),
        ("SOLAR", at("06:30:00.000001"), False),
        ("SOLAR", at("17:44:59.999999"), False),
        ("SOLAR", at("17:45"), True),
        ("SOLAR", None, False),
        ("Solar", at("01:00"), False),
        (None, at("01:00"), False),
    ]
    df = make_df(spark, "kind STRING, ts TIMESTAMP_NTZ", [case[:2] for case in cases])
    assert_rows(df.select("*", power.is_solar_night(F.col("kind"), F.col("ts"))), cases)


def test_timestamps_in_session_timezone_dst_gap_are_not_shifted(strained):
    dst_gap_time = datetime(2024, 3, 10, 2, 44, 59, 999_999)
    ts = clock.instant(dst_gap_time)
    result_df = strained.range(1).select(
        clock.slot_start(clock.to_slot_index(ts)),
        clock.hour_index_to_timestamp(clock.ceil_hour_index(ts)),
        clock.minutes_between(ts, clock.instant(dst_gap_time + timedelta(hours=2))),
        text.format_time(ts),
        text.format_axis_label(ts),
    )
    expected_hour = datetime(2024, 3, 10, 3)
    expected_slot = datetime(2024, 3, 10, 2, 30)
    assert_rows(
        result_df,
        [(expected_slot, expected_hour, 120, "02:44", "Timestamp on March 10")],
    )


def test_pre_epoch_slots_are_floored_and_minutes_truncate_toward_zero(spark):
    ts = clock.instant(datetime(1969, 12, 31, 23, 58, 30))
    result_df = spark.range(1).select(
        clock.to_slot_index(ts), clock.minutes_between(clock.instant(clock.EPOCH), ts)
    )
    assert_rows(result_df, [(-1, -1)])


def test_title_formats_large_percentages_without_scientific_notation(spark):
    title = text.format_discrepancy_title(
        F.lit("SS1"), F.lit("50% Park"), F.lit(2.5e7), F.lit(["max"])
    )
    assert_rows(spark.range(1).select(title), [("SS1 50% Park 25000000.0% [max]",)])


def test_rejects_timezone_aware_datetimes_and_invalid_hourly_ranges(spark):
    with pytest.raises(ValueError, match="without a zone"):
        clock.instant(datetime(2024, 1, 1, tzinfo=UTC))
    with pytest.raises(ValueError, match="full hour"):
        HourlyRuns(at("01:00"), at("02:30"))
    with pytest.raises(ValueError, match="after the last"):
        HourlyRuns(at("03:00"), at("02:00"))
