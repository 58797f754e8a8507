"""Tests that prefilters keep non-matching rows out of shuffles without dropping any matches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators import screens
from feedwarden.plans.audits.deliveries import find_duplicate_readings
from feedwarden.plans.generation import series
from feedwarden.plans.ingest.merge import MergedReadingsTable
from feedwarden.schemas import SCADA, STATIONS_SCHEMA
from tests.builders import at, make_df

NUM_READINGS = 20_000
DAY = timedelta(days=1)


def make_mostly_unique_readings(spark: SparkSession) -> DataFrame:
    """Build readings where only the last duplicates a timestamp, with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ts = f"TIMESTAMP_NTZ '2024-01-30 08:00:00' + make_dt_interval(0, 0, 0, id % {NUM_READINGS - 1})"
    return session.range(NUM_READINGS, numPartitions=2).selectExpr(
        "id AS auto_index",
        "'A' AS substation_id",
        f"'{SCADA}' AS source_tag",
        f"{ts} AS ts",
        "abs(sin(id)) AS attribute_1",
        f"{ts} AS received_at",
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes the application has written so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_undersized_filter_has_no_false_negatives_and_drops_no_rows(spark, monkeypatch):
    monkeypatch.setattr(screens, "_MAX_WORDS", 4)
    splits = screens.split_candidate_matches(
        spark.range(1000), spark.range(0, 1000, 10), ["id"]
    )
    candidate_ids, unmatched_ids = ([row.id for row in df.collect()] for df in splits)
    assert set(candidate_ids) > set(range(0, 1000, 10))
    assert unmatched_ids and sorted(candidate_ids + unmatched_ids) == list(range(1000))


def test_duplicate_audit_shuffles_about_one_hash_per_reading(spark):
    bytes_before = get_shuffle_write_bytes(spark)
    (duplicate,) = find_duplicate_readings(make_mostly_unique_readings(spark)).collect()
    assert duplicate.num_rows == 2 and duplicate.is_conflict
    assert get_shuffle_write_bytes(spark) - bytes_before < 20 * NUM_READINGS


def test_merge_and_read_shuffle_about_one_hash_per_reading(spark, tmp_path):
    readings = make_mostly_unique_readings(spark)
    bytes_before = get_shuffle_write_bytes(spark)
    table = MergedReadingsTable(readings.sparkSession, str(tmp_path))
    table.merge(readings.where("auto_index < 10"))
    table.merge(
        readings.where("auto_index >= 10").withColumn("received_at", readings.ts + DAY)
    )
    counts = [row.num_readings for row in table.read().collect()]
    assert sorted(counts) == [1] * (NUM_READINGS - 2) + [2]
    assert get_shuffle_write_bytes(spark) - bytes_before < 20 * NUM_READINGS


def test_non_stuck_readings_bypass_stuck_readings_join(spark, monkeypatch):
    def broadcast_join(facts, lookup, on, how, spread_by):
        return facts.join(lookup.hint("broadcast"), on, how)

    monkeypatch.setattr(series, "join_lookup", broadcast_join)
    readings = make_mostly_unique_readings(spark)
    stuck_value_expr = F.expr("IF(auto_index BETWEEN 10 AND 13, 5, attribute_1)")
    readings = readings.withColumn("attribute_1", stuck_value_expr)
    stations = make_df(
        readings.sparkSession, STATIONS_SCHEMA, [("A", "Alpha", "WIND", 10.0)]
    )
    flagged = series.flag_invalid_readings(readings, stations, at("00:00"), at("23:00"))
    bytes_before = get_shuffle_write_bytes(spark)
    reasons = [row.reason for row in flagged.collect()]
    assert (reasons.count("stuck"), reasons.count(None)) == (4, NUM_READINGS - 4)
    assert get_shuffle_write_bytes(spark) - bytes_before < NUM_READINGS
