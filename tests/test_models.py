"""Tests that evaluate the models on held-out data."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedwarden.plans.models import (
    anomalies,
    duckdb_sql,
    energy_types,
    faults,
    infill,
    queries,
)
from feedwarden.plans.models.feed_days import compute_daily_signals
from feedwarden.schemas import METER, SCADA
from feedwarden.sources.tables import Tables, load_telemetry
from feedwarden.storage.workspace import materialize
from tests.comparison import assert_rows, run_sql, fetch_sql_rows


def test_solar_classifier_is_accurate_without_label_leakage(spark, larger_sample_dir):
    readings, stations = load_telemetry(spark, larger_sample_dir)
    is_solar = dict(fetch_sql_rows(larger_sample_dir, duckdb_sql.SOLAR_LABELS))
    predictions = energy_types.predict_solar_probabilities(readings, stations).collect()
    correct = [
        row.is_solar == is_solar[row.substation_id]
        for row in predictions
        if row.split == "test"
    ]
    assert len(correct) >= 20 and np.mean(correct) >= 0.9
    assert {row.split for row in predictions} == {"train", "test", "unknown"}

    is_held_out = (
        F.col("substation_id").rlike("[05]$") & F.col("energy_type").isNotNull()
    )
    relabelled = F.when(is_held_out, "TIDAL").otherwise(F.col("energy_type"))
    rerun = energy_types.predict_solar_probabilities(
        readings, stations.withColumn("energy_type", relabelled)
    )
    assert_rows(rerun, predictions)


def test_fault_classifier_beats_majority_baseline_without_label_leakage(
    spark, larger_sample_dir
):
    signals = materialize(
        compute_daily_signals(*load_telemetry(spark, larger_sample_dir))
    )
    inspections = Tables(spark, larger_sample_dir).feed_inspections()
    cutoff = queries.DEFAULT_CUTOFF
    labelled = [row for row in inspections.collect() if row.verdict]
    ((majority_class, _),) = Counter(
        r.verdict for r in labelled if r.reading_date < cutoff
    ).most_common(1)
    labels = {
        row.inspection_id: row.verdict for row in labelled if row.reading_date >= cutoff
    }

    predictions = faults.predict_verdicts(signals, inspections, cutoff).collect()
    predicted = {row.inspection_id: row.predicted_verdict for row in predictions}
    accuracy = np.mean(
        [
            predicted[inspection_id] == verdict
            for inspection_id, verdict in labels.items()
        ]
    )
    assert (
        accuracy
        >= np.mean([verdict == majority_class for verdict in labels.values()]) + 0.1
    )
    assert all(0 <= row.confidence <= 1 for row in predictions)

    past_verdict = F.when(F.col("reading_date") < cutoff, F.col("verdict"))
    masked = inspections.withColumn("verdict", past_verdict)
    assert_rows(
        faults.predict_verdicts(signals, masked.repartition(3), cutoff), predictions
    )


def test_clusters_are_compact_and_report_distance_to_centroid(spark, larger_sample_dir):
    profiles_by_day = {
        row[:2]: row[2]
        for row in fetch_sql_rows(larger_sample_dir, duckdb_sql.DAILY_PROFILES)
    }
    rows = queries.daily_profile_clusters(spark, larger_sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(profiles_by_day)

    profiles = np.array([profiles_by_day[row[:2]] for row in rows])
    cluster_ids, labels = np.unique(
        [row.cluster_id for row in rows], return_inverse=True
    )
    centroids = np.array(
        [profiles[labels == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert set(cluster_ids) <= set(range(6))
    assert np.allclose(
        assigned_distances, [row.distance for row in rows], rtol=0, atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (assigned_distances**2).sum() <= 0.45 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def score_imputed_gaps(session, data_dir):
    estimates = queries.missing_power_estimates(session, data_dir).toArrow().to_pandas()
    expected = run_sql(data_dir, duckdb_sql.SLOTS_TO_ESTIMATE).to_pandas()
    gaps = pd.merge(estimates, expected, how="outer", validate="one_to_one")
    assert gaps.estimate.between(0, gaps.capacity).all()
    return gaps


def test_imputation_beats_forward_fill_baseline(spark, larger_sample_dir):
    gaps = score_imputed_gaps(spark, larger_sample_dir)
    observed = gaps[gaps.scada.between(0, gaps.capacity)]
    model_error, baseline_error = (
        ((observed[column] - observed.scada).abs() / observed.capacity)
        .clip(upper=1)
        .mean()
        for column in ("estimate", "previous")
    )
    assert len(observed) >= 1000 and model_error <= 0.7 * baseline_error


def test_imputation_covers_all_gaps_without_leaking_held_out_values(spark, odd_dir):
    gaps = score_imputed_gaps(spark, odd_dir)
    readings, stations = load_telemetry(spark, odd_dir)
    is_held_out = (F.hour("ts") % 3 == 0) & F.minute("ts").between(30, 44)
    factor = F.when(is_held_out & (F.col("source_tag") == SCADA), 0.5).otherwise(1)
    perturbed = readings.withColumn("attribute_1", F.col("attribute_1") * factor)
    rerun = infill.impute_missing_power(perturbed, stations).toArrow().to_pandas()
    merged = gaps.merge(rerun, on=["substation_id", "slot_start"], how="outer")
    assert np.allclose(merged.estimate_x, merged.estimate_y, atol=1e-6)


def test_imputation_without_holdout_fills_only_missing_slots(spark, odd_dir):
    estimates = infill.impute_missing_power(
        *load_telemetry(spark, odd_dir), hold_out=False
    )
    assert_rows(estimates.select("kind").distinct(), [("missing",)])


def test_injected_fault_ranks_among_top_anomalies(spark, larger_sample_dir):
    readings, stations = load_telemetry(spark, larger_sample_dir)
    fault_key = ("SS00001", METER, date(2024, 12, 30))
    feed_day = F.struct("substation_id", "source_tag", F.to_date("ts"))
    # Inject a synthetic fault: a meter with reversed polarity for one day.
    sign = F.when(feed_day == F.struct(*map(F.lit, fault_key)), -1).otherwise(1)
    faulty = readings.withColumn("attribute_1", F.col("attribute_1") * sign)
    ranking = sorted(
        anomalies.compute_anomaly_scores(
            compute_daily_signals(faulty, stations), stations
        ).collect()
    )
    assert [row.position for row in ranking] == list(range(1, len(ranking) + 1))
    assert fault_key in [row[1:4] for row in ranking[: len(ranking) // 50]]


@pytest.mark.parametrize(
    ("query", "expected_keys"),
    [
        (queries.energy_type_classifier, duckdb_sql.REPORTING_STATIONS),
        (queries.feed_fault_classifier, duckdb_sql.LATER_INSPECTIONS),
    ],
    ids=["energy types", "faults"],
)
def test_classifiers_predict_every_row_of_dirty_data(
    spark, odd_dir, query, expected_keys
):
    predictions = query(spark, odd_dir).dropna()
    assert_rows(
        predictions.select(predictions.columns[0]),
        fetch_sql_rows(odd_dir, expected_keys),
    )
