"""Predict the technician's inspection verdict for a feed-day."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.joins import join_large
from feedwarden.plans.models.feed_days import FEED_DAY_KEY
from feedwarden.plans.models.training import classify, build_feature_vector
from feedwarden.schemas import SCADA
from feedwarden.storage.workspace import materialize


def predict_verdicts(
    signals: DataFrame, inspections: DataFrame, cutoff: date
) -> DataFrame:
    """Train on verdicts for days before `cutoff` and predict those on or after it.

    `signals` is the output of `compute_daily_signals`. A day without readings has no signals,
    which itself indicates a full dropout. Predictions are null if there are no earlier verdicts.
    """
    signal_cols = [name for name in signals.columns if name not in FEED_DAY_KEY]
    is_scada = (F.col("source_tag") == SCADA).cast("double")
    dataset = materialize(
        join_large(
            inspections, signals, FEED_DAY_KEY, "left", spread_by="inspection_id"
        ).select(
            "inspection_id",
            *FEED_DAY_KEY,
            F.col("verdict").alias("label"),
            build_feature_vector([*signal_cols, is_scada]),
        )
    )
    is_train = F.col("reading_date") < cutoff
    train_df = dataset.where(is_train & F.col("label").isNotNull())
    estimator = RandomForestClassifier(
        numTrees=30, maxDepth=8, minInstancesPerNode=2, seed=0
    )
    predictions = classify(
        estimator, train_df, ["inspection_id"], dataset.where(~is_train).drop("label")
    )

    top_prediction = F.array_max(
        F.transform(
            F.map_entries("beliefs"),
            lambda entry: F.struct(
                entry["value"].alias("p"), entry["key"].alias("verdict")
            ),
        )
    )
    return predictions.select(
        "inspection_id",
        *FEED_DAY_KEY,
        top_prediction["verdict"].alias("predicted_verdict"),
        F.round(top_prediction["p"], 9).alias("confidence"),
    )
