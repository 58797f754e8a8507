"""Classify stations as solar from their time-of-day generation profile."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.text import normalize_code
from feedwarden.operators.readings import filter_usable_readings
from feedwarden.plans.models.training import classify, build_feature_vector
from feedwarden.schemas import SOLAR, STATION
from feedwarden.storage.workspace import materialize

_HOURS_PER_PERIOD = 3
_NUM_PERIODS = 24 // _HOURS_PER_PERIOD

# Activity threshold, set above a station's standby consumption.
_ACTIVE_MW = 0.25

# Stations with these ID suffixes are held out of training for model evaluation.
_HOLDOUT_ID_SUFFIXES = ("0", "5")


def build_time_of_day_features(readings: DataFrame) -> DataFrame:
    """Build each station's `features`: activity rate and output strength per period of the day.

    Strength is log-scaled and normalised per station, making it robust to station size, wrong
    units, flipped signs and error codes.
    """
    magnitude = F.abs("attribute_1")
    period_stats = (
        filter_usable_readings(readings)
        .groupBy(STATION, F.floor(F.hour("ts") / _HOURS_PER_PERIOD).alias("period"))
        .agg(
            F.avg((magnitude > _ACTIVE_MW).cast("double")).alias("activity"),
            F.avg(F.log1p(magnitude)).alias("strength"),
        )
    )
    feature_cols = []
    for period in range(_NUM_PERIODS):
        activity, strength = (
            F.coalesce(
                F.max(F.when(F.col("period") == period, F.col(name))), F.avg(name)
            )
            for name in ("activity", "strength")
        )
        feature_cols += [activity, F.try_divide(strength, F.max("strength"))]
    return period_stats.groupBy(STATION).agg(build_feature_vector(feature_cols))


def predict_solar_probabilities(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each reporting station's `split` and predicted probability of being solar."""
    split = (
        F.when(F.col("energy_type").isNull(), "unknown")
        .when(F.substring(STATION, -1, 1).isin(*_HOLDOUT_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    label = F.when(normalize_code(F.col("energy_type")) == SOLAR, "solar").otherwise(
        "other"
    )
    dataset = materialize(
        build_time_of_day_features(readings)
        .join(stations, STATION, "left")
        .select(STATION, "features", split.alias("split"), label.alias("label"))
    )
    train_df = dataset.where(F.col("split") == "train")
    estimator = LogisticRegression(regParam=0.003, maxIter=25, tol=1e-4)
    p_solar = F.round(
        F.coalesce(F.try_element_at("beliefs", F.lit("solar")), F.lit(0.0)), 9
    )
    return classify(estimator, train_df, [STATION], dataset.drop("label")).select(
        STATION, "split", p_solar.alias("p_solar"), (p_solar >= 0.5).alias("is_solar")
    )
