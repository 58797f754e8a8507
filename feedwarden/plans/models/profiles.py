"""Cluster station-days by the shape of their power curve."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import reading_date
from feedwarden.functions.power import load_factor
from feedwarden.operators.readings import (
    select_valid_capacities,
    filter_usable_readings,
)
from feedwarden.plans.models.training import build_feature_vector, fit_deterministically
from feedwarden.schemas import SCADA, STATION
from feedwarden.storage.workspace import materialize

STATION_DAY_KEY = (STATION, "reading_date")
HOUR_COLUMNS = tuple(f"hour_{hour:02d}" for hour in range(24))


def build_daily_profiles(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return hourly mean SCADA load factors for station-days with data in all 24 hours."""
    hourly_means = (
        F.max(F.when(F.col("hour") == hour, F.col("mean"))).alias(name)
        for hour, name in enumerate(HOUR_COLUMNS)
    )
    return (
        filter_usable_readings(readings)
        .where(F.col("source_tag") == SCADA)
        .groupBy(STATION, reading_date(), F.hour("ts").alias("hour"))
        .agg(F.avg("attribute_1").alias("mean"))
        .groupBy(*STATION_DAY_KEY)
        .agg(*hourly_means)
        .dropna()
        .join(select_valid_capacities(stations), STATION)
        .select(
            *STATION_DAY_KEY,
            *(load_factor(F.col(h), F.col("capacity")).alias(h) for h in HOUR_COLUMNS),
        )
    )


def cluster_profiles(profiles: DataFrame, max_clusters: int = 6) -> DataFrame:
    """Return each profile's k-means `cluster_id` and its `distance` from the cluster centroid."""
    dataset = materialize(profiles).select("*", build_feature_vector(HOUR_COLUMNS))
    if dataset.isEmpty():
        clustered = dataset.withColumn("cluster_id", F.lit(0))
    else:
        estimator = KMeans(
            k=max_clusters, maxIter=40, tol=2e-3, seed=0, predictionCol="cluster_id"
        )
        clustered = fit_deterministically(
            estimator, dataset, STATION_DAY_KEY
        ).transform(dataset)

    # Recompute the centroids, as the model's centres lag its assignments by one iteration.
    centroid = F.struct(*(F.avg(hour).alias(hour) for hour in HOUR_COLUMNS)).alias(
        "centre"
    )
    centroids = F.broadcast(clustered.groupBy("cluster_id").agg(centroid))
    distance = F.sqrt(
        sum(F.pow(F.col(hour) - F.col("centre")[hour], 2) for hour in HOUR_COLUMNS)
    )
    return clustered.join(centroids, "cluster_id").select(
        *STATION_DAY_KEY, "cluster_id", distance.alias("distance")
    )
