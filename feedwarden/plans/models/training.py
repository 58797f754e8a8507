"""Deterministic training helpers: the same training data always produces the same model."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXAMPLES_PER_PARTITION = 200_000


def build_feature_vector(feature_cols: Sequence[Column | str]) -> Column:
    """Assemble the `features` vector column, filling nulls with 0.

    Values are rounded because the last digits of a distributed sum vary from run to run.
    """
    rounded = (F.rint(F.coalesce(col, F.lit(0.0)) * 1e6) / 1e6 for col in feature_cols)
    return array_to_vector(F.array(*rounded)).alias("features")


def fit_deterministically(
    estimator: Estimator, train_df: DataFrame, key: Sequence[str]
) -> Model:
    """Partition and sort by unique `key`, then fit, since seeded sampling depends on row order."""
    num_partitions = max(1, math.ceil(train_df.count() / _EXAMPLES_PER_PARTITION))
    sorted_df = (
        train_df.repartition(num_partitions, *key).sortWithinPartitions(*key).persist()
    )
    try:
        return estimator.fit(sorted_df)
    finally:
        sorted_df.unpersist()


def classify(
    estimator: Estimator,
    train_df: DataFrame,
    key: Sequence[str],
    inference_df: DataFrame,
) -> DataFrame:
    """Train on the string `label` column of `train_df` and add `beliefs` to `inference_df`.

    Both need a `features` column. `beliefs` maps each training label to its probability. With
    fewer than two labels, training is skipped and the only label, if any, gets probability 1.
    """
    labels = sorted(row.label for row in train_df.select("label").distinct().collect())
    label_array = F.lit(labels).cast("array<string>")
    if len(labels) < 2:
        ones = F.array_repeat(F.lit(1.0), len(labels))
        return inference_df.withColumn("beliefs", F.map_from_arrays(label_array, ones))
    indexed_df = train_df.withColumn(
        "label", F.array_position(label_array, F.col("label")) - 1.0
    )
    predictions = fit_deterministically(estimator, indexed_df, key).transform(
        inference_df
    )
    probabilities = F.map_from_arrays(
        label_array, vector_to_array(F.col("probability"))
    )
    return predictions.select(*inference_df.columns, probabilities.alias("beliefs"))
