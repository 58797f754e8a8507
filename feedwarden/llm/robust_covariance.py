"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the most tightly clustered fraction of a group's vectors,
which makes it robust to outliers. It is initialized from the medians and refined by concentration
steps (Rousseeuw and Van Driessen, 1999): compute all distances, select the nearest, re-estimate.

Each step is one aggregation. Tasks sum the moments of their vectors per group and narrow distance
bin, and the nearest bins are then combined, so no task has to hold all of a group's vectors.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.joins import join_lookup
from feedwarden.storage.workspace import materialize

# `whitening` is the inverse of the covariance's Cholesky factor, in row-major order.
_ESTIMATE_SCHEMA = (
    "group STRING, centre ARRAY<DOUBLE>, whitening ARRAY<DOUBLE>, log_det DOUBLE"
)

_BINS_PER_DOUBLING = 16
_MIN_BIN_DISTANCE = 2.0**-10
_MAX_ITERATIONS = 20
_LOG_DET_TOLERANCE = 0.02
_GROUPS_PER_TASK = 2000

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Approximate the distribution of `cbrt(chi_squared / dof)` (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Approximate the squared distance that covers `probability` of a multivariate normal."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _consistency_factor(fraction: float, dof: int) -> float:
    """Return the ratio of a normal distribution's variance to that of its central `fraction`."""
    if fraction >= 1:
        return 1.0
    scaled_cutoff = chi_squared_quantile(fraction, dof) / (dof + 2)
    return fraction / _wilson_hilferty_distribution(dof + 2).cdf(
        math.cbrt(scaled_cutoff)
    )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `vector` under the estimate in the same row."""
    deviations = [f"(vector[{j}] - centre[{j}])" for j in range(n_dims)]
    whitened = (
        " + ".join(
            f"whitening[{i * n_dims + j}] * {deviations[j]}" for j in range(i + 1)
        )
        for i in range(n_dims)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def _initial_estimates(
    vectors_df: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Initialize from medians and IQRs. Rounding bounds the distinct values `percentile` stores."""
    dims = range(len(min_stddevs))
    quartiles = [
        f"percentile(rint(vector[{i}] * 64) / 64, array(.25, .5, .75))" for i in dims
    ]
    scales = [
        f"hypot((q[{i}][2] - q[{i}][0]) / {_NORMAL_IQR}, {min_stddevs[i]})"
        for i in dims
    ]
    diagonal = (f"1 / {scales[i]}" if i == j else "0D" for i in dims for j in dims)
    return (
        vectors_df.groupBy("group")
        .agg(
            F.expr(f"array({', '.join(quartiles)})").alias("q"),
            F.count("*").alias("size"),
        )
        .selectExpr(
            "group",
            "size",
            "transform(q, quartiles -> quartiles[1]) AS centre",
            f"array({', '.join(diagonal)}) AS whitening",
            "double('infinity') AS log_det",
        )
    )


def _run_concentration_step(
    joined_df: DataFrame,
    support_fraction: float,
    min_stddevs: Sequence[float],
    n_tasks: int,
) -> DataFrame:
    """Re-estimate from vectors joined to their current estimates. `gain` is the log-det drop."""
    n_dims = len(min_stddevs)

    def estimate_group(bin_moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        counts = bin_moments[:, 0]
        n_support = min(
            max(math.ceil(support_fraction * counts.sum()), n_dims + 1), counts.sum()
        )
        bin_weights = np.clip((n_support - np.cumsum(counts)) / counts + 1, 0, 1)
        _, centre, products = np.split(
            bin_weights @ bin_moments / n_support, [1, n_dims + 1]
        )
        second_moments = np.zeros((n_dims, n_dims))
        second_moments[np.triu_indices(n_dims)] = second_moments.T[
            np.triu_indices(n_dims)
        ] = products
        covariance = second_moments - np.outer(centre, centre)
        covariance *= _consistency_factor(n_support / counts.sum(), n_dims)
        cholesky_factor = np.linalg.cholesky(
            covariance + np.diag(np.square(min_stddevs))
        )
        return (
            centre,
            np.linalg.inv(cholesky_factor).ravel(),
            2 * np.log(np.diag(cholesky_factor)).sum(),
        )

    def estimate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            group_moments = (
                bins.values.flatten().to_numpy().reshape(len(bins), -1)
                for bins in batch["shells"]
            )
            centre, whitening, log_det = map(
                list, zip(*map(estimate_group, group_moments))
            )
            gain = batch["log_det"].to_numpy() - log_det
            col_names = ["group", "centre", "whitening", "log_det", "gain"]
            yield pa.record_batch(
                [batch["group"], centre, whitening, log_det, gain], col_names
            )

    distance_bin = F.floor(
        F.log2(squared_mahalanobis_distance(n_dims) + _MIN_BIN_DISTANCE)
        * _BINS_PER_DOUBLING
    )
    components = [f"vector[{i}]" for i in range(n_dims)]
    terms = [
        "1D",
        *components,
        *map(" * ".join, itertools.combinations_with_replacement(components, 2)),
    ]
    moments = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    sorted_moments = F.sort_array(F.collect_list(F.struct("shell", "moments")))[
        "moments"
    ]
    return (
        joined_df.groupBy("group", "log_det", distance_bin.alias("shell"))
        .agg(moments.alias("moments"))
        .groupBy("group", "log_det")
        .agg(sorted_moments.alias("shells"))
        .coalesce(n_tasks)
        .mapInArrow(estimate_partition, f"{_ESTIMATE_SCHEMA}, gain DOUBLE")
    )


def estimate_group_covariances(
    vectors_df: DataFrame,
    group_filter: Column,
    support_fraction: float,
    min_stddevs: Sequence[float],
) -> DataFrame:
    """Estimate each group's `centre` and `whitening` matrix from (`group`, `vector`) rows.

    `group_filter` is a predicate on `group` and `size` that selects the groups to fit.
    `support_fraction` is the fraction of each group used for its estimate. `min_stddevs` are
    squared and added to the covariance diagonal, so that a near-constant dimension does not put
    every deviating vector at infinite distance.
    """
    estimates_df = materialize(
        _initial_estimates(vectors_df, min_stddevs).where(group_filter)
    )
    n_tasks = math.ceil(estimates_df.count() / _GROUPS_PER_TASK)
    for _ in range(_MAX_ITERATIONS if n_tasks else 0):
        joined_df = join_lookup(
            vectors_df, estimates_df, ["group"], "inner", spread_by="vector"
        )
        estimates_df = materialize(
            _run_concentration_step(joined_df, support_fraction, min_stddevs, n_tasks)
        )
        if estimates_df.agg(F.max("gain")).first()[0] < _LOG_DET_TOLERANCE:
            break
    return estimates_df.select("group", "centre", "whitening")
