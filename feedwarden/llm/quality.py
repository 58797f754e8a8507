"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules reject text that is too short or too repetitive to be prose. Each remaining document
is mapped to a feature vector of transformed statistics and rejected if its Mahalanobis distance is
too large under its group's minimum covariance determinant estimate (see `robust_covariance`).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.frames import pack_columns, unpack_columns
from feedwarden.llm.robust_covariance import (
    chi_squared_quantile,
    estimate_group_covariances,
    squared_mahalanobis_distance,
)
from feedwarden.llm.text_statistics import with_text_statistics
from feedwarden.operators.joins import join_lookup
from feedwarden.storage.workspace import materialize, materialize_result

# Maps each feature expression, transformed to be roughly normal, to its minimum standard deviation.
STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(1 - n_letters / word_chars)": 0.04,
    "sqrt(n_dup_lines / (n_lines + 5))": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

# Features are quantized to a power-of-two grid so floating-point sums are order-independent.
_QUANTIZATION_SCALE = 1024
_GLOBAL_GROUP = "[]"


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and outlier detection settings."""

    min_words: int = 10
    max_repeat_percent: int = 20
    group_by: Sequence[str] = ("lang", "source")
    min_group_size: int = 100
    """Groups with fewer distinct vectors fall back to their parent group: `group_by` columns are
    dropped from right to left, ending with the whole corpus."""
    support: float = 0.6
    """Fraction of each group assumed to be inliers."""
    false_alarm_rate: float = 1e-6
    """Fraction of normally distributed vectors that would be rejected."""
    noisy_words: int = 50
    """Word count at which the allowed variance doubles, since ratios are noisy for short texts."""


def _fails_base_rules(rules: QualityRules) -> Column:
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (F.col("n_words") < max(rules.min_words, 1)) | too_repetitive


def _feature_vector(rules: QualityRules) -> Column:
    quantized = (
        F.rint(F.expr(statistic) * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
        for statistic in STATISTICS
    )
    return F.when(~_fails_base_rules(rules), F.array(*quantized)).alias("vector")


def _group_hierarchy(rules: QualityRules) -> Column:
    """Return a row's group keys, from the most specific group to the whole corpus."""
    group_cols = [F.col(name).cast("string") for name in rules.group_by]
    group_keys = (
        F.to_json(F.array(*group_cols[:depth]))
        for depth in range(len(group_cols), 0, -1)
    )
    return F.array(*group_keys, F.lit(_GLOBAL_GROUP)).alias("groups")


def fit_quality_model(
    stats_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit per-group estimates on all `with_text_statistics` rows that pass the base rules.

    Vectors are deduplicated per group so that heavily duplicated documents cannot dominate the
    estimate. A null language or source forms its own group, and empty input yields no estimates.
    """

    def fit() -> DataFrame:
        valid_df = stats_df.where(~_fails_base_rules(rules)).select(
            _group_hierarchy(rules), _feature_vector(rules)
        )
        vectors_df = materialize(valid_df.distinct()).select(
            F.explode("groups").alias("group"), "vector"
        )
        group_filter = (F.col("size") >= rules.min_group_size) | (
            F.col("group") == _GLOBAL_GROUP
        )
        return estimate_group_covariances(
            vectors_df, group_filter, rules.support, list(STATISTICS.values())
        )

    return materialize_result(fit)


def with_quality_flags(
    stats_df: DataFrame, model_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `base_failed`, `distance` and `kept` to the output of `with_text_statistics`.

    Rows that fail the base rules, including null and empty texts, have a null `distance`. Rows with
    no estimate in `model_df` also have a null `distance` but are kept, as are rows exactly at the
    threshold. Duplicate rows get identical results. Existing output columns are overwritten.
    """
    variance_scale = 1 + F.try_divide(F.lit(rules.noisy_words), "n_words")
    scored_df = pack_columns(
        stats_df,
        "doc_id",
        _group_hierarchy(rules),
        _feature_vector(rules),
        variance_scale.alias("allowance"),
        _fails_base_rules(rules).alias("base_failed"),
        F.lit(None).cast("double").alias("distance"),
    )
    distance = F.sqrt(
        squared_mahalanobis_distance(len(STATISTICS)) / F.col("allowance")
    )
    for level in range(len(rules.group_by) + 1):
        keyed_df = scored_df.withColumn("group", F.col("groups")[level])
        scored_df = (
            join_lookup(keyed_df, model_df, ["group"], "left", spread_by="doc_id")
            .withColumn("distance", F.coalesce("distance", distance))
            .drop(*model_df.columns)
        )
    max_distance = (
        chi_squared_quantile(1 - rules.false_alarm_rate, len(STATISTICS)) ** 0.5
    )
    is_accepted = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= max_distance, F.lit(True)
    )
    return unpack_columns(
        scored_df.withColumn("kept", is_accepted), "base_failed", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit a quality model on all of `docs` and return the rows that pass, unchanged.

    The text is scanned twice, which is cheaper than persisting or shuffling it.
    """
    required_cols = dict.fromkeys(["doc_id", "text", *rules.group_by])
    stats_df = with_text_statistics(pack_columns(docs, *required_cols))
    flagged_df = with_quality_flags(stats_df, fit_quality_model(stats_df, rules), rules)
    return unpack_columns(flagged_df.where("kept"))
