"""Unsupervised anomaly scoring for feed-days.

Each signal is compared with the median and interquartile range of two baselines: the feed's own
history, and its peers on the same day (same source and energy type). The first detects a feed that
changed; the second detects one that has always been wrong. Medians keep the baselines robust to
the faults being detected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.text import normalize_code
from feedwarden.operators.joins import join_lookup
from feedwarden.operators.ranking import with_position
from feedwarden.plans.models.feed_days import FEED_DAY_KEY
from feedwarden.schemas import SERIES_KEY, STATION
from feedwarden.storage.workspace import materialize

# The signals to score and the minimum spread for each. Most are exactly zero on most days, so
# without a floor even tiny deviations would get extreme scores.
MIN_SPREADS = {
    "filled": 0.04,
    "blank": 0.02,
    "stuck": 0.03,
    "stuck_alone": 0.02,
    "bias": 0.03,
    "mismatch": 0.03,
    "implausible": 0.02,
    "load": 0.10,
    "roughness": 0.02,
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _quartiles(signal: str) -> Column:
    return F.percentile_approx(signal, [0.25, 0.5, 0.75])


def _robust_z_scores(baseline: Column) -> Column:
    """Compute each signal's absolute robust z-score from its quartiles in `baseline`."""
    z_scores = []
    for signal, min_spread in MIN_SPREADS.items():
        q1, median, q3 = (baseline[signal][index] for index in range(3))
        spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(min_spread))
        z_scores.append(F.coalesce(F.abs(F.col(signal) - median) / spread, F.lit(0.0)))
    return F.array(*z_scores)


def compute_anomaly_scores(signals: DataFrame, stations: DataFrame) -> DataFrame:
    """Score and rank each feed-day from `compute_daily_signals`, most anomalous first.

    `own_score` and `peer_score` are the maximum z-scores against each baseline. `score` is the
    highest per-signal mean of the two z-scores, and `main_signal` names that signal.
    """
    energy_types = stations.select(
        STATION, normalize_code(F.col("energy_type")).alias("kind")
    )
    feed_days = materialize(
        signals.select(*FEED_DAY_KEY, *MIN_SPREADS)
        .join(energy_types, STATION, "left")
        .fillna({"kind": ""})
    )
    # A window suits a feed (one row per day); peer groups can be half the fleet, so use groupBy.
    feed_window = Window.partitionBy(*SERIES_KEY)
    peer_keys = ["kind", "source_tag", "reading_date"]
    own_baseline = F.struct(
        *(_quartiles(name).over(feed_window).alias(name) for name in MIN_SPREADS)
    )
    peer_baseline = F.struct(*(_quartiles(name).alias(name) for name in MIN_SPREADS))
    with_z_scores = join_lookup(
        feed_days.withColumn("own", own_baseline),
        feed_days.groupBy(*peer_keys).agg(peer_baseline.alias("peer")),
        peer_keys,
        "inner",
        spread_by=STATION,
    ).withColumns({name: _robust_z_scores(F.col(name)) for name in ("own", "peer")})

    mean_z_scores = F.zip_with(
        "own", "peer", lambda own_z, peer_z: (own_z + peer_z) / 2
    )
    main_signal_index = F.array_position(
        mean_z_scores, F.array_max(mean_z_scores)
    ).cast("int")
    scored = with_z_scores.select(
        *FEED_DAY_KEY,
        F.round(F.array_max(mean_z_scores), 6).alias("score"),
        F.round(F.array_max("own"), 6).alias("own_score"),
        F.round(F.array_max("peer"), 6).alias("peer_score"),
        F.element_at(F.lit(list(MIN_SPREADS)), main_signal_index).alias("main_signal"),
    )
    return with_position(scored, [F.desc("score"), *FEED_DAY_KEY])
