"""Approximate nearest-neighbour search over station power curves, avoiding all-pairs comparison.

The signs of a curve's random projections form a hash key that sorts similar curves close together
(an LSH forest; Bawa, Condie and Ganesan, 2005). Stations are sorted by several such keys, each
ordering is split into fixed-size neighbourhoods, and distances are computed only within those.
A refinement pass then compares each station with its two-hop neighbours. The work per station is
therefore constant, even when a third of all curves are identical.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import floor_hour_index
from feedwarden.functions.power import load_factor
from feedwarden.operators.joins import join_large, join_lookup
from feedwarden.operators.ranking import top_per_group, with_position
from feedwarden.operators.readings import (
    select_valid_capacities,
    filter_usable_readings,
)
from feedwarden.periods import HourlyRuns
from feedwarden.schemas import SCADA, STATION
from feedwarden.storage.workspace import materialize

_PEERS_SCHEMA = (
    "substation_id STRING, peer_id STRING, distance DOUBLE, num_hours BIGINT"
)
_KEY_BITS = 62


class PeerSearchConfig(NamedTuple):
    """Search settings. More orderings, refinements or neighbours raise both recall and cost."""

    num_peers: int = 5
    num_orders: int = 12
    neighbourhood: int = 256
    refinements: int = 1


def build_load_curves(
    readings: DataFrame, stations: DataFrame, hours: HourlyRuns, min_hours: int
) -> DataFrame:
    """Build an hourly load factor `curve` per station with a valid capacity; gaps are NaN."""
    hour = floor_hour_index(F.col("ts"))
    is_in_scope = (F.col("source_tag") == SCADA) & hour.between(
        hours.first_hour, hours.last_hour
    )
    point = F.struct("hour", load_factor(F.col("power"), F.col("capacity")))
    all_hours = F.sequence(F.lit(hours.first_hour), F.lit(hours.last_hour))
    curve = F.transform(
        all_hours, lambda n: F.coalesce(F.col("by_hour")[n], F.lit(float("nan")))
    )
    return (
        filter_usable_readings(readings)
        .where(is_in_scope)
        .groupBy(STATION, hour.alias("hour"))
        .agg(F.avg("attribute_1").alias("power"))
        .join(select_valid_capacities(stations), STATION)
        .groupBy(STATION)
        .agg(F.map_from_entries(F.collect_list(point)).alias("by_hour"))
        .where(F.size("by_hour") >= min_hours)
        .select(STATION, curve.alias("curve"))
    )


def _assign_neighbourhoods(curves: DataFrame, config: PeerSearchConfig) -> DataFrame:
    """Assign each station one `neighbourhood` ID per LSH ordering."""
    by_hour = curves.select(F.posexplode("curve")).groupBy("pos")
    means = by_hour.agg(F.avg(F.when(~F.isnan("col"), F.col("col")))).collect()
    mean_curve = np.array([mean for _, mean in sorted(means)], float)
    num_orders = config.num_orders
    bit_values = 1 << np.arange(_KEY_BITS)

    @F.pandas_udf("array<bigint>")
    def compute_lsh_keys(curve_batch: pd.Series) -> pd.Series:
        deviations = np.nan_to_num(np.stack(curve_batch) - mean_curve)
        shape = num_orders, len(mean_curve), len(bit_values)
        signs = deviations @ np.random.default_rng(0).normal(size=shape) > 0
        return pd.Series(list((signs @ bit_values).T))

    keyed = curves.select(
        STATION, F.posexplode(compute_lsh_keys("curve")).alias("order", "key")
    )
    ranked = with_position(keyed, ["order", "key", F.xxhash64(STATION, "order")])
    # Every ordering contains all stations, so equal-sized buckets never span two orderings.
    num_stations = max(curves.count(), 1)
    buckets_per_order = -(-num_stations // config.neighbourhood)
    bucket_id = F.expr(f"(position - 1) * {buckets_per_order} DIV {num_stations}")
    return ranked.select(STATION, bucket_id.alias("neighbourhood"))


def _build_two_hop_neighbourhoods(peers: DataFrame) -> DataFrame:
    """Build a `neighbourhood` per station containing the station, its peers and their peers."""
    peer_lists = (
        peers.groupBy(STATION).agg(F.collect_list("peer_id")).toDF("peer_id", "further")
    )
    members = F.concat(F.array(STATION, "peer_id"), "further")
    return (
        join_large(peers, peer_lists, ["peer_id"], "inner", spread_by=STATION)
        .select(
            F.col(STATION).alias("neighbourhood"), F.explode(members).alias(STATION)
        )
        .distinct()
    )


def find_nearest_peers(
    curves: DataFrame, config: PeerSearchConfig = PeerSearchConfig()
) -> DataFrame:
    """Find the approximate nearest peers of each station in `curves`, ranked by `position`.

    `distance` is the exact root mean square difference over the `num_hours` overlapping hours.
    Stations with no overlapping hours are never peers.
    """
    num_peers = config.num_peers
    if config.neighbourhood <= 2 * num_peers:
        raise ValueError(
            "a neighbourhood must hold more than twice the number of peers"
        )

    def find_nearest_in_group(members: pd.DataFrame) -> pd.DataFrame:
        ids = members["substation_id"].to_numpy()
        values = np.stack(members["curve"])
        present = 1.0 - np.isnan(values)
        filled = np.nan_to_num(values)
        overlap = present @ present.T
        squares = filled**2 @ present.T
        np.fill_diagonal(overlap, 0)
        squared_distances = squares + squares.T - 2 * filled @ filled.T
        approx_mse = np.where(
            overlap > 0, squared_distances / np.maximum(overlap, 1), np.inf
        )
        top_k = np.argsort(approx_mse, axis=1)[:, :num_peers]
        row_idx, rank = np.nonzero(np.take_along_axis(overlap, top_k, axis=1))
        peer_idx = top_k[row_idx, rank]
        distance = np.sqrt(
            np.nanmean((values[row_idx] - values[peer_idx]) ** 2, axis=1)
        )
        columns = (
            ids[row_idx],
            ids[peer_idx],
            distance,
            overlap[row_idx, peer_idx].astype(np.int64),
        )
        return pd.DataFrame(dict(enumerate(columns)))

    def search_neighbourhoods(neighbourhoods: DataFrame) -> DataFrame:
        candidates = (
            join_lookup(
                neighbourhoods, curves, [STATION], "inner", spread_by="neighbourhood"
            )
            .groupBy("neighbourhood")
            .applyInPandas(find_nearest_in_group, _PEERS_SCHEMA)
            .dropDuplicates([STATION, "peer_id"])
        )
        nearest_first = [F.asc("distance"), F.asc("peer_id")]
        return top_per_group(candidates, [STATION], nearest_first, num_peers)

    curves = materialize(curves)
    nearest = search_neighbourhoods(_assign_neighbourhoods(curves, config))
    for _ in range(config.refinements):
        nearest = search_neighbourhoods(
            _build_two_hop_neighbourhoods(materialize(nearest))
        )
    position = F.col("position").cast("int").alias("position")
    return nearest.select(STATION, "peer_id", position, "distance", "num_hours")
