"""Skew-aware joins for a fact table (the left side) that may be dominated by one key.

Hot keys are salted: fact rows get a salt from a hash of the `spread_by` column, and rows on the
other side are replicated for every salt. `how` is `inner`, `left`, `left_semi` or `left_anti`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.sizes import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

# The number of salts as an expression over the join key, or `None` if no key needs salting.
Salts = Column | None

_SALT = "_salt"
_MIN_LOOKUP_SALTS = 4
_PIECES_PER_PARTITION = 4
_MIN_ROWS_PER_SALT = 100


def hot_key_salts(counts: DataFrame, key_col: str, count_col: str = "count") -> Salts:
    """Compute the number of salts for each key from its fact row count in `count_col`.

    Each salt bucket targets a quarter of a shuffle partition. Only keys larger than one bucket
    are collected to the driver, so there are at most four per partition.
    """
    num_buckets = get_shuffle_partitions(counts.sparkSession) * _PIECES_PER_PARTITION
    bucket_size = counts.agg(
        F.greatest(F.sum(count_col) / num_buckets, F.lit(_MIN_ROWS_PER_SALT))
    ).scalar()
    salt_counts = counts.select(
        key_col, F.ceil(F.col(count_col) / bucket_size).alias("salts")
    )
    salts = dict(salt_counts.where(F.col("salts") > 1).collect())
    if not salts:
        return None
    salt_map = F.map_from_arrays(F.lit(list(salts)), F.lit(list(salts.values())))
    return F.when(
        F.col(key_col).isin(list(salts)), F.element_at(salt_map, F.col(key_col))
    ).otherwise(1)


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str,
    salts: Salts,
) -> DataFrame:
    """Join with the given number of `salts` for each key."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how!r} join cannot be salted")
    if salts is None:
        return facts.join(other, list(on), how)
    salted = facts.withColumn(_SALT, F.pmod(F.xxhash64(spread_by), salts).cast("int"))
    replicated = other.withColumn(_SALT, F.explode(F.sequence(F.lit(0), salts - 1)))
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join `facts` to a much smaller `lookup`.

    Lookups such as the station list grow with the fleet, so they are broadcast only if they fit.
    Otherwise every key is salted. This spreads hot keys without having to detect them, and keeps
    later steps from inheriting a partitioning by the unsalted key, which would both skew them and
    stop adaptive query execution from splitting the join further. One salt is used per shuffle
    partition, unless the replicated lookup would be larger than the fact table.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    size_ratio = estimate_size_bytes(facts) // max(estimate_size_bytes(lookup), 1)
    num_salts = max(
        min(size_ratio, get_shuffle_partitions(facts.sparkSession)), _MIN_LOOKUP_SALTS
    )
    return salted_join(facts, lookup, on, how, spread_by, F.lit(num_salts))


def join_large(
    facts: DataFrame, other: DataFrame, on: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join `facts` to a table too large to replicate, salting only the detected hot keys."""
    blocks = BlockPartitioning.plan(facts, on, [spread_by])
    if not blocks.is_split:
        return salted_join(facts, other, on, how, spread_by, salts=None)
    salts = F.when(blocks.is_hot, get_shuffle_partitions(facts.sparkSession)).otherwise(
        1
    )
    return salted_join(facts, other, on, how, spread_by, salts)
