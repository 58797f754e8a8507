"""Size-balanced sharding over a fixed set of virtual slots.

Each record's text is hashed to one of a few thousand fixed slots, so identical texts are
co-located. A persisted, versioned map assigns slots to shards. When the corpus grows or the shard
count changes, rebalancing moves only a few slots, and all other records stay in their shards.

A slot that exceeds the target shard size, such as one with many duplicates, cannot fit any shard.
The map marks it as scattered, and its records are hashed by `doc_id` instead.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.llm.frames import pack_columns, unpack_columns
from feedwarden.operators.joins import join_lookup
from feedwarden.storage.snapshots import (
    begin_version,
    commit_version,
    get_current_version,
)
from feedwarden.storage.workspace import materialize

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8

_UNASSIGNED = -1


def record_size() -> Column:
    """Return a row's estimated size in bytes."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def _assign_slots_greedily(
    shards: np.ndarray, slots: np.ndarray, weights: np.ndarray, n_shards: int
) -> None:
    """Assign each slot, by descending weight, to the least-loaded shard. Mutates `shards`."""
    is_assigned = shards != _UNASSIGNED
    loads = np.bincount(shards[is_assigned], weights[is_assigned], n_shards)
    load_heap = sorted(zip(loads.tolist(), range(n_shards)))
    for slot in slots[np.argsort(-weights[slots], kind="stable")]:
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], shards[slot]))


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards."""

    shards: Sequence[int]
    scattered: Sequence[int] = ()

    @classmethod
    def blank(cls, n_slots: int = 4096) -> Self:
        """Create a map with every slot unassigned."""
        return cls((_UNASSIGNED,) * n_slots)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self | None:
        """Load the latest version under `path`, or return None if there is none."""
        version = get_current_version(spark, path)
        return version and cls(
            tuple(version.notes["shards"]), tuple(version.notes["scattered"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this map as a new version under `path`, retaining earlier versions."""
        metadata = {"shards": self.shards, "scattered": self.scattered}
        commit_version(spark, begin_version(spark, path), metadata)

    def virtual_slot(self) -> Column:
        """Return a row's slot, computed from its `text` or, for scattered slots, its `doc_id`."""
        text_slot, id_slot = (
            F.pmod(F.xxhash64(key), len(self.shards)) for key in ("text", "doc_id")
        )
        if not self.scattered:
            return text_slot.cast("int")
        return (
            F.when(text_slot.isin(*self.scattered), id_slot)
            .otherwise(text_slot)
            .cast("int")
        )

    def shard(self, slot: Column) -> Column:
        """Return the shard assigned to `slot`."""
        shard_lookup = F.split(F.lit(",".join(map(str, self.shards))), ",").cast(
            "ARRAY<INT>"
        )
        return F.get(shard_lookup, slot)

    def slot_bytes(self, docs: DataFrame) -> np.ndarray:
        """Return the total size of `docs` per slot, in bytes."""
        sizes = np.zeros(len(self.shards), np.int64)
        for slot, size in (
            docs.groupBy(self.virtual_slot()).agg(F.sum(record_size())).collect()
        ):
            sizes[slot] = size
        return sizes

    def rebalanced(self, sizes: np.ndarray, n_shards: int, tolerance: float) -> Self:
        """Return a copy of this map with the slot `sizes` balanced across `n_shards`.

        Slots only move off removed shards and those over the target size by more than `tolerance`.
        """
        shards = np.array(self.shards)
        shards[shards >= n_shards] = _UNASSIGNED
        target_size = sizes.sum() / n_shards
        for shard in range(n_shards):
            shard_slots = np.flatnonzero((shards == shard) & (sizes > 0))
            excess = sizes[shard_slots].sum() - target_size
            if excess > tolerance * target_size:
                for slot in shard_slots[np.argsort(-sizes[shard_slots], kind="stable")]:
                    if sizes[slot] <= excess + sizes[shard_slots].min() / 2:
                        shards[slot], excess = _UNASSIGNED, excess - sizes[slot]
        _assign_slots_greedily(
            shards,
            np.flatnonzero((shards == _UNASSIGNED) & (sizes > 0)),
            sizes,
            n_shards,
        )
        _assign_slots_greedily(
            shards, np.flatnonzero(shards == _UNASSIGNED), np.ones(len(sizes)), n_shards
        )
        return replace(self, shards=tuple(shards.tolist()))


def plan_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    n_slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance the slot map under `path` for `docs`, saving a new version if it changes.

    `n_slots` only applies to the first version. Duplicate rows each count toward the size, null
    text counts as zero bytes, and equal-sized slots go to the lowest-numbered shard first. For an
    empty table, slots are distributed evenly.
    """
    spark = docs.sparkSession
    stored_map = SlotMap.load(spark, path)
    slot_map = stored_map or SlotMap.blank(n_slots)
    if not 0 < n_shards <= len(slot_map.shards):
        raise ValueError(
            f"the number of shards must lie between 1 and {len(slot_map.shards)}"
        )
    sizes = slot_map.slot_bytes(docs)
    if oversized := np.flatnonzero(sizes * n_shards > sizes.sum()).tolist():
        slot_map = replace(
            slot_map, scattered=tuple(sorted({*slot_map.scattered, *oversized}))
        )
        sizes = slot_map.slot_bytes(docs)
    slot_map = slot_map.rebalanced(sizes, n_shards, tolerance)
    if slot_map != stored_map:
        slot_map.save(spark, path)
    return slot_map


def with_shard(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the `virtual_slot` and `shard` columns."""
    slotted_df = docs.withColumn("virtual_slot", slot_map.virtual_slot())
    return slotted_df.withColumn("shard", slot_map.shard(F.col("virtual_slot")))


def write_shards(docs: DataFrame, slot_map: SlotMap, output_dir: str) -> DataFrame:
    """Write all rows to `<output_dir>/shard=<n>` and read them back. `output_dir` must not exist.

    Each shard is sorted by slot and `doc_id` and written by multiple tasks. The result has the
    `with_shard` columns plus `position`, the zero-based storage order within a shard, which replaces
    any existing column of that name. Null texts, null ids and duplicate rows are all preserved.
    """
    sort_cols = ["shard", "virtual_slot", "doc_id"]
    sharded_df = with_shard(docs.drop("position"), slot_map)
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols, "text"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)

    stored_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
    metadata = stored_df.metadataColumn("_metadata")
    task_id = (
        F.regexp_extract(metadata["file_name"], r"part-(\d+)", 1)
        .cast("int")
        .alias("task")
    )
    source_cols = (
        task_id,
        metadata["file_name"].alias("file"),
        metadata["row_index"].alias("index"),
    )
    packed_df = pack_columns(stored_df, "shard", *source_cols)
    shard_window = Window.partitionBy("shard").orderBy("task", "file")
    file_counts = packed_df.groupBy("shard", "task", "file").count()
    file_offsets = file_counts.withColumn(
        "first", F.sum("count").over(shard_window) - F.col("count")
    )
    file_offsets = materialize(
        file_offsets.select("shard", "file", "first").coalesce(1)
    )
    joined_df = join_lookup(
        packed_df, file_offsets, ["shard", "file"], "inner", spread_by="index"
    )
    return unpack_columns(
        joined_df.withColumn("position", F.col("first") + F.col("index")), "position"
    )
