"""Pairwise comparison of parity sketches, splitting buckets of any size into bounded tiles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.frames import iter_chunks
from feedwarden.llm.parity_sketch import (
    BAND_MASK,
    JaccardThreshold,
    hamming_distances,
    parity_sketches,
)
from feedwarden.llm.ragged import Ragged
from feedwarden.operators.joins import Salts, salted_join

# Target number of sketches per tile side, reduced if they would exceed the byte limit.
_TILE_ROWS = 512
_TILE_BYTES = 1 << 20


def signature_band() -> Column:
    """Extract the `band` from a row's `signature`."""
    return F.col("signature").bitwiseAND(BAND_MASK).alias("band")


def _build_tiles(
    members: DataFrame,
    shingle_sets: DataFrame,
    salts: Salts,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Build tiles of `probes` and `others` that cover every cross-group pair in each bucket.

    A bucket's largest group is excluded from the probes, so it is never compared with itself.
    Buckets with identical members are deduplicated.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "shingles"):
            shingles = Ragged.from_binary(chunk["shingles"], np.uint64)
            bands = threshold.bands(shingles.lengths)
            sketches = parity_sketches(
                shingles.take(bands.owners()), bands.values
            ).to_binary()
            metadata = {
                name: chunk[name].take(bands.owners()) for name in ("id", "size")
            }
            yield pa.record_batch(
                {**metadata, "band": bands.values, "sketch": sketches}
            )

    def count_tiles(n_rows: Column) -> Column:
        max_sketches = _TILE_BYTES / F.pow(F.lit(2), signature_band() - 1)
        return F.ceil(
            n_rows / F.greatest(F.least(max_sketches, F.lit(_TILE_ROWS)), F.lit(1))
        )

    multi_group_buckets = (
        members.groupBy("signature", "group")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"))
        .groupBy("signature")
        .agg(
            F.max_by("group", F.struct("n", "group")).alias("largest"),
            count_tiles(F.sum("n") - F.max("n")).alias("down"),
            count_tiles(F.sum("n")).alias("across"),
            F.bit_xor("ids").alias("ids"),
        )
        .where(F.col("down") > 0)
        .groupBy("ids", "largest", "down", "across")
        .agg(F.min("signature").alias("signature"))
        .drop("ids")
    )
    candidate_members = salted_join(
        members, multi_group_buckets, ["signature"], "inner", "id", salts
    )
    sketches = shingle_sets.select("id", "size", "shingles").mapInArrow(
        compute_sketches, "id BIGINT, size BIGINT, band BIGINT, sketch BINARY"
    )

    def hash_to_tile(tile_count_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), tile_count_col)

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("is_probe")
        )

    not_in_largest = F.col("group") != F.col("largest")
    tile_rows, tile_columns = (
        F.sequence(F.lit(0), F.col(name) - 1) for name in ("down", "across")
    )
    other_tiles = F.transform(
        tile_rows, lambda row: assign_tile(row, hash_to_tile("across"), False)
    )
    probe_tiles = F.transform(
        tile_columns, lambda column: assign_tile(hash_to_tile("down"), column, True)
    )
    member = F.struct(
        "id", "group", "size", not_in_largest.alias("is_outsider"), "sketch"
    )
    return (
        candidate_members.select("*", signature_band())
        .join(sketches, ["id", "band"])
        .select(
            "signature",
            member.alias("member"),
            F.inline(
                F.when(not_in_largest, F.concat(other_tiles, probe_tiles)).otherwise(
                    other_tiles
                )
            ),
        )
        .repartition("signature", "row", "column")
        .groupBy("signature", "row", "column")
        .agg(
            F.collect_list(F.when(F.col("is_probe"), F.col("member"))).alias("probes"),
            F.collect_list(F.when(~F.col("is_probe"), F.col("member"))).alias("others"),
        )
        .where((F.size("probes") > 0) & (F.size("others") > 0))
        .select("probes", "others")
    )


def find_candidate_pairs(
    members: DataFrame,
    shingle_sets: DataFrame,
    salts: Salts,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return cross-group pairs in each bucket whose sketches suggest they may meet `threshold`.

    `members` has the bucket `signature`, an `id` in `shingle_sets`, and its `group`. `salts` holds
    the salts for `signature`. A pair that shares several buckets may be returned more than once.
    """

    def unpack_fields(tile_members: pa.StructArray) -> list[np.ndarray]:
        *scalar_fields, sketches = tile_members.flatten()
        matrix = Ragged.from_binary(sketches, np.uint64).values.reshape(
            len(tile_members), -1
        )
        return [
            *(column.to_numpy(zero_copy_only=False) for column in scalar_fields),
            matrix,
        ]

    def iter_tile_pairs(
        probes: pa.StructArray, others: pa.StructArray
    ) -> Iterator[tuple[int, ...]]:
        ids, groups, sizes, is_probe, sketches = unpack_fields(others)
        for probe_id, group, size, _, sketch in zip(*unpack_fields(probes)):
            candidates = np.flatnonzero(
                (groups != group) & ~(is_probe & (ids < probe_id))
            )
            min_distances = np.maximum(
                hamming_distances(sketch, sketches[candidates]),
                abs(sizes[candidates] - size),
            )
            for other_idx in candidates[
                threshold.allows(min_distances, sizes[candidates] + size)
            ]:
                yield probe_id, ids[other_idx], group, groups[other_idx]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, others in zip(batch["probes"], batch["others"]):
                if pairs := list(iter_tile_pairs(probes.values, others.values)):
                    yield pa.record_batch(
                        list(np.array(pairs).T), ["a", "b", "a_group", "b_group"]
                    )

    tiles = _build_tiles(members, shingle_sets, salts, threshold)
    return tiles.mapInArrow(
        compare_tiles, "a BIGINT, b BIGINT, a_group BIGINT, b_group BIGINT"
    )
