"""Cluster near-duplicates with an exact Jaccard self-join on word shingles, using parity sketches.

Two sets match if they meet the similarity threshold. Matching sets differ in at most `slack` sketch
blocks (see `parity_sketch`). Under any global block ordering, their first `slack + 1` blocks must
therefore overlap, and each has at most `slack` blocks that are unique in the corpus. The join uses
this in four steps:

1. Pruning. Count signatures across the corpus, which rules out most documents for having too many
   unique blocks. Store shingles only for the remaining documents, once per distinct set.
2. Prefix filtering. Assign each set to the buckets of its rarest `slack + 1` blocks, so that
   frequent boilerplate rarely generates candidates.
3. Star clustering. Verify each bucket member against one center member. This takes linear work and
   connects a group of near-duplicates of any size.
4. Cross-group comparison. In buckets that still span several groups, compare members of different
   groups by Hamming distance, in tiles (see `sketch_tiles`), and verify the pairs that pass.

Matches within an already connected group are never enumerated, and no other match is missed.
`jaccard_join` skips step 3 in order to return every matching pair.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.llm.frames import iter_chunks, pack_columns, unpack_columns
from feedwarden.llm.parity_sketch import JaccardThreshold, sketch_blocks
from feedwarden.llm.ragged import Ragged
from feedwarden.llm.sketch_tiles import find_candidate_pairs, signature_band
from feedwarden.llm.words import SHINGLE_WIDTH, shingle_sets
from feedwarden.operators.graph import connected_components
from feedwarden.operators.joins import Salts, hot_key_salts, salted_join
from feedwarden.storage.workspace import (
    materialize,
    materialize_result,
    release_shuffle_files,
)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the maximum `text` for each `doc_id`, plus all rows with a null id."""
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return docs
    max_row = F.max_by("row", F.struct("text", F.to_json("row"))).alias("row")
    deduplicated = unpack_columns(
        pack_columns(docs_with_id, "doc_id", "text").groupBy("doc_id").agg(max_row)
    )
    return deduplicated.union(docs.where(F.col("doc_id").isNull()))


def _count_unique_blocks(
    texts: DataFrame, threshold: JaccardThreshold, width: int
) -> DataFrame:
    """Count each `id`'s bands with unique blocks (`n_bands`) and their minimum count (`fewest`)."""

    def emit_fullest_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            blocks = sketch_blocks(shingle_sets(chunk["text"], width), threshold)
            signatures = blocks.fullest()
            ids = signatures.spread(chunk["id"].to_numpy()[blocks.owner])
            yield pa.record_batch({"signature": signatures.values, "id": ids})

    return (
        texts.where(F.col("id").isNotNull())
        .mapInArrow(emit_fullest_blocks, "signature BIGINT, id BIGINT")
        .groupBy("signature")
        .agg(F.count("*").alias("holders"), F.min("id").alias("id"))
        .where(F.col("holders") == 1)
        .groupBy("id", signature_band())
        .count()
        .groupBy("id")
        .agg(F.count("*").alias("n_bands"), F.min("count").alias("fewest"))
    )


def _shingle_documents(
    docs: DataFrame, threshold: JaccardThreshold, width: int
) -> DataFrame:
    """Compute each document's `size`, plus `fingerprint` and `shingles` if it may have a match."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = shingle_sets(chunk["text"], width)
            n_bands, min_unique_blocks = (
                column.fill_null(0).to_numpy() for column in chunk.columns[2:]
            )
            unique_in_all_bands = n_bands == threshold.bands(sets.lengths).lengths
            is_pruned = unique_in_all_bands & (
                min_unique_blocks > threshold.slack(sets.lengths)
            )
            candidate_sets = sets.where(
                sets.spread(~is_pruned & chunk["id"].is_valid().to_numpy(False))
            )
            digests = [
                xxhash.xxh3_128_hexdigest(row) if len(row) else None
                for row in candidate_sets
            ]
            columns = {
                "fingerprint": pa.array(digests, pa.string()),
                "shingles": candidate_sets.to_binary(),
            }
            yield pa.record_batch({"id": chunk["id"], "size": sets.lengths, **columns})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    # The counts grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    unique_counts = materialize(_count_unique_blocks(texts, threshold, width)).hint(
        "shuffle_hash"
    )
    release_shuffle_files(texts.sparkSession)
    schema = "id BIGINT, size BIGINT, fingerprint STRING, shingles BINARY"
    shingled = materialize(
        texts.join(unique_counts, "id", "left").mapInArrow(compute_shingles, schema)
    )
    release_shuffle_files(texts.sparkSession)
    return shingled


def _assign_buckets(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the shared blocks in each sketch's prefix (its rarest `slack + 1` blocks).

    `margin` is the number of blocks remaining in the prefix, including the current one.
    """

    def emit_all_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "shingles"):
            shingles = Ragged.from_binary(chunk["shingles"], np.uint64)
            row_indices, slack, signatures = sketch_blocks(shingles, threshold)
            metadata = {
                "id": chunk["id"].to_numpy()[row_indices],
                "surplus": signatures.lengths - slack - 1,
            }
            columns = {
                name: signatures.spread(values) for name, values in metadata.items()
            }
            yield pa.record_batch({"signature": signatures.values, **columns})

    schema = "signature BIGINT, id BIGINT, surplus BIGINT"
    blocks = sets.select("id", "shingles").mapInArrow(emit_all_blocks, schema)
    shared_signatures = materialize(
        blocks.groupBy("signature").count().where(F.col("count") > 1)
    )
    salts = hot_key_salts(shared_signatures, "signature")
    frequency_window = Window.partitionBy("id", "band").orderBy(
        F.desc("count"), "signature"
    )
    return (
        salted_join(blocks, shared_signatures, ["signature"], "inner", "id", salts)
        .select("*", signature_band())
        .withColumn("margin", F.row_number().over(frequency_window) - F.col("surplus"))
        .where(F.col("margin") > 0)
        .select("signature", "id", "margin")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the candidate pairs (`a`, `b`) that meet `threshold`, with their exact `similarity`."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            a, b = (
                Ragged.from_binary(batch[f"{side}_shingles"], np.uint64)
                for side in "ab"
            )
            sym_diff_size = np.array(
                [len(np.setxor1d(x, y, assume_unique=True)) for x, y in zip(a, b)]
            )
            total_size = a.lengths + b.lengths
            similarity = pa.array(
                (total_size - sym_diff_size) / (total_size + sym_diff_size)
            )
            scored = batch.select(columns).append_column("similarity", similarity)
            yield scored.filter(threshold.allows(sym_diff_size, total_size))

    pairs = materialize(candidates.distinct())
    columns = candidates.columns
    unscored = pairs.withColumn("similarity", F.lit(None).cast("double"))
    if pairs.isEmpty():
        return unscored
    endpoint_ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    salts = hot_key_salts(endpoint_ids.groupBy("id").count(), "id")
    for side, other_side in ("ab", "ba"):
        # Even a few pairs are large with shingles attached, so avoid broadcasting either side.
        shingles = sets.select("id", F.col("shingles").alias(f"{side}_shingles")).hint(
            "merge"
        )
        keyed_pairs = pairs.withColumn("id", F.col(side))
        pairs = salted_join(keyed_pairs, shingles, ["id"], "inner", other_side, salts)
    return pairs.mapInArrow(verify_pairs, unscored.schema)


def _relabel_groups(df: DataFrame, components: DataFrame, salts: Salts) -> DataFrame:
    """Replace each `group` with its component id, leaving unmatched groups unchanged."""
    joined = salted_join(
        df, components.toDF("group", "merged"), ["group"], "left", "id", salts
    )
    return joined.withColumn("group", F.coalesce("merged", "group")).drop("merged")


def _cluster_sets(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Cluster the distinct `sets`, mapping each `fingerprint` to the minimum id in its `group`."""
    members = materialize(_assign_buckets(sets, threshold))
    release_shuffle_files(sets.sparkSession)
    center_id = F.max(F.struct("margin", "id"))["id"].alias("b")
    buckets = members.groupBy("signature").agg(center_id, F.count("*").alias("count"))
    buckets = materialize(buckets.where(F.col("count") > 1))
    salts = hot_key_salts(buckets, "signature")

    star_edges = salted_join(members, buckets, ["signature"], "inner", "id", salts)
    star_edges = star_edges.where(F.col("id") != F.col("b")).select(
        F.col("id").alias("a"), "b"
    )
    star_components = connected_components(
        _verify_candidates(star_edges, sets, threshold)
    )
    singletons = sets.select("fingerprint", "id", F.col("id").alias("group"))
    grouped = materialize(_relabel_groups(singletons, star_components, salts=None))
    release_shuffle_files(sets.sparkSession)

    candidates = find_candidate_pairs(
        members.join(grouped.select("id", "group"), "id"), sets, salts, threshold
    )
    matches = _verify_candidates(candidates, sets, threshold)
    group_components = connected_components(
        matches.select("a_group", "b_group").toDF("a", "b")
    )
    group_salts = hot_key_salts(grouped.groupBy("group").count(), "group")
    return _relabel_groups(grouped, group_components, group_salts).select(
        "fingerprint", "group"
    )


def _deduplicate_sets(shingled: DataFrame) -> DataFrame:
    """Return one row per distinct candidate set, with its minimum `id` and document `count`."""
    return materialize(
        shingled.where(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint", "size")
        .agg(
            F.min("id").alias("id"),
            F.first("shingles").alias("shingles"),
            F.count("*").alias("count"),
        )
    )


def _label_documents(
    shingled: DataFrame, sets: DataFrame, groups: DataFrame, output_col: str
) -> DataFrame:
    """Label each document in `output_col` with its set's `group`, falling back to its own id."""
    is_pruned = F.col("fingerprint").isNull()
    candidate_docs = shingled.where(~is_pruned).select("id", "size", "fingerprint")
    salts = hot_key_salts(sets, "fingerprint")
    return (
        salted_join(candidate_docs, groups, ["fingerprint"], "inner", "id", salts)
        .select("id", "size", "group")
        .union(shingled.where(is_pruned).select("id", "size", "id"))
        .toDF("doc_id", "n_shingles", output_col)
    )


def _compute_components(
    docs: DataFrame, threshold: JaccardThreshold, width: int
) -> DataFrame:
    shingled = _shingle_documents(docs, threshold, width)
    sets = _deduplicate_sets(shingled)
    return _label_documents(
        shingled, sets, _cluster_sets(sets, threshold), "component_id"
    )


class JaccardJoinResult(NamedTuple):
    """All matches between classes of identical shingle sets, so exact duplicates add no pairs."""

    membership: DataFrame
    """Each `doc_id` with its `n_shingles` and `class_id` (the minimum id with the same set)."""
    links: DataFrame
    """All matching class pairs `a < b`, with their `similarity`."""


def jaccard_join(
    docs: DataFrame, similarity: float = 0.8, width: int = SHINGLE_WIDTH
) -> JaccardJoinResult:
    """Return all matching pairs. See `near_duplicate_components` for match rules and edge cases.

    The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer
    `near_duplicate_components` when the individual pairs are not needed.
    """
    threshold = JaccardThreshold.of(similarity)
    shingled = _shingle_documents(_deduplicate_by_id(docs), threshold, width)
    sets = _deduplicate_sets(shingled)
    members = materialize(_assign_buckets(sets, threshold)).withColumn(
        "group", F.col("id")
    )
    salts = hot_key_salts(members.groupBy("signature").count(), "signature")
    unordered_pairs = find_candidate_pairs(members, sets, salts, threshold)
    candidates = unordered_pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    classes = sets.select("fingerprint", F.col("id").alias("group"))
    membership = _label_documents(shingled, sets, classes, "class_id")
    return JaccardJoinResult(
        membership, _verify_candidates(candidates, sets, threshold)
    )


def near_duplicate_components(
    docs: DataFrame, similarity: float = 0.8, width: int = SHINGLE_WIDTH
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id` (the component's minimum id).

    Two documents match if the Jaccard similarity of their sets of `width`-word shingles is at least
    `similarity`. Shingles are compared by 64-bit hashes, and texts can be of any length.

    A text that is null or has no words has no shingles and no matches. Rows are deduplicated by
    `doc_id`, keeping the maximum `text`. A row with a null id matches nothing and gets a null
    component. Other columns are ignored, and empty input produces empty output.
    """
    threshold = JaccardThreshold.of(similarity)
    return materialize_result(
        lambda: _compute_components(_deduplicate_by_id(docs), threshold, width)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, width: int = SHINGLE_WIDTH
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all its columns.

    Rows are first deduplicated by `doc_id`. Rows with a null id or no words never match, so they
    are all kept.
    """
    docs, threshold = _deduplicate_by_id(docs), JaccardThreshold.of(similarity)
    components = materialize_result(lambda: _compute_components(docs, threshold, width))
    duplicate_ids = components.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return unpack_columns(
        pack_columns(docs, "doc_id").join(
            duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
        )
    )
