"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so the metric is
containment: the fraction of the item's shingles that also occur in the document.

An item's MinHash sketch is its `k` smallest shingle hashes. Items are partitioned by size, and `k`
is chosen per partition. The largest hash in a partition's sketches is its cutoff, and a document's
sketch for that partition contains all its hashes up to the cutoff. The sketch therefore grows with
the document, and long items, which have low cutoffs, need few document hashes. A document whose
sketch intersects an item's is a candidate, and is verified against all the item's shingles.

The corpus is never shuffled. The benchmark is broadcast in blocks of bounded size.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.frames import (
    with_text_analysis,
    pack_columns,
    broadcast_model,
    unpack_columns,
)
from feedwarden.llm.ragged import Ragged
from feedwarden.llm.words import SHINGLE_WIDTH, Words, window_hashes
from feedwarden.storage.workspace import materialize

# Characters stripped from both ends of a word: ASCII punctuation, then typographic punctuation.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" + "¡¿«»‹›‘’‚“”„–—…·。、，！？：；"

_MATCH_SCHEMA = (
    "STRUCT<item_id: BIGINT, item_shingles: BIGINT, shared_shingles: BIGINT>"
)
_ROUNDING_EPSILON = 1e-9


@dataclass(frozen=True)
class ContainmentSearchConfig:
    """Contamination threshold and search limits."""

    containment: float = 0.8
    """Minimum fraction (inclusive) of an item's distinct shingles that a document must contain."""
    width: int = SHINGLE_WIDTH
    """Words per shingle. An item with fewer words is treated as a single shingle."""
    miss_chance: float = 1e-9
    """Maximum false-negative probability at the threshold. Exact copies are always detected."""
    block_bytes: int = 32 << 20
    """Bytes of item text per block. Each block requires one pass over the documents."""

    def __post_init__(self) -> None:
        if not (0 < self.containment <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("containment and miss_chance must lie between 0 and 1")

    def sketch_length(self, max_shingles: int) -> int:
        """Return the sketch length for items with up to `max_shingles` shingles: one more than
        the number allowed to be missing, or fewer if that already satisfies `miss_chance`.
        """
        missing_ratio = 1 - self.containment
        exact_length = math.floor(missing_ratio * max_shingles + _ROUNDING_EPSILON) + 1
        return (
            min(exact_length, math.ceil(math.log(self.miss_chance, missing_ratio)))
            if missing_ratio
            else 1
        )


def _hash_normalized_words(texts: pa.Array) -> Ragged:
    words = Words.split(texts)
    normalized_vocab = pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION)
    return Words(normalized_vocab, words.codes).without_blanks().hashes()


@dataclass(frozen=True, eq=False)
class _SizePartition:
    """Benchmark items of similar size, indexed by their sketch hashes."""

    item_ids: list[int | None]
    shingles: Ragged
    sketch_hashes: pd.Index
    holders: Ragged
    """Posting lists: for each of the sorted `sketch_hashes`, the items whose sketch contains it."""

    @classmethod
    def build(
        cls, item_ids: pa.Array, shingles: Ragged, config: ContainmentSearchConfig
    ) -> Self:
        sketches = shingles.where(
            shingles.places() < config.sketch_length(shingles.lengths.max())
        )
        hashes, counts = np.unique(sketches.values, return_counts=True)
        postings = Ragged.of_lengths(
            sketches.owners()[np.argsort(sketches.values)], counts
        )
        return cls(item_ids.to_pylist(), shingles, pd.Index(hashes), postings)

    def matches(
        self, doc_shingles: Ragged, threshold: float
    ) -> Iterator[tuple[int, tuple]]:
        """Yield `(document row, (item id, shingle count, shared shingle count))` for each match."""
        sketch_positions = np.flatnonzero(doc_shingles.values <= self.sketch_hashes[-1])
        hash_indices = self.sketch_hashes.get_indexer(
            doc_shingles.values[sketch_positions]
        )
        is_hit = hash_indices >= 0
        hits = Ragged(
            hash_indices[is_hit],
            np.searchsorted(sketch_positions[is_hit], doc_shingles.offsets),
        )
        for row in np.flatnonzero(hits.lengths):
            candidates = np.unique(self.holders.take(np.unique(hits[row])).values)
            item_shingles = self.shingles.take(candidates)
            sizes = item_shingles.lengths
            shared_counts = item_shingles.with_values(
                np.isin(item_shingles.values, doc_shingles[row])
            ).sums()
            for idx in np.flatnonzero(
                shared_counts >= threshold * sizes - _ROUNDING_EPSILON
            ):
                yield row, (
                    self.item_ids[candidates[idx]],
                    sizes[idx],
                    shared_counts[idx],
                )


def _build_index(
    items: pa.Table, config: ContainmentSearchConfig
) -> dict[int, list[_SizePartition]]:
    """Index `items` by shingle width, partitioned into power-of-two size buckets."""
    item_ids = items["item_id"].combine_chunks()
    words = _hash_normalized_words(items["text"].combine_chunks())
    widths = np.minimum(words.lengths, config.width)
    index = {}
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        shingles = window_hashes(words.take(rows), width).distinct()
        buckets = np.ceil(np.log2(shingles.lengths))
        index[width] = [
            _SizePartition.build(
                item_ids.take(rows[indices]), shingles.take(indices), config
            )
            for indices in (
                np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)
            )
        ]
    return index


def _broadcast_indexes(
    benchmark: DataFrame, config: ContainmentSearchConfig
) -> list[Broadcast]:
    """Build and broadcast an index per `benchmark` block, one at a time. Returns at least one."""
    items = benchmark.select("item_id", "text").distinct()
    (total_bytes,) = items.agg(F.sum(F.octet_length("text"))).first()
    n_blocks = math.ceil((total_bytes or 1) / config.block_bytes)
    block = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    tables = (items.where(block == block_id).toArrow() for block_id in range(n_blocks))
    return [
        broadcast_model(benchmark.sparkSession, _build_index(table, config))
        for table in tables
    ]


def _with_matches(docs: DataFrame, index: Broadcast, threshold: float) -> DataFrame:
    """Add a `matches` column listing the items from one benchmark block found in each `text`."""

    def find_matches(texts: pa.Array) -> dict[str, list]:
        words = _hash_normalized_words(texts)
        matches = [[] for _ in range(len(texts))]
        for width, partitions in index.value.items():
            doc_shingles = window_hashes(words, width)
            for partition in partitions:
                for row, match in partition.matches(doc_shingles, threshold):
                    matches[row].append(match)
        return {"matches": matches}

    return with_text_analysis(
        docs, "text", find_matches, f"matches ARRAY<{_MATCH_SCHEMA}>"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Return one row per `doc_id` and `benchmark` item found in its `text`, with shingle counts.

    Words are lowercased and stripped of surrounding punctuation before comparison. Texts are never
    truncated. Texts and items that are null or have no words never match, and empty input produces
    no rows. Benchmark items are deduplicated, duplicate documents are matched separately, null ids
    are preserved, and other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    block_matches = (
        _with_matches(texts, index, config.containment).select(
            "doc_id", F.inline("matches")
        )
        for index in _broadcast_indexes(benchmark, config)
    )
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return functools.reduce(DataFrame.union, block_matches).withColumn(
        "containment", containment
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag, preserving all columns."""
    for block_id, index in enumerate(_broadcast_indexes(benchmark, config)):
        # Materialize between passes so a task never holds several blocks in memory at once.
        packed_df = pack_columns(materialize(docs) if block_id else docs, "text")
        docs = unpack_columns(
            _with_matches(packed_df, index, config.containment).where(
                F.size("matches") == 0
            )
        )
    return docs
