"""Parity sketches of shingle sets, used to bound Jaccard similarity.

Each shingle flips one bit of its set's sketch. Shingles common to two sets cancel out, so the
Hamming distance between two sketches is at most the size of the sets' symmetric difference.

A sketch is split into one-byte blocks. Two similar sets differ in fewer shingles than there are
blocks, so by the pigeonhole principle at least one block is unaffected by their differences. Since
eight bits alone would collide by chance, a block's join key (its signature) is a wider parity of
the same shingles: the XOR of their 64-bit hashes.

Only sketches of equal length are comparable. Size band `b` covers sets of up to `2**b` shingles and
uses `2**(b - 1)` blocks. A set is also replicated to each lower band that could contain a match.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np

from feedwarden.llm.ragged import Ragged

# The low bits of a signature encode its band.
BAND_MASK = 63

# Sketches in this band are exactly one 64-bit word long.
_LOWEST_BAND = 4

_SHINGLES_PER_SPARE_BLOCK = 64


def _size_to_band(sizes: np.ndarray) -> np.ndarray:
    bit_length = np.frexp(np.maximum(sizes - 1, 0))[1]
    return np.maximum(bit_length, _LOWEST_BAND).astype(np.int64)


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity for a match, as the exact integer ratio `shared / union`."""

    shared: int
    union: int

    @classmethod
    def of(cls, similarity: float) -> Self:
        """Create a threshold from a decimal similarity such as 0.8."""
        if not 0 < similarity <= 1:
            raise ValueError("a similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between each set and any matching set."""
        return sizes * (self.union - self.shared) // self.shared

    def allows(self, difference: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets with this symmetric difference and combined size match."""
        return difference * (self.union + self.shared) <= total_size * (
            self.union - self.shared
        )

    def bands(self, sizes: np.ndarray) -> Ragged:
        """Return each set's bands, from that of its smallest possible match up to its own."""
        min_bands = _size_to_band(-(-sizes * self.shared // self.union))
        band_counts = np.where(sizes > 0, _size_to_band(sizes) - min_bands + 1, 0)
        base_bands = Ragged.of_lengths(np.repeat(min_bands, band_counts), band_counts)
        return base_bands.with_values(base_bands.values + base_bands.places())


class SketchBlocks(NamedTuple):
    """Block signatures, with one row per (set, band) pair."""

    owner: np.ndarray
    slack: np.ndarray
    signatures: Ragged
    """Signatures of the non-empty blocks, in descending order of shingle count."""

    def fullest(self) -> Ragged:
        """Return each row's signature prefix: the first `slack` signatures plus a few extra.

        A matching set's prefix contains all but at most `slack` of them. The extras prevent false
        candidates caused by one or two shared lines. Their number must depend only on the band,
        or the prefix of the smaller set in a matching pair could be too short.
        """
        bands = self.signatures.values[self.signatures.offsets[:-1]] & BAND_MASK
        prefix_lengths = self.slack + 2 + (1 << bands) // _SHINGLES_PER_SPARE_BLOCK
        return self.signatures.where(
            self.signatures.places() < self.signatures.spread(prefix_lengths)
        )


def sketch_blocks(shingle_sets: Ragged, threshold: JaccardThreshold) -> SketchBlocks:
    """Compute block signatures for `shingle_sets`, each of which must be sorted ascending.

    Empty blocks are omitted because they would all match each other. Matching sets that share no
    other block both have at most `slack` non-empty blocks, so such sets get one sentinel signature.
    """
    bands = threshold.bands(shingle_sets.lengths)
    set_indices = bands.owners()
    band_ids = bands.values
    shingles = shingle_sets.take(set_indices)
    slack = threshold.slack(shingle_sets.lengths[set_indices])

    block_ids = shingles.values >> shingles.spread((65 - band_ids).astype(np.uint64))
    is_block_start = np.ones(len(block_ids), bool)
    is_block_start[1:] = block_ids[1:] != block_ids[:-1]
    is_block_start[shingles.offsets[:-1]] = True
    block_starts = np.flatnonzero(is_block_start)
    n_nonempty = shingles.with_values(is_block_start).sums()
    parities = Ragged.of_lengths(
        np.bitwise_xor.reduceat(shingles.values, block_starts), n_nonempty
    )

    block_sizes = np.diff(block_starts, append=len(block_ids))
    sort_order = np.argsort((parities.owners() << 32) - block_sizes, kind="stable")
    needs_sentinel = n_nonempty <= slack
    values = np.insert(
        parities.values[sort_order], parities.offsets[1:][needs_sentinel], 0
    )
    sorted_parities = Ragged.of_lengths(values, n_nonempty + needs_sentinel)
    signatures = values.view(np.int64) & ~BAND_MASK | sorted_parities.spread(band_ids)
    return SketchBlocks(set_indices, slack, sorted_parities.with_values(signatures))


def parity_sketches(shingle_sets: Ragged, bands: np.ndarray) -> Ragged:
    """Compute each set's parity sketch in its given band, as 64-bit words."""
    n_words = 1 << (bands - _LOWEST_BAND)
    sketches = Ragged.of_lengths(np.zeros(n_words.sum(), np.uint64), n_words)
    bit_indices = shingle_sets.values >> shingle_sets.spread(
        (62 - bands).astype(np.uint64)
    )
    word_indices = shingle_sets.spread(sketches.offsets[:-1]) + (
        bit_indices >> 6
    ).astype(np.int64)
    np.bitwise_xor.at(sketches.values, word_indices, np.uint64(1) << (bit_indices & 63))
    return sketches


def hamming_distances(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between `sketch` and each row of `candidates`."""
    return np.bitwise_count(candidates ^ sketch).sum(axis=1, dtype=np.int64)
