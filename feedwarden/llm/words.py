"""Words, characters and shingles of a chunk of texts, for use inside tasks."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedwarden.llm.ragged import Ragged

SHINGLE_WIDTH = 5

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def code_points(strings: pa.Array) -> Ragged:
    """The characters of each string, as numbers."""
    joined = str(Ragged.from_binary(strings, np.uint8).values.data, "utf-8")
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return Ragged.of_lengths(points, pc.utf8_length(strings).to_numpy())


def classify_code_points(
    points: np.ndarray, rule: Callable[[str], int], dtype: type
) -> np.ndarray:
    """The result of `rule` for each code point, asking it once per distinct character."""
    table = np.zeros(int(points.max(initial=0)) + 1, dtype)
    table[points] = 1
    present = np.flatnonzero(table)
    table[present] = [rule(chr(point)) for point in present]
    return table[points]


def window_hashes(hashes: Ragged, width: int) -> Ragged:
    """One hash for every `width` consecutive word hashes of a row; none for a shorter row."""
    count = max(len(hashes.values) - width + 1, 0)
    combined = np.zeros(len(hashes.values), np.uint64)
    for shift in range(width):
        combined[:count] *= _GOLDEN_RATIO
        combined[:count] += hashes.values[shift : shift + count]
    is_whole = np.ones(len(combined), bool)
    for back in range(1, width):
        is_whole[hashes.offsets[1:][hashes.lengths >= back] - back] = False
    lengths = np.maximum(hashes.lengths - width + 1, 0)
    return Ragged.of_lengths(mix64(combined[is_whole]), lengths)


@dataclass(frozen=True, eq=False)
class Words:
    """Each text as `codes` into a `vocabulary`, so that work on a word is done once per chunk."""

    vocabulary: pa.Array
    codes: Ragged

    @classmethod
    def from_lists(cls, pieces: pa.ListArray) -> Self:
        """Encode texts that are already cut into pieces."""
        encoded = pieces.flatten().dictionary_encode()
        lengths = pc.list_value_length(pieces).to_numpy()
        return cls(
            encoded.dictionary, Ragged.of_lengths(encoded.indices.to_numpy(), lengths)
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """The runs of anything but ASCII white space. A null text has none."""
        return cls.from_lists(
            pc.ascii_split_whitespace(texts.fill_null(""))
        ).without_blanks()

    def without_blanks(self) -> "Words":
        """Leave out the pieces that hold nothing but ASCII white space."""
        is_filled = (
            pc.binary_length(pc.ascii_trim_whitespace(self.vocabulary)).to_numpy() > 0
        )
        if is_filled.all():
            return self
        return Words(self.vocabulary, self.codes.where(is_filled[self.codes.values]))

    def look_up(self, per_word: np.ndarray) -> Ragged:
        """The texts, with each word replaced by its vocabulary entry's value in `per_word`."""
        return self.codes.with_values(per_word[self.codes.values])

    def hashes(self) -> Ragged:
        """The texts, with each word replaced by its hash."""
        return self.look_up(hash_strings(self.vocabulary))


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WIDTH) -> Ragged:
    """The distinct word shingles of each text, as ascending 64-bit hashes, with A-Z lower-cased.

    A text of fewer than `width` words is a single shingle, and one without words has none.
    """
    hashes = Words.split(pc.ascii_lower(texts)).hashes()
    missing = np.where(hashes.lengths > 0, np.maximum(width - hashes.lengths, 0), 0)
    padded = np.insert(hashes.values, np.repeat(hashes.offsets[1:], missing), 0)
    return window_hashes(
        Ragged.of_lengths(padded, hashes.lengths + missing), width
    ).distinct()
