"""Pre-filter with a Bloom filter to avoid shuffling rows that cannot match.

The target keys are added to a Bloom filter, a table of 64-bit words in which each key sets a few
bits of one word. There are no false negatives, but false positives become more frequent as the
filter fills up, so candidate rows still have to be matched on the actual key.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.storage.workspace import materialize

# Caps the size of the broadcast filter regardless of the number of keys.
_MAX_WORDS = 2**20
_BITS_PER_KEY = 4


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 32), F.lit(_MAX_WORDS))


def _bloom_bit_mask(key_hash: Column) -> Column:
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    bits = (F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(F.xxhash64(*keys).alias("hash"))


def _split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    build_hash = F.col("hash")
    probe_hash = F.xxhash64(*keys)
    bloom_filter = hashes.groupBy(_word(build_hash).alias("_word")).agg(
        F.bit_or(_bloom_bit_mask(build_hash)).alias("_set")
    )
    joined = df.join(
        F.broadcast(materialize(bloom_filter)),
        _word(probe_hash) == F.col("_word"),
        "left",
    )
    might_match = F.coalesce("_set", F.lit(0)).bitwiseAND(
        _bloom_bit_mask(probe_hash)
    ) == _bloom_bit_mask(probe_hash)
    return tuple(
        joined.where(condition).select(df.columns)
        for condition in (might_match, ~might_match)
    )


def split_candidate_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose `keys` may occur in `other`, and the rest. Key types must match."""
    return _split_by_bloom_filter(df, keys, _hash_keys(other, keys))


def split_candidate_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the possible duplicates on `keys`, and the rest. Only hashes are shuffled."""
    return _split_by_bloom_filter(
        df, keys, _hash_keys(df, keys).groupBy("hash").count().where("count > 1")
    )
