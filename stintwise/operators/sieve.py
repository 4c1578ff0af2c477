"""Bloom filter pre-filtering, to separate the few rows that need a shuffle from the rest.

The keys of interest are hashed into a table of 64-bit words that fits the broadcast limit regardless of the key
count. There are no false negatives, but false positives increase as the filter fills, so an exact join or window on
the candidate rows must follow. The input DataFrames are read more than once and must be deterministic.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.session import max_broadcast_bytes
from stintwise.workspace import stage

_SLOT_BYTES = 32
# Each key sets four bits of its word. Each position comes from six bits of the hash, starting at these offsets.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


class BloomSplit(NamedTuple):
    """Possible matches (`suspects`) and definite non-matches (`others`). Equal keys are always on the same side."""

    suspects: DataFrame
    others: DataFrame


def _hash_keys(
    df: DataFrame, keys: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    """Hash the keys, cast to the types in `reference_df` because equal numbers of different types hash differently."""
    return df.select(
        F.xxhash64(
            *(F.col(key).try_cast(reference_df.schema[key].dataType) for key in keys)
        ).alias("hash")
    )


def _bloom_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> BloomSplit:
    num_slots = max_broadcast_bytes(rows.sparkSession) // _SLOT_BYTES
    if num_slots < 1:
        return BloomSplit(rows, rows.limit(0))
    bloom_df = hashes_df.groupBy(F.pmod("hash", num_slots).alias("_slot")).agg(
        F.bit_or(_bloom_mask(F.col("hash"))).alias("_word")
    )
    key_hash = F.xxhash64(*keys)
    joined_df = rows.join(
        F.broadcast(bloom_df), F.pmod(key_hash, num_slots) == F.col("_slot"), "left"
    )
    might_match = (
        F.col("_word")
        .bitwiseAND(_bloom_mask(key_hash))
        .eqNullSafe(_bloom_mask(key_hash))
    )
    return BloomSplit(
        *(
            joined_df.filter(condition).drop("_slot", "_word")
            for condition in (might_match, ~might_match)
        )
    )


def sieve_matches(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> BloomSplit:
    """Split `rows`, without shuffling them, by whether their key may occur in `other`. Matching is null-safe."""
    return _split_by_bloom_filter(rows, keys, _hash_keys(other, keys, rows))


def sieve_repeats(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> BloomSplit:
    """Split `rows` by whether their key may have a duplicate in `rows` or `other`. Only hashes are shuffled."""
    counts_df = (
        _hash_keys(rows, keys, rows)
        .union(_hash_keys(other, keys, rows))
        .groupBy("hash")
        .count()
    )
    # Stage the duplicate hashes: both sides of the split need them, and Spark doesn't always reuse the shuffle.
    return _split_by_bloom_filter(
        rows, keys, stage(counts_df.filter(F.col("count") > 1).select("hash"))
    )
