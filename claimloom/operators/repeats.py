"""Separate potential duplicates from unique rows without shuffling the full rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    get,
    lit,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from claimloom.operators.joins import lookup_small

# The Bloom filter has at most 2 ** BLOCK_BITS rows of 16 words, small enough to broadcast.
BLOCK_BITS = 16
_WORD_BITS = 4
_BITS_PER_KEY = 3


def _hash_bits(start: int, num_bits: int) -> Column:
    return shiftright("_hash", start).bitwiseAND((1 << num_bits) - 1).cast("int")


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with guaranteed unique keys and potential duplicates.

    Null keys are treated as equal. Only key hashes are shuffled, and the duplicate hashes populate
    a Bloom filter of bounded size. Its false positive rate rises as it fills: under 1% at four
    million duplicate keys, over 50% at forty million. ``df`` is evaluated eagerly and again for
    each output, so it must be deterministic.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    block_index = _hash_bits(32, BLOCK_BITS)
    word_index = _hash_bits(0, _WORD_BITS)
    bit_offsets = (_hash_bits(_WORD_BITS + 6 * n, 6) for n in range(_BITS_PER_KEY))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = reduce(Column.bitwiseOR, bits)

    duplicate_hashes = hashed_df.groupBy("_hash").count().filter(col("count") > 1)
    words = (
        bit_or(when(word_index == n, mask).otherwise(0)) for n in range(1 << _WORD_BITS)
    )
    bloom_filter = duplicate_hashes.groupBy(block_index.alias("_block")).agg(
        array(*words).alias("_words")
    )
    joined_df = lookup_small(
        hashed_df.withColumn("_block", block_index),
        bloom_filter,
        ["_block"],
        spread_by=row_id,
    )
    is_candidate = zeroifnull(get("_words", word_index)).bitwiseAND(mask) == mask
    return joined_df.filter(~is_candidate).select(*df.columns), joined_df.filter(
        is_candidate
    ).select(*df.columns)
