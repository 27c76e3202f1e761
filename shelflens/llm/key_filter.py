"""Bloom filter pre-filtering, to avoid shuffling rows with long texts in a join that matches only a few of them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.workspace import materialize

KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4
MAX_BLOCKS = 4_000_000


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches against the materialized table ``keys``.

    The join key is all columns of ``keys``. Neither output is shuffled: rows are probed against a broadcast Bloom
    filter of at most ``max_blocks`` 16-byte blocks. The false positive rate rises when keys far outnumber blocks, but
    there are no false negatives.
    """
    key_hash = F.xxhash64(*keys.columns)
    block_id = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % min(
        keys.count() // KEYS_PER_BLOCK + 1, max_blocks
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = materialize(
        keys.groupBy(block_id.alias("filter_block")).agg(
            F.bit_or(bitmask).alias("filter_bits")
        ),
        "filter",
    )
    probed = df.join(
        F.broadcast(bloom_filter), block_id == F.col("filter_block"), "left"
    )
    might_match = F.col("filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.where(~might_match).select(df.columns), probed.where(
        might_match
    ).select(df.columns)


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``df`` with the materialized table ``keys`` on its columns, joining only the Bloom filter hits."""
    non_matches, possible_matches = split_by_bloom_filter(df, keys)
    return non_matches.unionByName(
        possible_matches.join(keys, keys.columns, "left_anti")
    )
