"""Exact deduplication by two-pass Bloom filtering, in built-in functions only.

Texts are equal if they are identical once all white space is deleted. The first pass builds a Bloom filter of the
digests that may occur more than once. The second probes it: suspects are shuffled and compared by their full digest,
and all other rows pass straight through.

The filter is blocked. A digest picks one 64-bit block and one bit in each of that block's four lanes. A bit is set if
two rows hit it, so a repeated digest always finds its four bits set, and about one unique digest in a thousand does.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.corpus import WHITE_SPACE, wrap_rows_in_struct, doc_id, text
from shelflens.operators.joins import salted_lookup
from shelflens.operators.ranking import first_row_per_group
from shelflens.workspace import materialize

LANES = 4
BITS_PER_LANE = 16
ROWS_PER_BLOCK = 2
MAX_BROADCAST_BLOCKS = 4_000_000


class DuplicateBloomFilter(NamedTuple):
    """The ``blocks`` of a Bloom filter that can match a digest, and the expression for a digest's ``block``."""

    blocks: DataFrame
    block: Column

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows whose ``digest`` is certainly unique, and the suspects."""
        probed = rows.withColumn("block", self.block).join(
            F.broadcast(self.blocks), "block", "left"
        )
        wanted = reduce(lambda bits, bit: bits.bitwiseOR(bit), _lane_bit_masks())
        suspect = F.col("bits").bitwiseAND(wanted).eqNullSafe(wanted)
        return probed.where(~suspect).select(rows.columns), probed.where(
            suspect
        ).select(rows.columns)


def mark_exact_duplicates(
    docs: DataFrame, max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its text without spaces.

    Of equal texts, the one with the most code points stays, then the one with the smallest id; a null id comes last.
    Null, empty and blank texts are all equal. A repeated row counts in ``group_size`` each time it occurs, and its
    occurrences share one result. An empty table gives no rows, and other columns are ignored.
    """
    digests = materialize(
        docs.select(doc_id(), _text_digest(), _dedup_sort_key()), "text-digests"
    )
    unique, suspects = build_duplicate_filter(digests, max_broadcast_blocks).split(
        digests
    )
    groups = suspects.groupBy("digest").agg(
        F.min("preference").alias("best"), F.count("*").alias("group_size")
    )
    alone = unique.withColumns(
        {"best": F.col("preference"), "group_size": F.lit(1).cast("long")}
    )
    return alone.unionByName(
        salted_lookup(suspects, groups, ["digest"], "doc_id")
    ).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("preference") == F.col("best")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """The rows that `mark_exact_duplicates` keeps, with all their columns. A repeated row stays only once."""
    repeats = build_duplicate_filter(
        materialize(docs.select(_text_digest()), "text-digests"), max_broadcast_blocks
    )
    unique, suspects = repeats.split(
        wrap_rows_in_struct(docs, _text_digest(), _dedup_sort_key())
    )
    return unique.unionByName(
        first_row_per_group(suspects, ["digest"], ["preference"])
    ).select("row.*")


def build_duplicate_filter(
    digests: DataFrame, max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS
) -> DuplicateBloomFilter:
    """The filter of the values that may be repeated in a stored ``digest`` column.

    It is built with room for every row, and what remains of it is folded into at most ``max_broadcast_blocks`` blocks
    of 16 bytes. Once there are many repeated digests for each of those, more unique rows become suspects; the results
    stay the same.
    """
    size = max(1, digests.count() // ROWS_PER_BLOCK)
    hits = digests.select(
        _block_index(size).alias("block"),
        F.explode(F.array(*_lane_bit_masks())).alias("bit"),
    )
    hit_twice = hits.groupBy("block", "bit").count().where("count > 1")
    blocks = (
        hit_twice.groupBy("block")
        .agg(F.bit_or("bit").alias("bits"))
        .where(F.bit_count("bits") >= LANES)
    )
    folded = blocks.groupBy((F.col("block") % max_broadcast_blocks).alias("block")).agg(
        F.bit_or("bits").alias("bits")
    )
    return DuplicateBloomFilter(
        materialize(folded, "bloom-filter"), _block_index(size) % max_broadcast_blocks
    )


def _text_digest() -> Column:
    squeezed = reduce(
        lambda value, space: F.replace(value, F.lit(space)), WHITE_SPACE, text()
    )
    return F.sha2(squeezed, 256).alias("digest")


def _dedup_sort_key() -> Column:
    brevity = -F.length(text())
    no_id = doc_id().isNull()
    return F.struct(brevity.alias("brevity"), no_id.alias("no_id"), doc_id()).alias(
        "preference"
    )


def _parse_digest_slice(first: int, count: int) -> Column:
    return F.conv(F.substring("digest", first, count), 16, 10).cast("long")


def _block_index(size: int) -> Column:
    return _parse_digest_slice(LANES + 1, 15) % size


def _lane_bit_masks() -> list[Column]:
    places = (
        (_parse_digest_slice(lane + 1, 1) + lane * BITS_PER_LANE).cast("int")
        for lane in range(LANES)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    ]
