"""Build a prefix trie of conversations to measure the savings from a shared-prefix cache or loss mask.

A node is a distinct prefix of turns, and its members are the conversations that start with that prefix. Its key is the
XOR of the 128-bit hashes of each turn and its depth. This avoids shuffling text, and the cumulative XOR of even the
longest conversation can be split across tasks. Subtree aggregates come from `time_forward.subtree_totals`.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.llm.batches import Batches, count_words, find_run_offsets, slice_batches
from shelflens.llm.corpus import text
from shelflens.llm.time_forward import (
    LEVELS_PER_BAND,
    MESSAGES_IN_MEMORY,
    NODE_BYTES,
    subtree_totals,
)
from shelflens.operators.joins import salted_lookup
from shelflens.operators.ranking import ROWS_PER_TASK, add_row_numbers
from shelflens.workspace import materialize

KEY_HALF_COLUMNS = ("high", "low")
ROOT_KEY = bytes(NODE_BYTES)
DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie's ``nodes`` and its ``prefixes``, which map each ``conv_id`` and ``depth`` to a ``node``.

    Each node has a key (``node``), a ``depth``, a label (the smallest ``conv_id`` of its members), its parent's label
    (``parent_conv_id``), counts of members (``n_convs``), children (``n_children``) and subtree leaves (``n_leaves``),
    the ``digest`` of its last turn, and ``saved_tokens``: the words saved in its subtree by storing each turn once
    rather than once per member. Subtree aggregates include the node itself.
    """

    nodes: DataFrame
    prefixes: DataFrame

    @property
    def endings(self) -> DataFrame:
        """The terminal ``node`` of each ``conv_id``, which represents the full conversation."""
        return self.prefixes.groupBy("conv_id").agg(
            F.max_by("node", "depth").alias("node")
        )

    def loss_mask(self) -> DataFrame:
        """Return each turn's ``conv_id`` and ``depth``, with two ways to count a shared prefix only once in training.

        ``trained`` is true only for the smallest ``conv_id`` sharing the turn; ``weight`` is split evenly among all.
        """
        owners = self.nodes.select("node", F.col("conv_id").alias("owner"), "n_convs")
        turns = salted_lookup(
            self.prefixes.where("depth > 0"), owners, ["node"], "conv_id"
        )
        return turns.selectExpr(
            "conv_id", "depth", "conv_id = owner AS trained", "1 / n_convs AS weight"
        )

    def with_turns(self, conversations: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn. Both are null for the root."""
        distinct_turns = (
            _hash_turns(conversations).select("digest", "role", "text").distinct()
        )
        return salted_lookup(self.nodes, distinct_turns, ["digest"], "node", "left")

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated ids that end at each node.

        The ids are sorted and serialized in parallel, and the resulting chunks are then hashed incrementally.
        """
        partitioned_endings = self.endings.select("node", "conv_id").repartitionByRange(
            "node", "conv_id"
        )
        id_chunks = partitioned_endings.sortWithinPartitions(
            "node", "conv_id"
        ).mapInArrow(_serialize_ids, "node binary, conv_id long, ids binary")
        chunks_by_node = (
            id_chunks.repartition("node")
            .sortWithinPartitions("node", "conv_id")
            .select("node", "ids")
        )
        digests = chunks_by_node.mapInArrow(
            _hash_ids, "node binary, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def number_turns(
    conversations: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows to (``conv_id``, ``depth``, ``digest``, ``n_words``).

    ``depth`` is the 1-based row number ordered by ``turn``, nulls first, with ties broken by role and then text.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and texts are compared in full.
    Rows with a null ``conv_id`` are dropped. Extra columns are ignored.
    """
    hashed_turns = _hash_turns(conversations).withColumn(
        "slot", F.xxhash64("conv_id", "turn")
    )
    tied_slots = materialize(
        hashed_turns.groupBy("slot").count().where("count > 1"), "tied-turns"
    )
    # Include the text in later shuffles only when it is needed as a tie-breaker.
    with_tie_breaks = hashed_turns.join(tied_slots, "slot", "left").select(
        "conv_id",
        "turn",
        F.when(F.isnotnull("count"), F.struct("role", "text")).alias("tie_break"),
        "digest",
        "text",
    )
    with_counts = with_tie_breaks.mapInArrow(
        _with_word_counts, with_tie_breaks.drop("text").schema.add("n_words", "long")
    )
    numbered = add_row_numbers(
        materialize(with_counts, "turns"),
        ["conv_id"],
        ["turn", "tie_break"],
        "depth",
        rows_per_task,
    )
    return materialize(
        numbered.select("conv_id", "depth", "digest", "n_words"), "numbered-turns"
    )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    levels_per_band: int = LEVELS_PER_BAND,
    messages_in_memory: int = MESSAGES_IN_MEMORY,
) -> PrefixTrie:
    """Build the prefix trie from the output of `number_turns`.

    ``conv_ids`` must list every conversation once. It is required only if some have no turns; those belong only to the
    root and end there. If there are no conversations, the trie has no nodes, not even a root.
    """
    conv_ids = turns.where("depth = 1") if conv_ids is None else conv_ids
    roots = conv_ids.select(
        "conv_id",
        F.lit(0).alias("depth"),
        F.lit(ROOT_KEY).alias("node"),
        F.lit(0).alias("n_words"),
    )
    prefixes = materialize(
        _with_node_keys(turns, levels_per_band).unionByName(
            roots, allowMissingColumns=True
        ),
        "prefixes",
    )

    node_stats = prefixes.groupBy("node", "parent", "digest", "n_words").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    node_stats = materialize(node_stats, "trie-nodes")
    child_counts = node_stats.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    per_node_metrics = {
        "n_children": F.zeroifnull("n_children"),
        "n_leaves": F.isnull("n_children").cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_words"),
    }
    nodes = node_stats.join(child_counts, "node", "left").withColumns(per_node_metrics)
    paths = prefixes.selectExpr("conv_id AS path", "depth", "node")
    totals = subtree_totals(
        paths, nodes, ["n_leaves", "saved_tokens"], levels_per_band, messages_in_memory
    )

    parents = node_stats.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    enriched_nodes = salted_lookup(totals, parents, ["parent"], "node", "left").select(
        "node",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "digest",
    )
    return PrefixTrie(enriched_nodes, prefixes.select("conv_id", "depth", "node"))


def _hash_turns(conversations: DataFrame) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text()
    )
    hash_input = F.concat_ws(":", F.octet_length("role").cast("string"), "role", "text")
    return turns.dropna(subset="conv_id").withColumn(
        "digest", F.unhex(F.sha2(hash_input, 256)).substr(1, NODE_BYTES)
    )


def _with_word_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield batch.drop_columns("text").append_column(
            "n_words", pa.array(count_words(batch["text"]))
        )


def _with_node_keys(turns: DataFrame, levels_per_band: int) -> DataFrame:
    """Add ``node`` and ``parent`` keys: a cumulative XOR within each depth band, combined with all earlier bands."""
    hashed = turns.withColumns(
        {half: F.xxhash64(F.lit(half), "depth", "digest") for half in KEY_HALF_COLUMNS}
    )
    hashed = hashed.withColumn("band", F.floor(F.col("depth") / levels_per_band))
    preceding_bands_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    base = F.struct(
        *(
            F.bit_xor(F.bit_xor(half)).over(preceding_bands_window).alias(half)
            for half in KEY_HALF_COLUMNS
        )
    )
    offsets = (
        hashed.groupBy("conv_id", "band")
        .agg(base.alias("base"))
        .where("base.high IS NOT NULL")
    )
    band_window = Window.partitionBy("conv_id", "band").orderBy("depth")
    node_halves = [
        F.bit_xor(half).over(band_window).bitwiseXOR(F.zeroifnull(f"base.{half}"))
        for half in KEY_HALF_COLUMNS
    ]
    parent_halves = [
        running_xor.bitwiseXOR(F.col(half))
        for running_xor, half in zip(node_halves, KEY_HALF_COLUMNS)
    ]
    return hashed.join(offsets, ["conv_id", "band"], "left").select(
        "conv_id",
        "depth",
        "digest",
        "n_words",
        _halves_to_key(node_halves).alias("node"),
        _halves_to_key(parent_halves).alias("parent"),
    )


def _halves_to_key(halves: Iterable[Column]) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def _serialize_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = find_run_offsets(batch["node"].dictionary_encode().indices.to_numpy())
        ids = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, batch["conv_id"].cast(pa.string())),
            ",",
        )
        yield batch.take(offsets[:-1]).append_column("ids", ids.cast(pa.binary()))


def _hash_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    def hash_chunks(id_chunks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(id_chunks)[1])
        for _, ids in id_chunks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        {"node": node, "ends_sha256": hash_chunks(group)}
        for node, group in groupby(rows, itemgetter(0))
    )
    return (
        pa.RecordBatch.from_pylist(records)
        for records in batched(digests, DIGESTS_PER_BATCH)
    )
