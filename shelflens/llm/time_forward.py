"""Compute subtree totals for a forest of any breadth and depth using time-forward processing.

Each task reads its shard's nodes in reverse level order from Spark's external sort. Each node sums the messages
addressed to it in a priority queue and sends the total to its parent, which comes later in the same order.

The forest is given as paths from its roots. The paths are range-partitioned into shards in lexicographic order, so
shards stay balanced however many paths share a prefix, and a subtree lies in one shard unless it spans a boundary.
Only the boundary nodes remain after the first sweep. A second sweep over them aggregates the messages from each
shard's roots.

Long paths are first split into bands of levels. The nodes between bands form a coarse forest, shallower by a factor of
the band height, whose totals are computed recursively and give each band the sum of its descendants in deeper bands.
"""

import heapq
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, starmap
from operator import add
from struct import Struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.batches import Batches
from shelflens.session import get_shuffle_parallelism
from shelflens.sources.files import Folder, resolve_folder
from shelflens.workspace import materialize, make_scratch_path

NODE_BYTES = 16
LEVELS_PER_BAND = 512
MESSAGES_IN_MEMORY = 1 << 19
MESSAGES_PER_READ = 1 << 12
RUNS_PER_MERGE = 16
STRETCHES = "path long, band long, nodes array<binary>, shard long"


class SpillingQueue:
    """A priority queue that keeps at most ``capacity`` tuples in memory and spills the rest to a folder as sorted runs.

    When a tier reaches ``fan_in`` runs, they are merged into one run of the next tier, so the number of open files and
    buffers grows only logarithmically with the number of items.
    """

    def __init__(
        self, layout: str, capacity: int, folder: Folder, fan_in: int = RUNS_PER_MERGE
    ) -> None:
        self._layout = Struct(layout)
        self._capacity = capacity
        self._folder = folder
        self._fan_in = fan_in
        self._recent: list[tuple] = []
        self._run_heads: list[tuple[tuple, int, int, Iterator[tuple]]] = []

    @property
    def open_runs(self) -> int:
        """The number of spilled runs that still hold items."""
        return len(self._run_heads)

    def push(self, item: tuple) -> None:
        """Add an item."""
        heapq.heappush(self._recent, item)
        if len(self._recent) >= self._capacity:
            self._spill(sorted(self._recent), tier=0)
            self._recent = []

    def pop_through(self, limit: tuple) -> Iterator[tuple]:
        """Pop the items whose prefix is at most ``limit``, in ascending order. An empty ``limit`` drains the queue."""
        in_memory_items = self._pop_recent(limit)
        return (
            heapq.merge(in_memory_items, self._pop_spilled(limit))
            if self._run_heads
            else in_memory_items
        )

    def _pop_recent(self, limit: tuple) -> Iterator[tuple]:
        while self._recent and self._recent[0][: len(limit)] <= limit:
            yield heapq.heappop(self._recent)

    def _pop_spilled(self, limit: tuple) -> Iterator[tuple]:
        while self._run_heads and self._run_heads[0][0][: len(limit)] <= limit:
            item, tier, _, run = heapq.heappop(self._run_heads)
            self._advance(run, tier)
            yield item

    def _spill(self, items: Iterable[tuple], tier: int) -> None:
        name = uuid.uuid4().hex
        chunks = batched(items, MESSAGES_PER_READ)
        self._folder.write(
            name, (b"".join(starmap(self._layout.pack, chunk)) for chunk in chunks)
        )
        self._advance(self._read(name), tier)
        same_tier_runs = [
            chain([head], run)
            for head, run_tier, _, run in self._run_heads
            if run_tier == tier
        ]
        if len(same_tier_runs) >= self._fan_in:
            self._run_heads = sorted(
                entry for entry in self._run_heads if entry[1] != tier
            )
            self._spill(heapq.merge(*same_tier_runs), tier + 1)

    def _advance(self, run: Iterator[tuple], tier: int) -> None:
        if head := next(run, None):
            heapq.heappush(self._run_heads, (head, tier, id(run), run))

    def _read(self, name: str) -> Iterator[tuple]:
        with self._folder.open(name) as file:
            while chunk := file.read(MESSAGES_PER_READ * self._layout.size):
                yield from self._layout.iter_unpack(chunk)


def subtree_totals(
    paths: DataFrame,
    nodes: DataFrame,
    values: Sequence[str],
    levels_per_band: int = LEVELS_PER_BAND,
    messages_in_memory: int = MESSAGES_IN_MEMORY,
) -> DataFrame:
    """Return ``nodes`` with each integer column in ``values`` replaced by its subtree sum, plus a ``depth`` column.

    ``paths`` has one row per ``path`` and zero-based ``depth``, with the ``node`` at that position as a key of
    `NODE_BYTES` bytes. ``nodes`` has one row per ``node``; its other columns pass through unchanged.
    """
    segments = _shard_path_segments(paths, levels_per_band)
    placed_nodes = materialize(
        nodes.join(_compute_node_placements(segments, levels_per_band), "node"),
        "placed-nodes",
    )
    if not (deeper_segments := segments.where("band > 0")).isEmpty():
        coarse_paths = deeper_segments.selectExpr(
            "path", "band - 1 AS depth", "nodes[0] AS node"
        )
        band_sums = (
            placed_nodes.where("band > 0")
            .groupBy(F.col("top").alias("node"))
            .agg(*_sum_aggregates(values))
        )
        coarse_totals = subtree_totals(
            coarse_paths, band_sums, values, levels_per_band, messages_in_memory
        )
        placed_nodes = _apply_messages(placed_nodes, coarse_totals, values)

    shard_totals = _sweep(
        placed_nodes.where("shard IS NOT NULL"), "shard", values, messages_in_memory
    )
    shard_root_messages = (
        shard_totals.where("depth IS NULL")
        .groupBy("node")
        .agg(*_sum_aggregates(values))
    )
    boundary_nodes = _apply_messages(
        placed_nodes.where("shard IS NULL"), shard_root_messages, values
    )
    boundary_totals = _sweep(boundary_nodes, "band", values, messages_in_memory)
    return (
        shard_totals.where("depth IS NOT NULL")
        .unionByName(boundary_totals)
        .select(*nodes.columns, "depth")
    )


def _shard_path_segments(paths: DataFrame, levels_per_band: int) -> DataFrame:
    """Split each path into one segment of ``nodes`` per ``band``, prefixed by its parent node, and assign a ``shard``."""
    depth = F.col("depth")
    num_partitions = get_shuffle_parallelism(paths.sparkSession)
    target_shard_size = paths.count() // num_partitions + 1

    def split_skewed_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Spark balances ranges by row count. Split one with long segments into extra shards for the subsequent tasks.
        cumulative_sizes = np.zeros(1, np.int64)
        for batch in filter(len, batches):
            cumulative_sizes = cumulative_sizes[-1] + np.cumsum(
                batch["nodes"].value_lengths().to_numpy()
            )
            shard_ids = (
                TaskContext.get().partitionId()
                + cumulative_sizes // target_shard_size * (num_partitions + 1)
            )
            yield batch.append_column("shard", pa.array(shard_ids))

    bands = F.sequence(
        F.floor(F.greatest(depth - 1, F.lit(0)) / levels_per_band),
        F.floor(depth / levels_per_band),
    )
    segments = (
        paths.withColumn("band", F.explode(bands))
        .groupBy("path", "band")
        .agg(
            F.sort_array(F.collect_list(F.struct(depth, "node")))["node"].alias("nodes")
        )
        .where("band = 0 OR size(nodes) > 1")
        .repartitionByRange(num_partitions, "band", "nodes", "path")
        .sortWithinPartitions("band", "nodes", "path")
    )
    # Range boundaries are sampled, so materialize the result to keep them consistent across readers and retries.
    return materialize(
        segments.mapInArrow(split_skewed_partition, STRETCHES), "path-stretches"
    )


def _compute_node_placements(segments: DataFrame, levels_per_band: int) -> DataFrame:
    """Return each node's ``depth``, ``band``, band root (``top``), in-band parent (``receiver``) and ``shard``.

    ``shard`` is null for nodes that appear in more than one shard.
    """
    in_first_band = F.col("band") == 0
    position = F.col("place")
    return (
        segments.select("*", F.posexplode("nodes").alias("place", "node"))
        .where(in_first_band | (position > 0))
        .groupBy(
            "node",
            "band",
            (F.col("band") * levels_per_band + position).alias("depth"),
            F.when(~in_first_band, F.col("nodes")[0]).alias("top"),
            F.when(in_first_band | (position > 1), F.get("nodes", position - 1)).alias(
                "receiver"
            ),
        )
        .agg(F.when(F.min("shard") == F.max("shard"), F.min("shard")).alias("shard"))
    )


def _sweep(
    nodes: DataFrame, part: str, values: Sequence[str], messages_in_memory: int
) -> DataFrame:
    """Compute subtree totals, partitioned by column ``part``. Undelivered messages become rows with a null depth."""
    spark = nodes.sparkSession
    layout = f"<q{NODE_BYTES}s{len(values)}q"
    zeros = (0,) * len(values)
    spill_dir = resolve_folder(spark, make_scratch_path(spark, "queue-runs"))

    def sweep_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        queue, pending_sums, schema = (
            SpillingQueue(layout, messages_in_memory, spill_dir),
            defaultdict(lambda: zeros),
            None,
        )

        def accumulate_messages(limit: tuple) -> None:
            for _, receiver, *sums in queue.pop_through(limit):
                pending_sums[receiver] = tuple(map(add, pending_sums[receiver], sums))

        def visit_node(
            depth: int, node: bytes, receiver: bytes | None, *node_values: int
        ) -> tuple[int, ...]:
            accumulate_messages((-depth, node))
            totals = tuple(map(add, node_values, pending_sums.pop(node, zeros)))
            if receiver is not None:
                queue.push((1 - depth, receiver, *totals))
            return totals

        for batch in filter(len, batches):
            columns = (
                batch.select(["depth", "node", "receiver", *values])
                .to_pydict()
                .values()
            )
            totals, schema = (
                dict(zip(values, zip(*map(visit_node, *columns)))),
                batch.schema,
            )
            yield pa.record_batch(
                [totals.get(name, batch[name]) for name in schema.names], schema
            )
        accumulate_messages(())
        if pending_sums:
            outgoing_rows = [
                dict(zip(values, sums), node=receiver)
                for receiver, sums in pending_sums.items()
            ]
            yield pa.RecordBatch.from_pylist(outgoing_rows, schema)

    num_partitions = get_shuffle_parallelism(spark)
    partitioned_nodes = nodes.repartitionById(
        num_partitions, (F.col(part) % num_partitions).cast("int")
    )
    sorted_nodes = partitioned_nodes.sortWithinPartitions(F.desc("depth"), "node")
    return materialize(
        sorted_nodes.mapInArrow(sweep_partition, nodes.schema.toNullable()),
        "subtree-totals",
    )


def _apply_messages(
    nodes: DataFrame, messages: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Add the values in ``messages``, which has at most one row per node, to the matching nodes."""
    joined = nodes.join(
        messages.select("node", F.struct(*values).alias("received")), "node", "left"
    )
    sums = {
        name: F.col(name) + F.zeroifnull(F.col("received")[name]) for name in values
    }
    return joined.withColumns(sums).drop("received")


def _sum_aggregates(values: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in values]
