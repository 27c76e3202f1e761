"""Near-duplicate embedding detection using Euclidean p-stable LSH, verified by exact cosine similarity.

On unit vectors a cosine threshold is equivalent to a Euclidean radius. Each hash table quantises several Gaussian
projections, so vectors within that radius are likely to collide in some table, while unrelated vectors rarely do.

Identical vectors are deduplicated first, and dense groups of near duplicates are clustered into balls whose angular
radius is half the threshold angle. By the triangle inequality all members of a ball are linked, so their links are
counted without pairwise comparison.

Oversized buckets are split into blocks, and each pair of blocks not contained in a single ball forms a tile, the unit
of work for a task. A pair of vectors is counted only in the first table where it collides, so tasks return link counts
and spanning edges instead of all pairs.

Every table needs its own copy of the vectors, and a large dataset needs hundreds of tables, so they are processed a few
at a time. Each pass materializes its links and deletes its shuffle files, which bounds both executor disk usage and
the recomputation needed after an executor is lost.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.llm.batches import Batches, find_run_offsets, rebatch_by_key
from shelflens.llm.components import contract_to_stars, with_components
from shelflens.operators.joins import salted_lookup
from shelflens.operators.ranking import first_row_per_group
from shelflens.sources.results import no_rows
from shelflens.workspace import materialize

CELL_WIDTH_IN_RADII = 4
MIN_PROJECTIONS = 6
STRANGERS_PER_BUCKET = 256
CROWD_SIZE = 1024
# Probability that a vector on a ball's boundary collides with its centre. Missed vectors go through the regular search.
BALL_RECALL = 0.999
ROUNDING_MARGIN = 1e-9
VECTORS_PER_BLOCK = 1024
TABLES_PER_PASS = 8
GRID = 2.0**20
BUCKET = ("table", "bucket")
TILE = (*BUCKET, "low", "high")
FINDINGS = "node long, root long, links long"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class LshFamily(NamedTuple):
    """A family of hash tables, each quantising ``projections`` random projections into cells of the given ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    def buckets(self, vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return the bucket of each vector in each of the given tables.

        Vectors and directions are both rounded to a grid, which makes their dot products exact, so a vector gets the
        same buckets on every machine and in every batch.
        """
        unit_vectors = np.rint(
            vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True)) * GRID
        )
        buckets = np.empty((len(vectors), len(tables)), np.int64)
        for i, table in enumerate(tables):
            rng = np.random.default_rng([self.seed, vectors.shape[1], table])
            directions = np.rint(
                rng.standard_normal((vectors.shape[1], self.projections)) * GRID
            )
            cells = np.floor(
                unit_vectors @ directions / (GRID**2 * self.width)
                + rng.random(self.projections)
            )
            buckets[:, i] = cells.astype(np.int64) @ rng.integers(
                1 << 62, size=self.projections
            )
        return buckets

    def tables_for(self, cosine: float, recall: float) -> int:
        """Return the number of tables needed for two vectors at this cosine to collide with probability ``recall``."""
        collision_prob = (
            _collision_probability(self.width / math.sqrt(2 - 2 * cosine))
            ** self.projections
        )
        return math.ceil(math.log(1 - recall, 1 - collision_prob))


def choose_lsh_family(
    num_vectors: int, threshold: float, recall: float, seed: int
) -> LshFamily:
    """Choose enough projections to keep buckets small, and enough tables to reach ``recall`` at ``threshold``."""
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    width = CELL_WIDTH_IN_RADII * math.sqrt(2 - 2 * threshold)
    false_positive_prob = _collision_probability(width / math.sqrt(2))
    projections = max(
        MIN_PROJECTIONS,
        math.ceil(
            math.log(STRANGERS_PER_BUCKET / max(num_vectors, 1), false_positive_prob)
        ),
    )
    single_table = LshFamily(1, projections, width, seed)
    return single_table._replace(tables=single_table.tables_for(threshold, recall))


def mark_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 42,
    vectors_per_block: int = VECTORS_PER_BLOCK,
    tables_per_pass: int = TABLES_PER_PASS,
    crowd_size: int = CROWD_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    A pair whose cosine is exactly ``threshold`` is linked with probability ``recall``. More similar pairs are linked
    with higher probability, and pairs below the threshold never are. ``component_id`` is the smallest id in the
    connected component, and rows with that id are kept. ``vectors_per_block`` and ``tables_per_pass`` only control how
    the work is partitioned and don't affect the result. Buckets with more than ``crowd_size`` vectors are clustered
    into balls, within which no link is missed.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked; nor are vectors of
    different dimensions. Duplicate rows link with each other. A row with a null id joins its component but never
    supplies the component id. Empty input returns no rows, and other columns are ignored.
    """
    input_df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    valid_df = input_df.where(_is_finite_nonzero())
    invalid_df = input_df.where(~_is_finite_nonzero())
    distinct_df = valid_df.groupBy("embedding").agg(F.count("*").alias("copies"))
    points = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    hashing = choose_lsh_family(points.count(), threshold, recall, seed)
    balls = _cluster_dense_buckets(points, hashing, threshold, crowd_size)
    if balls.isEmpty():
        points = points.withColumn("ball", F.lit(None).cast("long"))
    else:
        points = materialize(
            points.join(balls.selectExpr("node", "root AS ball"), "node", "left"),
            "placed-vectors",
        )

    def compare_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", 2 * vectors_per_block):
            for entries, vectors in _group_by_dimension(batch):
                yield _summarize_new_edges(entries, vectors, hashing, threshold)

    def run_pass(first_table: int) -> DataFrame:
        tables = range(first_table, min(first_table + tables_per_pass, hashing.tables))
        tiles = _tiles(points, hashing, tables, vectors_per_block)
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
            "tile", *TILE, "block"
        )
        return materialize(
            sorted_tiles.mapInArrow(compare_tiles, FINDINGS), "vector-links"
        )

    with _eager_shuffle_cleanup(embeddings.sparkSession):
        edges = reduce(
            DataFrame.unionByName,
            map(run_pass, range(0, hashing.tables, tables_per_pass)),
            balls,
        )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    node_stats = points.select(_vector_hash(), "node", "copies").join(
        link_counts, "node", "left"
    )
    members = salted_lookup(
        valid_df.select("vec_id", _vector_hash()), node_stats, ["identity"], "vec_id"
    )
    members = materialize(members.select("vec_id", "node", n_links), "vector-nodes")
    components = with_components(members, edges.where("node != root"), "vec_id")
    return (
        components.select("vec_id", "n_links", "component_id")
        .union(invalid_df.select("vec_id", F.lit(0).cast("long"), "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query ends. By default Spark waits for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _collision_probability(width_to_distance_ratio: float) -> float:
    ratio = width_to_distance_ratio
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def _is_finite_nonzero() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )


def _vector_hash() -> Column:
    """Return a 128-bit hash of the vector, used as a join key to avoid shuffling the vectors again."""
    return F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).alias(
        "identity"
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows for each embedding dimension, along with their vectors from `_to_scaled_matrix`."""
    dims = pc.list_value_length(batch["embedding"]).to_numpy()
    for dim in np.unique(dims):
        rows = batch.filter(dims == dim)
        yield rows, _to_scaled_matrix(rows["embedding"])


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaled by powers of two so that squaring cannot overflow."""
    vectors = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _entries(
    points: DataFrame, hashing: LshFamily, tables: range, keep: list[str]
) -> DataFrame:
    """Return one row per point and hash table, with the ``keep`` columns plus ``table`` and ``bucket``."""

    def add_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, vectors in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            buckets = pa.FixedSizeListArray.from_arrays(
                hashing.buckets(vectors, tables).ravel(), len(tables)
            )
            yield rows.select(keep).append_column(
                "buckets", buckets.cast(pa.list_(pa.int64()))
            )

    hashed_df = points.mapInArrow(
        add_buckets, f"{points.select(keep).schema.toDDL()}, buckets array<long>"
    )
    entries = hashed_df.select(*keep, F.posexplode("buckets").alias(*BUCKET))
    return entries.withColumn("table", F.col("table") + tables.start)


def _cluster_dense_buckets(
    points: DataFrame, hashing: LshFamily, threshold: float, crowd_size: int
) -> DataFrame:
    """Return each clustered ``node``, its ball's centre (``root``) and the other members' row count (``links``).

    The vector with the smallest hash in each dense bucket is a candidate centre, and each vector is assigned to its
    lowest-hash candidate within the ball radius. Near duplicates therefore get the same centre regardless of the table
    in which they collide with it.
    """
    half_angle_cosine = math.sqrt((1 + threshold) / 2)

    def filter_within_radius(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, vectors in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            centres = _to_scaled_matrix(rows["centre"])
            cosines = np.vecdot(vectors, centres) / np.sqrt(
                np.vecdot(vectors, vectors) * np.vecdot(centres, centres)
            )
            yield rows.select(["node", "copies", "root", "rank"]).filter(
                cosines >= half_angle_cosine + ROUNDING_MARGIN
            )

    tables = range(
        min(hashing.tables_for(half_angle_cosine, BALL_RECALL), hashing.tables)
    )
    entries = _entries(
        points.withColumn("rank", F.xxhash64("embedding")),
        hashing,
        tables,
        ["node", "rank"],
    )
    bucket_stats = entries.groupBy(*BUCKET).agg(
        F.count("*").alias("size"),
        F.min_by("node", "rank").alias("root"),
        F.min("rank").alias("rank"),
    )
    dense_buckets = materialize(
        bucket_stats.where(F.col("size") > crowd_size), "crowded-buckets"
    )
    if dense_buckets.isEmpty():
        return no_rows(points.sparkSession, StructType.fromDDL(FINDINGS))
    candidates = (
        entries.drop("rank")
        .join(dense_buckets, list(BUCKET))
        .select("node", "root", "rank")
        .distinct()
    )
    centres = points.selectExpr("node AS root", "embedding AS centre").join(
        dense_buckets, "root", "left_semi"
    )
    candidate_vectors = candidates.join(points, "node").join(
        materialize(centres, "centres"), "root"
    )
    matches = candidate_vectors.where(
        F.size("embedding") == F.size("centre")
    ).mapInArrow(filter_within_radius, "node long, copies long, root long, rank long")
    members = materialize(
        first_row_per_group(matches, ["node"], ["rank"]), "ball-members"
    )
    totals = members.groupBy("root").agg(F.sum("copies").alias("total"))
    link_counts = salted_lookup(members, totals, ["root"], "node").selectExpr(
        "node", "root", "total - copies AS links"
    )
    return materialize(link_counts.where("links > 0"), "balls")


def _tiles(
    points: DataFrame, hashing: LshFamily, tables: range, vectors_per_block: int
) -> DataFrame:
    """Replicate each point to all of its tiles. A tile is keyed by table, bucket, and a low and a high block index.

    In a large bucket, the biggest ball gets dedicated trailing blocks, which are paired only with the ``mixed`` blocks.
    """
    ball_counts = (
        _entries(points, hashing, tables, ["ball"]).groupBy(*BUCKET, "ball").count()
    )
    large_ball_size = F.when(
        F.isnotnull("ball") & (F.col("count") > vectors_per_block), F.col("count")
    ).otherwise(0)
    bucket_sizes = ball_counts.groupBy(*BUCKET).agg(
        F.sum("count").alias("size"),
        F.max_by("ball", large_ball_size).alias("biggest"),
        F.max(large_ball_size).alias("apart"),
    )
    mixed_blocks, ball_blocks = (
        F.ceil(size / vectors_per_block)
        for size in (F.col("size") - F.col("apart"), F.col("apart"))
    )
    large_buckets = bucket_sizes.where(F.col("size") > vectors_per_block).withColumns(
        {"mixed": mixed_blocks, "own": ball_blocks}
    )
    in_biggest_ball = (F.col("own") > 0) & (F.col("ball") == F.col("biggest"))
    node_hash = F.xxhash64("node")
    block = F.when(
        in_biggest_ball, F.col("mixed") + F.pmod(node_hash, "own")
    ).otherwise(F.pmod(node_hash, "mixed"))
    num_paired_blocks = F.col("mixed") + F.when(in_biggest_ball, 0).otherwise(
        F.col("own")
    )
    return (
        _entries(points, hashing, tables, points.columns)
        .join(materialize(large_buckets, "large-buckets"), list(BUCKET), "left")
        .fillna({"mixed": 1, "own": 0})
        .where("mixed > 0")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(F.xxhash64(*TILE).alias("tile"), *TILE, "block", *points.columns)
    )


def _find_similar_pairs(
    entries: pa.RecordBatch, vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a 2 x n array of row indices for the pairs that meet the threshold and share a tile but not a ball."""
    table, bucket, low, high, block = (
        entries[name].to_numpy() for name in (*TILE, "block")
    )
    ball = pc.coalesce(entries["ball"], entries["node"]).to_numpy()
    squared_norms = np.square(vectors).sum(axis=1)
    pairs = [np.empty((2, 0), np.int32)]
    for start, stop in pairwise(find_run_offsets(table, bucket, low, high).tolist()):
        if stop - start > 1:
            split = start + np.searchsorted(block[start:stop], low[start], "right")
            left = slice(start, split)
            right = slice(start if low[start] == high[start] else split, stop)
            cosines = (
                vectors[left]
                @ vectors[right].T
                / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
            )
            is_linked = (cosines >= threshold) & (ball[left, None] != ball[right])
            tile_pairs = np.array(np.nonzero(is_linked), np.int32) + np.int32(
                [[left.start], [right.start]]
            )
            pairs.append(tile_pairs[:, tile_pairs[0] < tile_pairs[1]])
    return np.hstack(pairs)


def _summarize_new_edges(
    entries: pa.RecordBatch, vectors: np.ndarray, hashing: LshFamily, threshold: float
) -> pa.RecordBatch:
    """Return each node's linked row count and smallest connected node, using only edges no earlier table finds."""
    table, node, copies = (
        entries[name].to_numpy() for name in ("table", "node", "copies")
    )
    left, right = pairs = _find_similar_pairs(entries, vectors, threshold)
    linked_rows = np.flatnonzero(np.bincount(pairs.ravel()))
    buckets = np.zeros((table.max(), len(entries)), np.int64)
    buckets[:, linked_rows] = hashing.buckets(
        vectors[linked_rows], range(table.max())
    ).T
    for earlier_table, bucket in enumerate(buckets):
        is_new = (table[left] <= earlier_table) | (bucket[left] != bucket[right])
        left, right = left[is_new], right[is_new]
    nodes, node_index = np.unique(node, return_inverse=True)
    link_counts = np.zeros_like(nodes)
    roots = nodes.copy()
    np.add.at(link_counts, node_index[left], copies[right])
    np.add.at(link_counts, node_index[right], copies[left])
    stars = contract_to_stars(node_index[left], node_index[right])
    roots[stars["node"]] = nodes[stars["root"]]
    return pa.record_batch({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
