"""Hard negative mining for contrastive training: find rows of another label that score almost as high as a positive.

Candidates are split into equal-sized shards, each stored as a `cover_tree.CoverTree`. Shards are range-partitioned by
label and then by vector direction, so a query can prune many trees at the root. Queries are broadcast to all trees in
blocks of bounded size; the trees are never shuffled. Each task keeps a running top-k per query across its trees, which
progressively tightens pruning and lets it emit matches only once. The results are exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.batches import Batches
from shelflens.llm.cover_tree import (
    SCORE_LIMIT,
    QueryBatch,
    TopKSearch,
    build_tree,
    load_tree,
)
from shelflens.operators.ranking import first_row_per_group, top_n_per_group
from shelflens.workspace import materialize, make_scratch_path

# Approximate number of vector components (8 bytes each) per tree or query block.
COMPONENTS_PER_SHARD = 1 << 20
BLOCKS_PER_PASS = 8
QUERIES_PER_DESCENT = 2048
DIRECTION_BITS = 24
# Per-row memory overhead excluding the vector, measured in components.
ROW_OVERHEAD = 12


@dataclass(frozen=True)
class CoverForest:
    """A sharded index of all candidates: the materialized cover ``trees`` and the number of rows per shard."""

    trees: DataFrame
    shard_rows: int

    def best_matches(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the ``id``, ``score`` and ``rank`` of the top ``k`` candidates for each distinct ``query``.

        Each query row must also have a ``label``, a ``vector``, and ``low`` and ``high`` score bounds.
        """
        spark = queries.sparkSession
        match_schema = f"query {queries.schema['query'].dataType.simpleString()}, id long, score long"

        def init_searches(
            block: pa.StructArray,
        ) -> Iterator[tuple[pa.Array, TopKSearch]]:
            for start in range(0, len(block), QUERIES_PER_DESCENT):
                keys, vectors, *filter_cols = block.slice(
                    start, QUERIES_PER_DESCENT
                ).flatten()
                yield keys, TopKSearch(
                    QueryBatch(
                        _to_padded_matrix(vectors),
                        *(column.to_numpy() for column in filter_cols),
                    ),
                    k,
                    same_label,
                )

        def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            searches = {}
            for serialized_tree, block_id, block in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                if block_id not in searches:
                    searches[block_id] = list(init_searches(block.values))
                tree = load_tree(serialized_tree.as_py())
                for _, search in searches[block_id]:
                    search.visit(tree)
            for keys, search in chain.from_iterable(searches.values()):
                query_indices, ids, scores = search.matches()
                yield pa.record_batch(
                    {"query": keys.take(query_indices), "id": ids, "score": scores}
                )

        num_blocks = max(math.ceil(queries.count() / self.shard_rows), 1)
        path = make_scratch_path(spark, "best-matches")
        bucketed_queries = queries.withColumn(
            "block", F.pmod(F.xxhash64("query"), F.lit(num_blocks))
        )
        query_list = F.collect_list(
            F.struct("query", "vector", "label", "low", "high")
        ).alias("queries")
        for block_ids in batched(range(num_blocks), BLOCKS_PER_PASS):
            query_blocks = F.broadcast(
                bucketed_queries.where(F.col("block").isin(*block_ids))
                .groupBy("block")
                .agg(query_list)
            )
            tree_block_pairs = self.trees.withColumn(
                "block", F.explode(F.lit(list(block_ids)))
            ).join(query_blocks, "block")
            matches = tree_block_pairs.select("tree", "block", "queries").mapInArrow(
                search_partition, match_schema
            )
            top_n_per_group(
                matches, ["query"], [F.desc("score"), "id"], k, "rank"
            ).write.parquet(path, mode="append")
        return spark.read.schema(f"{match_schema}, rank int").parquet(path)


def index_candidates(
    candidates: DataFrame, components_per_shard: int = COMPONENTS_PER_SHARD
) -> CoverForest:
    """Index a materialized table of ``id``, ``label`` and integer ``vector``. Duplicate vectors are sharded by id."""

    def build_shard_tree(batches: Batches) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            ids, labels, vectors = pa.concat_batches(shard_batches).columns
            tree = build_tree(
                ids.to_numpy(), labels.to_numpy(), _to_padded_matrix(vectors)
            )
            yield pa.record_batch({"tree": [tree.to_bytes()]})

    num_rows, max_dim = candidates.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("vector")))
    ).first()
    shard_rows = math.ceil(components_per_shard / (max_dim + ROW_OVERHEAD))
    num_shards = max(math.ceil(num_rows / shard_rows), 1)
    sign_bits = F.transform(
        F.slice("vector", 1, DIRECTION_BITS), lambda component: component < 0
    )
    sharded = candidates.select("id", "label", "vector", sign_bits.alias("direction"))
    sharded = sharded.repartitionByRange(num_shards, "label", "direction", "id").drop(
        "direction"
    )
    return CoverForest(
        materialize(sharded.mapInArrow(build_shard_tree, "tree binary"), "cover-trees"),
        shard_rows,
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    components_per_shard: int = COMPONENTS_PER_SHARD,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from ``embeddings``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``. Each component ``x`` is quantized to
    ``floor(scale * x)``, and a row's score is its inner product with the anchor. Rows are ranked by descending score,
    with ties broken by the smaller id. An anchor's positives are the top ``positives`` other rows with the same label.
    Each positive is paired with the top ``negatives`` rows of other labels whose scores fall within
    ``window_percent`` of its own, so a positive that scores below zero gets no negatives.

    A row is dropped if its id, label, vector or any component is null, if a component isn't finite, or if the vector
    norm is large enough (2**31 after scaling) that scores could overflow. Shorter vectors, including empty ones, are
    zero-padded. Rows are deduplicated by id, keeping the smallest label and vector. Empty input returns no rows, and
    other columns are only used by ``is_anchor``.
    """
    quantized = materialize(
        _quantize_embeddings(embeddings, is_anchor, scale), "quantized-vectors"
    )
    forest = index_candidates(quantized, components_per_shard)
    anchors = quantized.where("is_anchor").select(
        F.col("id").alias("anchor_id"), "label", "vector"
    )

    unbounded_cols = {
        "query": F.col("anchor_id"),
        "low": F.lit(-SCORE_LIMIT),
        "high": F.lit(SCORE_LIMIT),
    }
    same_label_matches = forest.best_matches(
        anchors.withColumns(unbounded_cols), positives + 1, same_label=True
    )
    pairs = top_n_per_group(
        same_label_matches.where("id != query"), ["query"], ["rank"], positives
    ).selectExpr("query AS anchor_id", "id AS positive_id", "score AS positive_score")

    low, high = (
        F.col("positive_score").cast("decimal(19)") * percent / 100
        for percent in window_percent
    )
    bounded_cols = {
        "query": F.struct(*pairs.columns),
        "low": F.ceil(low).cast("long"),
        "high": F.floor(high).cast("long"),
    }
    negative_queries = materialize(
        pairs.withColumns(bounded_cols).where("low <= high").join(anchors, "anchor_id"),
        "score-windows",
    )
    return forest.best_matches(
        negative_queries, negatives, same_label=False
    ).selectExpr(
        "query.anchor_id",
        "query.positive_id",
        "rank",
        "id AS negative_id",
        "query.positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform(
            "embedding", lambda component: scale * component.cast("double")
        ).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    # Nulls propagate and Spark orders NaN above all numbers, so one filter rejects null, non-finite and oversized vectors.
    squared_norm_bound = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: acc + (F.abs(component) + 1) ** 2
    )
    valid_rows = scaled.dropna(subset=["id", "label"]).where(
        squared_norm_bound < SCORE_LIMIT
    )
    quantized = valid_rows.withColumn(
        "vector", F.transform("vector", lambda component: F.floor(component))
    )
    return first_row_per_group(
        quantized, ["id"], ["label", "vector", F.desc("is_anchor")]
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
