"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.llm.batches import Batches, rebatch_by_key
from shelflens.operators.joins import salted_lookup
from shelflens.workspace import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_BLOCK = 1 << 20


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Contract each component to a star, with one edge from every other ``node`` to its smallest node, the ``root``."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        left, right = root[left], root[right]
    is_non_root = root != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}


def find_component_roots(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Given (``node``, ``root``) edges, map each non-root ``node`` to its component's smallest node as ``root``.

    Each iteration contracts the edges within each block to stars, then applies pointer jumping to halve long chains.
    Edges are partitioned by ``node``, so the edges of a high-degree root are spread across all blocks.
    """

    def contract_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "node", links_per_block):
            yield pa.record_batch(
                contract_to_stars(block["node"].to_numpy(), block["root"].to_numpy())
            )

    while True:
        sorted_edges = (
            edges.select("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        stars = materialize(
            sorted_edges.mapInArrow(contract_blocks, EDGE_SCHEMA), "stars"
        )
        if _are_stars_disjoint(stars):
            return stars
        parents = stars.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("higher")
        )
        with_grandparents = salted_lookup(stars, parents, ["root"], "node", "left")
        edges = with_grandparents.select(
            "node", F.coalesce("higher", "root").alias("root")
        )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    endpoints = stars.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    star_count = F.count_if(F.col("is_root") == 0) + F.max("is_root")
    return (
        endpoints.groupBy("id")
        .agg(star_count.alias("stars"))
        .where("stars > 1")
        .count()
        == 0
    )


def with_components(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add the component ``root`` and ``component_id`` (smallest id) of each ``node`` in the materialized ``df``."""
    with_roots = salted_lookup(
        df, find_component_roots(edges), ["node"], id_column, "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "node")), "rooted-rows"
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    return salted_lookup(with_roots, component_ids, ["root"], id_column)
