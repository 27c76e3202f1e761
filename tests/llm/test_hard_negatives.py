"""Test hard negative mining and its cover trees against brute-force search."""

import math
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelflens.llm import cover_tree, hard_negatives
from shelflens.llm.cover_tree import (
    BASE,
    QueryBatch,
    TopKSearch,
    build_tree,
    load_tree,
    project_to_sphere,
)
from shelflens.llm.hard_negatives import mine_hard_negatives
from tests.llm.samples import frame
from tests.support import collect_sorted

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_clustered_vectors(rng, count, width=16, clusters=40, noise=4):
    centres = rng.normal(0, 100, (clusters, width))
    return np.floor(
        centres[rng.integers(clusters, size=count)]
        + rng.normal(0, noise, (count, width))
    ).astype(np.int64)


def run_search(trees, queries, k, same_label):
    search = TopKSearch(queries, k, same_label)
    for tree in trees:
        search.visit(tree)
    return list(zip(*search.matches()))


@pytest.fixture
def verified(monkeypatch):
    """Record the number of pairs scored by each exact inner product computation."""
    pair_counts = []

    def verify_spy(
        traversal, query_indices, leaves, verify=cover_tree._TreeTraversal.verify
    ):
        pair_counts.append(len(query_indices) * (leaves.stop - leaves.start))
        verify(traversal, query_indices, leaves)

    monkeypatch.setattr(cover_tree._TreeTraversal, "verify", verify_spy)
    return pair_counts


def brute_force_negatives(rows, anchor_every):
    valid = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label) and all(
            x is not None and abs(x) < 1e7 for x in embedding
        ):
            record = label, [math.floor(256 * x) for x in embedding]
            valid[vec_id] = min(record, valid.get(vec_id, record))
    for anchor, (label, query) in valid.items():
        if anchor % anchor_every == 0:
            scores = {
                other: sum(x * y for x, y in zip(query, vector))
                for other, (_, vector) in valid.items()
            }
            ranked = sorted(
                scores.keys() - {anchor}, key=lambda other: (-scores[other], other)
            )
            for positive in [other for other in ranked if valid[other][0] == label][:5]:
                low, high = 50 * scores[positive], 95 * scores[positive]
                negatives = [
                    other
                    for other in ranked
                    if valid[other][0] != label and low <= 100 * scores[other] <= high
                ]
                for rank, negative in enumerate(negatives[:3], 1):
                    yield anchor, positive, rank, negative, scores[positive], scores[
                        negative
                    ]


def run_mining(spark, rows, anchor_every, **settings):
    embeddings_df = frame(
        spark,
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows],
        EMBEDDING_SCHEMA,
    )
    colliding_df = embeddings_df.withColumns(
        dict.fromkeys(["id", "vector", "is_anchor", "query", "low", "rank"], F.lit("x"))
    )
    result_df = mine_hard_negatives(
        colliding_df, F.col("vec_id") % anchor_every == 0, **settings
    )
    return collect_sorted(result_df, *result_df.columns)


VECTOR_GENERATORS = {
    "clusters": lambda rng: make_clustered_vectors(rng, 1500),
    "noise": lambda rng: rng.integers(-99, 99, (1500, 64)),
    "ties": lambda rng: rng.integers(-1, 2, (3000, 3)),
    "unequal lengths": lambda rng: rng.integers(-9, 9, (900, 5))
    * rng.integers(0, 99, (900, 1)),
    "beyond doubles": lambda rng: (1 << 29) + rng.integers(0, 3, (400, 4)),
    "zeros": lambda rng: np.zeros((1500, 2), np.int64),
    "one point": lambda rng: np.ones((1, 1), np.int64),
}


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize("leaf_size", [1, 128])
@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_tree_search_matches_brute_force(shape, leaf_size, same_label):
    rng = np.random.default_rng(1)
    vectors = VECTOR_GENERATORS[shape](rng)
    ids = rng.permutation(len(vectors)) - 50
    labels = rng.integers(3, size=len(vectors))
    query_vectors = vectors[rng.integers(len(vectors), size=60)]
    score_matrix = query_vectors @ vectors.T
    low, high = np.sort(
        np.take_along_axis(
            score_matrix, rng.integers(len(vectors), size=(60, 2)), axis=1
        )
    ).T
    queries = QueryBatch(query_vectors, rng.integers(3, size=60), low, high)
    expected = []
    for i, scores in enumerate(score_matrix):
        mask = (
            (scores >= low[i])
            & (scores <= high[i])
            & ((labels == queries.labels[i]) == same_label)
        )
        expected += [
            (i, vec_id, -negated_score)
            for negated_score, vec_id in sorted(zip(-scores[mask], ids[mask]))[:4]
        ]
    tree = load_tree(build_tree(ids, labels, vectors, leaf_size).to_bytes())
    assert run_search([tree], queries, 4, same_label) == expected
    shards = np.array_split(np.arange(len(vectors)), min(len(vectors), 3))
    forest = [
        build_tree(ids[shard], labels[shard], vectors[shard], leaf_size)
        for shard in shards
    ]
    assert run_search(forest, queries, 4, same_label) == expected


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    vectors = make_clustered_vectors(np.random.default_rng(2), 400)
    tree = build_tree(np.arange(400), np.zeros(400, int), vectors, leaf_size=1)
    centres = project_to_sphere(tree.vectors)[tree.centres]
    assert sorted(tree.ids) == list(range(400)) and np.allclose(
        np.linalg.norm(centres, axis=1), 1
    )
    for node, (start, stop) in enumerate(pairwise(tree.child_bounds)):
        if start < stop:
            cover_radius = BASE ** (math.ceil(math.log(tree.radii[node], BASE)) - 1)
            assert (
                tree.centres[node] in tree.centres[start:stop]
                and tree.radii[start:stop].max() <= cover_radius
            )
            assert all(
                np.linalg.norm(a - b) > cover_radius
                for a, b in combinations(centres[start:stop], 2)
            )


def test_prunes_nodes_outside_score_range(verified):
    vectors = make_clustered_vectors(np.random.default_rng(3), 20_000)
    tree = build_tree(np.arange(20_000), np.zeros(20_000, int), vectors)
    capped_queries = QueryBatch(
        vectors[:100], np.ones(100, int), np.full(100, -(10**9)), np.zeros(100, int)
    )
    assert (
        len(run_search([tree], capped_queries, 3, same_label=False)) == 300
        and sum(verified) < 0.3 * 100 * 20_000
    )


def test_prunes_tree_that_cannot_improve_top_k(verified):
    cluster = make_clustered_vectors(np.random.default_rng(5), 500, clusters=1)
    first, second = (
        build_tree(sign * np.arange(1, 501), np.zeros(500, int), sign * cluster)
        for sign in (1, -1)
    )
    queries = QueryBatch(
        cluster[:20], np.zeros(20, int), np.full(20, -(10**9)), np.full(20, 10**9)
    )
    baseline = run_search([first], queries, 3, same_label=True)
    n_pairs = sum(verified)
    assert (
        run_search([first, second], queries, 3, same_label=True) == baseline
        and sum(verified) == 2 * n_pairs
    )


def test_score_range_bounds_are_inclusive(spark):
    scores = {
        1: (100, 7),
        2: (-4, 7),
        3: (96, 8),
        4: (95, 8),
        5: (50, 9),
        6: (49, 9),
        7: (-3, 9),
    }
    rows = [
        (0, [1 / 256], 7),
        *(
            (vec_id, [(score + 0.5) / 256], label)
            for vec_id, (score, label) in scores.items()
        ),
    ]
    assert run_mining(spark, rows, 50) == [(0, 1, 1, 4, 100, 95), (0, 1, 2, 5, 100, 50)]


def test_edge_cases_and_skew_match_brute_force_across_trees_and_passes(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    vectors = (make_clustered_vectors(rng, 900, width=6, noise=40) / 256).tolist()
    rows = [
        (i - 20, vectors[i if i % 3 else 0], int(rng.integers(4))) for i in range(900)
    ]
    edge_cases = [
        None,
        [],
        [0.0],
        [1.0, None],
        [math.nan],
        [math.inf],
        [1e30],
        [0.5] * 9,
        [4e6, 1.0],
        [3e6, 1.0],
    ]
    rows += [(1000 + 10 * i, vector, i % 2) for i, vector in enumerate(edge_cases)]
    rows += [
        (None, vectors[1], 1),
        (2000, vectors[1], None),
        (2010, vectors[2], 99),
        rows[30],
        (20, vectors[5], -1),
    ]
    monkeypatch.setattr(hard_negatives, "BLOCKS_PER_PASS", 2)
    assert run_mining(spark, rows, 10, components_per_shard=2500) == sorted(
        brute_force_negatives(rows, 10)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)]], ids=["no rows", "no anchors"])
def test_returns_empty_result_without_anchors(spark, rows):
    assert run_mining(spark, rows, 50) == []
