import math

import numpy as np
import pyarrow as pa
import pytest

from shelflens.llm import embedding_dedup
from shelflens.llm.embedding_dedup import (
    SHUFFLE_CLEANUP,
    choose_lsh_family,
    mark_embedding_duplicates,
)
from tests.llm.samples import find_connected_components, frame
from tests.support import assert_same_rows, collect_sorted

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, rows):
    return frame(
        spark,
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows],
        EMBEDDING_SCHEMA,
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    return [(n, adjacency[n].sum(), root, n == root) for n, root in enumerate(roots)]


def test_hot_bucket_split_across_tiles_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.standard_normal((200, 24)))
    cluster = rotate_vectors(base[[0] * 120], 0.95, rng)
    vectors = np.vstack(
        [base, cluster, base[[1] * 30], 7 * rotate_vectors(base[:50], 0.93, rng)]
    )
    result_df = mark_embedding_duplicates(
        table(spark, enumerate(vectors)), recall=1 - 1e-9, vectors_per_block=16
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == brute_force_dedup(vectors)


def test_dense_clusters_with_neighbours_at_threshold_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = unit(rng.standard_normal((60, 24)))
    dense = rotate_vectors(base[[0] * 150], 0.997, rng)
    neighbour = rotate_vectors(base[:1], 0.905, rng)
    borders = [rotate_vectors(base[[0] * 30], cosine, rng) for cosine in (0.975, 0.903)]
    vectors = np.vstack(
        [
            base,
            dense,
            dense[:20],
            5 * dense[:20],
            rotate_vectors(neighbour[[0] * 80], 0.997, rng),
            *borders,
        ]
    )
    settings = {
        "recall": 1 - 1e-9,
        "vectors_per_block": 32,
        "tables_per_pass": 50,
        "crowd_size": 32,
    }
    assert collect_sorted(
        mark_embedding_duplicates(table(spark, enumerate(vectors)), **settings),
        *RESULT_COLUMNS
    ) == brute_force_dedup(vectors)


@pytest.mark.parametrize("size", [500, 2000])
def test_dense_cluster_is_shuffled_about_once_per_hash_table_regardless_of_size(
    spark, monkeypatch, size
):
    rng = np.random.default_rng(5)
    make_tiles = embedding_dedup._tiles
    row_counts = []
    base = unit(rng.standard_normal((50, 32)))
    vectors = np.vstack([rotate_vectors(base[[0] * size], 0.999, rng), base[1:]])

    def tiles_spy(*args):
        tiles_df = make_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    result_df = mark_embedding_duplicates(
        table(spark, enumerate(vectors)),
        vectors_per_block=32,
        tables_per_pass=50,
        crowd_size=32,
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS)[:size] == [
        (n, size - 1, 0, n == 0) for n in range(size)
    ]
    assert (
        sum(row_counts)
        < 1.2
        * len(vectors)
        * choose_lsh_family(len(vectors), 0.9, 0.99, seed=42).tables
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    base = unit(rng.standard_normal((1000, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:500], 0.9001, rng),
            rotate_vectors(base[500:], 0.8999, rng),
        ]
    )
    n_links = np.array(
        [
            n
            for _, n in collect_sorted(
                mark_embedding_duplicates(table(spark, enumerate(vectors))),
                "vec_id",
                "n_links",
            )
        ]
    )
    assert n_links[1000:1500].mean() >= 0.97
    assert n_links.max() == 1 and not n_links[1500:].any()


def test_pass_count_does_not_change_results_or_session_config(spark):
    rng = np.random.default_rng(3)
    base = unit(rng.standard_normal((150, 16)))
    df = table(
        spark,
        enumerate(
            np.vstack(
                [base, rotate_vectors(base, 0.91, rng), rotate_vectors(base, 0.99, rng)]
            )
        ),
    )
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    assert_same_rows(
        *(
            mark_embedding_duplicates(df, recall=0.75, tables_per_pass=n_tables)
            for n_tables in (2, 100)
        )
    )
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_setting


@pytest.mark.parametrize("crowd_size", [0, 1000])
def test_edge_case_vectors(spark, crowd_size):
    invalid = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, math.inf],
    ]
    valid = [
        (20, [1, 0]),
        (20, [1, 0]),
        (None, [1e300, 1e290]),
        (21, [1e-300, 0]),
        (22, [1, 0, 0]),
        (22, [0, -1]),
    ]
    result_df = mark_embedding_duplicates(
        table(spark, [*enumerate(invalid), *valid]), crowd_size=crowd_size
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid))),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 0, 22, True),
        (22, 0, 22, True),
        (None, 3, 20, False),
    ]


def test_lsh_projections_and_tables_grow_with_input_size():
    small, large = (
        choose_lsh_family(n_vectors, 0.9, 0.99, seed=1) for n_vectors in (1000, 10**9)
    )
    assert small.projections < large.projections and small.tables < large.tables


def test_empty_table(spark):
    assert mark_embedding_duplicates(table(spark, [])).count() == 0
