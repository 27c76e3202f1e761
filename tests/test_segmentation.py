"""Test price tiers against brute-force references: all splits for squared error, all pairs for silhouette scores."""

from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflens.operators import segmentation
from shelflens.operators.optimal_cuts import find_optimal_splits
from shelflens.operators.segmentation import PriceTiers
from shelflens.plans import models, models_sql, records_sql
from shelflens.sources.tables import read_archive
from tests import by_hand
from tests.support import (
    assert_same_rows,
    columns,
    rows_of,
    run_duckdb_query,
    read_table_rows,
    table,
    collect_sorted,
)

RNG = np.random.default_rng(1)
PRICE_DISTRIBUTIONS = {
    "long tail": RNG.lognormal(3, 1.2, 1500).round(2),
    "all within one band": 1e6 + RNG.random(400),
    "tight clusters far apart": np.repeat(
        [100.00, 100.01, 100.02, 9000.00, 9000.01, 9000.05], [5, 1, 3, 2, 7, 4]
    ),
    "two values": np.array([1.0, 2.0, 2.0]),
}


def kept(prices):
    prices = np.array([price for price in prices if price is not None])
    return prices[prices <= np.quantile(prices, 0.99)]


def get_candidate_ks(prices):
    return [k for k in range(2, 11) if k <= len(set(prices)) and k < len(prices)]


def assert_cluster_stats_match(rows, prices):
    centres = [row["centre"] for row in rows]
    assert [row["segment"] for row in rows] == list(
        range(len(rows))
    ) and centres == sorted(centres)
    labels = by_hand.assign_nearest_centres(prices, centres)
    for row in rows:
        cluster = prices[labels == row["segment"]]
        assert (row["listing_count"], row["price_min"], row["price_max"]) == (
            len(cluster),
            cluster.min(),
            cluster.max(),
        )
        assert abs(row["centre"] - cluster.mean()) <= 0.02 * prices.std()
    sse = ((prices - np.array(centres)[labels]) ** 2).sum()
    assert sse <= 1.05 * by_hand.compute_min_sse(prices, len(rows))[len(rows)]
    return sse


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=60))
def test_dynamic_programming_finds_optimal_splits(values):
    points, weights = np.unique(np.array(values, dtype=float), return_counts=True)
    max_k = min(len(points), 6)
    min_sse = by_hand.compute_min_sse(values, max_k)
    for starts in find_optimal_splits(points, weights.astype(float), max_k):
        clusters = [
            np.repeat(x, w)
            for x, w in zip(np.split(points, starts[1:]), np.split(weights, starts[1:]))
        ]
        assert sum(len(c) * c.var() for c in clusters) == pytest.approx(
            min_sse[len(starts)], abs=1e-7
        )


@pytest.mark.parametrize("shape", PRICE_DISTRIBUTIONS)
def test_kmeans_is_near_optimal_for_every_k(spark, shape):
    prices = kept(PRICE_DISTRIBUTIONS[shape])
    actual = rows_of(
        segmentation.kmeans_prices(
            columns(spark, price=PRICE_DISTRIBUTIONS[shape])
        ).orderBy("k", "segment")
    )
    clusters_by_k = {k: list(rows) for k, rows in groupby(actual, lambda row: row["k"])}
    assert (
        [len(rows) for rows in clusters_by_k.values()]
        == list(clusters_by_k)
        == get_candidate_ks(prices)
    )
    for rows in clusters_by_k.values():
        assert sum(row["squared_error"] for row in rows) == pytest.approx(
            assert_cluster_stats_match(rows, prices)
        )


def test_silhouette_scores_match_reference(spark, data_dir):
    prices = kept(row["price"] for row in read_table_rows(data_dir, "listing_archive"))
    sweep = rows_of(models.silhouette_sweep(spark, data_dir).orderBy("k"))
    scores = [by_hand.silhouette(prices, row["centres"]) for row in sweep]
    assert [row["k"] for row in sweep] == get_candidate_ks(prices)
    assert [row["silhouette"] for row in sweep] == pytest.approx(scores, rel=1e-9)
    assert [row["is_best"] for row in sweep] == [
        i == np.argmax(scores) for i in range(len(sweep))
    ]


def test_recovers_synthetic_tiers_regardless_of_partitioning(spark):
    prices = [
        100.0 * tier + cents / 100
        for tier in range(1, 8)
        for cents in (0, 25, 50, 75) * 5
    ]
    listings = columns(spark, price=prices)
    tiers = segmentation.fit_price_tiers(listings)
    assert tiers.labels == [
        "Budget",
        "Economy",
        "Mid-range",
        "Premium",
        "Luxury",
        "Segment 6",
        "Segment 7",
    ]
    assert tiers.centres == pytest.approx([100 * tier + 0.375 for tier in range(1, 8)])
    assert (
        segmentation.fit_price_tiers(listings.repartition(7)).centres == tiers.centres
    )


def test_midpoint_price_is_assigned_to_lower_tier(spark):
    labelled_df = PriceTiers(25.0, [10.0, 20.0], {}).label(
        columns(spark, price=[0.0, 15.0, 15.01, 99.0])
    )
    assert collect_sorted(labelled_df, "price", "segment") == [
        (0.0, 0),
        (15.0, 0),
        (15.01, 1),
        (99.0, 1),
    ]


@pytest.mark.parametrize("prices", [[None], [5.0] * 20])
def test_null_or_constant_prices_produce_no_tiers(spark, prices):
    listings = table(spark, "listing_archive", [{"price": price} for price in prices])
    tiers = segmentation.fit_price_tiers(listings)
    assert tiers == PriceTiers(prices[0], [], {})
    for transform in (
        segmentation.price_segments,
        segmentation.segment_profile,
        segmentation.segment_mix_by_category,
    ):
        assert transform(listings, tiers).isEmpty()


def test_tier_labels_profile_box_statistics_and_mix_match_reference(spark, data_dir):
    listings = read_archive(spark, data_dir)
    tiers = PriceTiers(300.0, [5.0, 15.0, 105.0], {})
    labelled_sql = """(SELECT *, (price > 10)::INT + (price > 60)::INT AS segment,
                          ['Budget', 'Economy', 'Mid-range'][segment + 1] AS segment_label
                   FROM listing_archive WHERE price <= 300)"""
    segments_sql = f"""SELECT listing_id, category, clean_product_id, price, segment, segment_label,
                          [5, 15, 105][segment + 1] AS centre, 3 AS segment_count FROM {labelled_sql}"""
    profile_sql = f"""
        SELECT segment, segment_label, count(*) AS listing_count, min(price) AS price_min, max(price) AS price_max,
               avg(price) AS price_mean, quantile_cont(price, 0.25) AS price_q1, median(price) AS price_median,
               quantile_cont(price, 0.75) AS price_q3, stddev_samp(price) AS price_std,
               avg(rating_value) AS rating_mean, count(rating_value) AS rating_count,
               avg(review_count_value) AS review_mean, sum(review_count_value)::BIGINT AS review_sum
        FROM {labelled_sql} GROUP BY ALL"""
    mix_sql = f"""
        SELECT category, p.segment, p.segment_label, price_min AS segment_min, price_max AS segment_max,
               count(*) FILTER (l.segment = p.segment) AS listing_count, count(*) AS category_count,
               avg((l.segment = p.segment)::INT) AS segment_share
        FROM {labelled_sql} l, ({profile_sql}) p GROUP BY ALL"""
    assert_same_rows(
        segmentation.price_segments(listings, tiers),
        run_duckdb_query(data_dir, segments_sql),
    )
    assert_same_rows(
        segmentation.segment_profile(listings, tiers),
        run_duckdb_query(data_dir, profile_sql),
    )
    assert_same_rows(
        segmentation.segment_mix_by_category(listings, tiers),
        run_duckdb_query(data_dir, mix_sql),
    )
    box_stats = {
        row["segment"]: row
        for row in rows_of(segmentation.segment_box_statistics(listings, tiers))
    }
    assert list(tiers.labels) == [
        box_stats[segment]["segment_label"] for segment in sorted(box_stats)
    ]
    for segment, stats in box_stats.items():
        prices = np.array(
            [
                row["price"]
                for row in run_duckdb_query(data_dir, segments_sql)
                if row["segment"] == segment
            ]
        )
        q1, median, q3 = np.quantile(prices, [0.25, 0.5, 0.75])
        inliers = prices[np.abs(prices - (q1 + q3) / 2) <= 2 * (q3 - q1) + 1e-9]
        whiskers = min(inliers.min(), q1), max(inliers.max(), q3)
        expected = [len(prices), q1, median, q3, *whiskers, len(prices) - len(inliers)]
        assert list(stats.values())[2:] == pytest.approx(expected)


def test_selects_tier_count_per_category(spark):
    levels_by_category = {
        "Two": (10, 50),
        "Three": (10, 30, 50),
        "Five": (10, 20, 30, 40, 50),
    }
    prices = (
        (category, level + offset)
        for category, levels in levels_by_category.items()
        for level in levels
        for offset in (0, 0.1, 0.3)
    )
    rows = [{"category": category, "price": price} for category, price in prices]
    tiers = segmentation.price_segments_by_category(
        table(spark, "listing_archive", rows), min_rows=6
    )
    assert dict(collect_sorted(tiers, "category", "k")) == {
        "Two": 2,
        "Three": 3,
        "Five": 5,
    }


def test_fits_tiers_independently_per_category(spark, data_dir):
    listings = [
        row
        for row in read_table_rows(data_dir, "listing_archive")
        if row["price"] is not None
    ]
    cutoff = kept(row["price"] for row in listings).max()
    actual = rows_of(
        models.price_segments_by_category(spark, data_dir).orderBy("segment")
    )
    for category in {row["category"] for row in listings}:
        prices = np.array(
            [
                row["price"]
                for row in listings
                if row["category"] == category and row["price"] <= cutoff
            ]
        )
        rows = [row for row in actual if row["category"] == category]
        assert bool(rows) == (len(prices) >= 10 and len(set(prices)) >= 2)
        if rows:
            assert_cluster_stats_match(rows, prices)
            assert {(row["k"], row["category_count"]) for row in rows} == {
                (len(rows), len(prices))
            }
            assert rows[0]["silhouette"] == pytest.approx(
                by_hand.silhouette(prices, [row["centre"] for row in rows])
            )


def test_scores_new_listings_with_saved_model(spark, awkward_dir):
    tiers = segmentation.fit_price_tiers(read_archive(spark, awkward_dir))
    regression_fits = run_duckdb_query(awkward_dir, models_sql.PRICE_ELASTICITY)
    priced_listings_sql = f"SELECT record_id, category, clean_product_id, price FROM ({records_sql.CLEAN_LISTINGS}) WHERE price >= 0"
    expected = run_duckdb_query(awkward_dir, priced_listings_sql)
    for row, segment in zip(
        expected,
        by_hand.assign_nearest_centres(
            [row["price"] for row in expected], tiers.centres
        ).tolist(),
    ):
        row.update(
            segment=segment,
            segment_label=tiers.labels[segment],
            centre=tiers.centres[segment],
        )
        row.update(
            {
                f"expected_{fit['target']}": fit["intercept"]
                + fit["slope"] * row["price"]
                for fit in regression_fits
            }
        )
        row["above_training_range"] = row["price"] > tiers.cutoff
    assert_same_rows(models.score_new_listings(spark, awkward_dir), expected)


def test_equal_prices_standardize_to_zero(spark):
    scaled_df = segmentation.standardize(
        columns(spark, price=[0.1] * 30).repartition(3), "price"
    )
    assert set(collect_sorted(scaled_df, "z_score", "price_mean", "price_std")) == {
        (0.0, 0.1, 0.0)
    }
