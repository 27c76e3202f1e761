"""Test review cleaning, review growth, the scorecard, the catalog and density curves against hand-computed results."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from shelflens.jobs.advice import add_advice
from shelflens.jobs.catalog import build_catalog
from shelflens.jobs.clean import clean_review_records
from shelflens.operators.distributions import (
    AxisConfig,
    prepare_chart_data,
    density_curve,
)
from shelflens.operators.history import review_growth
from tests.support import DEFAULT_TIMESTAMP, columns, table, collect_sorted


def timestamp_for_day(day_offset):
    return DEFAULT_TIMESTAMP + timedelta(days=day_offset)


def test_review_cleaning_keeps_latest_version_and_overwrites_on_rerun(spark, tmp_path):
    original = {
        "record_id": 1,
        "review_id": "R",
        "review_text": None,
        "review_rating": "2.0 out of 5",
    }
    rows = [
        original,
        original,
        {
            **original,
            "record_id": 0,
            "scraped_at": timestamp_for_day(1),
            "review_text": "",
            "review_date": "on February 29, 2024",
        },
        {
            "record_id": 2,
            "review_id": "",
            "review_date": "February 30, 2024; March 1, 2024",
            "helpful_votes": "1,204",
        },
        {
            "record_id": 3,
            "review_id": "",
            "review_date": "march 5, 2024",
            "helpful_votes": "Well, 3 people",
        },
    ]
    clean_review_records(table(spark, "reviews", [{"record_id": 9}]), str(tmp_path))
    cleaned_df = clean_review_records(table(spark, "reviews", rows), str(tmp_path))
    assert collect_sorted(
        cleaned_df,
        "record_id",
        "stars",
        "written_on",
        "helpful_count",
        "version_count",
        "edited",
    ) == [
        (0, 2.0, date(2024, 2, 29), None, 2, True),
        (2, None, None, 1204, 1, False),
        (3, None, None, None, 1, False),
    ]


def test_review_growth_is_robust_to_outlier_count(spark):
    counts_by_product = {
        "steady": [10, 13, 1600, 19, 22],
        "slow": [5, None, 7],
        "losing": [9, 1],
        "once": [4],
    }
    rows = [
        {
            "clean_product_id": product_id,
            "processed_at": timestamp_for_day(day),
            "review_count_value": count,
        }
        for product_id, daily_counts in counts_by_product.items()
        for day, count in enumerate(daily_counts)
    ]
    growth_df = review_growth(table(spark, "listing_archive", rows * 2))
    assert collect_sorted(
        growth_df,
        "clean_product_id",
        "observed_days",
        "last_count",
        "reviews_per_day",
        "growth_share",
    ) == [
        ("losing", 2, 1.0, -8.0, 0.0),
        ("slow", 2, 7.0, 1.0, 0.25),
        ("steady", 5, 22.0, 3.0, 0.75),
    ]


def test_advice_requires_metric_clearly_beyond_threshold(spark):
    metrics_df = columns(
        spark,
        category=["high", "low", "median", "unknown"],
        hhi=[900.0, 100.0, 500.0, None],
        avg_rating=[4.5, 3.0, 4.0, None],
        avg_reviews=[90.0, 10.0, 50.0, None],
        price_review_correlation=[-0.2, 0.2, -1e-12, None],
        price_rating_correlation=[0.2, -0.2, 1e-12, None],
        prime_price_ratio=[1.1, 0.9, 1.0, None],
    )
    assert dict(collect_sorted(add_advice(metrics_df), "category", "advice")) == {
        "high": [
            "differentiate",
            "develop",
            "price_sensitive",
            "stress_quality",
            "prime_premium",
        ],
        "low": ["lead_on_price"],
        "median": ["lead_on_price"],
        "unknown": [],
    }


def test_catalog_uses_latest_listing_and_overwrites_on_rerun(spark, tmp_path):
    empty_dfs = [
        table(spark, name, [])
        for name in ("product_details", "reviews", "search_results")
    ]
    build_catalog(
        table(spark, "raw_listings", [{"product_id": "GONE"}]),
        *empty_dfs,
        str(tmp_path),
    )
    listings = [
        {"run_id": 2, "scraped_at": timestamp_for_day(1), "discounted_price": "$8"},
        {"discounted_price": "$10"},
    ]
    catalog_df = build_catalog(
        table(spark, "raw_listings", listings), *empty_dfs, str(tmp_path)
    )
    assert collect_sorted(catalog_df, "product_name", "price") == [("Atlas", 8.0)]


def test_fast_kde_matches_direct_sum_including_tails(spark):
    values = np.append(
        np.random.default_rng(1).lognormal(3, 0.5, 50_000), [400.0, 400.0]
    )
    counts_df = columns(
        spark, measure=["price"] * len(values), value=values, weight=[1] * len(values)
    )
    curve = collect_sorted(
        density_curve(prepare_chart_data(counts_df, {"price": AxisConfig(bins=50)})),
        "x",
        "density",
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    for x, density in curve:
        expected = np.exp(-0.5 * ((x - values) / bandwidth) ** 2).mean() / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        assert density == pytest.approx(
            expected if expected >= 1e-12 else 0, rel=1e-10, abs=0
        )
    assert any(0 < density < 1e-9 for _, density in curve)
