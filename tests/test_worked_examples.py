"""Tests of each analysis on small synthetic tables with hand-computed results, covering ties, nulls and boundaries."""

import math
from datetime import date, datetime

from pytest import approx

from shelflens.operators import (
    bestsellers,
    cleaning,
    competitors,
    distributions,
    history,
    market,
    reviews,
    statistics,
)
from shelflens.operators.distributions import AxisConfig
from tests.support import table, collect_sorted

COLUMN_ALIASES = {
    "product": "clean_product_id",
    "source": "data_source",
    "reviews": "review_count_value",
    "stars": "rating_value",
    "name": "product_name",
    "at": "processed_at",
}


def rows(spark, table_name, header, *values):
    columns = [COLUMN_ALIASES.get(column, column) for column in header.split()]
    return table(
        spark, table_name, [dict(zip(columns, row, strict=True)) for row in values]
    )


def archive(spark, header, *values):
    return rows(spark, "listing_archive", header, *values)


def assert_rows(result, *expected):
    assert collect_sorted(result, *result.columns) == [approx(row) for row in expected]


def day(month, day_of_month, hour=0):
    return datetime(2024, month, day_of_month, hour)


def test_concentration_requires_five_listings_and_counts_duplicate_products(spark):
    books = [
        ("Books", *row)
        for row in [
            ("a", 20, 1),
            ("a", 40, 3),
            ("b", 20, None),
            ("c", None, 2),
            ("c", 0, None),
        ]
    ]
    others = [("books", "a", 1, 1)] * 4 + [("Quiet", "a", 0, 0)] * 5
    actual = market.category_competition(
        archive(spark, "category product reviews price", *books, *others)
    )
    assert_rows(
        actual, ("Books", 5, 3, 6250, 2, 2, 0.5), ("Quiet", 5, 1, None, 0, 0, None)
    )


def test_category_leaders_break_ties_by_id_and_use_latest_name(spark):
    listings = archive(
        spark,
        "product reviews name at",
        ("a", 1, "Newest", day(2, 1)),
        ("a", 3, "Older", day(1, 1)),
        ("B", 4, "First id", day(1, 1)),
        ("B", None, "Last id", day(1, 1)),
        ("c", 2, "Third", day(1, 1)),
    )
    assert_rows(
        market.category_leaders(listings, n=2),
        ("Books", 1, "B", "Last id", 2, 4, 0.4, 0.4),
        ("Books", 2, "a", "Newest", 2, 4, 0.4, 0.8),
    )


def test_seller_concentration_parses_bylines_and_breaks_ties_by_name(spark):
    seller_rows = [
        ("by Bo", "3"),
        ("by Bo", "1"),
        ("by Al", "4"),
        ("by Cy", "2"),
        ("by Cy", None),
        (None, "90"),
    ]
    raw = rows(
        spark,
        "raw_listings",
        "product_id seller review_count",
        *((str(i), *row) for i, row in enumerate(seller_rows)),
    )
    listings = cleaning.clean_listings(raw, ["seller", "review_count_value"])
    assert_rows(market.seller_concentration(listings), ("Books", 5, 3, 3600, "Al", 0.4))


def test_overlaps_count_distinct_products(spark):
    groups = [
        ("Z", "trends", "aab"),
        ("a", "bestsellers", "abcd"),
        ("Alone", "new_releases", "e"),
    ]
    listings = archive(
        spark,
        "category source product",
        *((*keys, product_id) for *keys, ids in groups for product_id in ids),
    )
    assert_rows(market.category_overlap(listings), ("Z", "a", 2, 100, 50, 0.5))
    overlap = market.source_overlap(listings)
    assert collect_sorted(overlap, *overlap.columns) == [
        ("bestsellers", "new_releases", 0, 0, 0, []),
        ("bestsellers", "trends", 2, 50, 100, ["a", "b"]),
        ("new_releases", "trends", 0, 0, 0, []),
    ]


def test_top_products_sort_nulls_last_and_require_100_reviews_to_rank_by_rating(spark):
    listings = archive(
        spark,
        "product source price stars reviews",
        ("a", "trends", None, 5.0, 99),
        ("c", "bestsellers", 7, 4.0, 100),
        ("b", "trends", 7, None, 100),
        ("b", "bestsellers", 7, 3.0, None),
    )
    ranked = collect_sorted(
        statistics.top_products(listings), "ranking", "place", "listing_id"
    )
    assert [listing_id for *_, listing_id in ranked] == [3, 2, 1, 0] + [1, 2] + [
        2,
        1,
        0,
        3,
    ]


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_edge(spark):
    listings = archive(
        spark, "price stars", (0, 4), (1, 4), (2, None), (4, None), (400, None)
    )
    axes = {
        "price": AxisConfig(bins=2, trim=0.75),
        "rating": AxisConfig(bins=2),
        "reviews": AxisConfig(bins=2),
    }
    assert_rows(
        distributions.histogram(
            distributions.prepare_chart_data(statistics.measure_counts(listings), axes)
        ),
        ("price", 0, 0, 2, 2),
        ("price", 1, 2, 4, 2),
        ("rating", 0, 3.5, 4, 0),
        ("rating", 1, 4, 4.5, 2),
    )


def test_density_curve_counts_duplicates_and_requires_two_distinct_values(spark):
    counts = statistics.measure_counts(
        archive(spark, "stars price", (1, 5), (1, 5), (4, 5))
    )
    curve = distributions.density_curve(
        distributions.prepare_chart_data(counts), points=2
    )
    bandwidth = math.sqrt(3) * 3**-0.2
    near, far = (
        math.exp(-((distance / bandwidth) ** 2) / 2)
        / (3 * bandwidth * math.sqrt(2 * math.pi))
        for distance in (0, 3)
    )
    pdf_at_1 = 2 * near + far
    pdf_at_4 = near + 2 * far
    assert_rows(
        curve,
        ("rating", 0, 1, pdf_at_1, pdf_at_1 * 3 * 0.15),
        ("rating", 1, 4, pdf_at_4, pdf_at_4 * 3 * 0.15),
    )


def test_price_on_iqr_fence_is_not_an_outlier(spark):
    # Excluding 1000, the quartiles are 10 and 12, so the IQR fences are 7 and 15.
    listings = archive(
        spark, "price", *zip([6.99, 7, 10, 11, 11, 11, 12, 15, 15.01, 1000, None])
    )
    box_stats = distributions.price_box_statistics(listings).where(
        "breakdown != 'data_source'"
    )
    assert_rows(
        box_stats,
        ("category", "Books", 9, 10, 11, 12, 7, 15, 2),
        ("prime", "Non-Prime", 9, 10, 11, 12, 7, 15, 2),
    )
    assert_rows(
        distributions.price_outlier_listings(listings).select(
            "price", "reason", "price_limit"
        ),
        (6.99, "low_for_category", 7),
        (15.01, "high_for_category", 15),
        (1000, "above_p99", 15.01 + 0.91 * 984.99),
    )


def test_crosstab_bins_are_right_closed(spark):
    excluded_rows = [(1.0, 5), (5.1, 5), (3, 0), (None, 5), (3, None)]
    listings = archive(
        spark,
        "stars reviews",
        (1.5, 10),
        (1.51, 11),
        (5, 10_000),
        (5, 10_001),
        *excluded_rows,
    )
    actual = collect_sorted(
        distributions.rating_review_crosstab(listings),
        "rating_bin",
        *distributions.REVIEW_BANDS,
    )
    assert len(actual) == 8 and [row for row in actual if any(row[1:])] == [
        ("(1.0, 1.5]", 1, 0, 0, 0, 0),
        ("(1.5, 2.0]", 0, 1, 0, 0, 0),
        ("(4.5, 5.0]", 0, 0, 0, 1, 1),
    ]


def test_pricing_strategy_uses_upper_median_and_ignores_prices_without_decimals(spark):
    raw = rows(
        spark,
        "raw_listings",
        "record_id discounted_price actual_price is_prime",
        *[(1, "$1.00", "$2.00", None)] * 2,
        (2, "$3.00", "$2.00", False),
        (3, "2 offers from $4.00", "$0.00", True),
        (4, "$8.00", "$10", True),
        (5, "$10", "$20.00", True),
    )
    assert_rows(
        competitors.pricing_strategy(raw),
        ("bestsellers", "Books", 4, 1, 8, 4, 4, -50, 50, 0, 6, 2, 4, 200),
    )


def test_anchor_is_compared_with_priced_organic_competitors(spark):
    raw = rows(
        spark, "raw_listings", "discounted_price", ("$9",), ("$4.00",), ("$1.00",)
    )
    competitor_hits = [
        (None, price, None) for price in ("$2.00", "$4.00", "$5.00", "$8.00", "$3")
    ]
    excluded_hits = [("B000000001", "$1.00", None), ("x", "$1.00", True)]
    hits = rows(
        spark,
        "search_results",
        "product_id price is_sponsored",
        *excluded_hits,
        *competitor_hits,
    )
    assert_rows(
        competitors.anchor_price_position(raw, hits),
        (1, "Books", "B000000001", 4, 4, 1, 2, 5, 80),
    )
    assert_rows(
        competitors.sponsored_pressure(hits.union(hits)),
        ("Books", 1, 1, 7, 1 / 7, 1, 4),
    )


def test_anchors_are_deduplicated_top_products_with_reviews_or_search_results(spark):
    records = [(1, "B", 0, 0, "unreviewed")] * 2 + [
        (2, "B", 0, 1, "x"),
        (3, "B", 0, 2, "x"),
        (4, "A", 1, 0, "x"),
    ]
    raw = rows(
        spark,
        "raw_listings",
        "record_id category category_pos list_pos product_id",
        *records,
    )
    reviews_and_hits = rows(
        spark, "reviews", "category product_id", ("A", "x"), ("B", "x")
    ), table(spark, "search_results", [])

    def get_anchor_record_ids(**limits):
        anchors = bestsellers.select_anchor_products(raw, *reviews_and_hits, **limits)
        return [
            record_id for _, record_id in collect_sorted(anchors, "place", "record_id")
        ]

    assert get_anchor_record_ids() == [4]
    assert get_anchor_record_ids(per_category=2) == [2, 4]
    assert get_anchor_record_ids(per_category=None, per_run=2) == [2, 3]
    assert get_anchor_record_ids(per_category=None, per_run=None) == [2, 3, 4]


def test_rating_versus_sentiment_joins_latest_rating_with_latest_review_versions(spark):
    listing_rows = [(1, "4.0", day(2, 1)), (2, "1.0", day(1, 1)), (3, None, day(3, 1))]
    raw = rows(spark, "raw_listings", "run_id rating scraped_at", *listing_rows)
    review_values = [
        ("r", "5", True),
        ("r", "2", True),
        ("", "3", False),
        ("", "4", None),
        (None, "many", True),
    ]
    review_rows = (
        (review_id, f"{rating} out of 5", verified)
        for review_id, rating, verified in review_values
    )
    raw_reviews = rows(
        spark, "reviews", "review_id review_rating verified_purchase", *review_rows
    )
    assert_rows(
        reviews.rating_versus_sentiment(raw, raw_reviews),
        ("B000000001", 4, 3, 3, 2, 1 / 3, 0.75),
    )


def test_price_history_uses_last_daily_price_and_29_day_lookback(spark):
    observations = [
        (day(3, 1, 9), 7),
        (day(3, 1, 9), 0),
        (day(3, 1, 8), 5),
        (day(3, 30), 4),
        (day(3, 31), 6),
    ]
    assert_rows(
        history.observed_price_history(
            archive(spark, "at price", *observations, (day(4, 1), None))
        ).drop("clean_product_id"),
        (date(2024, 3, 1), 0, None, None, None, 0, 0),
        (date(2024, 3, 30), 4, date(2024, 3, 1), 0, None, 0, 4),
        (date(2024, 3, 31), 6, date(2024, 3, 30), 4, 50, 4, 6),
    )


def test_monthly_trends_omit_low_volume_months_but_count_them_as_history(spark):
    march_rows = [
        (day(3, 31), product_id, price, 1)
        for product_id, price in zip("abccd", (1, 2, 4, 9, None))
    ]
    listings = archive(
        spark,
        "at product price reviews",
        (day(1, 5), "a", 1, 1),
        (day(2, 29), "b", 1, 1),
        *march_rows,
    )
    assert_rows(
        history.monthly_category_trends(listings),
        ("Books", date(2024, 3, 1), 5, 4, 2, 1, 3, 2800),
    )


def test_breakout_requires_new_release_listing_before_bestseller_listing(spark):
    release_rows = [(product_id, "new_releases", day(1, 10)) for product_id in "abcd"]
    bestseller_rows = [
        ("a", "bestsellers", day(1, 14)),
        ("a", "bestsellers", day(2, 1)),
        ("b", "bestsellers", day(1, 10)),
    ]
    listings = archive(
        spark,
        "product source at",
        *release_rows,
        *bestseller_rows,
        ("c", "trends", day(1, 11)),
    )
    assert_rows(history.new_release_breakouts(listings), ("Books", 3, 1, 1 / 3, 4, 4))


def test_rank_movers_keep_largest_rank_gain_per_product(spark):
    rank_gains = [(1, "b", "was #9", "#4"), (1, "a", "#7", "#2"), (2, "a", "#3", "#1")]
    trend_rows = (
        ("trends", *row)
        for row in [*rank_gains, (1, "c", "#2", "#2"), (1, "d", "new", "#1")]
    )
    raw = rows(
        spark,
        "raw_listings",
        "source run_id product_id previous_rank current_rank",
        *trend_rows,
    )
    movers = history.rank_movers(raw)
    assert_rows(
        movers,
        ("Books", 1, "b", "Atlas", 1, 9, 4, 5),
        ("Books", 2, "a", "Atlas", 1, 7, 2, 5),
    )


def test_coupon_discount_requires_coupon_keyword_and_valid_first_percentage(spark):
    discount_texts = [
        "-25% COUPON",
        "25% off",
        "0% or 25% coupon",
        "100% coupon",
        "100.5% coupon",
        None,
    ]
    records = [
        (str(i), text, "$8.00", "$12.00") for i, text in enumerate(discount_texts)
    ]
    raw = rows(
        spark,
        "raw_listings",
        "product_id discount_percentage discounted_price actual_price",
        *records,
    )
    prices = cleaning.coupon_prices(raw).select(
        "record_id", "coupon_percent", "final_price", "total_discount_percent"
    )
    no_coupon = (None, 8, 100 / 3)
    assert_rows(
        prices,
        (0, 25, 6, 50),
        (1, *no_coupon),
        (2, *no_coupon),
        (3, 100, 0, 100),
        (4, *no_coupon),
        (5, *no_coupon),
    )
