"""Tests for regression edge cases, bootstrap confidence bands and the sentiment model."""

from collections import defaultdict

import numpy as np
import pytest

from shelflens.operators import regression
from shelflens.operators.reviews import SENTIMENTS
from shelflens.operators.sentiment_model import review_text_sentiment
from shelflens.plans import products
from tests.support import (
    assert_same_rows,
    rows_of,
    read_table_rows,
    table,
    collect_sorted,
)

REGRESSION_COLUMNS = (
    "target",
    "sample_size",
    "correlation",
    "slope",
    "intercept",
    "slope_std_error",
    "p_value",
)


def sample(spark, prices, review_counts, ratings):
    rows = (
        {"price": p, "review_count_value": n, "rating_value": r}
        for p, n, r in zip(prices, review_counts, ratings)
    )
    return table(spark, "listing_archive", rows)


def test_regression_handles_perfect_fit_and_constant_target(spark):
    regression_df = regression.price_elasticity(
        sample(spark, [1.0, 2.0, 3.0], [30, 20, 10], [4.1] * 3)
    )
    assert collect_sorted(regression_df, *REGRESSION_COLUMNS) == [
        ("rating", 3, None, 0.0, 4.1, 0.0, None),
        ("reviews", 3, -1.0, -10.0, 40.0, 0.0, 0.0),
    ]


def test_regression_fits_two_points_without_standard_error(spark):
    two_point_df = sample(spark, [1.0, 3.0], [0, 4], [5.0, 5.0])
    assert collect_sorted(
        regression.price_elasticity(two_point_df), *REGRESSION_COLUMNS
    )[1] == ("reviews", 2, 1.0, 2.0, -2.0, None, None)
    assert regression.regression_line(two_point_df).isEmpty()


@pytest.mark.parametrize("n", [0, 12])
def test_regression_requires_two_distinct_prices(spark, n):
    constant_price_df = sample(spark, [0.1] * n, range(n), [4.0] * n)
    assert (
        collect_sorted(
            regression.price_elasticity(constant_price_df), *REGRESSION_COLUMNS[1:]
        )
        == [(n, None, None, None, None, None)] * 2
    )
    assert regression.bootstrap_regression_band(constant_price_df).isEmpty()


@pytest.mark.parametrize(
    ("n", "blocks"), [(25, regression.BOOTSTRAP_BLOCKS), (6000, 1024)]
)
def test_bootstrap_band_matches_row_level_resampling(spark, monkeypatch, n, blocks):
    monkeypatch.setattr(regression, "BOOTSTRAP_BLOCKS", blocks)
    rng = np.random.default_rng(3)
    x = rng.lognormal(3, 1, n).round(2)
    targets = {
        "reviews": rng.lognormal(5, 1.2, n).astype(int),
        "rating": rng.uniform(1, 5, n),
    }
    listings_df = sample(spark, x, *targets.values())
    band = rows_of(regression.bootstrap_regression_band(listings_df))
    assert len(band) == 200
    assert_same_rows(
        regression.bootstrap_regression_band(listings_df.repartition(5)), band
    )
    for target, y in targets.items():
        slope, intercept = np.transpose(
            [np.polyfit(x[i], y[i], 1) for i in rng.integers(n, size=(3000, n))]
        )
        for row in (row for row in band if row["target"] == target):
            bootstrap_predictions = intercept + slope * row["price"]
            assert row["fitted"] == pytest.approx(
                np.polyval(np.polyfit(x, y, 1), row["price"])
            )
            assert 0.005 <= (bootstrap_predictions < row["band_low"]).mean() <= 0.06
            assert 0.005 <= (bootstrap_predictions > row["band_high"]).mean() <= 0.06


def test_sentiment_model_is_accurate_on_held_out_reviews(spark, sample_dir):
    reviews = read_table_rows(sample_dir, "reviews")
    text_by_id = {
        row["record_id"]: row["review_text"]
        for row in reviews
        if (row["review_text"] or "").strip()
    }
    scored_rows = rows_of(products.review_text_sentiment_model(spark, sample_dir))
    assert sorted(row["record_id"] for row in scored_rows) == sorted(text_by_id)
    correct_by_label = defaultdict(list)
    predictions_by_text = defaultdict(set)
    for row in scored_rows:
        predictions_by_text[text_by_id[row["record_id"]]].add(
            row["predicted_sentiment"]
        )
        assert (row["row_role"] == "test") == (
            row["rated_sentiment"] is not None and row["record_id"] % 5 == 0
        )
        if row["row_role"] == "test":
            correct_by_label[row["rated_sentiment"]].append(
                row["rated_sentiment"] == row["predicted_sentiment"]
            )
    assert all(
        len(labels) == 1 and labels <= set(SENTIMENTS)
        for labels in predictions_by_text.values()
    )
    assert (
        np.mean([np.mean(correct_by_label[sentiment]) for sentiment in SENTIMENTS])
        >= 0.8
    )


def test_sentiment_model_keeps_rare_words_in_large_vocabulary(spark):
    # Synthetic training reviews: 60,000 words that each occur twice, and two that occur once.
    positive_text, negative_text = (
        " ".join(f"{prefix}{i}" for i in range(30_000)) for prefix in ("good", "bad")
    )
    examples = [
        ("5", f"{positive_text} {positive_text} rare"),
        ("1", f"{negative_text} {negative_text} scarce"),
        ("", "rare"),
        ("", "scarce"),
    ]
    reviews = [
        {"review_rating": f"{rating} out of 5", "review_text": text}
        for rating, text in [("", ""), *examples]
    ]
    predictions_df = review_text_sentiment(table(spark, "reviews", reviews)).where(
        "row_role = 'unrated'"
    )
    assert collect_sorted(predictions_df, "record_id", "predicted_sentiment") == [
        (3, "positive"),
        (4, "negative"),
    ]


def test_sentiment_model_fits_on_training_rows_only(spark):
    # Synthetic reviews. Record 0 is held out, and its label contradicts the training data.
    examples = [
        ("1 out of 5", "lovely " * 50),
        ("5 out of 5", "Lovely!"),
        ("1 out of 5", "broke 👎"),
        (None, "👎"),
    ]
    reviews = [
        {"review_rating": rating, "review_text": text} for rating, text in examples
    ]
    assert collect_sorted(
        review_text_sentiment(table(spark, "reviews", reviews)),
        "row_role",
        "predicted_sentiment",
    ) == [
        ("test", "positive"),
        ("train", "negative"),
        ("train", "positive"),
        ("unrated", "negative"),
    ]
    assert collect_sorted(
        review_text_sentiment(table(spark, "reviews", reviews[:1])),
        "predicted_sentiment",
    ) == [None]
