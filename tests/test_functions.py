"""Edge-case tests for the column functions."""

import pytest
from pyspark.sql import functions as F

from shelflens.functions import numbers, products, stats, text
from tests.support import columns


def evaluate(spark, function, *arguments):
    df = columns(spark, **{f"c{i}": list(values) for i, values in enumerate(arguments)})
    return [row[0] for row in df.select(function(*df.columns)).collect()]


# Input text, followed by the expected amount, strict price, rating and count.
NUMBER_PARSING_CASES = [
    ("$1,299.99", 1299.99, 1299.99, 1.0, 1299),
    ("$10", 10.0, None, 10.0, 10),
    ("$5.99 - $9.99", 5.99, 5.99, 5.99, 5),
    ("3 offers from $9.99", 3.0, 9.99, 3.0, 3),
    ("4.5 out of 5 stars", 4.5, 4.5, 4.5, 4),
    ("-35%", 35.0, None, 35.0, 35),
    ("1.2K", 1.2, 1.2, 1.2, 1),
    ("12,99", 1299.0, None, 12.0, 1299),
    ("$.99", 99.0, None, 99.0, 99),
    ("Smith, J 5", None, None, 5.0, None),
    ("9" * 20, 1e20, None, 1e20, None),
    ("9" * 400, None, None, None, None),
    ("٣", None, None, None, None),
    ("", None, None, None, None),
    (None, None, None, None, None),
]
PARSERS = [
    numbers.parse_amount,
    numbers.parse_strict_price,
    numbers.parse_rating,
    numbers.parse_count,
]


@pytest.mark.parametrize("parser", PARSERS)
def test_parsers_use_only_first_match(spark, parser):
    texts, *expected = zip(*NUMBER_PARSING_CASES)
    assert evaluate(spark, parser, texts) == list(expected[PARSERS.index(parser)])


def test_review_rating_requires_plain_number_and_five_star_scale(spark):
    cases = {
        "4.0\xa0out of 5 stars": 4.0,
        " 3 out of 5": 3.0,
        "4,0 out of 5": None,
        "Rated 5 out of 5": None,
        "5 Out Of 5": None,
        "8 out of 10": None,
        "NaN out of 5": None,
        "8 out of 10, so 4 out of 5": 8.0,
    }
    assert evaluate(spark, numbers.parse_review_rating, cases) == list(cases.values())


def test_discount_requires_positive_original_price_and_rounds_half_to_even(spark):
    actual = evaluate(
        spark,
        numbers.discount_percent,
        [31.0, 29.0, 12.0, 1.0, None],
        [32.0, 32.0, 10.0, 0.0, 5.0],
    )
    assert actual == [3.12, 9.38, -20.0, None, None]


def test_bins_include_only_upper_bound(spark):
    actual = evaluate(
        spark,
        lambda c: numbers.bin_values(c, [1, 1.5, 5]),
        [1.0, 1.5, 1.51, 5.0, 5.1, None],
    )
    assert actual == [None, 0, 1, 1, None, None]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            products.normalize_product_id,
            ["B000000001", "/dp/B0000000012", None, "B000000002", "0000000003"],
        ),
        (
            products.follow_up_id,
            ["B000000001", "B000000001", "B000000002", "B000000002", "0000000003"],
        ),
    ],
)
def test_product_id_extraction(spark, function, expected):
    ids = ["/x/dp/B000000001?a=1", "/dp/B0000000012", "", None, "0000000003"]
    assert evaluate(spark, function, ids, ["/dp/B000000002"] * 5) == expected


def test_product_id_segment_returns_unvalidated_segment_after_dp(spark):
    actual = evaluate(
        spark,
        products.product_id_segment,
        ["/x/dp/B1?a=1/dp/B2", "dp/", "/x/dp", "B000000001", None],
    )
    assert actual == ["B1?a=1", "", "Unknown", "Unknown", "Unknown"]


def test_backfills_missing_product_names_from_url(spark):
    urls = [
        "https://s/usb3c-kid's-4k?v=1",
        "https://s/ÉCRAN-plat/ref=x",
        "https://s/other",
        "a/b/c",
        None,
    ]
    actual = evaluate(
        spark, products.backfill_product_name, [None, "", " ", None, ""], urls
    )
    assert actual == ["Usb3C Kid'S 4K", "Écran Plat", " ", None, ""]


def test_search_url_encodes_ampersand(spark):
    def build_search_url(name):
        return products.competitor_search_url(
            products.competitor_search_query(name, F.lit("Toys & Games")), ""
        )

    actual = evaluate(
        spark, build_search_url, [" Très\xa0big red ball", "Unknown Product", ""]
    )
    assert actual == ["/s?k=Tr%C3%A8s+big+red+Toys+%26+Games", None, None]


def test_word_length_counts_code_points(spark):
    assert evaluate(
        spark, lambda c: text.words(c, 4), ["😀😀😀 😀😀😀😀\u3000good. the"]
    ) == [["😀😀😀😀", "good."]]


def test_p_values_match_t_distribution(spark):
    # Sample size, correlation and expected two-sided p-value.
    cases = [
        (171, -0.08536641299592725, 0.26693405698214306),
        (171, -0.1531400740009368, 0.04553382161814831),
        (28, -0.17042961493855638, 0.3858974789912717),
        (28, -0.06324891142876343, 0.7491629981236764),
        (56, -0.22423385915957994, 0.09663375342688839),
        (56, -0.24368229283090806, 0.07032501435828871),
        (29, -0.09968055262466415, 0.6069245499191469),
        (29, -0.15003284531122976, 0.43726235601157604),
        (58, 0.19391888439218868, 0.14468100615072205),
        (58, 0.21064299477892107, 0.11247808059325295),
        (10, 0.0, 1.0),
        (10, -1.0, 0.0),
    ]
    n, r, expected = zip(*cases)
    assert evaluate(spark, stats.correlation_p_value, r, n) == pytest.approx(
        expected, rel=1e-12
    )
    assert evaluate(spark, stats.correlation_p_value, [0.5, None], [2, 10]) == [
        None,
        None,
    ]


def test_p_value_is_accurate_for_very_large_samples(spark):
    n = 10**11
    actual = evaluate(
        spark,
        stats.correlation_p_value,
        [z / n**0.5 for z in (1.0, 1.959964, 3.0)],
        [n] * 3,
    )
    assert actual == pytest.approx([0.3173105, 0.05, 0.0026998], rel=1e-4)
