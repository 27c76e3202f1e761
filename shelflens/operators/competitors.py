"""Competitor analysis from the search results for a bestseller (the anchor), and pricing metrics per product group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.numbers import discount_rate, parse_strict_price
from shelflens.functions.products import is_searchable
from shelflens.functions.stats import TOLERANCE, zero_below
from shelflens.functions.text import ColumnOrName
from shelflens.operators.bestsellers import bestseller_products, is_organic
from shelflens.operators.dedup import drop_duplicate_records
from shelflens.operators.quantiles import quantiles
from shelflens.operators.ranking import top_n_per_group
from shelflens.schemas import FEED_ORDER, SEARCH_FIELDS
from shelflens.workspace import materialize

ANCHOR_KEYS = ("run_id", "category", "anchor_id")
COMPETITORS_PER_SEARCH = 10
PRICE_RANGE_COLUMNS = ("min_price", "max_price", "avg_price", "median_price")
DISCOUNT_COLUMNS = ("min_discount", "max_discount", "avg_discount")
PRIME_PREMIUM_COLUMNS = (
    "prime_avg_price",
    "non_prime_avg_price",
    "price_difference",
    "percentage_difference",
)


def _span(value: ColumnOrName, suffix: str) -> list[Column]:
    return [
        F.min(value).alias(f"min_{suffix}"),
        F.max(value).alias(f"max_{suffix}"),
        F.avg(value).alias(f"avg_{suffix}"),
    ]


def competitor_price_range(price_col: str) -> list[Column]:
    """Return aggregate expressions for the min, max and mean price."""
    return _span(price_col, "price")


def competitor_discounts(price_col: str, original_price_col: str) -> list[Column]:
    """Return aggregate expressions for the min, max and mean discount percentage."""
    return _span(discount_rate(price_col, original_price_col), "discount")


def competitor_prime_premium(price_col: str) -> list[Column]:
    """Return aggregate expressions comparing Prime and non-Prime prices. All are null unless both have a price."""
    is_prime = F.col("is_prime").eqNullSafe(True)
    prime_avg = F.avg(F.when(is_prime, F.col(price_col)))
    non_prime_avg = F.avg(F.when(~is_prime, F.col(price_col)))
    difference = zero_below(prime_avg - non_prime_avg, TOLERANCE)
    metrics = (
        prime_avg,
        non_prime_avg,
        difference,
        F.coalesce(F.try_divide(difference, non_prime_avg) * 100, F.lit(0.0)),
    )
    return [
        F.when(difference.isNotNull(), metric).alias(name)
        for name, metric in zip(PRIME_PREMIUM_COLUMNS, metrics)
    ]


def upper_median(prices: Column) -> Column:
    """Return the median of an array of prices, using the higher middle value for even-length arrays."""
    return F.get(F.sort_array(prices), (F.size(prices) / 2).cast("int"))


def organic_competitors(
    search_results: DataFrame,
    fields: Sequence[str] = SEARCH_FIELDS,
    n: int = COMPETITORS_PER_SEARCH,
    exclude_anchor: bool = False,
) -> DataFrame:
    """Return ``fields`` of the first ``n`` named, unsponsored hits of each search, with their rank as ``place``.

    A search usually returns the anchor itself; it is flagged ``is_anchor`` and kept unless ``exclude_anchor`` is set.
    """
    hits = search_results.where(is_organic()).withColumn(
        "is_anchor", F.equal_null("product_id", "anchor_id")
    )
    if exclude_anchor:
        hits = hits.where(~F.col("is_anchor"))
    hits = drop_duplicate_records(hits, *ANCHOR_KEYS, "list_pos", *fields, "is_anchor")
    return top_n_per_group(hits, ANCHOR_KEYS, FEED_ORDER, n).select(
        *ANCHOR_KEYS, "place", "record_id", *fields, "is_anchor"
    )


def summarize_competitors(competitors: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Collect each anchor's ``competitors``, sorted by ``order_by``, with their price range and Prime premium."""
    return (
        competitors.withColumns(
            {"amount": parse_strict_price("price"), "hit": F.struct(*SEARCH_FIELDS)}
        )
        .groupBy(*ANCHOR_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct(*order_by, "hit")))["hit"].alias(
                "competitors"
            ),
            *competitor_price_range("amount"),
            upper_median(F.collect_list("amount")).alias("median_price"),
            *competitor_prime_premium("amount"),
        )
    )


def product_competition(
    raw: DataFrame, search_results: DataFrame, n: int = COMPETITORS_PER_SEARCH
) -> DataFrame:
    """Join each searched bestseller to its ranked ``competitors``, their price range and their Prime premium."""
    anchors = bestseller_products(
        raw.where(is_searchable("product_name")), "product_name"
    )
    competition = summarize_competitors(
        organic_competitors(search_results, n=n), ["place"]
    )
    return anchors.withColumnRenamed("product_id", "anchor_id").join(
        competition, list(ANCHOR_KEYS)
    )


def anchor_price_position(
    raw: DataFrame, search_results: DataFrame, n: int = COMPETITORS_PER_SEARCH
) -> DataFrame:
    """Compare each searched bestseller's price with its competitors'. A ``price_index`` of 100 is their median."""
    priced = raw.withColumn(
        "anchor_price", parse_strict_price("discounted_price")
    ).where(F.isnotnull("anchor_price"))
    anchors = bestseller_products(priced, "anchor_price").withColumnRenamed(
        "product_id", "anchor_id"
    )
    prices = F.col("prices")
    anchor_price = F.col("anchor_price")
    competitor_prices = (
        organic_competitors(search_results, ["price"], n, exclude_anchor=True)
        .groupBy(*ANCHOR_KEYS)
        .agg(F.collect_list(parse_strict_price("price")).alias("prices"))
        .where(F.size(prices) > 0)
    )
    return anchors.join(competitor_prices, list(ANCHOR_KEYS)).select(
        *ANCHOR_KEYS,
        anchor_price,
        F.size(prices).cast("long").alias("competitor_count"),
        F.size(F.filter(prices, lambda price: price < anchor_price))
        .cast("long")
        .alias("cheaper_count"),
        F.size(F.filter(prices, lambda price: price > anchor_price))
        .cast("long")
        .alias("dearer_count"),
        upper_median(prices).alias("competitor_median"),
        F.try_divide(100 * anchor_price, upper_median(prices)).alias("price_index"),
    )


def sponsored_pressure(search_results: DataFrame) -> DataFrame:
    """Compute the sponsored share of search results and the mean sponsored and organic prices per category."""
    is_sponsored = F.col("sponsored")
    price = F.col("price")
    hits = drop_duplicate_records(
        search_results,
        *ANCHOR_KEYS,
        F.col("is_sponsored").eqNullSafe(True).alias("sponsored"),
        parse_strict_price(price).alias("price"),
    )
    search_key = F.struct("run_id", "anchor_id")
    return hits.groupBy("category").agg(
        F.count_distinct(search_key).alias("search_count"),
        F.count_distinct(F.when(is_sponsored, search_key)).alias("searches_with_ads"),
        F.count("*").alias("hit_count"),
        F.avg(is_sponsored.cast("int")).alias("sponsored_share"),
        F.avg(F.when(is_sponsored, price)).alias("sponsored_avg_price"),
        F.avg(F.when(~is_sponsored, price)).alias("organic_avg_price"),
    )


def pricing_summary(offers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the price range, discount depth and Prime premium for groups of any size.

    ``offers`` must have numeric ``price`` and ``original_price`` columns, and ``is_prime``. The upper median is used
    so that the result is always an observed price.
    """
    priced = offers.where(F.isnotnull("price"))
    metrics = priced.groupBy(*by).agg(
        F.count("*").alias("priced_count"),
        *competitor_price_range("price"),
        *competitor_discounts("price", "original_price"),
        *competitor_prime_premium("price"),
    )
    medians = quantiles(priced, "price", by, {"median_price": 0.5}, interpolate=False)
    return metrics.join(medians, list(by)).select(
        *by,
        "priced_count",
        *PRICE_RANGE_COLUMNS,
        *DISCOUNT_COLUMNS,
        *PRIME_PREMIUM_COLUMNS,
    )


def pricing_strategy(
    raw: DataFrame, by: Sequence[str] = ("data_source", "category")
) -> DataFrame:
    """Compute the `pricing_summary` of scraped records directly from their raw price strings."""
    offers = drop_duplicate_records(
        raw,
        *by,
        parse_strict_price("discounted_price").alias("price"),
        parse_strict_price("actual_price").alias("original_price"),
        "is_prime",
    )
    return pricing_summary(materialize(offers.drop("record_id"), "offers"), by)
