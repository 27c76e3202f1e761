"""The product catalog: one row per listed product, enriched with attributes from each collected dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.numbers import parse_strict_price
from shelflens.functions.products import backfill_product_id
from shelflens.operators.cleaning import clean_listings
from shelflens.operators.competitors import (
    ANCHOR_KEYS,
    organic_competitors,
    upper_median,
)
from shelflens.operators.ranking import last_row_per_group
from shelflens.operators.reviews import latest_reviews, review_sentiment
from shelflens.sources import storage

PRODUCT_KEY = "clean_product_id"
RECENCY_ORDER = ("scraped_at", "record_id")
LISTING_ATTRIBUTES = ("product_name", "price", "rating_value", "review_count_value")
DETAIL_ATTRIBUTES = ("brand", "availability", "sold_by", "description")


def _summarize_listings(raw_listings: DataFrame) -> DataFrame:
    products = (
        clean_listings(raw_listings, ["scraped_at", *LISTING_ATTRIBUTES])
        .groupBy(PRODUCT_KEY)
        .agg(
            F.max(F.struct(*RECENCY_ORDER, *LISTING_ATTRIBUTES)).alias("latest"),
            F.collect_set("category").alias("categories"),
        )
    )
    return products.select(
        PRODUCT_KEY,
        *(f"latest.{name}" for name in LISTING_ATTRIBUTES),
        F.col("latest.scraped_at").alias("last_seen_at"),
        F.sort_array("categories").alias("categories"),
    )


def _get_latest_details(details: DataFrame) -> DataFrame:
    keyed_details = details.select(
        backfill_product_id("product_id", "product_url").alias(PRODUCT_KEY),
        *RECENCY_ORDER,
        *DETAIL_ATTRIBUTES,
    )
    return last_row_per_group(keyed_details, [PRODUCT_KEY], RECENCY_ORDER).drop(
        *RECENCY_ORDER
    )


def _summarize_sentiment(reviews: DataFrame) -> DataFrame:
    sentiment = review_sentiment(latest_reviews(reviews), ["product_id"])
    return sentiment.selectExpr(
        f"product_id AS {PRODUCT_KEY}",
        "sentiment_score",
        "review_count AS scraped_reviews",
    )


def _get_latest_competitor_stats(search_results: DataFrame) -> DataFrame:
    search_stats = (
        organic_competitors(search_results, ["price", "scraped_at"])
        .groupBy(*ANCHOR_KEYS)
        .agg(
            F.max(F.struct(*RECENCY_ORDER)).alias("latest_hit"),
            F.count("*").alias("competitor_count"),
            upper_median(F.collect_list(parse_strict_price("price"))).alias(
                "competitor_median"
            ),
        )
    )
    latest_stats = last_row_per_group(search_stats, ["anchor_id"], ["latest_hit"])
    return latest_stats.select(
        F.col("anchor_id").alias(PRODUCT_KEY), "competitor_count", "competitor_median"
    )


def build_catalog(
    raw_listings: DataFrame,
    details: DataFrame,
    reviews: DataFrame,
    search_results: DataFrame,
    output: str,
) -> DataFrame:
    """Build the catalog, overwrite ``<output>/catalog`` and return the saved table.

    Each row combines a product's latest listing, detail page and competitor search with its review sentiment. Every
    dataset is reduced to one row per product before joining, so frequently scraped products don't skew the joins.
    """
    catalog = (
        _summarize_listings(raw_listings)
        .join(_get_latest_details(details), PRODUCT_KEY, "left")
        .join(_summarize_sentiment(reviews), PRODUCT_KEY, "left")
        .join(_get_latest_competitor_stats(search_results), PRODUCT_KEY, "left")
        .fillna(0, ["scraped_reviews", "competitor_count"])
    )
    storage.overwrite_writer(catalog).parquet(f"{output}/catalog")
    return raw_listings.sparkSession.read.schema(catalog.schema).parquet(
        f"{output}/catalog"
    )
