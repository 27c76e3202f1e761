"""Streaming jobs whose results match their batch counterparts, regardless of arrival order and batch boundaries.

Each takes a stream, an output directory and an optional trigger ``interval``; see `shelflens.streaming.live`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.stats import hhi_from_sums, total
from shelflens.jobs.clean import FEED_LISTINGS_SCHEMA, build_feed_listings
from shelflens.operators.cleaning import LISTING_KEYS, clean_listings
from shelflens.operators.feed_quality import DAY_KEYS, daily_category_prices
from shelflens.operators.market import MIN_CATEGORY_LISTINGS
from shelflens.operators.reviews import (
    REVIEW_KEYS,
    SENTIMENTS,
    latest_reviews,
    sentiment_from_stars,
)
from shelflens.sources.feeds import parsed_feeds
from shelflens.sources.versioned import AppendTable
from shelflens.streaming.live import (
    LiveTable,
    start_upsert_stream,
    start_rollup_stream,
    start,
)


def start_feed_ingestion(
    files: DataFrame, output: str, interval: str | None = None
) -> LiveTable:
    """Append the clean listings of each feed file as it lands. Files are cleaned independently, so no state is kept."""
    table = AppendTable(files.sparkSession, f"{output}/table", FEED_LISTINGS_SCHEMA)

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        with parsed_feeds(batch_df, f"{output}/problems/batch={batch_id}") as feeds:
            table.write(build_feed_listings(feeds), batch_id)

    return LiveTable(start(files, output, clean_batch, interval), table.read)


def summarize_landing(listings: DataFrame) -> DataFrame:
    """Summarize the listings written by `start_feed_ingestion` by landing date and source."""
    return listings.groupBy("landing_date", "data_source").agg(
        F.count_distinct("file_id").alias("file_count"),
        F.count("*").alias("listing_count"),
        F.count_distinct("clean_product_id").alias("unique_products"),
        F.avg("price").alias("avg_price"),
    )


def follow_clean_listings(
    raw: DataFrame, output: str, interval: str | None = None
) -> LiveTable:
    """Maintain the clean listings. A late record with an earlier list position can still replace the stored row."""
    return start_upsert_stream(clean_listings(raw), LISTING_KEYS, output, interval)


def follow_daily_prices(
    raw: DataFrame, output: str, interval: str | None = None
) -> LiveTable:
    """Maintain price statistics and Prime share per day, source and category."""
    return start_upsert_stream(daily_category_prices(raw), DAY_KEYS, output, interval)


def follow_review_sentiment(
    reviews: DataFrame, output: str, interval: str | None = None
) -> LiveTable:
    """Maintain sentiment metrics per product. A re-scraped review replaces its older version.

    Reviews are counted per product and star rating, so retractions only ever subtract integers.
    """

    def summarize(counts: DataFrame) -> DataFrame:
        stars, n = F.col("stars"), F.col("reviews")
        return counts.groupBy("product_id").agg(
            F.try_divide(F.sum(stars * n), F.sum(F.when(stars.isNotNull(), n))).alias(
                "sentiment_score"
            ),
            *(
                total(F.when(sentiment_from_stars(stars) == name, n)).alias(
                    f"{name}_count"
                )
                for name in SENTIMENTS
            ),
            F.sum(n).alias("review_count"),
            F.max("scraped_at").alias("last_scraped_at"),
        )

    return start_rollup_stream(
        latest_reviews(reviews),
        keys=REVIEW_KEYS,
        by=["product_id", "stars"],
        sums={"reviews": F.lit(1)},
        latest="scraped_at",
        summarize=summarize,
        output=output,
        interval=interval,
    )


def follow_market_concentration(
    listings: DataFrame,
    output: str,
    interval: str | None = None,
    min_rows: int = MIN_CATEGORY_LISTINGS,
) -> LiveTable:
    """Maintain the concentration index (HHI) per category. Reads return those with at least ``min_rows`` listings."""
    keys = ("category", "clean_product_id")
    products = listings.groupBy(*keys).agg(
        F.count("*").alias("listings"),
        total("review_count_value").alias("reviews"),
        F.max("processed_at").alias("updated_through"),
    )
    sums = {
        "product_count": F.col("listings"),
        "unique_products": F.lit(1),
        "review_sum": F.col("reviews"),
        "square_sum": F.pow("reviews", 2),
    }
    hhi = hhi_from_sums(F.col("review_sum"), F.col("square_sum")).alias("hhi")
    output_cols = (
        "category",
        "product_count",
        "unique_products",
        "review_sum",
        hhi,
        "updated_through",
    )
    live_table = start_rollup_stream(
        products,
        keys=keys,
        by=["category"],
        sums=sums,
        latest="updated_through",
        summarize=lambda totals: totals.select(*output_cols),
        output=output,
        interval=interval,
    )
    return LiveTable(
        live_table.query,
        lambda: live_table.read().where(F.col("product_count") >= min_rows),
    )
