"""Market concentration, overlap and trend analyses."""

from pyspark.sql import DataFrame, SparkSession

from shelflens.operators import history, market, statistics
from shelflens.operators.cleaning import clean_listings
from shelflens.sources.tables import read_archive, read_table


def concentration_from_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings and compute market concentration per run and category."""
    listings = clean_listings(
        read_table(spark, data_dir, "raw_listings"), ["review_count_value"]
    )
    return market.market_concentration(listings, ["run_id", "category"])


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product concentration (HHI of review share) and price dispersion per category."""
    return market.category_competition(read_archive(spark, data_dir))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller concentration (HHI of review share) and the top seller per category."""
    listings = clean_listings(
        read_table(spark, data_dir, "raw_listings"), ["seller", "review_count_value"]
    )
    return market.seller_concentration(listings)


def category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by review share in each category."""
    return market.category_leaders(read_archive(spark, data_dir))


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summary statistics for bestsellers, trending products and new releases."""
    return statistics.source_comparison(read_archive(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product overlap between each pair of sources."""
    return market.source_overlap(read_archive(spark, data_dir))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of categories that have products in common."""
    return market.category_overlap(read_archive(spark, data_dir))


def observed_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's observed daily price, with price changes and a rolling 30-day range."""
    return history.observed_price_history(read_archive(spark, data_dir))


def review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's review growth rate, robust to misread counts, and its share of category growth."""
    return history.review_growth(read_archive(spark, data_dir))


def monthly_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median price, concentration and product turnover per category and month."""
    return history.monthly_category_trends(read_archive(spark, data_dir))


def new_release_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly each category's new releases become bestsellers."""
    return history.new_release_breakouts(read_archive(spark, data_dir))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 trending products by rank gain in each category."""
    return history.rank_movers(read_table(spark, data_dir, "raw_listings"))
