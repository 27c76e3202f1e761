"""Validation, cleaning and data quality checks for scraped records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.numbers import parse_strict_price
from shelflens.jobs import clean
from shelflens.operators import cleaning, feed_quality
from shelflens.operators.bestsellers import repair_bestsellers
from shelflens.operators.dedup import drop_duplicate_records
from shelflens.schemas import CLEAN_VALUE_COLUMNS
from shelflens.sources.audit import sample_json_fields
from shelflens.sources.feeds import SalvagedFeeds, salvage_feeds
from shelflens.sources.tables import read_table, repartition_if_small
from shelflens.workspace import make_scratch_path


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and parse the scraped records from all sources into one typed Parquet table."""
    clean_df = clean.clean_records(
        read_table(spark, data_dir, "raw_listings"), make_scratch_path(spark, "clean")
    )
    return clean_df.select(
        *cleaning.LISTING_KEYS, "record_id", "list_pos", *CLEAN_VALUE_COLUMNS
    )


def coupon_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned listing's final price and total discount after applying its advertised coupon."""
    return cleaning.coupon_prices(read_table(spark, data_dir, "raw_listings"))


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return the validation result for every scraped record."""
    validated_df = clean.validate_records(
        read_table(spark, data_dir, "raw_listings"),
        make_scratch_path(spark, "validate"),
    )
    return validated_df.select("record_id", *cleaning.LISTING_KEYS, "verdict")


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the record kept by deduplication with the most complete record for each listing."""
    return cleaning.compare_dedup_rules(read_table(spark, data_dir, "raw_listings"))


def parse_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric values from each scraped record's text fields and compute its discount."""
    return drop_duplicate_records(
        cleaning.parse_numbers(read_table(spark, data_dir, "raw_listings")),
        "price",
        parse_strict_price("discounted_price").alias("strict_price"),
        "original_price",
        "discount_percent",
        "rating_value",
        "review_count_value",
        "percent_change_value",
    )


def repair_bestseller_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bestseller links to absolute URLs and use them to fill missing product IDs and names."""
    bestsellers_df = read_table(spark, data_dir, "raw_listings").where(
        F.col("data_source") == "bestsellers"
    )
    repaired_df = repair_bestsellers(bestsellers_df)
    return drop_duplicate_records(
        repaired_df,
        "product_url",
        "product_id",
        "product_name",
        "id_filled",
        "name_filled",
    )


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw product records from each scraped list."""
    return feed_quality.first_n_per_category(
        read_table(spark, data_dir, "raw_listings")
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each scraped field per source and day."""
    return feed_quality.field_completeness(read_table(spark, data_dir, "raw_listings"))


def target_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure scrape coverage for each target category in the shop's navigation."""
    targets_df = feed_quality.select_categories(
        read_table(spark, data_dir, "categories")
    )
    return feed_quality.category_coverage(
        targets_df, read_table(spark, data_dir, "raw_listings")
    )


def daily_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics and Prime share per day, source and category."""
    return feed_quality.daily_category_prices(
        read_table(spark, data_dir, "raw_listings")
    )


def sample_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of the first record in each archived feed file."""
    return sample_json_fields(
        repartition_if_small(read_table(spark, data_dir, "feed_files"))
    )


def locate_feed_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse error, its byte offset and the recoverable record count for each malformed archived feed."""
    return _load_salvaged_feeds(spark, data_dir).faults.drop("landing_date")


def salvage_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the complete records that precede the first parse error in each malformed archived feed."""
    return _load_salvaged_feeds(spark, data_dir).feeds.records.drop("landing_date")


def _load_salvaged_feeds(spark: SparkSession, data_dir: str) -> SalvagedFeeds:
    files_df = repartition_if_small(read_table(spark, data_dir, "feed_files"))
    return salvage_feeds(files_df.withColumn("landing_date", F.to_date("landed_at")))
