"""Exports and incrementally updated tables. Each function writes its output, then reads it back and returns it."""

from pyspark.sql import DataFrame, SparkSession

from shelflens.jobs import publish
from shelflens.jobs.catalog import build_catalog
from shelflens.jobs.current import CurrentLists, LatestListings
from shelflens.sources.listings import read_listings, write_listings_csv
from shelflens.sources.tables import read_archive, read_table, read_tables
from shelflens.workspace import make_scratch_path


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as CSV, both combined and per source, and read it back with no Parquet copy present."""
    table_path = f"{make_scratch_path(spark, 'export')}/listings"
    write_listings_csv(read_archive(spark, data_dir), table_path)
    return read_listings(spark, table_path)


def write_review_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reviews as one nested JSON document per run."""
    return publish.publish_reviews(
        read_table(spark, data_dir, "reviews"), make_scratch_path(spark, "review-feeds")
    )


def snapshot_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot bundle of all scraped data for each run and return the manifest."""
    tables = read_tables(
        spark, data_dir, "raw_listings", "product_details", "reviews", "search_results"
    )
    return publish.snapshot_bundle(*tables, make_scratch_path(spark, "bundles"))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per product with its latest listing and details, review sentiment and competitor prices."""
    tables = read_tables(
        spark, data_dir, "raw_listings", "product_details", "reviews", "search_results"
    )
    return build_catalog(*tables, make_scratch_path(spark, "catalog"))


def upsert_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new runs into the archived state and return each product's latest listing per source and category."""
    latest_listings = LatestListings(spark, make_scratch_path(spark, "latest-listings"))
    latest_listings.merge_archive(read_archive(spark, data_dir))
    latest_listings.merge_records(read_table(spark, data_dir, "raw_listings"))
    return latest_listings.read()


def replace_current_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the archived lists that new runs scraped again and return the current version of every list."""
    current_lists = CurrentLists(spark, make_scratch_path(spark, "current-lists"))
    current_lists.store_archive(read_archive(spark, data_dir))
    current_lists.replace_scraped(read_table(spark, data_dir, "raw_listings"))
    return current_lists.read()
