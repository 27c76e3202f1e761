"""Approximate analyses with known error bounds, for when exact results are too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from shelflens.jobs.current import ProductCounts
from shelflens.operators import sketches
from shelflens.sources.tables import read_archive, read_table
from shelflens.workspace import make_scratch_path


def approx_listing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and trimming cutoffs of price, rating and review count, with at most 0.1% rank error."""
    return sketches.approx_listing_quantiles(read_archive(spark, data_dir))


def approx_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product counts overall and per source, category and month from saved sketches."""
    counts = ProductCounts(spark, make_scratch_path(spark, "product-counts"))
    counts.add(read_archive(spark, data_dir))
    return counts.read()


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of products shared between sources in each month."""
    return sketches.approx_source_overlap(read_archive(spark, data_dir))


def approx_common_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that account for at least 0.5% of each category's review words."""
    return sketches.approx_common_review_words(read_table(spark, data_dir, "reviews"))
