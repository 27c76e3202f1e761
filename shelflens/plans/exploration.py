"""Exploratory analysis of the archived listings."""

from pyspark.sql import DataFrame, SparkSession

from shelflens.operators import distributions, statistics
from shelflens.sources.tables import read_archive


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run: listing count, distinct product count, listings per source and categories."""
    return statistics.dataset_summary(read_archive(spark, data_dir), ["run_id"])


def category_source_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per category and source, with each category's share of all listings."""
    return statistics.category_share(read_archive(spark, data_dir))


def price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, range and standard deviation of price: overall, by category and by source."""
    return statistics.price_statistics(read_archive(spark, data_dir))


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, range and standard deviation of rating: overall, by category and by source."""
    return statistics.rating_statistics(read_archive(spark, data_dir))


def review_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count mean, median, range, standard deviation and sum: overall, by category and by source."""
    return statistics.review_statistics(read_archive(spark, data_dir))


def ranked_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by mean rating and by mean review count."""
    return statistics.ranked_category_means(read_archive(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 listings by review count, by rating and by price."""
    return statistics.top_products(read_archive(spark, data_dir))


def prime_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of Prime listings, overall and by category."""
    return statistics.prime_share(read_archive(spark, data_dir))


def prime_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and median price of Prime and non-Prime listings."""
    return statistics.prime_price_comparison(read_archive(spark, data_dir))


def prime_effect_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Prime and non-Prime listings within each category."""
    return statistics.prime_effect_by_category(read_archive(spark, data_dir))


def _load_chart_data(spark: SparkSession, data_dir: str) -> distributions.ChartData:
    return distributions.prepare_chart_data(
        statistics.measure_counts(read_archive(spark, data_dir))
    )


def listing_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of price, rating and review count, excluding outliers."""
    return distributions.histogram(_load_chart_data(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates to overlay on the histograms."""
    return distributions.density_curve(_load_chart_data(spark, data_dir))


def price_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of price by category, by source and by Prime status."""
    return distributions.price_box_statistics(read_archive(spark, data_dir))


def price_outlier_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose price is an outlier overall or within their category."""
    return distributions.price_outlier_listings(read_archive(spark, data_dir))


def price_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for a scatter plot of rating against price."""
    return distributions.price_rating_points(read_archive(spark, data_dir))


def rating_review_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by rating bin and review count bin."""
    return distributions.rating_review_crosstab(read_archive(spark, data_dir))
