"""Price elasticity and price tier models."""

from pyspark.sql import DataFrame, SparkSession

from shelflens.jobs import model
from shelflens.operators import market, regression, segmentation
from shelflens.operators.cleaning import clean_listings
from shelflens.operators.quantiles import trim_upper_quantile
from shelflens.sources.tables import read_archive, read_table
from shelflens.workspace import make_scratch_path


def _load_regression_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.regression_sample(read_archive(spark, data_dir))


def regression_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings used to fit the elasticity regressions and draw their scatter plots."""
    return _load_regression_sample(spark, data_dir).select(
        "listing_id", "category", "price", "rating_value", "review_count_value"
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress review count and rating on price across all categories."""
    return regression.price_elasticity(_load_regression_sample(spark, data_dir))


def price_elasticity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress review count and rating on price within each category."""
    return regression.price_elasticity_by_category(
        _load_regression_sample(spark, data_dir)
    )


def regression_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the regression lines across the price range, with 95% confidence bands."""
    return regression.regression_line(_load_regression_sample(spark, data_dir))


def bootstrap_regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression lines with 95% bootstrap bands, which are robust to heavy-tailed review counts."""
    return regression.bootstrap_regression_band(
        _load_regression_sample(spark, data_dir)
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by price sensitivity, by concentration and by price dispersion."""
    listings = read_archive(spark, data_dir)
    metrics = {
        "price_review_correlation": price_elasticity_by_category(spark, data_dir),
        "hhi": market.market_concentration(listings),
        "price_cv": market.price_dispersion(listings),
    }
    return market.top_categories(metrics)


def standardize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prices to z-scores after trimming high outliers."""
    trimmed_listings = trim_upper_quantile(
        read_archive(spark, data_dir), {"price": segmentation.PRICE_TRIM}
    )
    return segmentation.standardize(
        trimmed_listings.select("listing_id", "price"), "price"
    )


def kmeans_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster prices with k-means for every k from 2 to 10."""
    return segmentation.kmeans_prices(read_archive(spark, data_dir))


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of the price clusters for each k and flag the best k."""
    return segmentation.silhouette_sweep(read_archive(spark, data_dir))


def price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the price tiers, then return every listing with its tier."""
    listings = read_archive(spark, data_dir)
    return segmentation.price_segments(
        listings, model.save_tiers(listings, make_scratch_path(spark, "tiers"))
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each price tier's size, price spread, ratings and reviews."""
    listings = read_archive(spark, data_dir)
    return segmentation.segment_profile(
        listings, segmentation.fit_price_tiers(listings)
    )


def segment_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of price for each tier."""
    listings = read_archive(spark, data_dir)
    return segmentation.segment_box_statistics(
        listings, segmentation.fit_price_tiers(listings)
    )


def segment_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each category's listings across the market-wide price tiers."""
    listings = read_archive(spark, data_dir)
    return segmentation.segment_mix_by_category(
        listings, segmentation.fit_price_tiers(listings)
    )


def price_segments_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate price tiers for each category."""
    return segmentation.price_segments_by_category(read_archive(spark, data_dir))


def score_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save price tiers and regressions on the archive, then use them to score newly scraped listings."""
    model_path = make_scratch_path(spark, "price-model")
    model.save_price_model(read_archive(spark, data_dir), model_path)
    new_listings = clean_listings(
        read_table(spark, data_dir, "raw_listings"), ["price"]
    )
    return model.score_listings(
        new_listings.select("record_id", "category", "clean_product_id", "price"),
        model_path,
    )
