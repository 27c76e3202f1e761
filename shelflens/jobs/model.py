"""Modelling stage: save price tiers, elasticity, concentration and source comparison under ``<output>/model``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.stats import total
from shelflens.jobs.charts import save_model_charts
from shelflens.operators import market, regression, segmentation
from shelflens.operators.cleaning import union_sources
from shelflens.operators.segmentation import PriceTiers
from shelflens.operators.statistics import source_comparison
from shelflens.session import run_concurrently
from shelflens.sources.listings import read_listings
from shelflens.sources.results import Result

_DEMAND_SCHEMA = (
    "rating_mean double, rating_count long, review_mean double, review_sum long"
)

TIERS = Result(
    "model/price_tiers",
    "optimal_clusters int, best_silhouette double, price_cutoff double, "
    "scores array<struct<k: int, silhouette: double>>, tiers array<struct<label: string, centre: double>>",
)
TIER_PROFILE = Result(
    "model/tier_profile",
    "segment int, segment_label string, listing_count long, price_min double, price_max double, price_mean double, "
    f"price_q1 double, price_median double, price_q3 double, price_std double, {_DEMAND_SCHEMA}",
)
TIER_MIX = Result(
    "model/tier_mix",
    "category string, segment int, segment_label string, segment_min double, segment_max double, listing_count long, "
    "category_count long, segment_share double",
)
ELASTICITY = Result(
    "model/elasticity",
    "target string, sample_size long, correlation double, r_squared double, slope double, intercept double, "
    "slope_std_error double, p_value double",
)
CATEGORY_ELASTICITY = Result(
    "model/category_elasticity",
    "category string, sample_size long, price_review_correlation double, price_review_r_squared double, "
    "price_review_p_value double, price_review_slope double, price_rating_correlation double, "
    "price_rating_r_squared double, price_rating_p_value double, price_rating_slope double",
)
CONCENTRATION = Result(
    "model/concentration",
    "category string, product_count long, unique_products long, hhi double, avg_price double, price_range double, "
    "price_cv double",
)
SOURCE_COMPARISON = Result(
    "model/source_comparison",
    f"data_source string, price_mean double, price_median double, price_std double, {_DEMAND_SCHEMA}, unique_products long",
)
SOURCE_OVERLAP = Result(
    "model/source_overlap",
    "source1 string, source2 string, overlap_count long, percentage_of_source1 double, percentage_of_source2 double, "
    "product_ids array<string>",
)


def save_tiers(listings: DataFrame, output: str) -> PriceTiers:
    """Fit price tiers and save the selected k, the silhouette score for each k and the labelled cluster centres."""
    tiers = segmentation.fit_price_tiers(listings)
    best_k = len(tiers.centres) or None
    record = {
        "optimal_clusters": best_k,
        "best_silhouette": tiers.silhouettes.get(best_k),
        "price_cutoff": tiers.cutoff,
        "scores": [
            {"k": k, "silhouette": score} for k, score in tiers.silhouettes.items()
        ],
        "tiers": [
            {"label": label, "centre": centre}
            for label, centre in zip(tiers.labels, tiers.centres)
        ],
    }
    TIERS.save_record(listings.sparkSession, record, output)
    return tiers


def load_tiers(spark: SparkSession, output: str) -> PriceTiers:
    """Load the price tiers written by `save_tiers`."""
    row = TIERS.load(spark, output).first()
    if row is None:
        raise FileNotFoundError(
            f"No price tiers at {TIERS.path(output)}. Run the modelling job first."
        )
    return PriceTiers(
        row.price_cutoff, [tier.centre for tier in row.tiers], dict(row.scores)
    )


def save_price_model(listings: DataFrame, output: str) -> None:
    """Save only the results needed for scoring and reporting: the price tiers and the market-wide regressions."""
    run_concurrently(
        listings.sparkSession,
        lambda: save_tiers(listings, output),
        lambda: ELASTICITY.save(
            regression.price_elasticity(regression.regression_sample(listings)), output
        ),
    )


def score_listings(listings: DataFrame, output: str) -> DataFrame:
    """Predict the tier, review count and rating of each priced listing using the model saved under ``output``."""
    spark = listings.sparkSession
    price = F.col("price")
    tiers = load_tiers(spark, output)
    fits = {
        fit.target: fit
        for fit in ELASTICITY.load(spark, output).where(F.isnotnull("slope")).collect()
    }
    predictions = {
        f"expected_{target}": F.lit(None).cast("double")
        for target in regression.TARGETS
    }
    predictions.update(
        {
            f"expected_{target}": fit.intercept + fit.slope * price
            for target, fit in fits.items()
        }
    )
    return tiers.label(listings.where(price.isNotNull())).withColumns(
        {
            **predictions,
            "above_training_range": price > F.lit(tiers.cutoff).cast("double"),
        }
    )


def _save_segmentation(listings: DataFrame, output: str) -> PriceTiers:
    tiers = save_tiers(listings, output)
    run_concurrently(
        listings.sparkSession,
        lambda: TIER_PROFILE.save(
            segmentation.segment_profile(listings, tiers), output
        ),
        lambda: TIER_MIX.save(
            segmentation.segment_mix_by_category(listings, tiers), output
        ),
    )
    return tiers


def _save_elasticity(listings: DataFrame, output: str) -> DataFrame:
    sample = regression.regression_sample(listings)
    ELASTICITY.save(regression.price_elasticity(sample), output)
    CATEGORY_ELASTICITY.save(regression.price_elasticity_by_category(sample), output)
    return sample


def read_model_summary(spark: SparkSession, output: str) -> DataFrame:
    """Return a single row of key metrics from the saved model results."""
    results = union_sources(
        TIER_PROFILE.load(spark, output).select("listing_count"),
        TIERS.load(spark, output).select("optimal_clusters", "best_silhouette"),
        ELASTICITY.load(spark, output).select("target", "sample_size", "correlation"),
        CATEGORY_ELASTICITY.load(spark, output).select("category"),
        CONCENTRATION.load(spark, output).select("product_count", "hhi"),
        SOURCE_OVERLAP.load(spark, output).select("overlap_count"),
    )
    correlations = {
        name: F.max(F.when(F.col("target") == name, F.col("correlation")))
        for name in regression.TARGETS
    }
    return results.agg(
        total("listing_count").alias("segmented_listings"),
        F.max("optimal_clusters").alias("optimal_clusters"),
        F.max("best_silhouette").alias("best_silhouette"),
        F.max("sample_size").alias("regression_rows"),
        correlations["reviews"].alias("price_review_correlation"),
        correlations["rating"].alias("price_rating_correlation"),
        F.count("category").alias("elasticity_categories"),
        F.count("product_count").alias("concentration_categories"),
        F.max("hhi").alias("max_hhi"),
        F.count("overlap_count").alias("source_pairs"),
        total("overlap_count").alias("shared_products"),
    )


def model(
    spark: SparkSession, table_path: str, output: str, charts: bool = True
) -> DataFrame:
    """Run the modelling stage on the clean table at ``table_path``, and return the summary from `read_model_summary`.

    If ``charts`` is true, also save chart data.
    """
    listings = read_listings(spark, table_path)
    tiers, sample, *_ = run_concurrently(
        spark,
        lambda: _save_segmentation(listings, output),
        lambda: _save_elasticity(listings, output),
        lambda: CONCENTRATION.save(market.category_competition(listings), output),
        lambda: SOURCE_COMPARISON.save(source_comparison(listings), output),
        lambda: SOURCE_OVERLAP.save(market.source_overlap(listings), output),
    )
    if charts:
        chart_inputs = (
            result.load(spark, output)
            for result in (CATEGORY_ELASTICITY, CONCENTRATION, SOURCE_COMPARISON)
        )
        save_model_charts(listings, tiers, sample, *chart_inputs, output)
    return read_model_summary(spark, output)
