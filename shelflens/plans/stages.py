"""End-to-end analysis stages that run on the listing archive."""

from pyspark.sql import DataFrame, SparkSession

from shelflens.jobs import structure
from shelflens.jobs.advice import save_scorecard_inputs, build_scorecard
from shelflens.jobs.clean import save_summary
from shelflens.jobs.explore import describe_listings, explore
from shelflens.jobs.model import model, save_price_model
from shelflens.jobs.report import report
from shelflens.session import run_concurrently
from shelflens.sources.product_table import write_by_product
from shelflens.sources.tables import ARCHIVE_TABLE, read_archive
from shelflens.workspace import make_scratch_path


def explore_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration stage and return its combined category, price, rating, review and Prime statistics."""
    return explore(
        spark,
        f"{data_dir}/{ARCHIVE_TABLE}",
        make_scratch_path(spark, "explore"),
        charts=False,
    )


def deep_market_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the modelling stage and return its key metrics: tiers, elasticity, concentration and overlap."""
    return model(
        spark,
        f"{data_dir}/{ARCHIVE_TABLE}",
        make_scratch_path(spark, "model"),
        charts=False,
    )


def executive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the four results the report depends on, then return its key metrics for stakeholders."""
    listings_df = read_archive(spark, data_dir)
    output_dir = make_scratch_path(spark, "report")
    run_concurrently(
        spark,
        lambda: save_price_model(listings_df, output_dir),
        lambda: describe_listings(listings_df, output_dir),
        lambda: save_summary(listings_df, output_dir),
    )
    return report(spark, output_dir).drop("results_found")


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-category scorecard with strategic recommendations derived from the saved metrics."""
    output_dir = make_scratch_path(spark, "advice")
    save_scorecard_inputs(read_archive(spark, data_dir), output_dir)
    return build_scorecard(spark, output_dir)


def market_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings clustered by product, then compute market size, concentration and source overlap."""
    output_dir = make_scratch_path(spark, "structure")
    write_by_product(read_archive(spark, data_dir), f"{output_dir}/listings")
    return structure.analyze_market_structure(
        spark, f"{output_dir}/listings", output_dir
    )
