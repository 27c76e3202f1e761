"""Exploration stage: compute descriptive statistics for the clean table and save them under ``<output>/explore``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.jobs.charts import save_exploration_charts
from shelflens.operators import statistics
from shelflens.operators.cleaning import union_sources
from shelflens.operators.statistics import SCOPE_KEYS
from shelflens.session import run_concurrently
from shelflens.sources.listings import read_listings
from shelflens.sources.results import Result
from shelflens.workspace import materialize

_FIGURES = "stat_scope string, group_name string, mean double, median double, min double, max double, std double"

CATEGORIES = Result(
    "explore/categories", "category string, data_source string, listing_count long"
)
PRICES = Result("explore/prices", _FIGURES)
RATINGS = Result("explore/ratings", _FIGURES)
REVIEWS = Result("explore/reviews", f"{_FIGURES}, sum double")
TOP_PRODUCTS = Result(
    "explore/top_products",
    "ranking string, place int, listing_id long, product_name string, category string, price double, "
    "rating_value double, review_count_value long, data_source string, clean_product_id string",
)
PRIME_SHARE = Result(
    "explore/prime_share",
    "stat_scope string, group_name string, prime_count long, non_prime_count long, prime_share double",
)
PRIME_PRICES = Result(
    "explore/prime_prices",
    "prime_avg_price double, non_prime_avg_price double, prime_median_price double, non_prime_median_price double",
)
STATISTICS = Result(
    "explore/summary",
    "section string, stat_scope string, group_name string, metric string, metric_value double",
)


def _save_measure_statistics(counts: DataFrame, output: str) -> None:
    stats = materialize(statistics.measure_statistics(counts), "statistics")
    results = {"price": PRICES, "rating": RATINGS, "reviews": REVIEWS}
    save_tasks = (
        partial(result.save, stats.where(F.col("measure") == name), output)
        for name, result in results.items()
    )
    run_concurrently(counts.sparkSession, *save_tasks)


def save_statistics(counts: DataFrame, output: str) -> None:
    """Save all statistics derived from materialized `statistics.measure_counts`, writing the combined summary last."""
    prices = statistics.to_weighted_prices(counts)
    run_concurrently(
        counts.sparkSession,
        lambda: _save_measure_statistics(counts, output),
        lambda: CATEGORIES.save(statistics.category_source_counts(prices), output),
        lambda: PRIME_SHARE.save(statistics.prime_share(prices), output),
        lambda: PRIME_PRICES.save(statistics.prime_price_comparison(prices), output),
    )
    STATISTICS.save(eda_summary(counts.sparkSession, output), output)


def describe_listings(listings: DataFrame, output: str) -> DataFrame:
    """Compute value counts in a single pass, call `save_statistics`, and return the counts."""
    counts = statistics.measure_counts(listings)
    save_statistics(counts, output)
    return counts


def _unpivot_section(
    name: str, stats: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    metrics = metrics or [
        column for column in stats.columns if column not in SCOPE_KEYS
    ]
    values = [F.col(metric).cast("double").alias(metric) for metric in metrics]
    return stats.unpivot(list(SCOPE_KEYS), values, "metric", "metric_value").withColumn(
        "section", F.lit(name)
    )


def eda_summary(spark: SparkSession, output: str) -> DataFrame:
    """Union the saved statistics into one long-format table, omitting sections that were not saved."""
    categories = CATEGORIES.load(spark, output).select(
        F.lit("category").alias("section"),
        F.lit("by_category").alias("stat_scope"),
        F.col("category").alias("group_name"),
        F.col("data_source").alias("metric"),
        F.col("listing_count").cast("double").alias("metric_value"),
    )
    prime_shares = PRIME_SHARE.load(spark, output).withColumnRenamed(
        "prime_share", "prime_percentage"
    )
    price_comparison = PRIME_PRICES.load(spark, output).withColumns(
        {"stat_scope": F.lit("price_comparison"), "group_name": F.lit("all")}
    )
    return union_sources(
        categories,
        _unpivot_section("price", PRICES.load(spark, output)),
        _unpivot_section("rating", RATINGS.load(spark, output)),
        _unpivot_section("review", REVIEWS.load(spark, output)),
        _unpivot_section("prime", prime_shares).where(
            (F.col("stat_scope") == "overall") | (F.col("metric") == "prime_percentage")
        ),
        _unpivot_section("prime", price_comparison),
    )


def explore(
    spark: SparkSession, table: str, output: str, charts: bool = True
) -> DataFrame:
    """Run the exploration stage on the clean table at ``table``, and return the saved summary.

    All statistics are derived from value counts computed in a single pass. If ``charts`` is true, also save chart data.
    """
    listings = read_listings(spark, table)
    counts, _ = run_concurrently(
        spark,
        lambda: describe_listings(listings, output),
        lambda: TOP_PRODUCTS.save(statistics.top_products(listings), output),
    )
    if charts:
        save_exploration_charts(listings, counts, output)
    return STATISTICS.load(spark, output)
