"""The report scorecard: strategic recommendations for each category, derived from the saved analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.stats import TOLERANCE
from shelflens.jobs.model import CATEGORY_ELASTICITY, CONCENTRATION
from shelflens.operators import market, regression, statistics
from shelflens.operators.quantiles import compute_cutoffs
from shelflens.session import run_concurrently
from shelflens.sources.results import Result
from shelflens.workspace import materialize

CATEGORY_MEANS = Result(
    "explore/category_means", "category string, avg_rating double, avg_reviews double"
)
PRIME_EFFECT = Result(
    "explore/prime_effect",
    "category string, prime_median_price double, non_prime_median_price double, median_price_ratio double",
)
SCORECARD = Result(
    "report/scorecard",
    "category string, product_count long, hhi double, avg_rating double, avg_reviews double, "
    "price_review_correlation double, price_rating_correlation double, prime_price_ratio double, advice array<string>",
)


def save_scorecard_inputs(listings: DataFrame, output: str) -> None:
    """Save the four per-category analyses that the scorecard is built from."""
    mean_exprs = F.avg("rating_value").alias("avg_rating"), F.avg(
        "review_count_value"
    ).alias("avg_reviews")

    def save_elasticity() -> None:
        sample = regression.regression_sample(listings)
        CATEGORY_ELASTICITY.save(
            regression.price_elasticity_by_category(sample), output
        )

    run_concurrently(
        listings.sparkSession,
        save_elasticity,
        lambda: CONCENTRATION.save(market.category_competition(listings), output),
        lambda: CATEGORY_MEANS.save(
            listings.groupBy("category").agg(*mean_exprs), output
        ),
        lambda: PRIME_EFFECT.save(
            statistics.prime_effect_by_category(listings), output
        ),
    )


def add_advice(metrics: DataFrame) -> DataFrame:
    """Add an ``advice`` array of the rules that apply to each category. Rules that depend on a null metric never apply.

    - ``differentiate``: the HHI is above the median across categories, so a few products dominate.
    - ``lead_on_price``: the HHI is at or below the median.
    - ``develop``: the average rating and average review count are both above their medians.
    - ``price_sensitive``: review count, a proxy for demand, correlates negatively with price.
    - ``stress_quality``: rating correlates positively with price.
    - ``prime_premium``: Prime listings have a higher median price than non-Prime listings.
    """
    medians = compute_cutoffs(
        metrics, dict.fromkeys(("hhi", "avg_rating", "avg_reviews"), 0.5)
    )

    def exceeds(metric: Column, threshold: float | None) -> Column:
        return metric - F.lit(threshold).cast("double") > TOLERANCE

    is_concentrated, is_highly_rated, has_high_demand = (
        exceeds(F.col(name), median) for name, median in medians.items()
    )
    rules = {
        "differentiate": is_concentrated,
        "lead_on_price": ~is_concentrated,
        "develop": is_highly_rated & has_high_demand,
        "price_sensitive": exceeds(-F.col("price_review_correlation"), 0),
        "stress_quality": exceeds(F.col("price_rating_correlation"), 0),
        "prime_premium": exceeds(F.col("prime_price_ratio"), 1),
    }
    advice = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return metrics.withColumn("advice", advice)


def build_scorecard(spark: SparkSession, output: str) -> DataFrame:
    """Write the scorecard to ``<output>/report`` and return it. Covers each category with a saved concentration result."""
    metrics = CONCENTRATION.load(spark, output)
    for result in (CATEGORY_MEANS, CATEGORY_ELASTICITY, PRIME_EFFECT):
        metrics = metrics.join(result.load(spark, output), "category", "left")
    metrics = materialize(
        metrics.withColumnRenamed("median_price_ratio", "prime_price_ratio"),
        "category-figures",
    )
    SCORECARD.save(add_advice(metrics), output)
    return SCORECARD.load(spark, output)
