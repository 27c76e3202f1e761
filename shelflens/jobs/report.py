"""Report stage: compute KPIs for stakeholders from the saved results of the upstream stages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.jobs.clean import SUMMARY
from shelflens.jobs.explore import STATISTICS
from shelflens.jobs.model import ELASTICITY, TIERS
from shelflens.operators.cleaning import union_sources
from shelflens.operators.feed_quality import NOT_AVAILABLE
from shelflens.sources.results import Result

HEADLINES = Result(
    "report/headlines",
    "total_products long, unique_products long, category_count long, avg_price_text string, avg_rating_text string, "
    "segment_count int, price_rating_r double, correlation_label string, results_found long",
)


def overall_statistic(section: str, metric: str) -> Column:
    """Return an aggregate expression that selects one overall metric from the exploration summary."""
    is_match = (
        (F.col("section") == section)
        & (F.col("stat_scope") == "overall")
        & (F.col("metric") == metric)
    )
    return F.max(F.when(is_match, F.col("metric_value")))


def _format_kpi(value: Column, template: str, decimals: int) -> Column:
    return F.when(
        value != 0, F.format_string(template, F.format_number(value, decimals))
    ).otherwise(NOT_AVAILABLE)


def executive_kpis(
    summary: DataFrame, statistics: DataFrame, elasticity: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Return exactly one row of KPIs. Empty inputs yield placeholders; ``results_found`` counts non-empty inputs."""
    inputs = (summary, statistics, elasticity, tiers)
    corr = F.max(F.when(F.col("target") == "rating", F.col("correlation")))
    label = (
        F.when(corr > 0, "Positive correlation")
        .when(corr < 0, "Negative correlation")
        .otherwise("No strong correlation")
    )
    return union_sources(
        *(df.withColumn("input", F.lit(i)) for i, df in enumerate(inputs))
    ).agg(
        F.max("total_products").alias("total_products"),
        F.max("unique_products").alias("unique_products"),
        F.max(F.array_size("categories")).cast("long").alias("category_count"),
        _format_kpi(overall_statistic("price", "mean"), "$%s", 2).alias(
            "avg_price_text"
        ),
        F.replace(
            _format_kpi(overall_statistic("rating", "mean"), "%s/5.0", 1), F.lit(",")
        ).alias("avg_rating_text"),
        F.max("optimal_clusters").alias("segment_count"),
        corr.alias("price_rating_r"),
        label.alias("correlation_label"),
        F.count_distinct("input").alias("results_found"),
    )


def report(spark: SparkSession, output: str) -> DataFrame:
    """Write the KPIs to ``<output>/report``, and return the saved result."""
    inputs = (
        result.load(spark, output)
        for result in (SUMMARY, STATISTICS, ELASTICITY, TIERS)
    )
    HEADLINES.save(executive_kpis(*inputs), output)
    return HEADLINES.load(spark, output)
