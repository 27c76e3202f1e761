"""Chart data for an analysis run, saved under ``explore/charts`` and ``model/charts`` for use with any plotting tool."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators import (
    distributions,
    market,
    regression,
    segmentation,
    statistics,
)
from shelflens.operators.cleaning import union_sources
from shelflens.operators.segmentation import PriceTiers
from shelflens.session import run_concurrently
from shelflens.sources.results import Result

_BOX_PLOT_SCHEMA = (
    "listing_count long, q1 double, median_price double, q3 double, whisker_low double, whisker_high double, "
    "outlier_count long"
)
_SCATTER_POINT_SCHEMA = (
    "listing_id long, price double, rating_value double, review_count_value long"
)

CATEGORY_MATRIX = Result(
    "explore/charts/category_source_matrix",
    "category string, bestsellers long, trends long, new_releases long, listing_count long, share_percent double",
)
CATEGORY_MEANS = Result(
    "explore/charts/ranked_category_means",
    "measure string, category string, place int, value_count long, mean_value double",
)
HISTOGRAMS = Result(
    "explore/charts/listing_histograms",
    "measure string, bin_index int, bin_low double, bin_high double, listing_count long",
)
DENSITIES = Result(
    "explore/charts/density_curves",
    "measure string, point_index int, x double, density double, scaled_count double",
)
PRICE_BOXES = Result(
    "explore/charts/price_box_statistics",
    f"breakdown string, group_name string, {_BOX_PLOT_SCHEMA}",
)
CROSSTAB = Result(
    "explore/charts/rating_review_crosstab",
    "bin_index int, rating_bin string, "
    + ", ".join(f"{band} long" for band in distributions.REVIEW_BANDS),
)
RATING_POINTS = Result("explore/charts/price_rating_points", _SCATTER_POINT_SCHEMA)
REGRESSION_LINES = Result(
    "model/charts/regression_line",
    "target string, point_index int, price double, fitted double, fit_std_error double, band_low double, "
    "band_high double",
)
REGRESSION_POINTS = Result("model/charts/regression_sample", _SCATTER_POINT_SCHEMA)
TIER_BOXES = Result(
    "model/charts/segment_box_statistics",
    f"segment int, segment_label string, {_BOX_PLOT_SCHEMA}",
)
TOP_CATEGORIES = Result(
    "model/charts/top_categories",
    "ranking string, place int, category string, metric_value double",
)
SOURCE_COMPARISON_CHART = Result(
    "model/charts/source_comparison",
    "data_source string, price_mean double, price_median double, price_std double, rating_mean double, "
    "rating_count long, review_mean double, review_sum long, unique_products long",
)

# Maps each chart of aggregated metrics to (series column, item column). The series column is None for a single series.
CHART_LAYOUTS = {
    CATEGORY_MATRIX: (None, "category"),
    CATEGORY_MEANS: ("measure", "category"),
    HISTOGRAMS: ("measure", "bin_index"),
    DENSITIES: ("measure", "point_index"),
    PRICE_BOXES: ("breakdown", "group_name"),
    CROSSTAB: (None, "rating_bin"),
    REGRESSION_LINES: ("target", "point_index"),
    TOP_CATEGORIES: ("ranking", "category"),
    SOURCE_COMPARISON_CHART: (None, "data_source"),
}


def _save_charts(
    spark: SparkSession,
    chart_builders: Mapping[Result, Callable[[], DataFrame]],
    output: str,
) -> None:
    def save_chart(chart: Result) -> None:
        chart.save(chart_builders[chart](), output)

    run_concurrently(spark, *(partial(save_chart, chart) for chart in chart_builders))


def save_exploration_charts(
    listings: DataFrame, value_counts: DataFrame, output: str
) -> None:
    """Save the explore stage's chart data. Only bivariate charts scan ``listings``; the rest use ``value_counts``."""
    weighted_prices = statistics.to_weighted_prices(value_counts)
    chart_data = distributions.prepare_chart_data(value_counts)
    chart_builders = {
        CATEGORY_MATRIX: lambda: statistics.category_share(weighted_prices),
        CATEGORY_MEANS: lambda: statistics.rank_means(
            value_counts.where(F.col("measure").isin(*statistics.RANKED_MEASURES))
        ),
        HISTOGRAMS: lambda: distributions.histogram(chart_data),
        DENSITIES: lambda: distributions.density_curve(chart_data),
        PRICE_BOXES: lambda: distributions.price_box_statistics(weighted_prices),
        CROSSTAB: lambda: distributions.rating_review_crosstab(listings),
        RATING_POINTS: lambda: distributions.price_rating_points(listings),
    }
    _save_charts(listings.sparkSession, chart_builders, output)


def save_model_charts(
    listings: DataFrame,
    tiers: PriceTiers,
    sample: DataFrame,
    elasticities: DataFrame,
    competition: DataFrame,
    source_comparison: DataFrame,
    output: str,
) -> None:
    """Save the model stage's chart data, built from its price tiers, regression sample and saved per-group results."""
    rankings = {
        "price_review_correlation": elasticities,
        "hhi": competition,
        "price_cv": competition,
    }
    chart_builders = {
        REGRESSION_LINES: lambda: regression.regression_line(sample),
        REGRESSION_POINTS: lambda: sample,
        TIER_BOXES: lambda: segmentation.segment_box_statistics(listings, tiers),
        TOP_CATEGORIES: lambda: market.top_categories(rankings),
        SOURCE_COMPARISON_CHART: lambda: source_comparison,
    }
    _save_charts(listings.sparkSession, chart_builders, output)


def read_chart_data(spark: SparkSession, output: str) -> DataFrame:
    """Read the saved charts in `CHART_LAYOUTS` in long format, with one row per chart, series, item and metric."""

    def unpivot_chart(
        chart: Result, series_col: str | None, item_col: str
    ) -> DataFrame:
        chart_df = chart.load(spark, output)
        id_columns = [
            F.lit(chart.name.rpartition("/")[2]).alias("chart"),
            (F.col(series_col) if series_col else F.lit("all")).alias("series"),
            F.col(item_col).cast("string").alias("item"),
        ]
        value_columns = [
            F.col(name).cast("double").alias(name)
            for name in chart_df.columns
            if name not in (series_col, item_col)
        ]
        return chart_df.unpivot(id_columns, value_columns, "metric", "value")

    metrics = union_sources(
        *(unpivot_chart(chart, *layout) for chart, layout in CHART_LAYOUTS.items())
    )
    return metrics.withColumn(
        "metric_value", F.nanvl("value", F.lit(None).cast("double"))
    ).drop("value")
