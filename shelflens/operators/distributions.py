"""Chart data aggregations: histograms, density curves, box plots, scatter points and a crosstab."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.numbers import bin_values
from shelflens.functions.stats import (
    TOLERANCE,
    grid_index,
    grid_value,
    total,
    weighted_moments,
    zero_below,
)
from shelflens.operators.cleaning import union_sources
from shelflens.operators.quantiles import (
    QUARTILES,
    is_within_limits,
    compute_cutoffs,
    compute_measure_cutoffs,
    value_counts,
    weighted_quantiles,
)
from shelflens.operators.statistics import with_weight
from shelflens.workspace import materialize


class AxisConfig(NamedTuple):
    """Axis settings for a measure: the number of equal-width ``bins`` and an optional ``trim`` quantile for long tails."""

    bins: int
    trim: float | None = None


AXES = {
    "price": AxisConfig(bins=50, trim=0.99),
    "rating": AxisConfig(bins=20),
    "reviews": AxisConfig(bins=50, trim=0.95),
}
MIN_DENSITY = 1e-12
CELLS_PER_BANDWIDTH = 8
SERIES_TERMS = 14
KERNEL_RADIUS_BANDWIDTHS = 13
IQR_MULTIPLIER = 1.5

RATING_EDGES = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
REVIEW_EDGES = (0, 10, 100, 1_000, 10_000, math.inf)
REVIEW_BANDS = (
    "reviews_to_10",
    "reviews_to_100",
    "reviews_to_1k",
    "reviews_to_10k",
    "reviews_over_10k",
)


class ChartData(NamedTuple):
    """The trimmed, weighted ``values`` of each measure, and their ``extents`` with one summary row per measure."""

    values: DataFrame
    extents: DataFrame


def prepare_chart_data(
    counts: DataFrame, axes: Mapping[str, AxisConfig] = AXES
) -> ChartData:
    """Trim each measure in a materialized `statistics.measure_counts` table according to its axis config."""
    trim_quantiles = {
        name: axis.trim for name, axis in axes.items() if axis.trim is not None
    }
    for name, cutoff in (
        compute_measure_cutoffs(counts, trim_quantiles).items()
        if trim_quantiles
        else ()
    ):
        counts = counts.where(
            (F.col("measure") != name) | is_within_limits({"value": cutoff})
        )
    values = value_counts(
        counts.where(F.col("measure").isin(*axes)), "value", ["measure"], "weight"
    )
    extents = values.groupBy("measure").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight").alias("n"),
        (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("mean"),
    )
    bins = F.coalesce(
        *(F.when(F.col("measure") == name, axis.bins) for name, axis in axes.items())
    )
    return ChartData(values, extents.withColumn("bins", bins))


def histogram(chart_data: ChartData) -> DataFrame:
    """Compute equal-width histograms, including empty bins. Bins are left-closed; the last is closed on both sides."""
    values, extents = chart_data
    low = F.col("low")
    high = F.col("high")
    bins = F.col("bins")
    index = F.col("bin_index")
    padding = F.when(low == high, 0.5).otherwise(0.0)
    extents = extents.select(
        "measure", (low - padding).alias("low"), (high + padding).alias("high"), bins
    )
    width = (high - low) / bins
    value_bin = F.least(
        F.floor((F.col("value") - low) / width + TOLERANCE), bins - 1
    ).cast("int")
    binned = values.join(F.broadcast(extents), "measure").groupBy(
        "measure", value_bin.alias("bin_index")
    )
    counts = binned.agg(F.sum("weight").alias("count"))
    return (
        extents.withColumn("bin_index", F.explode(F.sequence(F.lit(0), bins - 1)))
        .join(counts, ["measure", "bin_index"], "left")
        .select(
            "measure",
            index,
            (low + index * width).alias("bin_low"),
            F.when(index == bins - 1, high)
            .otherwise(low + (index + 1) * width)
            .alias("bin_high"),
            F.coalesce("count", F.lit(0)).alias("listing_count"),
        )
    )


def density_curve(chart_data: ChartData, points: int = 200) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth; ``scaled_count`` matches the histogram's scale.

    Uses a fast Gauss transform. The axis is divided into cells an eighth of a bandwidth wide. For a value ``s`` and a
    grid point ``t`` bandwidths from a cell's centre, the kernel is ``exp(-t^2/2) * exp(-s^2/2) * exp(t * s)``, and the
    Taylor series of the last factor separates ``s`` from ``t``. One aggregation therefore reduces each cell to
    `SERIES_TERMS` moments, and only cells are evaluated at the grid points. The relative error per kernel is below
    2e-12, even in the far tails. Kernels are truncated beyond `KERNEL_RADIUS_BANDWIDTHS`, where they are below 1e-36
    of their peak.
    """
    values, extents = chart_data
    low = F.col("low")
    high = F.col("high")
    n = F.col("n")
    _, std = weighted_moments("value", "weight", origin="mean")
    kernels = (
        values.join(F.broadcast(extents.where(low < high)), "measure")
        .groupBy(*extents.columns)
        .agg(
            (std * F.pow(n, -0.2)).alias("bandwidth"),
            (n * (high - low) / F.col("bins")).alias("scale"),
        )
    )
    kernels = F.broadcast(materialize(kernels, "kernels"))
    bandwidth = F.col("bandwidth")

    def offset_from_cell_centre(col_name: str) -> Column:
        return (F.col(col_name) - low) / bandwidth - F.col("cell") / CELLS_PER_BANDWIDTH

    s = F.col("s")
    t = F.col("t")
    powers = range(SERIES_TERMS)
    cells = (
        values.join(kernels, "measure")
        .withColumn(
            "cell", F.rint((F.col("value") - low) / bandwidth * CELLS_PER_BANDWIDTH)
        )
        .withColumn("s", offset_from_cell_centre("value"))
        .withColumn("mass", F.col("weight") * F.exp(-0.5 * s * s))
        .groupBy("measure", "cell")
        .agg(
            F.array(
                *(
                    F.sum(F.col("mass") * s**k) / math.factorial(k)
                    for k in reversed(powers)
                )
            ).alias("moments")
        )
    )
    series = F.aggregate("moments", F.lit(0.0), lambda acc, moment: acc * t + moment)
    contribution = F.when(
        F.abs(t) <= KERNEL_RADIUS_BANDWIDTHS, F.exp(-0.5 * t * t) * series
    ).otherwise(0.0)
    density = zero_below(
        F.sum(contribution / (n * bandwidth * math.sqrt(2 * math.pi))), MIN_DENSITY
    )
    return (
        cells.join(kernels, "measure")
        .withColumn("point_index", grid_index(points))
        .withColumn("x", grid_value(low, high, "point_index", points - 1))
        .withColumn("t", offset_from_cell_centre("x"))
        .groupBy("measure", "point_index")
        .agg(
            F.max("x").alias("x"),
            density.alias("density"),
            (density * F.max("scale")).alias("scaled_count"),
        )
    )


def _compute_iqr_fences(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = weighted_quantiles(counts, by, QUARTILES).withColumns(
        {"fence_low": F.col("q1") - margin, "fence_high": F.col("q3") + margin}
    )
    return materialize(fences, "fences")


def _outlier_conditions(value: Column) -> tuple[Column, Column]:
    return (
        value < F.col("fence_low") - TOLERANCE,
        value > F.col("fence_high") + TOLERANCE,
    )


def box_statistics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group from a `value_counts` table of prices."""
    value = F.col("value")
    is_low_outlier, is_high_outlier = _outlier_conditions(value)
    inlier_value = F.when(~is_low_outlier & ~is_high_outlier, value)
    return (
        counts.join(_compute_iqr_fences(counts, by), list(by))
        .groupBy(*by)
        .agg(
            F.sum("weight").alias("listing_count"),
            F.max("q1").alias("q1"),
            F.max("median").alias("median_price"),
            F.max("q3").alias("q3"),
            F.least(F.min(inlier_value), F.max("q1")).alias("whisker_low"),
            F.greatest(F.max(inlier_value), F.max("q3")).alias("whisker_high"),
            total(F.when(is_low_outlier | is_high_outlier, F.col("weight"))).alias(
                "outlier_count"
            ),
        )
    )


def price_box_statistics(
    listings: DataFrame, trim: float = 0.99, prime_trim: float = 0.95
) -> DataFrame:
    """Compute box plot statistics of trimmed prices by category, source and Prime status in a single scan."""
    keys = ["breakdown", "group_name"]
    is_prime_breakdown = F.col("breakdown") == "prime"
    labelled = with_weight(listings).withColumn(
        "prime", F.when(F.col("is_prime"), "Prime").otherwise("Non-Prime")
    )
    prices = labelled.unpivot(
        ["price", "weight"], ["category", "data_source", "prime"], *keys
    )
    counts = materialize(value_counts(prices, "price", keys, "weight"), "price-counts")
    # Every breakdown contains all prices, so one is enough to compute the global cutoffs.
    cutoffs = weighted_quantiles(
        counts.where(is_prime_breakdown),
        ["breakdown"],
        {"usual": trim, "prime": prime_trim},
    ).first()
    if cutoffs:
        counts = counts.where(
            F.col("value")
            <= F.when(is_prime_breakdown, cutoffs.prime).otherwise(cutoffs.usual)
        )
    return box_statistics(counts, keys)


def price_outlier_listings(listings: DataFrame, trim: float = 0.99) -> DataFrame:
    """Find likely misparsed prices: above the global ``trim`` quantile, or else outside their category's IQR fences."""
    price = F.col("price")
    cutoff = F.lit(compute_cutoffs(listings, {"price": trim})["price"]).cast("double")
    fences = _compute_iqr_fences(
        value_counts(listings.where(price <= cutoff), price, ["category"]), ["category"]
    )
    is_low_outlier, is_high_outlier = _outlier_conditions(price)

    def build_outlier_info(reason: str, limit: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), limit.alias("price_limit"))

    outlier_info = (
        F.when(price > cutoff, build_outlier_info(f"above_p{trim * 100:g}", cutoff))
        .when(
            is_low_outlier, build_outlier_info("low_for_category", F.col("fence_low"))
        )
        .when(
            is_high_outlier,
            build_outlier_info("high_for_category", F.col("fence_high")),
        )
    )
    return (
        listings.where(price.isNotNull())
        .join(fences, "category", "left")
        .withColumn("found", outlier_info)
        .where(F.isnotnull("found"))
        .select("listing_id", "category", "clean_product_id", price, "found.*")
    )


def price_rating_points(listings: DataFrame, trim: float = 0.95) -> DataFrame:
    """Return rated listings whose price and review count are both at or below their global ``trim`` quantiles."""
    cutoffs = compute_cutoffs(listings, {"price": trim, "review_count_value": trim})
    return listings.where(
        F.isnotnull("rating_value") & is_within_limits(cutoffs)
    ).select(
        "listing_id",
        "price",
        "rating_value",
        "review_count_value",
        F.lit(cutoffs["price"]).cast("double").alias("price_cutoff"),
        F.lit(cutoffs["review_count_value"]).cast("double").alias("review_cutoff"),
    )


def rating_review_crosstab(listings: DataFrame) -> DataFrame:
    """Count listings by rating bin and review-count bin. Bins include their upper edge and exclude their lower edge."""
    labels = [f"({low}, {high}]" for low, high in pairwise(RATING_EDGES)]
    binned = listings.select(
        bin_values("rating_value", RATING_EDGES).alias("bin_index"),
        bin_values("review_count_value", REVIEW_EDGES).alias("review_band"),
    ).dropna()
    all_rating_bins = listings.sparkSession.range(len(labels), numPartitions=1).select(
        F.col("id").cast("int")
    )
    return (
        union_sources(binned, all_rating_bins.toDF("bin_index"))
        .groupBy("bin_index")
        .agg(
            *(
                F.count_if(F.col("review_band") == i).alias(name)
                for i, name in enumerate(REVIEW_BANDS)
            )
        )
        .select(
            "bin_index",
            F.get(F.lit(labels), F.col("bin_index")).alias("rating_bin"),
            *REVIEW_BANDS,
        )
    )
