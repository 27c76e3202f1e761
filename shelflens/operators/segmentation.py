"""Price segmentation: k-means clusters of listing prices, labelled as tiers from Budget upwards.

Prices above the 99th percentile are excluded from the fit because most of them are parsing errors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.stats import sample_std
from shelflens.operators.clustering import (
    describe_clusters,
    is_best_k,
    kmeans,
    score_clusters,
)
from shelflens.operators.distributions import box_statistics
from shelflens.operators.quantiles import (
    QUARTILES,
    is_within_limits,
    quantiles,
    trim_upper_quantile,
    value_counts,
    weighted_quantiles,
)
from shelflens.operators.statistics import demand_aggregates
from shelflens.workspace import materialize

TIER_NAMES = ("Budget", "Economy", "Mid-range", "Premium", "Luxury")
TIER_COUNTS = range(2, 11)
PRICE_TRIM = 0.99
SEGMENT_KEYS = ("segment", "segment_label")

# Constant grouping key used to cluster the whole market as a single group.
MARKET = "market"


def tier_name(segment: int) -> str:
    """Return the tier name for a zero-based segment index. With only two tiers, the higher one is therefore Economy."""
    return (
        TIER_NAMES[segment] if segment < len(TIER_NAMES) else f"Segment {segment + 1}"
    )


@dataclass(frozen=True)
class PriceTiers:
    """A fitted price segmentation model. ``centres`` is empty if the prices couldn't be clustered."""

    cutoff: float | None
    centres: Sequence[float]
    silhouettes: Mapping[int, float]

    @property
    def labels(self) -> list[str]:
        return [tier_name(segment) for segment in range(len(self.centres))]

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``segment``, ``segment_label`` and ``centre`` nearest to each price. Ties go to the lower tier."""
        price, segment = F.col("price"), F.col("segment")
        above_midpoint_flags = (
            (price - lower > upper - price).cast("int")
            for lower, upper in pairwise(self.centres)
        )
        nearest_segment = sum(above_midpoint_flags, F.lit(0))
        return df.withColumn(
            "segment", nearest_segment if self.centres else F.lit(None).cast("int")
        ).withColumns(
            {
                "segment_label": F.get(
                    F.lit(self.labels).cast("array<string>"), segment
                ),
                "centre": F.get(
                    F.lit(list(self.centres)).cast("array<double>"), segment
                ),
            }
        )

    def segmented(self, listings: DataFrame) -> DataFrame:
        """Filter listings to the price range the tiers were fitted on and label them."""
        return self.label(
            listings.where(
                is_within_limits({"price": self.cutoff if self.centres else None})
            )
        )


def standardize(df: DataFrame, col_name: str) -> DataFrame:
    """Add a column's ``z_score``, along with the mean and population standard deviation needed to invert it."""
    min_value, max_value, mean, std = df.agg(
        F.min(col_name), F.max(col_name), F.avg(col_name), F.stddev_pop(col_name)
    ).first()
    mean, std = (
        F.lit(stat).cast("double")
        for stat in ((min_value, 0.0) if min_value == max_value else (mean, std))
    )
    z_score = F.when(std > 0, F.try_divide(F.col(col_name) - mean, std)).when(
        F.isnotnull(col_name), 0.0
    )
    return df.withColumns(
        {"z_score": z_score, f"{col_name}_mean": mean, f"{col_name}_std": std}
    )


def _trimmed_price_counts(listings: DataFrame) -> tuple[DataFrame, float | None]:
    """Return the value counts of the trimmed prices and the cutoff. This is the only listings scan a fit needs."""
    counts = materialize(
        value_counts(listings, "price").withColumn(MARKET, F.lit("all")), "price-counts"
    )
    cutoff_row = weighted_quantiles(counts, [MARKET], {"cutoff": PRICE_TRIM}).first()
    cutoff = cutoff_row.cutoff if cutoff_row else None
    return counts.where(is_within_limits({"value": cutoff})), cutoff


def kmeans_prices(
    listings: DataFrame, k_values: Sequence[int] = TIER_COUNTS
) -> DataFrame:
    """Cluster the market's prices for each k. Prices aren't scaled, since scaling has no effect in one dimension."""
    counts, _ = _trimmed_price_counts(listings)
    return describe_clusters(
        counts, kmeans(counts, [MARKET], k_values), [MARKET], one_group=True
    ).drop(MARKET, "price_sum")


def _sweep(counts: DataFrame, k_values: Sequence[int]) -> DataFrame:
    return (
        score_clusters(
            counts, kmeans(counts, [MARKET], k_values), [MARKET], one_group=True
        )
        .groupBy(MARKET, "k")
        .agg(
            F.sort_array(F.collect_list("centre")).alias("centres"),
            F.max("silhouette").alias("silhouette"),
        )
        .select("k", "centres", "silhouette", is_best_k([MARKET]).alias("is_best"))
    )


def silhouette_sweep(
    listings: DataFrame, k_values: Sequence[int] = TIER_COUNTS
) -> DataFrame:
    """Return the market's price cluster centres and mean silhouette score for each k, flagging the best k."""
    counts, _ = _trimmed_price_counts(listings)
    return _sweep(counts, k_values)


def fit_price_tiers(
    listings: DataFrame, k_values: Sequence[int] = TIER_COUNTS
) -> PriceTiers:
    """Fit market-wide price tiers using the best of ``k_values``. Pass a single k to fix the number of tiers."""
    counts, cutoff = _trimmed_price_counts(listings)
    sweep_rows = sorted(_sweep(counts, k_values).collect())
    best_centres = next((row.centres for row in sweep_rows if row.is_best), [])
    return PriceTiers(
        cutoff, best_centres, {row.k: row.silhouette for row in sweep_rows}
    )


def price_segments(listings: DataFrame, tiers: PriceTiers) -> DataFrame:
    """Return each listing within the price cutoff with its assigned tier."""
    return tiers.segmented(listings).select(
        "listing_id",
        "category",
        "clean_product_id",
        "price",
        *SEGMENT_KEYS,
        "centre",
        F.lit(len(tiers.centres)).alias("segment_count"),
    )


def segment_profile(listings: DataFrame, tiers: PriceTiers) -> DataFrame:
    """Compute the listing count and the price, rating and review statistics of each tier."""
    segmented_df = tiers.segmented(listings)
    stats_df = segmented_df.groupBy(*SEGMENT_KEYS).agg(
        F.count("*").alias("listing_count"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.avg("price").alias("price_mean"),
        sample_std("price").alias("price_std"),
        *demand_aggregates(),
    )
    quartiles = {f"price_{name}": fraction for name, fraction in QUARTILES.items()}
    return stats_df.join(
        quantiles(segmented_df, "price", ["segment"], quartiles), "segment"
    ).select(
        *SEGMENT_KEYS,
        "listing_count",
        "price_min",
        "price_max",
        "price_mean",
        *quartiles,
        "price_std",
        "rating_mean",
        "rating_count",
        "review_mean",
        "review_sum",
    )


def segment_box_statistics(listings: DataFrame, tiers: PriceTiers) -> DataFrame:
    """Compute box plot statistics for the prices in each tier."""
    return box_statistics(
        value_counts(tiers.segmented(listings), "price", SEGMENT_KEYS), SEGMENT_KEYS
    )


def segment_mix_by_category(listings: DataFrame, tiers: PriceTiers) -> DataFrame:
    """Compute the distribution of each category's listings across the market-wide tiers, including empty tiers."""

    def aggregate_segment(segment: int) -> Column:
        price = F.when(F.col("segment") == segment, F.col("price"))
        return F.struct(
            F.lit(segment).alias("segment"),
            F.lit(tier_name(segment)).alias("segment_label"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            F.count(price).alias("listing_count"),
        )

    segment_window = Window.partitionBy("segment")
    return (
        tiers.segmented(listings)
        .groupBy("category")
        .agg(
            F.count("*").alias("category_count"),
            F.array(*map(aggregate_segment, range(len(tiers.centres) or 1))).alias(
                "parts"
            ),
        )
        .select("category", "category_count", F.inline("parts"))
        .select(
            "category",
            *SEGMENT_KEYS,
            F.min("low").over(segment_window).alias("segment_min"),
            F.max("high").over(segment_window).alias("segment_max"),
            "listing_count",
            "category_count",
            (F.col("listing_count") / F.col("category_count")).alias("segment_share"),
        )
    )


def price_segments_by_category(
    listings: DataFrame, k_values: Sequence[int] = TIER_COUNTS, min_rows: int = 10
) -> DataFrame:
    """Fit tiers per category, since price levels differ. A category needs ``min_rows`` listings after trimming."""
    by = ["category"]
    trimmed_df = trim_upper_quantile(listings, {"price": PRICE_TRIM})
    counts = materialize(value_counts(trimmed_df, "price", by), "price-counts")
    return (
        score_clusters(counts, kmeans(counts, by, k_values), by)
        .withColumn(
            "category_count",
            F.sum("listing_count").over(Window.partitionBy("category", "k")),
        )
        .withColumn("is_best", is_best_k(by))
        .where(F.col("is_best") & (F.col("category_count") >= min_rows))
        .select(
            "category",
            "segment",
            "k",
            "silhouette",
            "category_count",
            "centre",
            "listing_count",
            "price_min",
            "price_max",
        )
    )
