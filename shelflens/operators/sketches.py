"""Approximate aggregations for tables too large to count exactly. Each uses a fixed-size sketch per group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.operators.dedup import drop_duplicate_records
from shelflens.operators.market import source_pairs
from shelflens.operators.reviews import tokenize_review
from shelflens.operators.statistics import BREAKDOWNS, SCOPE_KEYS, explode_scopes
from shelflens.schemas import MEASURE_COLUMNS, SOURCES

# 2^14 entries per sketch give a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14
SKETCH_KEYS = ("month", "data_source", "category")


def approx_listing_quantiles(
    listings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 2500,
) -> DataFrame:
    """Estimate quantiles of each measure overall, by category and by source. Rank error is at most n / ``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(col_name).alias("value_count"),
            F.percentile_approx(
                F.col(col_name).cast("double"), fractions, accuracy
            ).alias("estimates"),
        )
        for measure, col_name in MEASURE_COLUMNS.items()
    ]
    return (
        explode_scopes(listings.select(*BREAKDOWNS, *MEASURE_COLUMNS.values()))
        .groupBy(*SCOPE_KEYS)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*SCOPE_KEYS, F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("pos", "estimate"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), F.col("pos")))
        .select("measure", *SCOPE_KEYS, "pct", "value_count", "estimate")
    )


def product_sketches(listings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of product ids per month, source and category, mergeable with those of later runs."""
    return (
        listings.withColumn(
            "month", F.date_format(F.to_date("processed_at"), "yyyy-MM")
        )
        .groupBy(*SKETCH_KEYS)
        .agg(
            F.count("*").alias("listing_count"),
            F.hll_sketch_agg("clean_product_id", SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )


def estimate_unique_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products overall and per month, source and category, using only `product_sketches` output."""
    listing_count = F.sum("listing_count")
    estimate = F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch")), listing_count)
    return (
        explode_scopes(sketches, SKETCH_KEYS)
        .groupBy(*SCOPE_KEYS)
        .agg(
            listing_count.alias("listing_count"),
            F.greatest(estimate, F.lit(1)).alias("unique_estimate"),
        )
    )


def approx_source_overlap(listings: DataFrame) -> DataFrame:
    """Estimate the monthly distinct product counts and overlap of each pair of sources, using theta sketches."""
    sketches = listings.groupBy(
        F.trunc(F.to_date("processed_at"), "month").alias("month_start"), "data_source"
    ).agg(F.theta_sketch_agg("clean_product_id", SKETCH_SIZE_LOG2).alias("sketch"))
    source1_estimate = F.theta_sketch_estimate("first")
    source2_estimate = F.theta_sketch_estimate("second")
    overlap_estimate = F.theta_sketch_estimate(F.theta_intersection("first", "second"))
    return (
        sketches.groupBy("month_start")
        .agg(
            *(
                F.max(F.when(F.col("data_source") == source, F.col("sketch"))).alias(
                    source
                )
                for source in SOURCES
            )
        )
        .select("month_start", source_pairs())
        .dropna()
        .select(
            "month_start",
            "source1",
            "source2",
            source1_estimate.alias("source1_estimate"),
            source2_estimate.alias("source2_estimate"),
            F.least(overlap_estimate, source1_estimate, source2_estimate).alias(
                "overlap_estimate"
            ),
        )
    )


def approx_common_review_words(
    reviews: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find words that make up at least ``min_share`` of a category's review words, using a frequent-items sketch.

    All such words are returned, and none with a share below ``min_share - max_error``. The count error is less than
    ``max_error`` of the total.
    """
    # The sketch error is at most 3.5 / max_items_tracked of the total; this size keeps it under half of max_error.
    max_items_tracked = math.ceil(8 / max_error)
    threshold = min_share - max_error / 2
    frequent_words = F.call_function(
        "approx_top_k",
        F.col("word"),
        F.lit(math.ceil(1 / (min_share - max_error))),
        F.lit(max_items_tracked),
    )
    return (
        drop_duplicate_records(reviews, "category", "review_text")
        .select("category", F.explode(tokenize_review("review_text")).alias("word"))
        .groupBy("category")
        .agg(frequent_words.alias("frequent"), F.count("*").alias("total_words"))
        .select(
            "category",
            F.inline("frequent").alias("word", "count_estimate"),
            "total_words",
        )
        .where(F.col("count_estimate") >= threshold * F.col("total_words"))
    )
