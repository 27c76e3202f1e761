"""Descriptive statistics of cleaned listings.

Statistics count listings, not products: a product that appears in several lists is counted each time. Several of them
can also be derived from `measure_counts`, so a job that needs them all scans the listings only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.stats import sample_std, total, weighted_moments
from shelflens.operators.cleaning import union_sources
from shelflens.operators.per_product import (
    PRODUCT_KEY,
    Listings,
    aggregate,
    union_listings,
)
from shelflens.operators.quantiles import (
    MEDIAN,
    quantiles,
    stack_measures,
    value_counts,
    weighted_quantiles,
)
from shelflens.operators.ranking import top_rankings
from shelflens.schemas import MEASURE_COLUMNS, SOURCES
from shelflens.workspace import materialize

SCOPE_KEYS = ("stat_scope", "group_name")
BREAKDOWNS = ("category", "data_source")
RANKED_MEASURES = ("rating", "reviews")
TOP_PRODUCT_COLUMNS = (
    "listing_id",
    "product_name",
    "category",
    "price",
    "rating_value",
    "review_count_value",
    "data_source",
    "clean_product_id",
)


def _scope_columns(scope_name: str, group_col: Column) -> list[Column]:
    return [F.lit(scope_name).alias("stat_scope"), group_col.alias("group_name")]


def explode_scopes(df: DataFrame, breakdowns: Sequence[str] = BREAKDOWNS) -> DataFrame:
    """Explode each row into the ``overall`` scope and one scope per breakdown, so one aggregation covers them all."""
    scopes = [
        _scope_columns("overall", F.lit("all")),
        *(_scope_columns(f"by_{name}", F.col(name)) for name in breakdowns),
    ]
    return df.select(
        F.inline(F.array(*(F.struct(*scope) for scope in scopes))), "*"
    ).drop(*breakdowns)


def _ensure_overall_row(scoped_df: DataFrame) -> DataFrame:
    """Append a row of nulls, which aggregates ignore, so that empty input still produces an ``overall`` row."""
    return union_sources(
        scoped_df,
        scoped_df.sparkSession.range(1, numPartitions=1).select(
            *_scope_columns("overall", F.lit("all"))
        ),
    )


def dataset_summary(listings: Listings, by: Sequence[str] = ()) -> DataFrame:
    """Return listing, distinct product and per-source counts and the categories in feed order, overall or per group."""
    source_counts = {
        f"{source}_count": F.count_if(F.col("data_source") == source)
        for source in SOURCES
    }
    products = aggregate(
        listings,
        [*by, PRODUCT_KEY],
        F.count("*").alias("listings"),
        *(count.alias(name) for name, count in source_counts.items()),
        F.max("processed_at").alias("processed_at"),
    )
    source_pos = F.array_position(F.lit(list(SOURCES)), F.col("data_source")).alias(
        "source_pos"
    )
    categories = (
        union_listings(listings)
        .groupBy(*by, "category")
        .agg(
            F.min(
                F.struct(
                    source_pos, "category_pos", "list_pos", "listing_id", "category"
                )
            ).alias("first_seen")
        )
    )
    return (
        union_sources(products, categories)
        .groupBy(*by)
        .agg(
            total("listings").alias("total_products"),
            F.count("clean_product_id").alias("unique_products"),
            *(total(name).alias(name) for name in source_counts),
            F.sort_array(F.collect_list("first_seen"))["category"].alias("categories"),
            F.max("processed_at").alias("processed_at"),
        )
    )


def measure_counts(
    listings: DataFrame, measures: Mapping[str, str] = MEASURE_COLUMNS
) -> DataFrame:
    """Materialize the listing count (``weight``) for each ``value`` of each ``measure``, including nulls.

    Counts are grouped by category, source and Prime flag. The rows of any single measure cover every listing.
    """
    return materialize(count_measure_values(listings, measures), "measure-counts")


def count_measure_values(
    listings: DataFrame,
    measures: Mapping[str, str] = MEASURE_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `measure_counts` without materializing it, additionally grouped by the ``by`` columns."""
    group_keys = (*by, *BREAKDOWNS, "is_prime")
    stacked_df = stack_measures(
        listings.fillna({"is_prime": False}), measures, group_keys
    )
    return stacked_df.groupBy("measure", *group_keys, "value").agg(
        F.count("*").alias("weight")
    )


def to_weighted_prices(counts: DataFrame) -> DataFrame:
    """Convert `measure_counts` to weighted listings, with a ``price`` and its listing count in ``stands_for``."""
    return counts.where(F.col("measure") == "price").withColumnsRenamed(
        {"value": "price", "weight": "stands_for"}
    )


def with_weight(listings: DataFrame) -> DataFrame:
    """Add a ``weight`` column: ``stands_for`` for `to_weighted_prices` output, otherwise 1."""
    return listings.withColumn(
        "weight", F.col("stands_for") if "stands_for" in listings.columns else F.lit(1)
    )


def _weighted_count_if(condition: Column) -> Column:
    return total(F.when(condition, F.col("weight")))


def _weighted_mean(value_col: str) -> Column:
    return F.try_divide(
        F.sum(F.col("weight") * F.col(value_col)),
        _weighted_count_if(F.isnotnull(value_col)),
    )


def category_source_counts(listings: DataFrame) -> DataFrame:
    """Count listings for each observed combination of category and source."""
    return (
        with_weight(listings)
        .groupBy("category", "data_source")
        .agg(F.sum("weight").alias("listing_count"))
    )


def category_source_pivot(listings: DataFrame) -> DataFrame:
    """Count listings per category, pivoted into a zero-filled column per source plus a total."""
    source_counts = (
        _weighted_count_if(F.col("data_source") == source).alias(source)
        for source in SOURCES
    )
    return (
        with_weight(listings)
        .groupBy("category")
        .agg(*source_counts, F.sum("weight").alias("listing_count"))
    )


def category_share(listings: DataFrame) -> DataFrame:
    """Return `category_source_pivot` with each category's percentage of all listings."""
    total_listings = with_weight(listings).select(F.sum("weight")).scalar()
    return category_source_pivot(listings).withColumn(
        "share_percent", 100 * F.col("listing_count") / total_listings
    )


def measure_statistics(
    counts: DataFrame, measures: Sequence[str] = tuple(MEASURE_COLUMNS)
) -> DataFrame:
    """Compute each measure's mean, median, min, max, std and sum from `measure_counts`, overall and per group."""
    group_keys = ["measure", *SCOPE_KEYS]
    scoped_df = explode_scopes(counts)
    medians = materialize(
        weighted_quantiles(scoped_df.where(F.isnotnull("value")), group_keys, MEDIAN),
        "medians",
    )
    placeholders = _ensure_overall_row(scoped_df.limit(0)).withColumn(
        "measure", F.explode(F.lit(list(measures)))
    )
    mean, std = weighted_moments("value", "weight", origin="median")
    return (
        union_sources(scoped_df.join(medians, group_keys, "left"), placeholders)
        .groupBy(*group_keys)
        .agg(
            mean.alias("mean"),
            F.max("median").alias("median"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            std.alias("std"),
            total(F.col("value") * F.col("weight")).alias("sum"),
        )
    )


def _single_measure_statistics(listings: DataFrame, measure: str) -> DataFrame:
    return measure_statistics(
        measure_counts(listings, {measure: MEASURE_COLUMNS[measure]}), [measure]
    ).drop("measure")


def price_statistics(listings: DataFrame) -> DataFrame:
    """Compute price statistics overall, by category and by source."""
    return _single_measure_statistics(listings, "price").drop("sum")


def rating_statistics(listings: DataFrame) -> DataFrame:
    """Compute rating statistics overall, by category and by source."""
    return _single_measure_statistics(listings, "rating").drop("sum")


def review_statistics(listings: DataFrame) -> DataFrame:
    """Compute review count statistics, including the sum, overall, by category and by source."""
    return _single_measure_statistics(listings, "reviews")


def ranked_category_means(
    listings: DataFrame, measures: Sequence[str] = RANKED_MEASURES
) -> DataFrame:
    """Rank all categories by the mean of each measure. Means equal to six decimal places are treated as ties."""
    return rank_means(
        with_weight(
            stack_measures(
                listings,
                {name: MEASURE_COLUMNS[name] for name in measures},
                ["category"],
            )
        )
    )


def rank_means(counts: DataFrame) -> DataFrame:
    """Compute `ranked_category_means` for every measure in a `measure_counts` table."""
    means = counts.groupBy("measure", "category").agg(
        _weighted_count_if(F.isnotnull("value")).alias("value_count"),
        _weighted_mean("value").alias("mean_value"),
    )
    rank_window = Window.partitionBy("measure").orderBy(
        F.round("mean_value", 6).desc_nulls_last(), "category"
    )
    return means.select(
        "measure",
        "category",
        F.row_number().over(rank_window).alias("place"),
        "value_count",
        "mean_value",
    )


def demand_aggregates() -> list[Column]:
    """Return aggregate expressions for the ratings and review counts of a group of listings."""
    return [
        F.avg("rating_value").alias("rating_mean"),
        F.count("rating_value").alias("rating_count"),
        F.avg("review_count_value").alias("review_mean"),
        total("review_count_value").alias("review_sum"),
    ]


def source_comparison(listings: DataFrame) -> DataFrame:
    """Compute price, rating and review statistics and the distinct product count for each source."""
    stats_df = listings.groupBy("data_source").agg(
        F.avg("price").alias("price_mean"),
        sample_std("price").alias("price_std"),
        *demand_aggregates(),
    )
    product_counts = listings.groupBy("data_source").agg(
        F.count_distinct("clean_product_id").alias("unique_products")
    )
    medians = quantiles(listings, "price", ["data_source"], {"price_median": 0.5})
    return (
        stats_df.join(product_counts, "data_source")
        .join(medians, "data_source", "left")
        .select(
            "data_source",
            "price_mean",
            "price_median",
            "price_std",
            "rating_mean",
            "rating_count",
            "review_mean",
            "review_sum",
            "unique_products",
        )
    )


def _prime_conditions() -> dict[str, Column]:
    return {"prime": F.col("is_prime"), "non_prime": ~F.col("is_prime")}


def _prime_counts() -> list[Column]:
    counts = [
        _weighted_count_if(condition).alias(f"{prefix}_count")
        for prefix, condition in _prime_conditions().items()
    ]
    return [
        *counts,
        F.try_divide(_weighted_count_if(F.col("is_prime")), F.sum("weight")).alias(
            "prime_share"
        ),
    ]


def _prime_means(value_col: str, suffix: str) -> list[Column]:
    return [
        F.avg(F.when(condition, F.col(value_col))).alias(f"{prefix}_{suffix}")
        for prefix, condition in _prime_conditions().items()
    ]


def prime_share(listings: DataFrame) -> DataFrame:
    """Compute Prime and non-Prime counts and the Prime share, overall and by category. A null flag is non-Prime."""
    flags_df = (
        with_weight(listings)
        .select("category", "is_prime", "weight")
        .fillna({"is_prime": False})
    )
    return (
        _ensure_overall_row(explode_scopes(flags_df, ["category"]))
        .groupBy(*SCOPE_KEYS)
        .agg(*_prime_counts())
    )


def prime_price_comparison(listings: DataFrame) -> DataFrame:
    """Return a single row with the mean and median prices of Prime and non-Prime listings."""
    price_counts = value_counts(
        with_weight(listings).fillna({"is_prime": False}),
        "price",
        ["is_prime"],
        "weight",
    )
    means = price_counts.groupBy("is_prime").agg(_weighted_mean("value").alias("mean"))
    return means.join(
        weighted_quantiles(price_counts, ["is_prime"], MEDIAN), "is_prime"
    ).agg(*_prime_means("mean", "avg_price"), *_prime_means("median", "median_price"))


def prime_effect_by_category(listings: DataFrame) -> DataFrame:
    """Compare the prices, ratings and review counts of Prime and non-Prime listings in each category."""
    weighted_df = with_weight(listings).fillna({"is_prime": False})
    stats_df = weighted_df.groupBy("category").agg(
        *_prime_counts(),
        *_prime_means("rating_value", "avg_rating"),
        *_prime_means("review_count_value", "avg_reviews"),
    )
    medians = (
        quantiles(weighted_df, "price", ["category", "is_prime"], MEDIAN)
        .groupBy("category")
        .agg(*_prime_means("median", "median_price"))
        .withColumn(
            "median_price_ratio",
            F.try_divide("prime_median_price", "non_prime_median_price"),
        )
    )
    return stats_df.join(medians, "category", "left").select(
        "category",
        "prime_count",
        "non_prime_count",
        "prime_share",
        "prime_median_price",
        "non_prime_median_price",
        "median_price_ratio",
        "prime_avg_rating",
        "non_prime_avg_rating",
        "prime_avg_reviews",
        "non_prime_avg_reviews",
    )


def top_products(listings: DataFrame, n: int = 20, min_reviews: int = 100) -> DataFrame:
    """Return the top ``n`` listings by review count, rating and price. Ranking by rating requires ``min_reviews``."""
    projected_df = listings.select(*TOP_PRODUCT_COLUMNS)
    rating_eligible_df = projected_df.where(F.col("review_count_value") >= min_reviews)
    candidates = {
        "by_reviews": projected_df.withColumn("score", F.col("review_count_value")),
        "by_rating": rating_eligible_df.withColumn("score", F.col("rating_value")),
        "by_price": projected_df.withColumn("score", F.col("price")),
    }
    tie_breakers = ("clean_product_id", "data_source", "category", "listing_id")
    return top_rankings(candidates, tie_breakers, n).select(
        "ranking", "place", *TOP_PRODUCT_COLUMNS
    )
