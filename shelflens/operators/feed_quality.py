"""Data quality profiling of raw scraped records: previews, completeness and coverage."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.numbers import parse_amount
from shelflens.functions.products import UNKNOWN_PRODUCT, product_id_segment
from shelflens.functions.text import ColumnOrName, column, is_blank
from shelflens.operators.dedup import drop_duplicate_records
from shelflens.operators.ranking import top_n_per_group
from shelflens.schemas import FEED_ORDER, LIST_KEYS, SCRAPED_FIELDS, SOURCES

# The categories to scrape, and how many to select as a fallback when none of them is listed.
TARGET_CATEGORIES = ("Electronics", "Books", "Toys & Games")
FALLBACK_CATEGORY_COUNT = 3

# Maps each optional field to the source whose preview includes it.
PREVIEW_FIELDS = {
    "rating": "bestsellers",
    "review_count": "bestsellers",
    "percent_change": "trends",
    "release_date": "new_releases",
}
NOT_AVAILABLE = "N/A"

DAY_KEYS = ("scrape_date", "data_source", "category")


def first_n_per_category(raw: DataFrame, n: int = 5) -> DataFrame:
    """Preview the first ``n`` raw records of each list, with placeholders for missing values."""
    preview_cols = ("product_id", "product_name", "discounted_price", *PREVIEW_FIELDS)
    records = top_n_per_group(
        drop_duplicate_records(raw, *LIST_KEYS, "list_pos", *preview_cols),
        LIST_KEYS,
        FEED_ORDER,
        n,
    )
    defaults = {
        "product_name": UNKNOWN_PRODUCT,
        **dict.fromkeys(("discounted_price", *PREVIEW_FIELDS), NOT_AVAILABLE),
    }
    return records.fillna(defaults).select(
        *LIST_KEYS,
        "place",
        "record_id",
        F.upper("category").alias("heading"),
        "product_name",
        product_id_segment("product_id").alias("shown_id"),
        F.col("discounted_price").alias("price"),
        *(
            F.when(F.col("data_source") == source, F.col(name)).alias(name)
            for name, source in PREVIEW_FIELDS.items()
        ),
    )


def field_completeness(raw: DataFrame) -> DataFrame:
    """Count null and blank values per scraped field, day and source. A drop in fill rate indicates a broken selector."""
    keys = ("scrape_date", "data_source")

    def encode_field_status(name: str) -> Column:
        is_blank_value = F.lit(False) if name == "is_prime" else is_blank(name)
        return F.when(F.isnull(name), "n").when(is_blank_value, "b").otherwise("f")

    # Encode each field as one character before any shuffle, and explode each distinct pattern only once per group.
    patterns = drop_duplicate_records(
        raw,
        F.to_date("scraped_at").alias("scrape_date"),
        "data_source",
        F.concat(*map(encode_field_status, SCRAPED_FIELDS)).alias("pattern"),
    )
    fields = (
        patterns.groupBy(*keys, "pattern")
        .count()
        .select(
            "*",
            F.posexplode(F.lit(list(SCRAPED_FIELDS))).alias("field_pos", "field_name"),
        )
    )

    def count_with_status(status: str) -> Column:
        field_status = F.substr("pattern", F.col("field_pos") + 1, F.lit(1))
        return F.sum(F.when(field_status == status, F.col("count")).otherwise(0))

    return fields.groupBy(*keys, "field_name").agg(
        F.sum("count").alias("record_count"),
        count_with_status("n").alias("null_count"),
        count_with_status("b").alias("blank_count"),
        (count_with_status("f") / F.sum("count")).alias("filled_share"),
    )


def daily_category_prices(raw: DataFrame) -> DataFrame:
    """Compute price statistics and Prime share per day, source and category, from batch or streaming records."""
    records = drop_duplicate_records(
        raw,
        F.to_date("scraped_at").alias("scrape_date"),
        "data_source",
        "category",
        parse_amount("discounted_price").alias("price"),
        "is_prime",
    )
    return records.groupBy(*DAY_KEYS).agg(
        F.count("*").alias("record_count"),
        F.count("price").alias("priced_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        (F.count_if("is_prime") / F.count("*")).alias("prime_share"),
    )


def is_target(name: ColumnOrName, targets: Sequence[str] = TARGET_CATEGORIES) -> Column:
    """Return whether a category name contains any of the targets (case-sensitive)."""
    return reduce(
        or_, (column(name).contains(target) for target in targets), F.lit(False)
    )


def select_categories(
    categories: DataFrame,
    targets: Sequence[str] = TARGET_CATEGORIES,
    n: int = FALLBACK_CATEGORY_COUNT,
) -> DataFrame:
    """Return the navigation entries that match a target, falling back to the first ``n`` if none match."""
    matches = categories.where(is_target("category_name", targets))
    return categories.orderBy("nav_pos").limit(n) if matches.isEmpty() else matches


def category_coverage(categories: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the run count, record count and last scrape time for each navigation entry and source."""
    keys = ["data_source", "category_name"]
    matched_records = raw.withColumnRenamed("category", "category_name").join(
        categories, "category_name", "left_semi"
    )
    coverage = (
        drop_duplicate_records(matched_records, *keys, "run_id", "scraped_at")
        .groupBy(*keys)
        .agg(
            F.count_distinct("run_id").alias("run_count"),
            F.count("*").alias("record_count"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
    )
    return (
        categories.select(
            "nav_pos",
            F.explode(F.lit(list(SOURCES))).alias("data_source"),
            "category_name",
        )
        .join(coverage, keys, "left")
        .fillna(0, ["run_count", "record_count"])
        .select("nav_pos", *keys, "run_count", "record_count", "last_scraped_at")
    )
