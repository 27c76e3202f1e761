"""Transform scraped product records into validated, deduplicated, typed listings."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions import numbers
from shelflens.functions.products import is_session_number, normalize_product_id
from shelflens.functions.stats import zero_below
from shelflens.functions.text import is_non_empty
from shelflens.operators.dedup import (
    dedup_listings,
    drop_duplicate_records,
    select_record_by_completeness,
)
from shelflens.schemas import (
    CLEAN_VALUE_COLUMNS,
    FEED_ORDER,
    LIST_KEYS,
    SCRAPED_FIELDS,
    build_schema,
)

LISTING_KEYS = (*LIST_KEYS, "clean_product_id")
VALID = "valid"

# Maps each numeric column to its source text column and parser.
NUMERIC_FIELD_PARSERS = {
    "price": ("discounted_price", numbers.parse_amount),
    "original_price": ("actual_price", numbers.parse_amount),
    "rating_value": ("rating", numbers.parse_rating),
    "review_count_value": ("review_count", numbers.parse_count),
    "percent_change_value": ("percent_change", numbers.parse_percent_change),
}
DISCOUNT_PRICES = ("price", "original_price")
MIN_DISCOUNT = 1e-6


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union the records of several sources by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def add_missing_fields(records: DataFrame) -> DataFrame:
    """Add any scraped fields missing from ``records`` as null columns."""
    missing_fields = build_schema(
        *(name for name in SCRAPED_FIELDS if name not in records.columns)
    )
    return records.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def count_fields(records: DataFrame) -> DataFrame:
    """Add ``n_keys``, the number of non-null scraped fields, which measures a record's completeness."""
    return records.withColumn(
        "n_keys",
        reduce(add, (F.isnotnull(name).cast("int") for name in SCRAPED_FIELDS)),
    )


def _rejection_conditions() -> dict[str, Column]:
    return {
        "no_name": ~is_non_empty("product_name"),
        "session_name": is_session_number("product_name"),
        "no_id": ~is_non_empty(F.coalesce("product_id", "product_link")),
    }


def _with_clean_product_id(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "clean_product_id", normalize_product_id("product_id", "product_link")
    )


def with_verdict(records: DataFrame) -> DataFrame:
    """Add ``clean_product_id`` and a ``verdict``: ``valid``, or the first matching rejection reason."""
    verdict = F.coalesce(
        *(
            F.when(condition, reason)
            for reason, condition in _rejection_conditions().items()
        ),
        F.lit(VALID),
    )
    return _with_clean_product_id(records).withColumn("verdict", verdict)


def filter_valid_listings(records: DataFrame) -> DataFrame:
    """Keep the records that have a valid name and an id, and add ``clean_product_id``."""
    return _with_clean_product_id(
        reduce(
            DataFrame.where,
            (~condition for condition in _rejection_conditions().values()),
            records,
        )
    )


def parse_numbers(records: DataFrame) -> DataFrame:
    """Parse scraped text into numeric columns. The discount is derived from the two prices, not the discount text."""
    parsed = records.withColumns(
        {
            name: parse(source_col)
            for name, (source_col, parse) in NUMERIC_FIELD_PARSERS.items()
        }
    )
    return parsed.withColumn(
        "discount_percent", numbers.discount_percent(*DISCOUNT_PRICES)
    )


def _with_typed_columns(records: DataFrame) -> DataFrame:
    return parse_numbers(records).withColumns(
        {
            "percent_change_value": F.when(
                F.col("data_source") == "trends", F.col("percent_change_value")
            ),
            "is_prime": F.coalesce("is_prime", F.lit(False)),
        }
    )


def clean_listings(
    raw: DataFrame, value_cols: Sequence[str] = CLEAN_VALUE_COLUMNS, margin: int = 1
) -> DataFrame:
    """Return one typed listing per run, source, category and product from a flat record table or stream.

    ``value_cols`` are the raw or parsed columns to return along with the keys, ``record_id`` and ``list_pos``. Unused
    columns are pruned before the shuffle, and parsing runs after deduplication.
    """
    requested_cols = {
        *value_cols,
        *(DISCOUNT_PRICES if "discount_percent" in value_cols else ()),
    }
    required_cols = {
        *LISTING_KEYS,
        *FEED_ORDER,
        "n_keys",
        *requested_cols,
        *(
            NUMERIC_FIELD_PARSERS[name][0]
            for name in requested_cols & NUMERIC_FIELD_PARSERS.keys()
        ),
    }
    valid = filter_valid_listings(count_fields(add_missing_fields(raw)))
    deduped = dedup_listings(
        valid.drop(*set(valid.columns) - required_cols), LISTING_KEYS, margin=margin
    )
    return _with_typed_columns(add_missing_fields(deduped)).select(
        *LISTING_KEYS, "record_id", "list_pos", *value_cols
    )


def coupon_prices(raw: DataFrame) -> DataFrame:
    """Compute each clean listing's price after any coupon, and its total discount from the original price."""
    listings = clean_listings(raw, ["price", "original_price", "discount_percentage"])
    price = F.col("price")
    coupon = F.col("coupon_percent")
    final_price = F.coalesce(price * (100 - coupon) / 100, price)
    return listings.withColumn(
        "coupon_percent", numbers.parse_coupon("discount_percentage")
    ).select(
        *LISTING_KEYS,
        "record_id",
        *DISCOUNT_PRICES,
        coupon,
        final_price.alias("final_price"),
        zero_below(
            numbers.discount_rate(final_price, "original_price"), MIN_DISCOUNT
        ).alias("total_discount_percent"),
    )


def clean_documents(
    records: DataFrame, *document_keys: str, margin: int = 1
) -> DataFrame:
    """Clean the records of each feed file or page independently, keeping all columns.

    ``records`` must already have ``n_keys``. Each listing gets a deterministic ``listing_id``, stable across reruns.
    """
    keys = (*document_keys, "category", "clean_product_id")
    deduped = dedup_listings(
        filter_valid_listings(records), keys, ["list_pos"], margin, max_keys=None
    )
    return _with_typed_columns(deduped).withColumn("listing_id", F.xxhash64(*keys))


def run_timestamp(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a ``timestamp_ntz`` in UTC. Naive datetimes are assumed to be UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def add_provenance(
    df: DataFrame, processed_at: datetime | None = None, source: str | None = None
) -> DataFrame:
    """Add ``processed_at``. For inputs without their own ``data_source``, pass ``source`` to set it on every row."""
    timestamped = df.withColumn("processed_at", run_timestamp(processed_at))
    return (
        timestamped.withColumn("data_source", F.lit(source)) if source else timestamped
    )


def compare_dedup_rules(raw: DataFrame) -> DataFrame:
    """Compare each listing's retained record with its most complete one, to show where list order affects dedup."""
    records = drop_duplicate_records(
        filter_valid_listings(count_fields(raw)), *LISTING_KEYS, "list_pos", "n_keys"
    )
    return records.groupBy(*LISTING_KEYS).agg(
        select_record_by_completeness("record_id").alias("kept_record_id"),
        select_record_by_completeness("record_id", margin=0).alias("fullest_record_id"),
        F.count("*").alias("record_count"),
        F.min("list_pos").alias("list_pos"),
    )
