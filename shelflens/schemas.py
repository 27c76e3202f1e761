"""Schemas for all input tables. Types are declared once per column name and shared across tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SOURCES = ("bestsellers", "trends", "new_releases")
# Dataset names that collectors use for the records of each flat table.
DATASETS_BY_TABLE = {
    "raw_listings": SOURCES,
    "product_details": ("product_details",),
    "reviews": ("reviews",),
}

# A list is the set of records scraped in one run for one source and category; FEED_ORDER is its sort key.
LIST_KEYS = ("run_id", "data_source", "category")
FEED_ORDER = ("list_pos", "record_id")

SCRAPED_FIELDS = (
    "product_id",
    "product_name",
    "discounted_price",
    "actual_price",
    "rating",
    "review_count",
    "card_category",
    "image_url",
    "product_link",
    "seller",
    "badge",
    "is_prime",
    "rank",
    "discount_percentage",
    "about_product",
    "bestseller_category",
    "percent_change",
    "previous_rank",
    "current_rank",
    "release_date",
)
REVIEW_FIELDS = (
    "review_id",
    "review_title",
    "review_rating",
    "review_date",
    "verified_purchase",
    "reviewer_name",
    "review_text",
    "helpful_votes",
    "review_images",
    "review_video",
)
SEARCH_FIELDS = (
    "product_name",
    "product_id",
    "price",
    "rating",
    "review_count",
    "badge",
    "is_prime",
    "is_sponsored",
    "image_url",
    "product_link",
)
DETAIL_FIELDS = (
    "product_id",
    "product_name",
    "brand",
    "description",
    "technical_details",
    "product_info",
    "dimensions",
    "weight",
    "availability",
    "shipping_info",
    "sold_by",
    "bestseller_rank",
    "customer_questions",
    "warranty",
    "variations",
    "related_products",
)

# Value columns produced by cleaning a scraped record.
CLEAN_VALUE_COLUMNS = (
    "product_name",
    "price",
    "original_price",
    "discount_percent",
    "rating_value",
    "review_count_value",
    "percent_change_value",
    "is_prime",
)

# Maps each measure name used in results to its numeric listing column.
MEASURE_COLUMNS = {
    "price": "price",
    "rating": "rating_value",
    "reviews": "review_count_value",
}

_COLUMNS_BY_TYPE = {
    LongType(): (
        "record_id",
        "listing_id",
        "run_id",
        "file_id",
        "page_id",
        "nav_pos",
        "category_pos",
        "list_pos",
        "review_count_value",
        "previous_list_pos",
        "record_count",
        "listing_count",
    ),
    IntegerType(): ("n_keys",),
    DoubleType(): (
        "price",
        "original_price",
        "discount_percent",
        "rating_value",
        "percent_change_value",
    ),
    BooleanType(): (
        "is_prime",
        "is_sponsored",
        "is_fallback",
        "verified_purchase",
        "review_video",
    ),
    DateType(): ("landing_date",),
    TimestampNTZType(): (
        "scraped_at",
        "processed_at",
        "landed_at",
        "fetched_at",
        "first_seen_at",
        "last_seen_at",
    ),
    ArrayType(StringType()): (
        "review_images",
        "description",
        "technical_details",
        "product_info",
        "variations",
        "related_products",
    ),
}
_COLUMN_TYPES = {
    name: data_type for data_type, names in _COLUMNS_BY_TYPE.items() for name in names
}


def build_schema(*columns: str, as_text: tuple[str, ...] = ()) -> StructType:
    """Build a schema from the declared types of ``columns``. Undeclared and unparsed (``as_text``) ones are strings."""
    column_types = {**_COLUMN_TYPES, **dict.fromkeys(as_text, StringType())}
    return StructType(
        [StructField(name, column_types.get(name, StringType())) for name in columns]
    )


TABLE_SCHEMAS = {
    "raw_listings": build_schema(
        "record_id",
        *LIST_KEYS,
        "category_pos",
        "list_pos",
        "scraped_at",
        *SCRAPED_FIELDS,
    ),
    "listing_archive": build_schema(
        "listing_id",
        *LIST_KEYS,
        "category_pos",
        "list_pos",
        "clean_product_id",
        "product_name",
        "price",
        "original_price",
        "rating_value",
        "review_count_value",
        "is_prime",
        "processed_at",
    ),
    "reviews": build_schema(
        "record_id",
        "run_id",
        "category",
        "product_id",
        "list_pos",
        "scraped_at",
        *REVIEW_FIELDS,
    ),
    "search_results": build_schema(
        "record_id",
        "run_id",
        "category",
        "anchor_id",
        "list_pos",
        "scraped_at",
        *SEARCH_FIELDS,
        as_text=("price",),
    ),
    "product_details": build_schema(
        "record_id", "run_id", "category", "product_url", "scraped_at", *DETAIL_FIELDS
    ),
    "feed_files": build_schema(
        "file_id", "run_id", "file_name", "landed_at", "file_text"
    ),
    "stored_pages": build_schema(
        "page_id",
        "run_id",
        "page_type",
        "category",
        "anchor_id",
        "url",
        "fetched_at",
        "html",
    ),
    "redesigned_pages": build_schema(
        "page_id", "run_id", "page_type", "category", "url", "fetched_at", "html"
    ),
    "categories": build_schema(
        "nav_pos", "category_name", "category_url", "is_fallback"
    ),
    "pages": build_schema("page_id", "url", "html"),
}
