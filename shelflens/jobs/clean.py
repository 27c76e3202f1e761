"""Cleaning stage: build the clean listings table from feed files, flat records or stored pages.

Writes ``listings.parquet`` under ``<output>/clean``. For feed files, it also writes the CSV exports, ``summary.json``
and ``problems.json``, which lists any input that could not be parsed.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.extraction.fallback import extract_with_fallback
from shelflens.extraction.pages import explode_card_records, parse_pages
from shelflens.extraction.spec import materialize_pages
from shelflens.operators import cleaning
from shelflens.operators.bestsellers import repair_bestsellers
from shelflens.operators.reviews import clean_reviews
from shelflens.operators.statistics import dataset_summary
from shelflens.schemas import (
    CLEAN_VALUE_COLUMNS,
    LIST_KEYS,
    SCRAPED_FIELDS,
    SOURCES,
    build_schema,
)
from shelflens.session import run_concurrently
from shelflens.sources import storage
from shelflens.sources.feeds import ParsedFeeds, parsed_feeds
from shelflens.sources.listings import (
    get_listings_path,
    read_listings,
    write_listings_csv,
    write_listings_parquet,
)
from shelflens.sources.results import Result

# Stored listings keep the raw scraped fields alongside the cleaned values derived from them.
STORED_VALUE_COLUMNS = tuple(dict.fromkeys((*CLEAN_VALUE_COLUMNS, *SCRAPED_FIELDS)))
FEED_LISTINGS_SCHEMA = build_schema(
    "listing_id",
    "file_id",
    *cleaning.LISTING_KEYS,
    "category_pos",
    "list_pos",
    *STORED_VALUE_COLUMNS,
    "landing_date",
    "processed_at",
)

SUMMARY = Result(
    "clean/summary",
    "total_products long, unique_products long, bestsellers_count long, trends_count long, new_releases_count long, "
    "categories array<string>, processed_at timestamp_ntz",
)


def build_feed_listings(
    feeds: ParsedFeeds, processed_at: datetime | None = None
) -> DataFrame:
    """Return clean listings from parsed feeds in the storage schema. Records are not deduplicated across files."""
    listings = cleaning.add_provenance(
        cleaning.clean_documents(feeds.records, "file_id"), processed_at
    )
    return listings.select(*FEED_LISTINGS_SCHEMA.names)


def save_summary(listings: DataFrame, output: str) -> None:
    """Save the summary metrics used to validate a cleaning run."""
    SUMMARY.save(dataset_summary(listings), output)


def _write_exports(listings: DataFrame, output: str) -> None:
    """Derive the CSV exports and the summary from the written table."""
    run_concurrently(
        listings.sparkSession,
        lambda: write_listings_csv(listings, get_listings_path(output)),
        lambda: save_summary(listings, output),
    )


def clean_feed_files(
    files: DataFrame, output: str, processed_at: datetime | None = None
) -> DataFrame:
    """Clean landed feed files into Parquet, CSV and a summary, and return the written table."""
    with parsed_feeds(files, f"{output}/clean/problems.json") as feeds:
        listings = write_listings_parquet(
            build_feed_listings(feeds, processed_at), get_listings_path(output)
        )
    _write_exports(listings, output)
    return listings


def combine_clean_tables(
    spark: SparkSession, table_paths: Sequence[str], output: str
) -> DataFrame:
    """Union tables cleaned separately by any tool, write Parquet, CSV and a summary, and return the written table.

    Columns are matched by name, as in `read_listings`. A null ``is_prime`` defaults to false.
    """
    target_path = get_listings_path(output)
    if storage.get_qualified_uri(spark, target_path) in {
        storage.get_qualified_uri(spark, path) for path in table_paths
    }:
        raise ValueError(
            f"{target_path} would be replaced while it is read. Choose another output folder."
        )
    listings = cleaning.union_sources(
        *(read_listings(spark, path) for path in table_paths)
    )
    listings = write_listings_parquet(listings.fillna({"is_prime": False}), target_path)
    _write_exports(listings, output)
    return listings


def clean_review_records(reviews: DataFrame, output: str) -> DataFrame:
    """Apply `clean_reviews`, overwrite ``<output>/clean/reviews.parquet``, and return the written table."""
    path = f"{output}/clean/reviews.parquet"
    cleaned = clean_reviews(reviews)
    storage.overwrite_writer(cleaned).parquet(path)
    return reviews.sparkSession.read.schema(cleaned.schema).parquet(path)


def clean_records(
    raw: DataFrame, output: str, processed_at: datetime | None = None
) -> DataFrame:
    """Clean a table of flat scraped records into Parquet, and return the written table."""
    listings = cleaning.clean_listings(
        raw, ["category_pos", "scraped_at", *STORED_VALUE_COLUMNS]
    )
    with_provenance = cleaning.add_provenance(listings, processed_at).withColumn(
        "listing_id", F.col("record_id")
    )
    return write_listings_parquet(with_provenance, get_listings_path(output))


def _clean_cards(
    cards: DataFrame,
    page_keys: Sequence[str],
    output: str,
    processed_at: datetime | None,
) -> DataFrame:
    records = repair_bestsellers(cards).select(
        *page_keys, *LIST_KEYS, "list_pos", "fetched_at", *SCRAPED_FIELDS
    )
    listings = cleaning.clean_documents(cleaning.count_fields(records), *page_keys)
    return write_listings_parquet(
        cleaning.add_provenance(listings, processed_at), get_listings_path(output)
    )


def clean_pages(
    pages: DataFrame, output: str, processed_at: datetime | None = None
) -> DataFrame:
    """Rebuild the clean table from stored list pages, e.g. after a selector change. Pages are cleaned independently."""
    cards = explode_card_records(materialize_pages(parse_pages(pages, SOURCES)))
    return _clean_cards(cards, ["page_id"], output, processed_at)


def clean_redesigned_pages(
    pages: DataFrame, output: str, processed_at: datetime | None = None
) -> DataFrame:
    """Rebuild the clean table like `clean_pages`, using the fallback model for pages where no selectors match.

    Pages are keyed by ``origin`` and ``page_id``. ``extracted_by`` records each listing's extraction method.
    """
    return _clean_cards(
        extract_with_fallback(pages),
        ["origin", "page_id", "extracted_by"],
        output,
        processed_at,
    )


def validate_records(raw: DataFrame, output: str) -> DataFrame:
    """Sort records into ``<output>/validated/outcome=valid`` and ``outcome=quarantine``, and return both."""
    path = f"{output}/validated"
    outcome = F.when(F.col("verdict") == cleaning.VALID, "valid").otherwise(
        "quarantine"
    )
    validated = cleaning.with_verdict(raw.distinct()).withColumn("outcome", outcome)
    storage.overwrite_writer(validated).partitionBy("outcome").parquet(path)
    return raw.sparkSession.read.schema(validated.schema).parquet(path)
