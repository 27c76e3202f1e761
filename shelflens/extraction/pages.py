"""Record extraction for each type of stored shop page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.extraction.layouts import PAGE_MARKER_SELECTORS, SPECS
from shelflens.extraction.spec import (
    ExtractionSpec,
    read_pages,
    materialize_pages,
    explode_records,
)
from shelflens.functions.products import SHOP_ORIGIN, absolute_url, backfill_product_id
from shelflens.functions.text import is_non_empty
from shelflens.operators.cleaning import union_sources
from shelflens.operators.feed_quality import (
    FALLBACK_CATEGORY_COUNT,
    TARGET_CATEGORIES,
    is_target,
)
from shelflens.operators.joins import salted_lookup
from shelflens.schemas import DETAIL_FIELDS, SOURCES

PAGE_COLUMNS = (
    "page_id",
    "run_id",
    "page_type",
    "category",
    "anchor_id",
    "url",
    "fetched_at",
)


def parse_pages(pages: DataFrame, page_types: Sequence[str]) -> DataFrame:
    """Parse the given page types in one pass, each with its own spec. Use `explode_page_records` on the result."""
    readers = {page_type: SPECS[page_type].reader() for page_type in page_types}
    return read_pages(
        pages.where(F.col("page_type").isin(*page_types)),
        readers,
        "page_type",
        PAGE_COLUMNS,
    )


def explode_page_records(
    parsed_pages: DataFrame, page_type: str, origin: str = SHOP_ORIGIN
) -> DataFrame:
    """Explode parsed pages of one type into one row per record, keeping the page-level columns."""
    records = explode_records(
        parsed_pages.where(F.col("page_type") == page_type), SPECS[page_type]
    )
    if page_type == "reviews":
        return records.withColumn("product_id", F.col("anchor_id"))
    if page_type == "product":
        return records.where(F.isnotnull("product_name")).withColumns(
            {
                "product_id": backfill_product_id("product_id", "url"),
                "product_url": absolute_url("url", origin),
            }
        )
    return records


def _extract(pages: DataFrame, page_type: str, *page_columns: str) -> DataFrame:
    field_names = (field.name for field in SPECS[page_type].fields)
    records = explode_page_records(parse_pages(pages, [page_type]), page_type)
    return records.select(
        "page_id", "list_pos", "run_id", "category", *page_columns, *field_names
    )


def extract_bestsellers(pages: DataFrame) -> DataFrame:
    """Extract the raw fields of each product card on bestseller pages."""
    return _extract(pages, "bestsellers")


def extract_trends(pages: DataFrame) -> DataFrame:
    """Extract the raw fields of each product card on trending pages, including the rank change."""
    return _extract(pages, "trends")


def extract_new_releases(pages: DataFrame) -> DataFrame:
    """Extract the raw fields of each product card on new-release pages, including the release date."""
    return _extract(pages, "new_releases")


def extract_reviews(pages: DataFrame) -> DataFrame:
    """Extract customer reviews from review pages, with the ID of the product each page was fetched for."""
    return _extract(pages, "reviews", "product_id")


def extract_search_results(pages: DataFrame) -> DataFrame:
    """Extract all results from competitor search pages, including sponsored ones."""
    return _extract(pages, "search", "anchor_id")


def extract_product_details(pages: DataFrame, origin: str = SHOP_ORIGIN) -> DataFrame:
    """Extract one record per product page. Pages without a title are dropped as failed fetches."""
    records = explode_page_records(parse_pages(pages, ["product"]), "product", origin)
    return records.select(
        "page_id", "run_id", "category", "product_url", *DETAIL_FIELDS
    )


def explode_card_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode and union the product cards from all three list page types, tagged with their ``data_source``."""
    cards = union_sources(
        *(explode_page_records(parsed_pages, source) for source in SOURCES)
    )
    return cards.withColumnRenamed("page_type", "data_source")


def extract_categories(
    pages: DataFrame,
    known_categories: DataFrame,
    targets: Sequence[str] = TARGET_CATEGORIES,
) -> DataFrame:
    """Extract the category links from each navigation page and flag those to scrape as ``selected``.

    Pages without links use the fallback entries in ``known_categories``, the shop's static navigation list. Entries
    that match a target are selected; if none match, the page's first `FALLBACK_CATEGORY_COUNT` entries are. Selection
    is computed within each page's row.
    """
    parsed_pages = read_pages(
        pages.where(F.col("page_type") == "categories"),
        {"categories": SPECS["categories"].reader()},
        "page_type",
        ["page_id", "run_id"],
    )
    links = F.filter(
        F.transform("found", F.flatten), lambda entry: F.get(entry, 1).isNotNull()
    )
    nav_entry = F.struct(
        "nav_pos", F.array("category_name", "category_url").alias("entry")
    )
    fallback_entries = (
        known_categories.where("is_fallback")
        .select(F.sort_array(F.collect_list(nav_entry))["entry"])
        .scalar()
    )
    category_name = F.col("entry")[0]
    return (
        parsed_pages.select("page_id", "run_id", links.alias("links"))
        .withColumn("from_fallback", F.size("links") == 0)
        .withColumn(
            "entries",
            F.when(F.col("from_fallback"), fallback_entries).otherwise(F.col("links")),
        )
        .withColumn(
            "has_target",
            F.exists("entries", lambda entry: is_target(entry[0], targets)),
        )
        .select("*", F.posexplode("entries").alias("category_pos", "entry"))
        .select(
            "page_id",
            "run_id",
            F.col("category_pos").cast("long"),
            category_name.alias("category_name"),
            F.col("entry")[1].alias("category_url"),
            "from_fallback",
            F.when(F.col("has_target"), is_target(category_name, targets))
            .otherwise(F.col("category_pos") < FALLBACK_CATEGORY_COUNT)
            .alias("selected"),
        )
    )


def extraction_failures(pages: DataFrame) -> DataFrame:
    """Return the pages that are missing the marker element for their page type.

    ``recovered`` is true if another fetch of the same page succeeded in the same run.
    """
    join_keys = ["run_id", "page_type", "url"]
    readers = {
        page_type: ExtractionSpec(selector).reader()
        for page_type, selector in PAGE_MARKER_SELECTORS.items()
    }
    pages_with_reason = pages.withColumn(
        "reason", F.when(is_non_empty("html"), "no_match").otherwise("no_html")
    )
    parsed_pages = read_pages(
        pages_with_reason,
        readers,
        "page_type",
        ["page_id", *join_keys, "category", "reason"],
    )
    validated_pages = materialize_pages(
        parsed_pages.withColumn("sound", F.size("found") > 0).drop("found")
    )
    successful_fetches = (
        validated_pages.where("sound")
        .select(*join_keys, F.col("sound").alias("recovered"))
        .distinct()
    )
    return (
        salted_lookup(
            validated_pages.where(~F.col("sound")),
            successful_fetches,
            join_keys,
            "page_id",
            "left",
        )
        .fillna({"recovered": False})
        .select(
            "page_id", "run_id", "page_type", "category", "url", "reason", "recovered"
        )
    )
