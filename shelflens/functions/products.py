"""Column expressions for product IDs, names and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflens.functions.text import (
    SPACE,
    ColumnOrName,
    column,
    extract_first_group,
    is_non_empty,
    null_if_empty,
    title_case,
    words,
)

SHOP_ORIGIN = "https://shop.example"
UNKNOWN_PRODUCT = "Unknown Product"

# Patterns for product IDs in shop URLs, and for session numbers mistakenly scraped as product names.
STRICT_URL_ID_PATTERN = r"/dp/([A-Z0-9]{10})(?:/|$|\?)"
URL_ID_PATTERN = r"/dp/([A-Z0-9]{10})"
SESSION_NUMBER_PATTERN = rf"^[0-9]+{SPACE}+[0-9]+{SPACE}+[0-9]+"

SEARCH_QUERY_WORD_COUNT = 3


def normalize_product_id(product_id: ColumnOrName, link: ColumnOrName) -> Column:
    """Return the product ID for a cleaned listing, falling back to ``link`` if ``product_id`` is null.

    An ID embedded in a URL is extracted; any other non-empty text is returned unchanged.
    """
    raw_id = F.coalesce(product_id, link)
    return F.coalesce(
        extract_first_group(raw_id, STRICT_URL_ID_PATTERN), null_if_empty(raw_id)
    )


def backfill_product_id(product_id: ColumnOrName, url: ColumnOrName) -> Column:
    """Fill a null or empty product ID with the ID extracted from the URL."""
    return F.coalesce(
        null_if_empty(product_id), extract_first_group(url, URL_ID_PATTERN)
    )


def follow_up_id(product_id: ColumnOrName, link: ColumnOrName) -> Column:
    """Return the ID used to fetch a bestseller's reviews and competitors."""
    return F.coalesce(
        extract_first_group(product_id, URL_ID_PATTERN),
        backfill_product_id(product_id, link),
    )


def product_id_segment(product_id: ColumnOrName) -> Column:
    """Return the path segment after the first ``dp`` segment, or ``Unknown``. Not validated; intended for previews."""
    segments = F.split(product_id, "/")
    dp_position = F.nullif(F.array_position(segments, "dp"), F.lit(0)).cast("int")
    return F.coalesce(F.get(segments, dp_position), F.lit("Unknown"))


def is_session_number(name: ColumnOrName) -> Column:
    """Check whether a scraped name is actually a session number, such as ``12 34567 89012``."""
    return column(name).rlike(SESSION_NUMBER_PATTERN)


def is_searchable(name: ColumnOrName) -> Column:
    """Check whether a name can be used in a competitor search: non-empty and not the placeholder."""
    return is_non_empty(name) & (column(name) != UNKNOWN_PRODUCT)


def absolute_url(url: ColumnOrName, origin: str = SHOP_ORIGIN) -> Column:
    """Prepend the shop's origin to a URL that starts with a slash."""
    url = column(url)
    return F.when(url.startswith("/"), F.concat(F.lit(origin), url)).otherwise(url)


def backfill_product_name(name: ColumnOrName, url: ColumnOrName) -> Column:
    """Fill a null or empty name with the title-cased last path segment of an absolute URL, ignoring tracking suffixes."""
    segments = F.split(url, "/")
    last_segment = F.try_element_at(segments, F.lit(-1))
    slug = F.when(
        last_segment.startswith("ref="), F.try_element_at(segments, F.lit(-2))
    ).otherwise(last_segment)
    name_from_url = title_case(F.translate(F.substring_index(slug, "?", 1), "-", " "))
    return F.when(
        ~is_non_empty(name) & (F.array_size(segments) > 3), name_from_url
    ).otherwise(column(name))


def review_url(product_id: ColumnOrName, origin: str = SHOP_ORIGIN) -> Column:
    """Build the URL of a product's reviews page."""
    return F.concat(F.lit(f"{origin}/product-reviews/"), product_id)


def competitor_search_query(name: ColumnOrName, category: ColumnOrName) -> Column:
    """Build a search query for similar products from the first words of the name, followed by the category."""
    leading_words = F.array_join(F.slice(words(name), 1, SEARCH_QUERY_WORD_COUNT), " ")
    return F.when(is_searchable(name), F.concat(leading_words, F.lit(" "), category))


def competitor_search_url(query: ColumnOrName, origin: str = SHOP_ORIGIN) -> Column:
    """Build a search URL. The query is URL-encoded so that a category like ``Toys & Games`` doesn't truncate it."""
    return F.concat(F.lit(f"{origin}/s?k="), F.url_encode(query))
