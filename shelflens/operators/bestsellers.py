"""Link bestsellers to their product, review and search pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions import products
from shelflens.functions.products import SHOP_ORIGIN, UNKNOWN_PRODUCT
from shelflens.functions.text import is_non_empty, null_if_empty
from shelflens.operators.dedup import drop_duplicate_records
from shelflens.operators.joins import salted_lookup
from shelflens.operators.ranking import (
    first_row_per_group,
    top_n_per_group,
    last_row_per_group,
    add_row_numbers,
)
from shelflens.schemas import DETAIL_FIELDS, FEED_ORDER
from shelflens.workspace import materialize

PRODUCT_KEYS = ("run_id", "category", "product_id")


def _filter_bestsellers(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("data_source") == "bestsellers")


def _bestsellers_with_ids(raw: DataFrame) -> DataFrame:
    return _filter_bestsellers(raw).withColumn(
        "product_id", products.follow_up_id("product_id", "product_link")
    )


def is_organic() -> Column:
    """Return whether a search result counts as a competitor: it has a name and isn't sponsored."""
    return is_non_empty("product_name") & ~F.col("is_sponsored").eqNullSafe(True)


def bestseller_products(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the keys and ``columns`` of the first bestseller record per run, category and product."""
    records = (
        _bestsellers_with_ids(raw)
        .where(F.isnotnull("product_id"))
        .select(*PRODUCT_KEYS, *FEED_ORDER, *columns)
    )
    return first_row_per_group(records, PRODUCT_KEYS, FEED_ORDER).drop(*FEED_ORDER)


def repair_bestsellers(records: DataFrame, origin: str = SHOP_ORIGIN) -> DataFrame:
    """Add the absolute ``product_url`` to bestseller records and backfill missing ids and names from it.

    ``id_filled`` and ``name_filled`` flag the backfilled rows. Records from other sources pass through unchanged.
    """
    url = F.col("product_url")
    is_bestseller = F.col("data_source") == "bestsellers"
    product_id = F.when(
        is_bestseller, products.backfill_product_id("product_id", url)
    ).otherwise(F.col("product_id"))
    name = products.backfill_product_name("product_name", url)
    return records.withColumn(
        "product_url",
        F.when(
            is_bestseller, products.absolute_url(null_if_empty("product_link"), origin)
        ),
    ).withColumns(
        {
            "product_id": product_id,
            "product_name": name,
            "id_filled": ~is_non_empty("product_id") & is_non_empty(product_id),
            "name_filled": ~is_non_empty("product_name") & is_non_empty(name),
        }
    )


def build_follow_up_urls(raw: DataFrame, origin: str = SHOP_ORIGIN) -> DataFrame:
    """Build the review and competitor search URLs to fetch for each bestseller."""
    query = products.competitor_search_query("product_name", "category")
    return bestseller_products(raw, "product_name").select(
        *PRODUCT_KEYS,
        products.review_url("product_id", origin).alias("review_url"),
        query.alias("search_query"),
        products.competitor_search_url(query, origin).alias("search_url"),
    )


def select_anchor_products(
    raw: DataFrame,
    reviews: DataFrame,
    search_results: DataFrame,
    per_category: int | None = 1,
    per_run: int | None = 3,
) -> DataFrame:
    """Select the bestsellers for the ``reviews`` and ``competition`` analyses.

    The candidates are the first ``per_category`` records of each list. A candidate that lacks the data an analysis
    needs is skipped, not replaced. Each run keeps its first ``per_run`` per analysis. Pass None to disable a limit.
    """
    keys = list(PRODUCT_KEYS)
    records = drop_duplicate_records(
        _bestsellers_with_ids(raw), *keys, "list_pos", "category_pos", "product_name"
    )
    candidates = top_n_per_group(
        records, ["run_id", "category"], FEED_ORDER, per_category
    ).drop("place")
    reviewed = reviews.select(*keys, F.lit("reviews").alias("analysis"))
    searched = search_results.where(is_organic()).select(
        "run_id", "category", "anchor_id", F.lit("competition")
    )
    eligible = candidates.join(reviewed.union(searched).distinct(), keys).where(
        (F.col("analysis") == "reviews") | products.is_searchable("product_name")
    )
    return (
        top_n_per_group(
            eligible, ["run_id", "analysis"], ["category_pos", "record_id"], per_run
        )
        .fillna({"product_name": UNKNOWN_PRODUCT})
        .select(
            "run_id",
            "analysis",
            "place",
            "category",
            "record_id",
            "product_id",
            "product_name",
        )
    )


def attach_details(
    raw: DataFrame, details: DataFrame, n: int | None = None, origin: str = SHOP_ORIGIN
) -> DataFrame:
    """Join each linked bestseller record to the latest scrape of its product page in the same run and category.

    ``link_rank`` is the record's rank among the linked records of its list; ``n`` keeps only the top n per list.
    """
    join_keys = ["run_id", "category", "product_url"]
    links = drop_duplicate_records(
        _filter_bestsellers(raw).where(is_non_empty("product_link")),
        "run_id",
        "category",
        "list_pos",
        products.absolute_url("product_link", origin).alias("product_url"),
    )
    ranked = add_row_numbers(links, ["run_id", "category"], FEED_ORDER, "link_rank")
    if n is not None:
        ranked = ranked.where(F.col("link_rank") <= n)
    latest_details = last_row_per_group(
        details, join_keys, ["scraped_at", "record_id"]
    ).withColumnRenamed("record_id", "detail_record_id")
    return (
        salted_lookup(
            materialize(ranked, "ranked-links"), latest_details, join_keys, "record_id"
        )
        .withColumn(
            "product_id", products.backfill_product_id("product_id", "product_url")
        )
        .select(
            "record_id",
            "run_id",
            "category",
            "link_rank",
            "product_url",
            "detail_record_id",
            *DETAIL_FIELDS,
        )
    )
