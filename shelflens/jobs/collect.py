"""Collection job: build each run's feeds, analyses and combined bundle from its stored pages.

The output documents serve as a landing folder for `shelflens.jobs.clean`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.extraction.layouts import SPECS
from shelflens.extraction.pages import explode_page_records, parse_pages
from shelflens.extraction.spec import materialize_pages
from shelflens.functions.products import UNKNOWN_PRODUCT
from shelflens.functions.text import null_if_empty
from shelflens.jobs import publish
from shelflens.operators.bestsellers import PRODUCT_KEYS, is_organic, repair_bestsellers
from shelflens.operators.cleaning import union_sources
from shelflens.operators.competitors import (
    ANCHOR_KEYS,
    COMPETITORS_PER_SEARCH,
    summarize_competitors,
)
from shelflens.operators.ranking import (
    first_row_per_group,
    top_n_per_group,
    last_row_per_group,
)
from shelflens.operators.reviews import summarize_reviews
from shelflens.schemas import DETAIL_FIELDS, REVIEW_FIELDS, SOURCES
from shelflens.session import run_concurrently
from shelflens.sources.documents import (
    serialize_entries,
    cross_join_datasets,
    write_bundles,
    write_documents,
)
from shelflens.sources.feeds import feed_key
from shelflens.workspace import materialize

DATASETS = (
    *SOURCES,
    "product_details",
    "reviews",
    "sentiment_analysis",
    "competitive_analysis",
)
ANCHORED_PAGE_TYPES = ("reviews", "search")
PAGE_ORDER = ("fetch_time", "page_id", "list_pos")


def _parse_latest_fetches(pages: DataFrame) -> DataFrame:
    """Parse valid pages and keep the latest fetch of each. Parsing runs first to avoid shuffling HTML."""
    has_anchor = F.isnotnull("anchor_id") | ~F.col("page_type").isin(
        *ANCHORED_PAGE_TYPES
    )
    valid_pages = pages.where(
        F.isnotnull("html") & F.isnotnull("category") & has_anchor
    )
    parsed = parse_pages(valid_pages, [*SOURCES, "product", *ANCHORED_PAGE_TYPES])
    latest = last_row_per_group(
        parsed,
        ["run_id", "page_type", "category", "anchor_id", "url"],
        ["fetched_at", "page_id"],
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return latest.withColumn(
        "fetch_time", F.timestamp_diff("MICROSECOND", epoch, "fetched_at")
    )


def _build_feed_entries(cards: DataFrame, source: str) -> DataFrame:
    """Serialize cards as feed records. Null fields are omitted because cleaning compares records by key count."""
    fields = [
        F.col(field.name).alias(feed_key(field.name)) for field in SPECS[source].fields
    ]
    return serialize_entries(cards, source, fields, order=PAGE_ORDER, keep_nulls=False)


def _build_review_entries(reviews: DataFrame, product_names: DataFrame) -> DataFrame:
    sentiment = summarize_reviews(reviews, PRODUCT_KEYS, PAGE_ORDER).join(
        product_names, list(PRODUCT_KEYS), "left"
    )
    return union_sources(
        serialize_entries(reviews, "reviews", REVIEW_FIELDS, "product_id", PAGE_ORDER),
        publish.build_sentiment_entries(
            sentiment.fillna({"product_name": UNKNOWN_PRODUCT})
        ),
    )


def _build_competition_entries(
    search_results: DataFrame, product_names: DataFrame
) -> DataFrame:
    competitors = top_n_per_group(
        search_results.where(is_organic()),
        ["page_id"],
        ["list_pos"],
        COMPETITORS_PER_SEARCH,
    )
    anchors = product_names.withColumnRenamed("product_id", "anchor_id").withColumn(
        "product_name", null_if_empty("product_name")
    )
    competition = summarize_competitors(competitors, PAGE_ORDER).join(
        anchors, list(ANCHOR_KEYS), "left"
    )
    return publish.build_competition_entries(
        competition.fillna({"product_name": UNKNOWN_PRODUCT})
    )


def _build_run_observations(pages: DataFrame) -> DataFrame:
    fetched_at = F.col("fetched_at")
    is_bestseller_list = (F.col("page_type") == "bestsellers") & F.isnotnull("category")
    return pages.withColumns(
        {
            "seen_at": fetched_at,
            "bestseller_order": F.when(is_bestseller_list, fetched_at),
        }
    )


def collect_run_snapshot(pages: DataFrame, output: str) -> DataFrame:
    """Write a document per run and dataset and a bundle per run, and return the manifest of all runs collected so far.

    In addition to the datasets, each bundle has a ``run`` line with the snapshot timestamp and the scraped categories.
    """
    spark = pages.sparkSession
    parsed, runs = run_concurrently(
        spark,
        lambda: materialize_pages(_parse_latest_fetches(pages)),
        lambda: materialize(
            publish.summarize_runs(_build_run_observations(pages)), "runs"
        ),
    )
    cards = {
        source: explode_page_records(parsed, source).withColumnRenamed(
            "page_type", "data_source"
        )
        for source in SOURCES
    }
    cards["bestsellers"] = repair_bestsellers(cards["bestsellers"])
    product_names = first_row_per_group(
        cards["bestsellers"], PRODUCT_KEYS, PAGE_ORDER
    ).select(*PRODUCT_KEYS, "product_name")
    details = explode_page_records(parsed, "product")
    run_headers = runs.withColumn("category", F.lit(None).cast("string"))
    base_entries = union_sources(
        *(_build_feed_entries(records, source) for source, records in cards.items()),
        serialize_entries(
            details,
            "product_details",
            [*DETAIL_FIELDS, "product_url"],
            order=PAGE_ORDER,
        ),
        serialize_entries(run_headers, "run", ["snapshot_at", "categories_scraped"]),
    )
    entries = union_sources(
        *run_concurrently(
            spark,
            lambda: materialize(base_entries, "entries"),
            lambda: materialize(
                _build_review_entries(
                    explode_page_records(parsed, "reviews"), product_names
                ),
                "entries",
            ),
            lambda: materialize(
                _build_competition_entries(
                    explode_page_records(parsed, "search"), product_names
                ),
                "entries",
            ),
        )
    )
    document_entries = entries.where(F.col("dataset").isin(*DATASETS))
    run_datasets = cross_join_datasets(runs.select("run_id"), DATASETS)
    _, counts = run_concurrently(
        spark,
        lambda: write_documents(
            document_entries, publish.documents_path(output), run_datasets
        ),
        lambda: write_bundles(entries, publish.bundles_path(output)),
    )
    return publish.update_manifest(run_datasets, counts, output)
