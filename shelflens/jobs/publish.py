"""Publish each run's reviews, details, sentiment and competition as JSON.

Nested documents go to ``<output>/documents`` and bundles to ``<output>/bundles``; see `shelflens.sources.documents`.
The table in ``<output>/manifest`` records the contents of each bundle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelflens.operators.bestsellers import attach_details
from shelflens.operators.cleaning import union_sources
from shelflens.operators.competitors import (
    PRICE_RANGE_COLUMNS,
    PRIME_PREMIUM_COLUMNS,
    product_competition,
)
from shelflens.operators.dedup import drop_duplicate_records
from shelflens.operators.reviews import SENTIMENT_METRICS, product_sentiment
from shelflens.schemas import (
    DETAIL_FIELDS,
    FEED_ORDER,
    REVIEW_FIELDS,
    SEARCH_FIELDS,
    SOURCES,
    build_schema,
)
from shelflens.session import run_concurrently
from shelflens.sources.documents import (
    serialize_entries,
    cross_join_datasets,
    read_documents,
    write_bundles,
    write_documents,
)
from shelflens.sources.publications import DATASET_KEYS
from shelflens.sources.versioned import KeyedTable
from shelflens.workspace import materialize

BUNDLED_DATASETS = (*SOURCES, "product_details", "reviews", "search_results")
PRICING_COLUMNS = (*PRICE_RANGE_COLUMNS, *PRIME_PREMIUM_COLUMNS)


def documents_path(output: str) -> str:
    """Return the path of the nested documents under ``output``."""
    return f"{output}/documents"


def bundles_path(output: str) -> str:
    """Return the path of the bundles under ``output``."""
    return f"{output}/bundles"


def build_sentiment_entries(sentiment: DataFrame) -> DataFrame:
    """Serialize each product's name and review summary as document entries."""
    return serialize_entries(
        sentiment,
        "sentiment_analysis",
        ["product_name", *SENTIMENT_METRICS, "top_words"],
        "product_id",
    )


def build_competition_entries(competition: DataFrame) -> DataFrame:
    """Serialize each anchor product's name, category, competitors and competitor pricing as document entries."""
    fields = [
        "product_name",
        "category",
        "competitors",
        F.struct(*PRICING_COLUMNS).alias("pricing_analysis"),
    ]
    return serialize_entries(competition, "competitive_analysis", fields, "anchor_id")


def read_competition(spark: SparkSession, output: str) -> DataFrame:
    """Read the published competition records: each anchor product's name, ordered ``competitors`` and their pricing."""
    record_schema = (
        build_schema("product_name", "category")
        .add("competitors", ArrayType(build_schema(*SEARCH_FIELDS, as_text=("price",))))
        .add(
            "pricing_analysis",
            StructType.fromDDL(", ".join(f"{name} double" for name in PRICING_COLUMNS)),
        )
    )
    return read_documents(
        spark, documents_path(output), "competitive_analysis", record_schema
    ).selectExpr(
        "run_id",
        "category",
        "product_key AS anchor_id",
        "product_name",
        "competitors",
        "pricing_analysis.*",
    )


def _publish_dataset(
    entries: DataFrame, dataset: str, output: str, *inputs: DataFrame
) -> None:
    """Overwrite the document for every run in ``inputs``, including runs that no longer have entries."""
    runs = union_sources(*(records.select("run_id") for records in inputs)).distinct()
    write_documents(
        entries, documents_path(output), cross_join_datasets(runs, [dataset])
    )


def publish_sentiment(raw: DataFrame, reviews: DataFrame, output: str) -> DataFrame:
    """Publish and return the sentiment and most frequent words for each reviewed bestseller."""
    sentiment = materialize(product_sentiment(raw, reviews), "sentiment")
    _publish_dataset(
        build_sentiment_entries(sentiment), "sentiment_analysis", output, raw, reviews
    )
    return sentiment


def publish_competition(
    raw: DataFrame, search_results: DataFrame, output: str
) -> DataFrame:
    """Publish and return the competitors and competitor pricing for each searched bestseller."""
    competition = materialize(product_competition(raw, search_results), "competition")
    _publish_dataset(
        build_competition_entries(competition),
        "competitive_analysis",
        output,
        raw,
        search_results,
    )
    return competition


def publish_details(raw: DataFrame, details: DataFrame, output: str) -> DataFrame:
    """Publish and return the product details of each linked bestseller, by category and in list order."""
    bestseller_details = materialize(attach_details(raw, details), "details")
    entries = serialize_entries(
        bestseller_details,
        "product_details",
        [*DETAIL_FIELDS, "product_url"],
        order=["link_rank"],
    )
    _publish_dataset(entries, "product_details", output, raw, details)
    return bestseller_details


def publish_reviews(reviews: DataFrame, output: str) -> DataFrame:
    """Publish each run's deduplicated reviews by product in page order, then read back and return the output."""
    deduplicated = drop_duplicate_records(
        reviews, "run_id", "category", "product_id", "list_pos", *REVIEW_FIELDS
    )
    entries = materialize(
        serialize_entries(
            deduplicated, "reviews", REVIEW_FIELDS, "product_id", FEED_ORDER
        ),
        "entries",
    )
    _publish_dataset(entries, "reviews", output, entries)
    published = read_documents(
        reviews.sparkSession,
        documents_path(output),
        "reviews",
        build_schema(*REVIEW_FIELDS),
    )
    return published.drop("product_key")


def summarize_runs(observations: DataFrame) -> DataFrame:
    """Return each run's latest timestamp and its ordered bestseller categories.

    ``observations`` must have ``run_id``, ``category``, ``seen_at`` and ``bestseller_order`` (null for non-bestsellers).
    """
    ordered_category = F.when(
        F.isnotnull("bestseller_order"), F.struct("bestseller_order", "category")
    )
    return (
        observations.groupBy("run_id", "category")
        .agg(
            F.min("bestseller_order").alias("bestseller_order"),
            F.max("seen_at").alias("seen_at"),
        )
        .groupBy("run_id")
        .agg(
            F.max("seen_at").alias("snapshot_at"),
            F.sort_array(F.collect_list(ordered_category))["category"].alias(
                "categories_scraped"
            ),
        )
    )


def snapshot_bundle(
    raw: DataFrame,
    details: DataFrame,
    reviews: DataFrame,
    search_results: DataFrame,
    output: str,
) -> DataFrame:
    """Bundle each run's raw scraped records, and return the manifest of all runs bundled so far."""
    spark = raw.sparkSession

    def build_entries(
        records: DataFrame, dataset: str | Column, product_col: str | None = None
    ) -> DataFrame:
        order_cols = [name for name in FEED_ORDER if name in records.columns]
        return serialize_entries(
            records, dataset, records.columns, product_col, order_cols
        )

    entries = union_sources(
        build_entries(raw, F.col("data_source")),
        build_entries(details, "product_details"),
        build_entries(reviews, "reviews", "product_id"),
        build_entries(search_results, "search_results", "anchor_id"),
    )
    observation_cols = ("run_id", "category", F.col("scraped_at").alias("seen_at"))
    bestseller_order = F.when(
        F.col("data_source") == "bestsellers", F.col("category_pos")
    )
    observations = union_sources(
        raw.select(*observation_cols, bestseller_order.alias("bestseller_order")),
        *(
            records.select(*observation_cols)
            for records in (details, reviews, search_results)
        ),
    )
    runs, counts = run_concurrently(
        spark,
        lambda: materialize(summarize_runs(observations), "runs"),
        lambda: write_bundles(entries, bundles_path(output), distinct=True),
    )
    return update_manifest(cross_join_datasets(runs, BUNDLED_DATASETS), counts, output)


def update_manifest(
    run_datasets: DataFrame, counts: DataFrame, output: str
) -> DataFrame:
    """Upsert the ``counts`` for each run and dataset in ``run_datasets``, and return the full manifest."""
    updates = counts.join(run_datasets, list(DATASET_KEYS), "right").fillna(
        0, ["key_count", "record_count"]
    )
    manifest = KeyedTable(
        counts.sparkSession, f"{output}/manifest", updates.schema, DATASET_KEYS
    )
    manifest.upsert(updates)
    return manifest.read()
