"""Record extraction from stored HTML pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.extraction import pages, spec
from shelflens.extraction.fallback import extract_with_fallback
from shelflens.extraction.spec import Field, ExtractionSpec
from shelflens.jobs import analysis, clean, collect, publish
from shelflens.operators.cleaning import union_sources
from shelflens.operators.competitors import ANCHOR_KEYS
from shelflens.schemas import CLEAN_VALUE_COLUMNS, LIST_KEYS
from shelflens.sources.tables import read_table, repartition_if_small
from shelflens.workspace import make_scratch_path

LINKS_AND_ARTICLES = ExtractionSpec(
    "nav li, article",
    [
        Field("label", "a, h1"),
        Field("href", "a", "href"),
        Field("slug", "a", "href", capture="/([A-Za-z]+)"),
        Field("paragraphs", "p", take="all"),
        Field("has_link", "a[href]", take="exists"),
    ],
)


def _read_stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "stored_pages"))


def _read_all_layout_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("stored_pages", "redesigned_pages")
    tables = (
        read_table(spark, data_dir, name).withColumn("origin", F.lit(name))
        for name in table_names
    )
    return repartition_if_small(union_sources(*tables))


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract navigation links and articles from generic web pages. Extraction specs work on any table of HTML."""
    return spec.extract_records(
        repartition_if_small(read_table(spark, data_dir, "pages")), LINKS_AND_ARTICLES
    )


def discover_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the categories on each navigation page, or use the fallback list, and flag those to scrape."""
    return pages.extract_categories(
        _read_stored_pages(spark, data_dir), read_table(spark, data_dir, "categories")
    )


def extract_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product cards from the bestseller pages."""
    return pages.extract_bestsellers(_read_stored_pages(spark, data_dir))


def extract_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product cards from the trending pages."""
    return pages.extract_trends(_read_stored_pages(spark, data_dir))


def extract_new_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product cards from the new-release pages."""
    return pages.extract_new_releases(_read_stored_pages(spark, data_dir))


def extract_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the detail record from each product page."""
    return pages.extract_product_details(_read_stored_pages(spark, data_dir))


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer reviews from the review pages."""
    return pages.extract_reviews(_read_stored_pages(spark, data_dir))


def extract_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the results from the competitor search pages."""
    return pages.extract_search_results(_read_stored_pages(spark, data_dir))


def extraction_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that are missing their expected content and should be refetched."""
    return pages.extraction_failures(_read_stored_pages(spark, data_dir))


def model_fallback_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product cards extracted by the fallback model from list pages where the selectors match nothing."""
    records = extract_with_fallback(_read_all_layout_pages(spark, data_dir))
    return records.where(F.col("extracted_by") == "model").drop(
        "extracted_by", "fetched_at"
    )


def recover_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clean listings across a site redesign, falling back to the trained model where selectors fail."""
    listings = clean.clean_redesigned_pages(
        _read_all_layout_pages(spark, data_dir), make_scratch_path(spark, "recover")
    )
    key_columns = ("origin", "page_id", "clean_product_id", *LIST_KEYS)
    return listings.select(
        *key_columns, "extracted_by", "list_pos", *CLEAN_VALUE_COLUMNS
    )


def pages_to_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild clean listings directly from the list pages and write them as Parquet."""
    listings = clean.clean_pages(
        _read_stored_pages(spark, data_dir), make_scratch_path(spark, "clean-pages")
    )
    return listings.select(
        "page_id", "clean_product_id", *LIST_KEYS, "list_pos", *CLEAN_VALUE_COLUMNS
    )


def collect_run_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job and return the manifest of the feeds, analyses and bundle written for each run."""
    return collect.collect_run_snapshot(
        _read_stored_pages(spark, data_dir), make_scratch_path(spark, "collect")
    )


def collect_competition_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job and return each searched bestseller's published name, competitors and their pricing."""
    output_path = make_scratch_path(spark, "collect")
    collect.collect_run_snapshot(_read_stored_pages(spark, data_dir), output_path)
    return publish.read_competition(spark, output_path).select(
        *ANCHOR_KEYS,
        "product_name",
        F.size("competitors").cast("long").alias("competitor_count"),
        F.col("competitors.product_name").alias("competitor_names"),
        *publish.PRICING_COLUMNS,
    )


def collect_and_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from stored pages to the report and return summary metrics for each stage."""
    return analysis.collect_and_analyze(
        _read_stored_pages(spark, data_dir),
        make_scratch_path(spark, "workflow"),
        charts=False,
    )
