"""Product-level analyses of bestsellers: details, reviews and competitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.jobs import clean, publish
from shelflens.operators import bestsellers, competitors, reviews
from shelflens.operators.dedup import drop_duplicate_records
from shelflens.operators.sentiment_model import review_text_sentiment
from shelflens.schemas import FEED_ORDER
from shelflens.sources.tables import read_table, read_tables
from shelflens.workspace import make_scratch_path


def follow_up_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review and competitor search URLs to fetch for each bestseller."""
    return bestsellers.build_follow_up_urls(read_table(spark, data_dir, "raw_listings"))


def select_anchor_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's sample of top-ranked bestsellers for review analysis and for competitor analysis."""
    tables = read_tables(spark, data_dir, "raw_listings", "reviews", "search_results")
    return bestsellers.select_anchor_products(*tables)


def attach_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bestseller that has a link to its scraped product details and publish by run and category."""
    tables = read_tables(spark, data_dir, "raw_listings", "product_details")
    return publish.publish_details(*tables, make_scratch_path(spark, "details")).select(
        "record_id",
        "run_id",
        "category",
        "link_rank",
        "product_url",
        "detail_record_id",
        "product_id",
        "product_name",
        "brand",
        "availability",
        "sold_by",
        "bestseller_rank",
        "description",
        "technical_details",
        "related_products",
    )


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each review, parse its star rating, date and helpful votes, and write Parquet."""
    return clean.clean_review_records(
        read_table(spark, data_dir, "reviews"), make_scratch_path(spark, "reviews")
    ).select(
        "record_id",
        "product_id",
        "review_id",
        "review_title",
        "review_text",
        "verified_purchase",
        "stars",
        "written_on",
        "helpful_count",
        "version_count",
        "first_scraped_at",
        "last_scraped_at",
        "edited",
    )


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment and the most frequent review words for each reviewed bestseller and publish by run."""
    tables = read_tables(spark, data_dir, "raw_listings", "reviews")
    return publish.publish_sentiment(
        *tables, make_scratch_path(spark, "sentiment")
    ).select(
        *bestsellers.PRODUCT_KEYS,
        "product_name",
        *reviews.SENTIMENT_METRICS,
        F.col("top_words.word").alias("common_words"),
    )


def review_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each product's reviews across all runs."""
    reviews_df = read_table(spark, data_dir, "reviews")
    deduped_df = drop_duplicate_records(
        reviews_df, "product_id", "scraped_at", "list_pos", "review_text"
    )
    return reviews.review_top_words(
        deduped_df, ["product_id"], ["scraped_at", *FEED_ORDER]
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per product across all runs, using only the latest version of each review."""
    return reviews.review_sentiment(
        reviews.latest_reviews(read_table(spark, data_dir, "reviews")), ["product_id"]
    )


def rating_versus_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's listed rating with its review star ratings, overall and for verified purchases."""
    return reviews.rating_versus_sentiment(
        *read_tables(spark, data_dir, "raw_listings", "reviews")
    )


def review_text_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's sentiment from its text and return it with the label derived from its star rating."""
    return review_text_sentiment(read_table(spark, data_dir, "reviews"))


def organic_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten organic (unsponsored) results with a product name for each competitor search."""
    columns = (
        "product_id",
        "product_name",
        "price",
        "rating",
        "review_count",
        "is_prime",
    )
    return competitors.organic_competitors(
        read_table(spark, data_dir, "search_results"), columns
    )


def product_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each anchor product's competitors, with their price range and Prime premium, by run."""
    tables = read_tables(spark, data_dir, "raw_listings", "search_results")
    return publish.publish_competition(
        *tables, make_scratch_path(spark, "competition")
    ).select(
        *competitors.ANCHOR_KEYS,
        "product_name",
        F.col("competitors.product_name").alias("competitor_names"),
        *competitors.PRICE_RANGE_COLUMNS,
        *competitors.PRIME_PREMIUM_COLUMNS,
    )


def anchor_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each anchor product's price with its competitors' prices."""
    return competitors.anchor_price_position(
        *read_tables(spark, data_dir, "raw_listings", "search_results")
    )


def sponsored_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sponsored share of search results and the average sponsored and organic prices per category."""
    return competitors.sponsored_pressure(read_table(spark, data_dir, "search_results"))


def pricing_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price range, discount depth and Prime premium per source and category."""
    return competitors.pricing_strategy(read_table(spark, data_dir, "raw_listings"))
