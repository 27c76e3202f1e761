"""Review analysis: deduplication, sentiment from star ratings and word frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.numbers import (
    parse_count,
    parse_review_date,
    parse_review_rating,
)
from shelflens.functions.products import UNKNOWN_PRODUCT
from shelflens.functions.text import ColumnOrName, column, is_non_empty, words
from shelflens.operators.bestsellers import PRODUCT_KEYS, bestseller_products
from shelflens.operators.cleaning import clean_listings
from shelflens.operators.dedup import drop_duplicate_records
from shelflens.operators.ranking import top_n_per_group, last_row_per_group
from shelflens.schemas import FEED_ORDER

SENTIMENTS = ("positive", "negative", "neutral")
MIN_POSITIVE_STARS = 4
MAX_NEGATIVE_STARS = 2
SENTIMENT_METRICS = (
    "sentiment_score",
    "positive_count",
    "negative_count",
    "neutral_count",
    "review_count",
)

MIN_WORD_LENGTH = 4
TOP_WORDS = 10

REVIEW_KEYS = ("product_id", "review_key")


def sentiment_from_stars(stars: ColumnOrName) -> Column:
    """Map a star rating to ``positive``, ``negative`` or ``neutral``. A null rating gives null."""
    stars = column(stars)
    return (
        F.when(stars >= MIN_POSITIVE_STARS, "positive")
        .when(stars <= MAX_NEGATIVE_STARS, "negative")
        .when(stars.isNotNull(), "neutral")
    )


def tokenize_review(text: ColumnOrName) -> Column:
    """Split text into lowercase words of at least `MIN_WORD_LENGTH` characters, keeping punctuation and stop words."""
    return words(F.lower(text), MIN_WORD_LENGTH)


def with_stars(reviews: DataFrame) -> DataFrame:
    """Add a ``stars`` column, which is null where the rating can't be parsed."""
    return reviews.withColumn("stars", parse_review_rating("review_rating"))


def review_sentiment(reviews_with_stars: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's mean ``stars`` and review count per sentiment. ``review_count`` includes unrated reviews."""
    return reviews_with_stars.groupBy(*by).agg(
        F.avg("stars").alias("sentiment_score"),
        *(
            F.count_if(sentiment_from_stars("stars") == sentiment).alias(
                f"{sentiment}_count"
            )
            for sentiment in SENTIMENTS
        ),
        F.count("*").alias("review_count"),
    )


def review_top_words(
    reviews: DataFrame, by: Sequence[str], order_by: Sequence[str], k: int = TOP_WORDS
) -> DataFrame:
    """Return the ``k`` most frequent words of each group, breaking ties by first occurrence in ``order_by`` order."""
    word_counts = (
        reviews.select(
            *by,
            *order_by,
            F.posexplode(tokenize_review("review_text")).alias("word_pos", "word"),
        )
        .groupBy(*by, "word")
        .agg(
            F.count("*").alias("word_count"),
            F.min(F.struct(*order_by, "word_pos")).alias("first_seen"),
        )
    )
    return top_n_per_group(
        word_counts, by, [F.desc("word_count"), "first_seen"], k
    ).select(*by, "place", "word", "word_count")


def summarize_reviews(
    reviews: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return `review_sentiment` with each group's ``top_words``, an array of words and their counts."""
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word", "word_count")))
    top_words = (
        review_top_words(reviews, by, order_by)
        .groupBy(*by)
        .agg(ranked_words.alias("top_words"))
    )
    return (
        review_sentiment(with_stars(reviews), by)
        .join(top_words, list(by), "left")
        .withColumn("top_words", F.coalesce("top_words", F.array()))
    )


def product_sentiment(raw_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the name and review summary of each reviewed bestseller, per run and category."""
    deduplicated_df = drop_duplicate_records(
        reviews, *PRODUCT_KEYS, "list_pos", "review_rating", "review_text"
    )
    product_names = bestseller_products(raw_df, "product_name").fillna(
        {"product_name": UNKNOWN_PRODUCT}
    )
    return product_names.join(
        summarize_reviews(deduplicated_df, PRODUCT_KEYS, FEED_ORDER), list(PRODUCT_KEYS)
    )


def _with_review_key(reviews: DataFrame) -> DataFrame:
    """Add ``review_key``. Reviews without an id can't be matched across scrapes, so they fall back to ``record_id``."""
    review_id_key = F.concat(F.lit("review "), "review_id")
    record_id_key = F.concat(F.lit("record "), "record_id")
    return reviews.withColumn(
        "review_key",
        F.when(is_non_empty("review_id"), review_id_key).otherwise(record_id_key),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Return each review's latest record with parsed ``stars``, ``written_on`` and ``helpful_count``, plus its history.

    The history covers the number of records (``version_count``), the first and last scrape times, and whether the
    rating or text was ever ``edited``. Only a review's latest text in each input partition is shuffled; other
    versions are compared by hash.
    """
    keyed_df = _with_review_key(reviews)
    content_hash = F.unhex(
        F.sha2(F.to_json(F.struct("review_rating", "review_text")), 256)
    ).alias("wording")
    history_df = (
        drop_duplicate_records(keyed_df, *REVIEW_KEYS, "scraped_at", content_hash)
        .groupBy(*REVIEW_KEYS)
        .agg(
            F.count("*").alias("version_count"),
            F.min("scraped_at").alias("first_scraped_at"),
            F.max("scraped_at").alias("last_scraped_at"),
            (F.min("wording") != F.max("wording")).alias("edited"),
        )
    )
    latest_df = with_stars(
        last_row_per_group(keyed_df, REVIEW_KEYS, ["scraped_at", "record_id"])
    ).withColumns(
        {
            "written_on": parse_review_date("review_date"),
            "helpful_count": parse_count("helpful_votes"),
        }
    )
    return latest_df.join(history_df, list(REVIEW_KEYS)).drop("review_key")


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review in a table or stream, since reviews are re-scraped and can be edited."""
    return (
        _with_review_key(with_stars(reviews))
        .groupBy(*REVIEW_KEYS)
        .agg(
            F.max(
                F.struct("scraped_at", "record_id", "stars", "verified_purchase")
            ).alias("newest")
        )
        .select(*REVIEW_KEYS, "newest.*")
    )


def rating_versus_sentiment(raw_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each product's latest listed rating with the star ratings of its scraped reviews."""
    rated_listings = clean_listings(raw_df, ["scraped_at", "rating_value"]).where(
        F.isnotnull("rating_value")
    )
    latest_ratings = last_row_per_group(
        rated_listings, ["clean_product_id"], ["scraped_at", "record_id"]
    ).select(
        F.col("clean_product_id").alias("product_id"),
        F.col("rating_value").alias("listed_rating"),
    )
    review_stats = (
        latest_reviews(reviews)
        .where(F.isnotnull("stars"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("rated_count"),
            F.avg("stars").alias("sentiment_score"),
            F.avg(F.when(F.col("verified_purchase"), F.col("stars"))).alias(
                "verified_score"
            ),
            F.avg((F.col("stars") <= MAX_NEGATIVE_STARS).cast("int")).alias(
                "negative_share"
            ),
        )
    )
    return latest_ratings.join(review_stats, "product_id").withColumn(
        "score_ratio", F.try_divide("sentiment_score", "listed_rating")
    )
