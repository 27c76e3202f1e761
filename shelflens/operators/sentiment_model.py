"""Sentiment prediction for reviews without a parseable rating, using a text classifier trained on rated reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.text import NOT_SPACE, is_blank
from shelflens.operators.dedup import drop_duplicate_records
from shelflens.operators.reviews import SENTIMENTS, sentiment_from_stars, with_stars
from shelflens.operators.text_classifier import train_classifier

# Matches a sequence of letters and digits, or any other single non-whitespace character, such as an emoji.
TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}]++|{NOT_SPACE}"


def review_text_sentiment(reviews: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Return the rating-based and predicted sentiment of each review with non-blank text.

    ``row_role`` marks whether the review was used for training (``train``), was held out to measure accuracy
    (``test``), or has no star rating (``unrated``).
    """
    row_role = (
        F.when(F.isnull("stars"), "unrated")
        .when(F.col("record_id") % holdout_modulus == 0, "test")
        .otherwise("train")
    )
    examples_df = drop_duplicate_records(
        with_stars(reviews.where(~is_blank("review_text"))),
        "product_id",
        row_role.alias("row_role"),
        sentiment_from_stars("stars").alias("rated_sentiment"),
        "review_text",
    )
    tokens = F.regexp_extract_all(F.lower("review_text"), F.lit(TOKEN_PATTERN), 0)
    model = train_classifier(
        examples_df.where(F.col("row_role") == "train"),
        tokens,
        "rated_sentiment",
        SENTIMENTS,
    )
    predictions_df = model.predict(
        examples_df, tokens, ["record_id", "product_id", "row_role", "rated_sentiment"]
    )
    return predictions_df.withColumnRenamed("label", "predicted_sentiment").drop(
        "score"
    )
