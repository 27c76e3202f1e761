"""Fallback extraction of product cards from list pages that no selector matches.

Cards are detected from the page structure. Each phrase on a card is classified as a name, price, rating and so on by
small language models, one per field, trained on the pages where the selectors do match. Lists fetched in both a known
and an unknown layout also provide negative examples: phrases that belong to no field, such as shipping hints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.extraction import cards
from shelflens.extraction.layouts import PRODUCT_ID_PATTERN, PRIME_LABEL_PATTERN, SPECS
from shelflens.extraction.pages import PAGE_COLUMNS, explode_card_records
from shelflens.extraction.spec import PageReader, read_pages, materialize_pages
from shelflens.functions.text import NOT_SPACE, extract_first_group, is_non_empty
from shelflens.operators.cleaning import union_sources
from shelflens.operators.text_classifier import TextClassifier, train_classifier
from shelflens.schemas import LIST_KEYS, SCRAPED_FIELDS, SOURCES
from shelflens.session import register_pickle_by_value

register_pickle_by_value(cards)

# Each of these fields takes the card's highest-scoring phrase with the matching label.
TEXT_FIELDS = (
    "product_name",
    "rating",
    "review_count",
    "rank",
    "seller",
    "badge",
    "discount_percentage",
    "card_category",
    "bestseller_category",
    "about_product",
    "percent_change",
    "previous_rank",
    "release_date",
)
# Prices can't be distinguished by their text, so they are assigned by strikethrough, then by position on the card.
PRICE_FIELDS = ("discounted_price", "actual_price")
PRICE, NO_FIELD = "price", "no_field"
PHRASE_LABELS = (*TEXT_FIELDS, PRICE, NO_FIELD)
FIELD_TO_LABEL = {
    **{name: name for name in TEXT_FIELDS},
    "current_rank": "rank",
    **dict.fromkeys(PRICE_FIELDS, PRICE),
}

# Matches a word or any other single non-whitespace character.
TOKEN_PATTERN = rf"(?>\p{{L}}+|{NOT_SPACE})"
CARD_COLUMNS = (
    "origin",
    "page_id",
    "list_pos",
    "run_id",
    "data_source",
    "category",
    "fetched_at",
    "product_link",
    "image_url",
    "has_prime_icon",
)
CARD_JOIN_KEYS = ["run_id", "url", "product_link"]
HOLDOUT_MODULUS = 5


def _tokenize_phrase(phrase_col: str) -> Column:
    """Return a phrase's distinct unigrams and bigrams, with numbers masked, plus a word-shape feature."""
    masked = F.regexp_replace(phrase_col, "[0-9]+", "9")
    unigrams = F.regexp_extract_all(masked, F.lit(TOKEN_PATTERN), 0)
    bigrams = F.regexp_extract_all(
        F.concat(F.lit("^"), masked),
        F.lit(f"(?=({TOKEN_PATTERN} ?{TOKEN_PATTERN})){TOKEN_PATTERN}"),
        1,
    )
    shape = F.concat(
        F.lit("shape "),
        F.regexp_replace(F.regexp_replace(masked, r"\p{Ll}+", "a"), r"\p{Lu}+", "A"),
    )
    return F.array_distinct(F.concat(unigrams, bigrams, F.array(shape)))


def _make_fallback_reader(page_type: str) -> PageReader:
    """Build a reader that returns the selector records or, if there are none, an empty record followed by the cards."""
    selector_reader = SPECS[page_type].reader()
    find_cards = cards.find_cards
    return lambda html: selector_reader(html) or [
        [],
        *find_cards(PRODUCT_ID_PATTERN, html),
    ]


def _explode_card_phrases(unmatched_df: DataFrame) -> DataFrame:
    link, images, classes, phrases, strike_flags = (F.col("card")[i] for i in range(5))
    exploded_cards = F.posexplode(F.slice("found", 2, F.size("found"))).alias(
        "list_pos", "card"
    )
    cards_df = unmatched_df.select("*", exploded_cards).withColumns(
        {
            "data_source": F.col("page_type"),
            "list_pos": F.col("list_pos").cast("long"),
            "product_link": link[0],
            "image_url": F.get(images, 0),
            "has_prime_icon": F.array_join(classes, " ").rlike(r"(?i)\bprime(?: |$)"),
            "struck": strike_flags,
        }
    )
    phrases_df = cards_df.select(
        *CARD_COLUMNS,
        "url",
        "struck",
        F.posexplode(phrases).alias("phrase_pos", "phrase"),
    )
    return phrases_df.withColumn("struck", F.col("struck")[F.col("phrase_pos")] != "")


def train_phrase_classifier(
    records_df: DataFrame, phrases_df: DataFrame
) -> TextClassifier:
    """Train a phrase classifier on selector-extracted records and on the same cards' phrases in unknown layouts."""
    value_cols = [F.col(field).alias(label) for field, label in FIELD_TO_LABEL.items()]
    fields_df = records_df.unpivot(CARD_JOIN_KEYS, value_cols, "kind", "phrase").where(
        is_non_empty("phrase")
    )
    matched_df = phrases_df.join(
        records_df.select(*CARD_JOIN_KEYS).distinct(), CARD_JOIN_KEYS, "left_semi"
    )
    negatives_df = matched_df.join(
        fields_df, [*CARD_JOIN_KEYS, "phrase"], "left_anti"
    ).select(F.lit(NO_FIELD).alias("kind"), "phrase")
    return train_classifier(
        fields_df.select("kind", "phrase").union(negatives_df),
        _tokenize_phrase("phrase"),
        "kind",
        PHRASE_LABELS,
    )


def recover_cards(phrases_df: DataFrame, model: TextClassifier) -> DataFrame:
    """Classify phrases and aggregate them into one raw record per card, populating only its source's fields."""
    label = F.col("label")
    is_strikethrough = F.col("struck")
    sort_key = F.struct("score", -F.col("phrase_pos"))

    def collect_prices(condition: Column) -> Column:
        price_with_pos = F.when(
            (label == PRICE) & condition, F.struct("phrase_pos", "phrase")
        )
        return F.sort_array(F.collect_list(price_with_pos))["phrase"]

    field_exprs = {
        **{
            field: F.max_by("phrase", F.when(label == target, sort_key))
            for field, target in FIELD_TO_LABEL.items()
        },
        "product_id": extract_first_group("product_link", PRODUCT_ID_PATTERN),
        "discounted_price": F.get(collect_prices(~is_strikethrough), 0),
        "actual_price": F.coalesce(
            F.get(collect_prices(is_strikethrough), 0),
            F.get(collect_prices(~is_strikethrough), 1),
        ),
        "is_prime": F.col("has_prime_icon")
        | F.bool_or(F.col("phrase").rlike(PRIME_LABEL_PATTERN)),
    }

    def mask_by_source(name: str) -> Column:
        sources = [
            source
            for source in SOURCES
            if any(field.name == name for field in SPECS[source].fields)
        ]
        return F.when(F.col("data_source").isin(sources), field_exprs[name]).alias(name)

    predictions_df = model.predict(
        phrases_df,
        _tokenize_phrase("phrase"),
        [*CARD_COLUMNS, "phrase_pos", "phrase", "struck"],
    )
    return predictions_df.groupBy(*CARD_COLUMNS).agg(*map(mask_by_source, field_exprs))


def extract_with_fallback(
    pages: DataFrame, held_out_every: int = HOLDOUT_MODULUS
) -> DataFrame:
    """Extract raw records from all list pages, falling back to the model where the selectors match nothing.

    ``extracted_by`` is either ``selectors`` or ``model``. ``pages`` may combine several tables, distinguished by
    ``origin``. Each page is scanned once. Runs whose id is a multiple of ``held_out_every`` are extracted but excluded
    from training, so they can be used to measure accuracy.
    """
    readers = {source: _make_fallback_reader(source) for source in SOURCES}
    list_pages_df = pages.where(F.col("page_type").isin(*SOURCES))
    parsed_df = materialize_pages(
        read_pages(list_pages_df, readers, "page_type", ["origin", *PAGE_COLUMNS])
    )
    is_matched = F.array_size(F.get("found", 0)) > 0
    selector_df = explode_card_records(parsed_df.where(is_matched))
    phrases_df = _explode_card_phrases(parsed_df.where(~is_matched))
    train_df = selector_df.where(F.col("run_id") % held_out_every != 0)
    recovered_df = recover_cards(
        phrases_df, train_phrase_classifier(train_df, phrases_df)
    )
    return union_sources(
        selector_df.withColumn("extracted_by", F.lit("selectors")),
        recovered_df.withColumn("extracted_by", F.lit("model")),
    ).select(
        "origin",
        "page_id",
        "list_pos",
        *LIST_KEYS,
        "fetched_at",
        "extracted_by",
        *SCRAPED_FIELDS,
    )
