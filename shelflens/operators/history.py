"""Time-series metrics for prices, products and categories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.numbers import parse_count
from shelflens.functions.stats import TOLERANCE, hhi, zero_below
from shelflens.operators.cleaning import clean_listings
from shelflens.operators.joins import salted_lookup
from shelflens.operators.market import MIN_CATEGORY_LISTINGS, review_weight
from shelflens.operators.quantiles import MEDIAN, quantiles
from shelflens.operators.ranking import (
    first_row_per_group,
    top_n_per_group,
    last_row_per_group,
)
from shelflens.workspace import materialize

RANK_COLUMNS = ("previous_rank", "current_rank")


def observed_price_history(listings: DataFrame, days: int = 30) -> DataFrame:
    """Return each product's last price per observed day, with the percent change and rolling ``days``-day range.

    Listings are deduplicated to one row per product and day before the window sort, so frequently listed products
    don't cause skew.
    """
    price = F.col("price")
    priced_listings = listings.where(price.isNotNull()).withColumn(
        "price_date", F.to_date("processed_at")
    )
    product_window = Window.partitionBy("clean_product_id").orderBy(
        F.unix_date("price_date")
    )
    rolling_window = product_window.rangeBetween(1 - days, 0)
    previous_price = F.lag(price).over(product_window)
    return last_row_per_group(
        priced_listings,
        ["clean_product_id", "price_date"],
        ["processed_at", "listing_id"],
    ).select(
        "clean_product_id",
        "price_date",
        price,
        F.lag("price_date").over(product_window).alias("previous_date"),
        previous_price.alias("previous_price"),
        (F.try_divide(price - previous_price, previous_price) * 100).alias(
            "change_percent"
        ),
        F.min(price).over(rolling_window).alias(f"low_{days}d"),
        F.max(price).over(rolling_window).alias(f"high_{days}d"),
    )


def review_growth(listings: DataFrame) -> DataFrame:
    """Compute each product's review growth rate (a proxy for current demand) and share of its latest category's growth.

    Counts are often misparsed, so the daily count is the median over that day's listings, and ``reviews_per_day`` is
    the median slope over all pairs of days: the Theil-Sen estimator, which is robust to a minority of outlier days.
    Products observed on fewer than two days are excluded. Negative growth counts as zero for the shares, which are
    null in a category with no growth.

    Listings are aggregated to one count per product and day before being collected into an array, so row size is
    bounded by the number of days rather than listings. Slopes are computed within that row and never shuffled.
    """
    product_key = "clean_product_id"
    days = F.col("days")
    rate = F.col("reviews_per_day")
    with_review_counts = listings.where(F.isnotnull("review_count_value")).withColumn(
        "day", F.to_date("processed_at")
    )
    daily_medians = quantiles(
        with_review_counts, "review_count_value", [product_key, "day"], MEDIAN
    )
    histories = daily_medians.groupBy(product_key).agg(
        F.sort_array(F.collect_list(F.struct("day", "median"))).alias("days")
    )
    latest_categories = last_row_per_group(
        with_review_counts, [product_key], ["processed_at", "listing_id"]
    ).select(product_key, "category")
    rates = (
        histories.where(F.size(days) > 1)
        .join(latest_categories, product_key)
        .select(
            product_key,
            "category",
            F.size(days).cast("long").alias("observed_days"),
            days[0]["day"].alias("first_date"),
            F.element_at(days, -1)["day"].alias("last_date"),
            F.element_at(days, -1)["median"].alias("last_count"),
            _median_slope(days).alias("reviews_per_day"),
        )
    )
    rates = materialize(rates, "review-rates").withColumn(
        "reviews_per_day", zero_below(rate, TOLERANCE)
    )
    growth = F.greatest(rate, F.lit(0.0))
    category_totals = rates.groupBy("category").agg(
        F.sum(growth).alias("category_growth")
    )
    growth_share = F.try_divide(growth, "category_growth").alias("growth_share")
    return salted_lookup(rates, category_totals, ["category"], product_key).select(
        *rates.columns, growth_share
    )


def _median_slope(daily_counts: Column) -> Column:
    def slopes_from_earlier_days(current: Column, index: Column) -> Column:
        earlier_days = F.slice(daily_counts, 1, index)
        return F.transform(
            earlier_days,
            lambda prior: (current.median - prior.median)
            / F.datediff(current.day, prior.day),
        )

    def median_of_sorted(values: Column) -> Column:
        return (
            values[F.shiftright(F.size(values) - 1, 1)]
            + values[F.shiftright(F.size(values), 1)]
        ) / 2

    # Bind the slopes to a lambda argument so that they are computed and sorted only once.
    return F.transform(
        F.array(
            F.sort_array(F.flatten(F.transform(daily_counts, slopes_from_earlier_days)))
        ),
        median_of_sorted,
    )[0]


def monthly_category_trends(
    listings: DataFrame, min_rows: int = MIN_CATEGORY_LISTINGS
) -> DataFrame:
    """Compute listing and product counts, new and retained products, median price and HHI per category and month."""
    keys = ["category", "month_start"]
    with_month = listings.withColumn(
        "month_start", F.trunc(F.to_date("processed_at"), "month")
    )
    last_seen = F.lag("month_start").over(
        Window.partitionBy("category", "clean_product_id").orderBy("month_start")
    )
    monthly_stats = (
        with_month.groupBy(*keys, "clean_product_id")
        .agg(F.count("*").alias("listings"), review_weight().alias("weight"))
        .withColumn("last_seen", last_seen)
        .groupBy(*keys)
        .agg(
            F.sum("listings").alias("listing_count"),
            F.count("*").alias("unique_products"),
            F.count_if(F.isnull("last_seen")).alias("new_products"),
            F.count_if(F.add_months("last_seen", 1) == F.col("month_start")).alias(
                "retained_products"
            ),
            hhi("weight").alias("hhi"),
        )
        .where(F.col("listing_count") >= min_rows)
    )
    return monthly_stats.join(
        quantiles(with_month, "price", keys, {"median_price": 0.5}), keys, "left"
    ).select(
        *keys,
        "listing_count",
        "unique_products",
        "new_products",
        "retained_products",
        "median_price",
        "hhi",
    )


def new_release_breakouts(listings: DataFrame) -> DataFrame:
    """Count the new releases that later became bestsellers in each category, and how many days that took.

    Products that were already bestsellers in the category when first seen as a new release are excluded.
    """

    def first_seen_in(source: str) -> Column:
        return F.min(F.when(F.col("data_source") == source, F.col("processed_at")))

    products = (
        listings.where(F.col("data_source") != "trends")
        .groupBy("category", "clean_product_id")
        .agg(
            first_seen_in("new_releases").alias("released"),
            first_seen_in("bestsellers").alias("broke_out"),
        )
        .where(
            F.isnotnull("released")
            & (F.isnull("broke_out") | (F.col("broke_out") > F.col("released")))
        )
        .withColumn("days", F.date_diff(F.to_date("broke_out"), F.to_date("released")))
    )
    return products.groupBy("category").agg(
        F.count("*").alias("new_products"),
        F.count("days").alias("breakouts"),
        (F.count("days") / F.count("*")).alias("breakout_share"),
        F.min("days").alias("min_days"),
        F.avg("days").alias("avg_days"),
    )


def rank_movers(raw: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products per category by rank gain, using the ranks scraped from trending cards.

    Each product appears once per category, with its largest gain. Records without a previous rank are excluded.
    """
    previous_rank = parse_count("previous_rank")
    current_rank = parse_count("current_rank")
    trending = clean_listings(
        raw.where(F.col("data_source") == "trends"), ["product_name", *RANK_COLUMNS]
    )
    rank_gains = trending.withColumns(
        {
            "previous_rank": previous_rank,
            "current_rank": current_rank,
            "places_gained": previous_rank - current_rank,
        }
    ).where(F.col("places_gained") > 0)
    order = [F.desc("places_gained"), "record_id"]
    return top_n_per_group(
        first_row_per_group(rank_gains, ["category", "clean_product_id"], order),
        ["category"],
        order,
        n,
    ).select(
        "category",
        "place",
        "clean_product_id",
        "product_name",
        "run_id",
        *RANK_COLUMNS,
        "places_gained",
    )
