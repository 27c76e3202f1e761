"""Market structure metrics: category concentration and product overlap between sources and between categories.

Sales aren't public, so a product's review count is used as a proxy for its market share.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.stats import hhi, sample_std, total
from shelflens.functions.text import NOT_SPACE, SPACE, extract_first_group
from shelflens.operators.per_product import (
    PRODUCT_KEY,
    Listings,
    aggregate,
    union_listings,
)
from shelflens.operators.ranking import (
    top_n_per_group,
    last_row_per_group,
    top_rankings,
)
from shelflens.schemas import SOURCES
from shelflens.workspace import materialize

MIN_CATEGORY_LISTINGS = 5
BYLINE_PATTERN = rf"(?s)^{SPACE}*by{SPACE}+(.*{NOT_SPACE})"
SOURCE_PAIRS = tuple(combinations(sorted(SOURCES), 2))


def review_weight() -> Column:
    """Return an aggregate that sums review counts as doubles, so that extreme scraped values can't overflow."""
    return F.coalesce(F.sum(F.col("review_count_value").cast("double")), F.lit(0.0))


def _compute_concentration(
    listings: Listings, by: Sequence[str], competitor_col: str, min_rows: int
) -> DataFrame:
    """Compute the concentration of each group's reviews across the values of ``competitor_col``."""
    competitors = aggregate(
        listings,
        [*by, competitor_col],
        F.count("*").alias("listings"),
        review_weight().alias("weight"),
    )
    weight = F.col("weight")
    return (
        competitors.groupBy(*by)
        .agg(
            F.sum("listings").alias("listing_count"),
            F.count("*").alias("rivals"),
            hhi(weight).alias("hhi"),
            F.when(
                F.sum(weight) > 0,
                F.min(F.struct(-weight, competitor_col))[competitor_col],
            ).alias("leader"),
            F.try_divide(F.max(weight), F.sum(weight)).alias("top_share"),
        )
        .where(F.col("listing_count") >= min_rows)
    )


def market_concentration(
    listings: Listings,
    by: Sequence[str] = ("category",),
    min_rows: int = MIN_CATEGORY_LISTINGS,
) -> DataFrame:
    """Compute listing count, distinct products, HHI and top product per group with at least ``min_rows`` listings."""
    renames = {
        "listing_count": "product_count",
        "rivals": "unique_products",
        "leader": "top_product_id",
    }
    return _compute_concentration(
        listings, by, "clean_product_id", min_rows
    ).withColumnsRenamed(renames)


def seller_concentration(
    listings: DataFrame, min_rows: int = MIN_CATEGORY_LISTINGS
) -> DataFrame:
    """Compute seller concentration per category, since product-level HHI misses a seller with many products.

    Only listings with a parseable ``seller`` are included.
    """
    with_seller = listings.withColumn(
        "seller", extract_first_group("seller", BYLINE_PATTERN)
    ).where(F.isnotnull("seller"))
    renames = {"rivals": "sellers", "leader": "top_seller"}
    return _compute_concentration(
        with_seller, ["category"], "seller", min_rows
    ).withColumnsRenamed(renames)


def price_dispersion(
    listings: DataFrame, min_rows: int = MIN_CATEGORY_LISTINGS
) -> DataFrame:
    """Compute the price mean, range and coefficient of variation per category with at least ``min_rows`` listings."""
    return (
        listings.groupBy("category")
        .agg(
            F.count("*").alias("listings"),
            F.avg("price").alias("avg_price"),
            (F.max("price") - F.min("price")).alias("price_range"),
            F.try_divide(sample_std("price"), F.avg("price")).alias("price_cv"),
        )
        .where(F.col("listings") >= min_rows)
        .drop("listings")
    )


def category_competition(
    listings: Listings, min_rows: int = MIN_CATEGORY_LISTINGS
) -> DataFrame:
    """Join each category's market concentration with its price dispersion."""
    concentration = market_concentration(listings, min_rows=min_rows).drop(
        "top_product_id", "top_share"
    )
    return concentration.join(
        price_dispersion(union_listings(listings), min_rows), "category"
    )


def category_leaders(
    listings: DataFrame, n: int = 10, min_rows: int = MIN_CATEGORY_LISTINGS
) -> DataFrame:
    """Return the top ``n`` products per category by review share, with their latest names."""
    keys = ["category", "clean_product_id"]
    products = listings.groupBy(*keys).agg(
        F.count("*").alias("listing_count"),
        total("review_count_value").alias("review_sum"),
    )
    categories = (
        listings.groupBy("category")
        .agg(F.count("*").alias("listings"), review_weight().alias("category_reviews"))
        .where((F.col("listings") >= min_rows) & (F.col("category_reviews") > 0))
    )
    cumulative_reviews = F.sum(F.col("review_sum").cast("double")).over(
        Window.partitionBy("category").orderBy("place")
    )
    leaders = materialize(
        top_n_per_group(
            products,
            ["category"],
            [F.desc_nulls_first("review_sum"), "clean_product_id"],
            n,
        )
        .join(categories, "category")
        .withColumn("review_share", F.col("review_sum") / F.col("category_reviews"))
        .withColumn("cumulative_share", cumulative_reviews / F.col("category_reviews")),
        "category-leaders",
    )
    # Look up names for the leaders only, to avoid shuffling long strings for every product.
    latest_listings = last_row_per_group(
        listings.join(leaders, keys, "left_semi"), keys, ["processed_at", "listing_id"]
    )
    return leaders.join(latest_listings.select(*keys, "product_name"), keys).select(
        "category",
        "place",
        "clean_product_id",
        "product_name",
        "listing_count",
        "review_sum",
        "review_share",
        "cumulative_share",
    )


def top_categories(metrics: Mapping[str, DataFrame], n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by absolute value for each metric.

    ``metrics`` maps a column name to its per-category table. Values equal when rounded to six decimals are tied.
    """
    candidates = {
        name: df.select(
            "category",
            F.col(name).alias("metric_value"),
            F.round(F.abs(name), 6).alias("score"),
        )
        for name, df in metrics.items()
    }
    return top_rankings(candidates, ["category"], n).select(
        "ranking", "place", "category", "metric_value"
    )


def source_pairs() -> Column:
    """Generate one row per source pair, with the source names and their columns' values as ``first`` and ``second``."""
    pairs = [
        {
            "source1": F.lit(a),
            "source2": F.lit(b),
            "first": F.col(a),
            "second": F.col(b),
        }
        for a, b in SOURCE_PAIRS
    ]
    return F.inline(
        F.array(
            *(
                F.struct(*(value.alias(name) for name, value in pair.items()))
                for pair in pairs
            )
        )
    )


def source_overlap(listings: Listings, sample: int = 10) -> DataFrame:
    """Count the products shared by each pair of sources, with the first ``sample`` ids in sort order as examples."""
    pair_keys = ["source1", "source2"]
    is_shared = F.col("first") & F.col("second")
    source_flags = (
        F.bool_or(F.col("data_source") == source).alias(source) for source in SOURCES
    )
    membership = aggregate(listings, [PRODUCT_KEY], *source_flags).select(
        PRODUCT_KEY, source_pairs()
    )
    overlap_stats = (
        membership.groupBy(*pair_keys)
        .agg(
            F.count_if(is_shared).alias("overlap_count"),
            F.try_divide(100 * F.count_if(is_shared), F.count_if("first")).alias(
                "percentage_of_source1"
            ),
            F.try_divide(100 * F.count_if(is_shared), F.count_if("second")).alias(
                "percentage_of_source2"
            ),
        )
        .dropna()
    )
    examples = (
        top_n_per_group(
            membership.where(is_shared), pair_keys, ["clean_product_id"], sample
        )
        .groupBy(*pair_keys)
        .agg(F.sort_array(F.collect_list("clean_product_id")).alias("product_ids"))
    )
    return overlap_stats.join(examples, pair_keys, "left").withColumn(
        "product_ids", F.coalesce("product_ids", F.array())
    )


def category_overlap(listings: DataFrame) -> DataFrame:
    """Find category pairs that share products, with the overlap as a percentage of each and as a Jaccard index.

    Avoids a self-join on listings. Each product is aggregated to its set of categories, whose size is bounded by the
    shop's navigation. Products with the same set are counted together, and only distinct sets are exploded into pairs.
    """
    memberships = materialize(
        listings.groupBy("clean_product_id")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"))
        .groupBy("categories")
        .agg(F.count("*").alias("products")),
        "category-sets",
    ).select("*", F.posexplode("categories").alias("pos", "category1"))
    category_sizes = memberships.groupBy("category1").agg(
        F.sum("products").alias("size1")
    )
    remaining_categories = F.slice("categories", F.col("pos") + 2, F.size("categories"))
    overlap = F.col("overlap_count")
    size1 = F.col("size1")
    size2 = F.col("size2")
    return (
        memberships.select(
            "category1", F.explode(remaining_categories).alias("category2"), "products"
        )
        .groupBy("category1", "category2")
        .agg(F.sum("products").alias("overlap_count"))
        .join(category_sizes, "category1")
        .join(category_sizes.toDF("category2", "size2"), "category2")
        .select(
            "category1",
            "category2",
            overlap,
            (100 * overlap / size1).alias("percentage_of_category1"),
            (100 * overlap / size2).alias("percentage_of_category2"),
            (overlap / (size1 + size2 - overlap)).alias("jaccard"),
        )
    )
