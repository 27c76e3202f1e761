"""Per-product aggregation of listings, from either a plain DataFrame or a table bucketed by product."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

PRODUCT_KEY = "clean_product_id"


class SkewSplitListings(NamedTuple):
    """Listings split into disjoint sets of products: most are ``bucketed`` by product, and a few ``hot`` keys aren't."""

    bucketed: DataFrame
    hot: DataFrame


Listings = DataFrame | SkewSplitListings


def union_listings(listings: Listings) -> DataFrame:
    """Return the listings as a single DataFrame."""
    return (
        listings
        if isinstance(listings, DataFrame)
        else reduce(DataFrame.unionByName, listings)
    )


def aggregate(listings: Listings, by: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Group and aggregate. If ``by`` includes the product key, aggregate each part first, as a union loses bucketing."""
    parts = (
        listings
        if isinstance(listings, SkewSplitListings) and PRODUCT_KEY in by
        else [union_listings(listings)]
    )
    return reduce(
        DataFrame.unionByName, (part.groupBy(*by).agg(*agg_exprs) for part in parts)
    )
