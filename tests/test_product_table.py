"""Tests that listings bucketed by product return the same results without a shuffle on product ID."""

import re

import pytest
from pyspark.sql import functions as F

from shelflens.operators.market import market_concentration, source_overlap
from shelflens.operators.per_product import SkewSplitListings, union_listings
from shelflens.operators.statistics import dataset_summary
from shelflens.sources.product_table import read_by_product, write_by_product
from shelflens.sources.tables import read_archive
from tests.support import assert_same_rows, physical_plan, collect_sorted

SHUFFLE_BY_PRODUCT = r"Exchange hashpartitioning\([^)]*clean_product_id"


@pytest.fixture(scope="module")
def listings(spark, sample_dir):
    skewed_product_id = F.when(F.col("listing_id") % 3 == 0, "HOT").otherwise(
        F.col("clean_product_id")
    )
    return read_archive(spark, sample_dir).withColumn(
        "clean_product_id", skewed_product_id
    )


@pytest.fixture(scope="module")
def arranged(spark, listings, tmp_path_factory):
    """Write and overwrite the bucketed table, then read it from a new session with no catalog entry for it."""
    table_path = str(tmp_path_factory.mktemp("products") / "it's listed")
    write_by_product(listings.limit(5), table_path, buckets=3)
    write_by_product(listings, table_path, buckets=8)
    for catalog_table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {catalog_table.name}")
    return read_by_product(spark.newSession(), table_path)


@pytest.mark.parametrize(
    "analysis", [dataset_summary, market_concentration, source_overlap]
)
def test_bucketing_preserves_results_and_avoids_product_shuffle(
    listings, arranged, analysis
):
    assert_same_rows(analysis(arranged), analysis(listings))
    assert re.search(SHUFFLE_BY_PRODUCT, physical_plan(analysis(listings)))
    plan = physical_plan(
        analysis(SkewSplitListings(arranged.bucketed, arranged.hot.limit(0)))
    )
    assert "Bucketed: true" in plan and not re.search(SHUFFLE_BY_PRODUCT, plan)


def test_hot_key_is_isolated_and_buckets_are_balanced(listings, arranged):
    assert_same_rows(union_listings(arranged), listings)
    assert "HOT" in collect_sorted(
        arranged.hot.select("clean_product_id").distinct(), "clean_product_id"
    )
    bucket_sizes = collect_sorted(
        arranged.bucketed.groupBy("_metadata.file_name").count(), "count"
    )
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < 2 * sum(bucket_sizes) / 8


def test_missing_bucketed_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Arrange the table first"):
        read_by_product(spark, str(tmp_path / "listings"))
