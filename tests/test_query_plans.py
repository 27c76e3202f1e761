"""Check physical plans for scalability problems that small test tables would hide."""

import re

import pytest

from shelflens.extraction.pages import extract_bestsellers
from shelflens.operators.cleaning import clean_listings
from shelflens.plans import exploration, market, models, products, records, stages
from shelflens.sources.tables import read_table
from tests.support import physical_plan, rows_read, read_table_rows

UNPARTITIONED_WINDOW = r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", physical_plan(df)))


def test_cleaning_uses_one_shuffle_with_partial_aggregation(spark, awkward_dir):
    cleaned_df = clean_listings(read_table(spark, awkward_dir, "raw_listings"))
    assert count_shuffles(cleaned_df) == 1
    assert "partial_min" in physical_plan(
        cleaned_df
    ) and "ObjectHashAggregate" not in physical_plan(cleaned_df)


def test_extraction_pushes_down_filter_and_avoids_shuffle(spark, awkward_dir):
    listings = extract_bestsellers(read_table(spark, awkward_dir, "stored_pages"))
    assert count_shuffles(listings) == 0
    assert (
        "EqualTo(page_type,bestsellers)" in physical_plan(listings)
        and physical_plan(listings).count("MapInArrow") == 1
    )


def test_price_trimming_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = physical_plan(models.standardize_prices(spark, awkward_dir))
    assert (
        "LessThanOrEqual(price," in plan
        and "ReadSchema: struct<listing_id:bigint,price:double>" in plan
    )


@pytest.mark.parametrize(
    ("plan", "passes"),
    [
        (stages.explore_listings, 4),
        (stages.executive_report, 6),
        (exploration.listing_histograms, 1),
        (exploration.density_curves, 1),
    ],
)
def test_listing_scan_count_is_bounded(spark, awkward_dir, plan, passes):
    with rows_read(spark, f"{awkward_dir}/listing_archive") as scan_row_counts:
        plan(spark, awkward_dir).collect()
    assert (
        1
        <= sum(scan_row_counts) / len(read_table_rows(awkward_dir, "listing_archive"))
        <= passes
    )


@pytest.mark.parametrize("plan", [models.kmeans_prices, models.silhouette_sweep])
def test_market_join_is_broadcast_to_avoid_single_partition_shuffle(
    spark, awkward_dir, plan
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    joins = re.findall(
        r"(\w+Join) \[market#\d+\], ", physical_plan(plan(session, awkward_dir))
    )
    assert joins == ["BroadcastHashJoin"]


@pytest.mark.parametrize(
    "plan",
    [
        records.feed_preview,
        products.organic_competitors,
        products.review_top_words,
        market.source_overlap,
    ],
)
def test_window_group_limit_applies_before_shuffle(spark, awkward_dir, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", physical_plan(plan(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "plan",
    [
        exploration.category_source_matrix,
        exploration.price_statistics,
        exploration.density_curves,
        market.concentration_from_raw_feeds,
        market.monthly_category_trends,
        market.category_overlap,
        products.anchor_price_position,
        records.field_completeness,
        records.sample_feed_fields,
        models.silhouette_sweep,
    ],
)
def test_avoids_cross_joins_python_udfs_and_full_group_buffering(
    spark, awkward_dir, plan
):
    forbidden_pattern = (
        rf"Cartesian|NestedLoop|EvalPython|percentile\(|{UNPARTITIONED_WINDOW}"
    )
    assert not re.search(forbidden_pattern, physical_plan(plan(spark, awkward_dir)))
