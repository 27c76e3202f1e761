"""Tests that estimates stay within their documented error bounds on inputs large enough to saturate the sketches."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflens.jobs.current import ProductCounts
from shelflens.operators import sketches
from shelflens.schemas import MEASURE_COLUMNS, SOURCES
from shelflens.sources.tables import read_archive
from tests.support import rows_of, table


@pytest.fixture(scope="module")
def listings(spark, awkward_dir):
    id_hash = F.abs(F.hash("id").cast("long"))
    synthetic_df = spark.range(300_000).select(
        F.get(F.lit(list(SOURCES)), (F.col("id") % 3).cast("int")).alias("data_source"),
        F.lit("Books").alias("category"),
        (id_hash % 150_000).cast("string").alias("clean_product_id"),
        F.exp(id_hash % 100_003 / 10_000).alias("price"),
        (id_hash % 41 / 10).alias("rating_value"),
        (id_hash % 977).alias("review_count_value"),
        F.lit("2024-02-10").cast("timestamp_ntz").alias("processed_at"),
    )
    return synthetic_df.unionByName(
        read_archive(spark, awkward_dir).select(*synthetic_df.columns)
    )


@pytest.fixture(scope="module")
def groups(listings):
    pdf = listings.toArrow().to_pandas()
    pdf["month"] = pdf["processed_at"].dt.to_period("M").astype(str)
    scopes = ("category", "data_source", "month")
    return {("overall", "all"): pdf} | {
        (f"by_{col}", name): group for col in scopes for name, group in pdf.groupby(col)
    }


def is_within_tolerance(estimate, exact, cardinality):
    return abs(estimate - exact) <= max(2, 0.05 * cardinality)


def test_quantile_estimates(listings, groups):
    actual = {
        tuple(row.values())[:4]: row
        for row in rows_of(sketches.approx_listing_quantiles(listings))
    }
    for (scope, name), group in groups.items():
        for measure, source_col in MEASURE_COLUMNS.items():
            values = np.sort(group[source_col].dropna())
            for pct in (
                (25, 50, 75, 95, 99) if len(values) and scope != "by_month" else ()
            ):
                row = actual.pop((measure, scope, name, pct))
                ranks = np.flatnonzero(values == row["estimate"]) + 1
                assert row["value_count"] == len(values)
                assert (
                    np.abs(ranks - len(values) * pct / 100).min()
                    <= 0.001 * len(values) + 1
                )
    assert not actual


def test_product_counts_update_incrementally(spark, tmp_path, listings, groups):
    counts = ProductCounts(spark, str(tmp_path))
    in_first_batch = F.col("data_source") == "trends"
    counts.add(listings.where(in_first_batch))
    counts.add(listings.where(~in_first_batch))
    actual = {
        (row["stat_scope"], row["group_name"]): row for row in rows_of(counts.read())
    }
    assert actual.keys() == groups.keys()
    for key, group in groups.items():
        exact = group["clean_product_id"].nunique()
        assert actual[key]["listing_count"] == len(group) and is_within_tolerance(
            actual[key]["unique_estimate"], exact, exact
        )


def test_overlap_estimates(listings, groups):
    actual = {
        (f"{r[0]:%Y-%m}", r[1], r[2]): r[3:]
        for r in sketches.approx_source_overlap(listings).collect()
    }
    for month, group in groups["overall", "all"].groupby("month"):
        products_by_source = group.groupby("data_source")["clean_product_id"].agg(set)
        for (source_a, a), (source_b, b) in combinations(products_by_source.items(), 2):
            size_a, size_b, overlap = actual.pop((month, source_a, source_b))
            assert is_within_tolerance(size_a, len(a), len(a)) and is_within_tolerance(
                size_b, len(b), len(b)
            )
            assert is_within_tolerance(
                overlap, len(a & b), len(a | b)
            ) and 0 <= overlap <= min(size_a, size_b)
    assert not actual


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    rng = np.random.default_rng(5)
    words = [f"word{n}" for n in rng.zipf(1.15, 400_000)]
    reviews = [
        {"record_id": i, "review_text": " ".join(words[i : i + 100]).upper()}
        for i in range(0, len(words), 100)
    ]
    edge_cases = [
        {"record_id": -1},
        {"record_id": -2, "category": "Quiet", "review_text": "a an the"},
        *reviews[:1] * 500,
    ]
    actual = rows_of(
        sketches.approx_common_review_words(
            table(spark, "reviews", reviews + edge_cases)
        )
    )
    exact_counts, n = Counter(words), len(words)
    assert len(exact_counts) > 50_000
    assert {row["word"] for row in actual} >= {
        word for word, count in exact_counts.items() if count >= 0.005 * n
    }
    for row in actual:
        assert row["total_words"] == n and exact_counts[row["word"]] >= 0.004 * n
        assert abs(row["count_estimate"] - exact_counts[row["word"]]) <= 0.001 * n
