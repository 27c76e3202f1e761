"""Tests that skew-handling operators return the same results as their naive equivalents."""

import random
from datetime import datetime, timedelta, timezone
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelflens import workspace
from shelflens.operators.cleaning import clean_listings, add_provenance, union_sources
from shelflens.operators.dedup import select_record_by_completeness
from shelflens.operators.joins import salted_lookup
from shelflens.operators.quantiles import (
    compute_cutoffs,
    quantiles,
    trim_upper_quantile,
)
from shelflens.operators.ranking import add_row_numbers, slice_oversized_groups
from shelflens.session import run_concurrently
from tests import by_hand
from tests.support import assert_same_rows, columns, table, collect_sorted


@pytest.mark.parametrize("max_keys", [8, None])
@pytest.mark.parametrize("margin", [0, 1, 2])
def test_survivor_selection_matches_reference_for_all_short_sequences(
    spark, margin, max_keys
):
    groups = [
        key_counts
        for length in range(1, 6)
        for key_counts in product(range(3, 9), repeat=length)
    ]
    rows = [
        (group, pos, n_keys)
        for group, key_counts in enumerate(groups)
        for pos, n_keys in enumerate(key_counts)
    ]
    rows += rows[::3]
    random.Random(0).shuffle(rows)
    records_df = columns(
        spark, **dict(zip(("group", "list_pos", "n_keys"), zip(*rows)))
    )
    survivors_df = records_df.groupBy("group").agg(
        select_record_by_completeness("list_pos", ["list_pos"], margin, max_keys).alias(
            "held"
        )
    )
    expected = [
        (group, by_hand.select_survivor_index(key_counts, margin))
        for group, key_counts in enumerate(groups)
    ]
    assert collect_sorted(survivors_df, "group", "held") == expected


def test_dedup_survivor_inherits_position_of_first_occurrence(spark):
    raw_rows = [
        {},
        {"product_id": "other"},
        {"product_name": "Fuller", "seller": "", "is_prime": False},
    ]
    cleaned_df = clean_listings(table(spark, "raw_listings", raw_rows))
    assert collect_sorted(cleaned_df, "list_pos", "record_id", "product_name") == [
        (0, 2, "Fuller"),
        (1, 1, "Atlas"),
    ]


def test_sources_are_unioned_by_name_with_utc_timestamps(spark):
    processed_at = datetime(2024, 7, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    combined_df = union_sources(
        add_provenance(columns(spark, rank=["#1"]), processed_at, "bestsellers"),
        add_provenance(columns(spark, percent_change=["5%"]), processed_at, "trends"),
    )
    assert collect_sorted(
        combined_df, "data_source", "rank", "percent_change", "processed_at"
    ) == [
        ("bestsellers", "#1", None, datetime(2024, 7, 1, 12)),
        ("trends", None, "5%", datetime(2024, 7, 1, 12)),
    ]


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "higher")]
)
def test_quantiles_match_numpy(spark, interpolate, method):
    rng = np.random.default_rng(0)
    groups = {
        "one": [5.0],
        "four": [1.0, 2.0, 3.0, 10.0],
        "ties": rng.integers(0, 4, 500).astype(float),
        "signed": [*rng.normal(size=301), 0.0, -0.0],
        "one band": 1e6 + rng.random(400),
        "extremes": [5e-324, 1e-300, 1.0, 1e300],
        None: [1.0, 2.0],
    }
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}
    names, values = zip(
        *[(name, float(v)) for name, group in groups.items() for v in group],
        ("no values", None),
    )
    actual_df = quantiles(
        columns(spark, name=names, x=values), "x", ["name"], probabilities, interpolate
    )
    expected = [
        {
            "name": name,
            **{
                label: float(np.quantile(group, q, method=method))
                for label, q in probabilities.items()
            },
        }
        for name, group in groups.items()
    ]
    assert_same_rows(actual_df, expected)


def test_trimming_keeps_cutoff_value_and_drops_nulls(spark):
    listings_df = table(
        spark, "listing_archive", [{"price": i / 10} for i in range(101)] + [{}]
    )
    assert compute_cutoffs(listings_df, {"price": 0.99, "rating_value": 0.5}) == {
        "price": 9.9,
        "rating_value": None,
    }
    assert trim_upper_quantile(listings_df, {"price": 0.99}).count() == 100


@pytest.fixture
def lopsided(spark):
    """Return skewed data with two hot keys and many small groups. The first sort column is too coarse to split them."""
    key = F.when(F.col("id") < 1500, F.col("id") % 2).otherwise(F.col("id") % 50 + 2)
    return spark.range(2000).select(
        key.alias("key"), (F.col("id") % 3).alias("pos"), F.xxhash64("id").alias("tie")
    )


@pytest.mark.parametrize("max_rows", [100, 10_000])
def test_row_numbers_match_window_function(lopsided, max_rows):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("pos", "tie"))
    assert_same_rows(
        add_row_numbers(lopsided, ["key"], ["pos", "tie"], "n", max_rows),
        lopsided.withColumn("n", row_number),
    )


def test_only_oversized_groups_are_sliced(lopsided):
    slices = (
        slice_oversized_groups(lopsided, ["key"], ["pos", "tie"], 100)
        .groupBy("key", "slice")
        .count()
        .collect()
    )
    assert all(
        row_count < 200 and (slice_id > 0) == (key < 2)
        for key, slice_id, row_count in slices
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, lopsided, how):
    lookup_df = columns(spark, key=[0, 7, 99], name=["hot", "small", "unused"])
    assert_same_rows(
        salted_lookup(lopsided, lookup_df, ["key"], "tie", how),
        lopsided.join(lookup_df, "key", how),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert workspace.get_shared_folder(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_folder(spark)


def test_failing_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
