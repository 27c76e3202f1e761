"""Tests for persisted job outputs: exports, documents, bundles and incrementally updated tables."""

import csv
import json
from collections import Counter
from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.request import urlopen

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelflens.extraction.layouts import SPECS
from shelflens.jobs import clean, collect, publish
from shelflens.jobs.current import CurrentLists, LatestListings
from shelflens.operators.statistics import price_statistics
from shelflens.plans import products_sql, storage_sql
from shelflens.schemas import (
    FEED_ORDER,
    REVIEW_FIELDS,
    SOURCES,
    TABLE_SCHEMAS,
    build_schema,
)
from shelflens.sources.documents import (
    serialize_entries,
    cross_join_datasets,
    read_bundles,
    read_documents,
    write_documents,
)
from shelflens.sources.feeds import read_listing_feed
from shelflens.sources.landing import LandingZone
from shelflens.sources.listings import (
    read_listings,
    write_listings_csv,
    write_listings_parquet,
)
from shelflens.sources.tables import read_archive, read_table, read_tables
from shelflens.sources.versioned import KeyedTable
from tests import by_hand
from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    columns,
    rows_read,
    run_duckdb_query,
    read_table_rows,
    table,
    collect_sorted,
)


def documents(spark, folder):
    """Return the current JSON documents, keyed by run ID and dataset."""
    files = collect_sorted(
        LandingZone(spark, str(folder)).files(), "run_id", "file_name", "file_uri"
    )
    return {
        (run_id, Path(name).stem): json.loads(urlopen(uri).read())
        for run_id, name, uri in files
    }


def bundles(spark, output_dir):
    """Return the parsed JSON lines of the current bundles, keyed by run ID."""
    lines = collect_sorted(
        read_bundles(spark, publish.bundles_path(str(output_dir))), "run_id", "line"
    )
    return {
        run_id: [json.loads(line) for _, line in group]
        for run_id, group in groupby(lines, itemgetter(0))
    }


def test_read_listings_prefers_parquet_falls_back_to_csv_and_raises_if_missing(
    spark, tmp_path
):
    base_path = str(tmp_path / "listings")
    with pytest.raises(FileNotFoundError, match="Run the cleaning job first"):
        read_listings(spark, base_path)
    write_listings_csv(table(spark, "listing_archive", [{"price": 1.0}]), base_path)
    assert collect_sorted(read_listings(spark, base_path), "price") == [1.0]
    write_listings_parquet(table(spark, "listing_archive", [{"price": 2.0}]), base_path)
    assert collect_sorted(read_listings(spark, base_path), "price") == [2.0]
    (tmp_path / "listings.parquet" / "_temporary").mkdir()
    assert collect_sorted(read_listings(spark, base_path), "price") == [1.0]


def test_csv_source_partitions_are_readable_by_standard_parser(
    spark, tmp_path, awkward_dir
):
    write_listings_csv(read_archive(spark, awkward_dir), str(tmp_path / "listings"))
    for source in SOURCES:
        exported_names = []
        for path in tmp_path.glob(f"listings_by_source.csv/source={source}/*.csv"):
            with path.open(newline="", encoding="utf-8") as csv_file:
                exported_names += [
                    row["product_name"] for row in csv.DictReader(csv_file)
                ]
        listings = [
            row
            for row in read_table_rows(awkward_dir, "listing_archive")
            if row["data_source"] == source
        ]
        assert Counter(exported_names) == Counter(
            row["product_name"] for row in listings
        )


def test_rejected_records_are_quarantined_with_raw_fields(spark, tmp_path):
    raw = table(
        spark, "raw_listings", [{}, {"product_name": "1 2 3 Go", "seller": "by Ann"}]
    )
    clean.validate_records(raw, str(tmp_path))
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/validated/outcome=valid"), "record_id"
    ) == [0]
    quarantine = spark.read.parquet(f"{tmp_path}/validated/outcome=quarantine")
    assert collect_sorted(quarantine, "seller", "verdict") == [
        ("by Ann", "session_name")
    ]


@pytest.fixture
def many_tasks(spark):
    """Return a session with partition coalescing disabled, so each document is built from many fragments."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 13)
    return session


def test_multi_partition_run_is_written_as_single_document(
    many_tasks, tmp_path, awkward_dir
):
    reviews = read_table(many_tasks, awkward_dir, "reviews").distinct()
    entries = serialize_entries(
        reviews, "reviews", REVIEW_FIELDS, "product_id", FEED_ORDER
    )
    for published in (entries, entries.where("run_id = 1")):
        write_documents(published, str(tmp_path), published)
    actual = read_documents(
        many_tasks, str(tmp_path), "reviews", build_schema(*REVIEW_FIELDS)
    ).drop("product_key")
    assert_same_rows(
        actual, run_duckdb_query(awkward_dir, storage_sql.WRITE_REVIEW_FEEDS)
    )
    [(name, uri)] = collect_sorted(
        LandingZone(many_tasks, str(tmp_path)).files().where("run_id = 1"),
        "file_name",
        "file_uri",
    )
    assert name == "reviews.json" and "😀" in urlopen(uri).read().decode()
    assert {path.name for path in tmp_path.glob("*/1/*")} == {"reviews.json"}


def test_extra_duplicate_in_large_feed_does_not_change_listings(many_tasks, tmp_path):
    runs = columns(many_tasks, run_id=[50_000, 50_001])
    records = runs.selectExpr(
        "run_id", "explode(sequence(0, run_id - 1)) AS n"
    ).selectExpr(
        "*",
        "if(n % 2 = 0, 'Toys', 'Books') AS category",
        "string(n % 200) AS product_id",
        "'Atlas' AS product_name",
    )
    entries = serialize_entries(
        records, "trends", ["product_id", "product_name", "n"], order=["n"]
    )
    write_documents(
        entries, str(tmp_path / "feeds"), cross_join_datasets(runs, ["trends"])
    )
    feed = documents(many_tasks, tmp_path / "feeds")[50_001, "trends"]
    assert [
        (category, [record["n"] for record in group])
        for category, group in feed.items()
    ] == [
        ("Toys", list(range(0, 50_001, 2))),
        ("Books", list(range(1, 50_001, 2))),
    ]
    listings = clean.clean_feed_files(
        LandingZone(many_tasks, str(tmp_path / "feeds")).files(), str(tmp_path / "out")
    )
    listing_counts = listings.groupBy(
        "category", "category_pos", "clean_product_id", "list_pos"
    ).count()
    assert collect_sorted(listing_counts, "count") == [2] * 200


def test_empty_rerun_overwrites_previous_document(spark, tmp_path):
    for is_sponsored in (False, True):
        hits = table(spark, "search_results", [{"is_sponsored": is_sponsored}])
        publish.publish_competition(
            table(spark, "raw_listings", [{}]), hits, str(tmp_path)
        )
        assert (
            documents(spark, tmp_path / "documents")
            == {(1, "competitive_analysis"): {}}
        ) == is_sponsored


def test_legacy_pandas_tables_load_with_nulls_and_integer_counts(spark, tmp_path):
    legacy = {"clean_product_id": ["007", "NaN", "NA"], "price": [1.5, None, 2.5]}
    legacy["review_count_value"] = [12.0, None, 2.0**63]
    pd.DataFrame({**legacy, "is_prime": [True, False, None]}).to_csv(
        tmp_path / "text.csv", index=False
    )
    columns(spark, **legacy).fillna(float("nan")).write.parquet(
        str(tmp_path / "typed.parquet")
    )
    for name, prime_flags in (("text", (True, None, False)), ("typed", (None,) * 3)):
        listings = read_listings(spark, str(tmp_path / name))
        assert listings.schema == TABLE_SCHEMAS["listing_archive"]
        assert list(zip(*collect_sorted(listings, *legacy, "is_prime"))) == [
            ("007", "NA", "NaN"),
            (1.5, 2.5, None),
            (12, None, None),
            prime_flags,
        ]
    assert (
        price_statistics(listings).where("stat_scope = 'overall'").first()["median"]
        == 2
    )


def test_groups_with_colliding_feed_keys_are_merged(spark, tmp_path):
    reviews = table(
        spark,
        "reviews",
        [
            {"category": "a_b", "product_id": "c"},
            {"category": "a", "product_id": "b_c"},
        ],
    )
    published = publish.publish_reviews(reviews, str(tmp_path))
    assert collect_sorted(published, "feed_key", "array_index") == [
        ("a_b_c", 0),
        ("a_b_c", 1),
    ]


def test_published_analyses_are_keyed_by_category_and_product(spark, tmp_path):
    raw = table(spark, "raw_listings", [{"product_link": "/dp/B000000001"}])
    reviews = table(
        spark, "reviews", [{"review_text": "zeta beta the beta zeta Good. good"}]
    )
    hits = table(
        spark,
        "search_results",
        [{"product_name": name, "price": "$2.00"} for name in ("Second", "First")],
    )
    publish.publish_sentiment(raw, reviews, str(tmp_path))
    publish.publish_competition(
        raw, hits.withColumn("list_pos", -F.col("list_pos")), str(tmp_path)
    )
    published = documents(spark, tmp_path / "documents")
    words = published[1, "sentiment_analysis"]["Books"]["B000000001"]["top_words"]
    assert [(row["word"], row["word_count"]) for row in words] == [
        ("zeta", 2),
        ("beta", 2),
        ("good.", 1),
        ("good", 1),
    ]
    competition = published[1, "competitive_analysis"]["Books"]["B000000001"]
    assert [hit["product_name"] for hit in competition["competitors"]] == [
        "First",
        "Second",
    ]
    assert competition["pricing_analysis"]["median_price"] == 2.0


def test_published_details_are_in_list_order(spark, tmp_path, awkward_dir):
    publish.publish_details(
        *read_tables(spark, awkward_dir, "raw_listings", "product_details"),
        str(tmp_path),
    )
    query = f"FROM ({products_sql.ATTACH_PRODUCT_DETAILS}) WHERE run_id = 1 AND category = 'Books' ORDER BY link_rank"
    published = documents(spark, tmp_path / "documents")[1, "product_details"]["Books"]
    assert [row["product_url"] for row in published] == [
        row["product_url"] for row in run_duckdb_query(awkward_dir, query)
    ]


def test_bundle_contains_full_records_and_is_preserved_by_later_runs(spark, tmp_path):
    names = ("raw_listings", "product_details", "reviews", "search_results")
    for runs in ([{"run_id": 2}], [{"run_id": 1}, {"run_id": 3}]):
        manifest = publish.snapshot_bundle(
            *(table(spark, name, runs) for name in names), str(tmp_path)
        )
        # Add a corrupt gzip file that fails on read, to verify that this bundle isn't reopened.
        [corrupt_file] = (
            folder / "trap.gz" for folder in tmp_path.glob("bundles/*/run_id=2")
        )
        corrupt_file.write_text("not compressed")
    assert collect_sorted(
        manifest.where("dataset = 'reviews'"), "run_id", "record_count"
    ) == [(1, 1), (2, 1), (3, 1)]
    corrupt_file.write_text("")
    fields = {
        line["dataset"]: set(line["record"]) for line in bundles(spark, tmp_path)[2]
    }
    assert fields == {
        dataset: set(TABLE_SCHEMAS[name].names)
        for dataset, name in zip(("bestsellers", *names[1:]), names)
    }


def get_expected_record_keys(data_dir):
    """Return the expected key of every record, grouped by run ID and dataset."""
    pages = sorted(
        read_table_rows(data_dir, "stored_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    keys = {
        (page["run_id"], dataset): [] for page in pages for dataset in collect.DATASETS
    }
    dedup_columns = ("run_id", "page_type", "category", "anchor_id", "url")
    latest_html = {
        tuple(map(page.get, dedup_columns)): page["html"]
        for page in pages
        if page["html"] is not None
    }
    for (run_id, page_type, category, anchor_id, _), html in latest_html.items():
        records = (
            list(by_hand.extract(html, SPECS[page_type]))
            if category is not None
            else []
        )
        if page_type in SOURCES:
            keys[run_id, page_type] += [category] * len(records)
        elif page_type == "product":
            keys[run_id, "product_details"] += [
                category for record in records if record["product_name"] is not None
            ]
        elif page_type == "reviews" and anchor_id is not None:
            keys[run_id, "reviews"] += [(category, anchor_id)] * len(records)
            keys[run_id, "sentiment_analysis"] = list(set(keys[run_id, "reviews"]))
        elif page_type == "search" and anchor_id is not None:
            organic_hits = [
                record
                for record in records
                if record["product_name"] and not record["is_sponsored"]
            ]
            keys[run_id, "competitive_analysis"] += [(category, anchor_id)] * min(
                len(organic_hits), 10
            )
    return keys


def test_collect_job_writes_feeds_readable_by_clean_job(spark, tmp_path, data_dir):
    keys = get_expected_record_keys(data_dir)
    manifest = collect.collect_run_snapshot(
        read_table(spark, data_dir, "stored_pages"), str(tmp_path)
    )
    assert collect_sorted(manifest, *manifest.columns) == sorted(
        (*k, len(set(v)), len(v)) for k, v in keys.items()
    )
    published = documents(spark, tmp_path / "documents")
    bundled = bundles(spark, tmp_path)
    assert published.keys() == keys.keys()
    for (run_id, dataset), expected in keys.items():
        record_lists = published[run_id, dataset].values()
        if dataset == "competitive_analysis":
            record_lists = [
                record["competitors"]
                for anchors in record_lists
                for record in anchors.values()
            ]
        assert sum(map(len, record_lists)) == len(expected)
        [header] = [
            line["record"] for line in bundled[run_id] if line["dataset"] == "run"
        ]
        assert header["snapshot_at"] and set(keys[run_id, "bestsellers"]) <= set(
            header["categories_scraped"]
        )
    records = read_listing_feed(spark, publish.documents_path(str(tmp_path)))
    expected_rows = sorted(
        (run_id, dataset, key)
        for (run_id, dataset), group in keys.items()
        if dataset in SOURCES
        for key in group
    )
    assert collect_sorted(records, "run_id", "data_source", "category") == expected_rows


def test_collect_job_publishes_complete_competition_records(spark, tmp_path):
    def make_search_page(anchor_id, *hits, **overrides):
        card_template = "<div data-component-type=s-search-result><h2><a class=a-link-normal>{}</a></h2>{}</div>"
        price_template = "<span class=a-price><span class=a-offscreen>{}</span></span>"
        html = "".join(
            card_template.format(name, price_template.format(price))
            for name, price in hits
        )
        return {
            "page_type": "search",
            "anchor_id": anchor_id,
            "html": html,
            **overrides,
        }

    bestseller_html = "<p class=zg-item><a href=/dp/B000000001><b class=p13n-sc-truncate>Atlas</b></a>"
    pages = [
        {"page_type": "bestsellers", "html": bestseller_html},
        make_search_page(
            "B000000001",
            ("Late", "$9.00"),
            url="/s?page=2",
            fetched_at=DEFAULT_TIMESTAMP + timedelta(hours=1),
        ),
        make_search_page("B000000001", ("", "$5.00"), *[("Globe", "$1.00")] * 11),
        make_search_page("b000000001", ("Map", "$4")),
    ]
    collect.collect_run_snapshot(table(spark, "stored_pages", pages), str(tmp_path))
    actual = publish.read_competition(spark, str(tmp_path)).withColumn(
        "names", F.col("competitors.product_name")
    )
    assert collect_sorted(
        actual,
        "category",
        "anchor_id",
        "product_name",
        "names",
        "median_price",
        "max_price",
    ) == [
        ("Books", "B000000001", "Atlas", ["Globe"] * 10 + ["Late"], 1.0, 9.0),
        ("Books", "b000000001", "Unknown Product", ["Map"], None, None),
    ]


def test_keyed_table_lookup_avoids_full_scan(many_tasks, tmp_path):
    df = many_tasks.range(13_000).toDF("record_id")
    keyed_table = KeyedTable(many_tasks, str(tmp_path), df.schema, ["record_id"])
    keyed_table.upsert(df)
    with rows_read(many_tasks, str(tmp_path)) as scanned_row_counts:
        assert collect_sorted(
            keyed_table.read(keys_of=columns(many_tasks, record_id=[5, -1])),
            "record_id",
        ) == [5]
    assert 0 < sum(scanned_row_counts) < 13_000 / 5


def test_keyed_table_ignores_uncommitted_batches_and_reads_from_snapshot(
    spark, tmp_path
):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        build_schema("category", "price"),
        ["category"],
        snapshot_every=2,
    )
    assert keyed_table.read().isEmpty()
    for batch_id, category in enumerate("aba"):
        keyed_table.upsert(columns(spark, category=[category], price=[float(batch_id)]))
    failing_df = spark.range(4).select(
        F.lit("a").alias("category"),
        F.raise_error("lost").cast("double").alias("price"),
    )
    with pytest.raises(Exception, match="lost"):
        keyed_table.upsert(failing_df)
    assert collect_sorted(keyed_table.read(), "category", "price") == [
        ("a", 2.0),
        ("b", 1.0),
    ]
    assert collect_sorted(keyed_table.read(before=2), "category", "price") == [
        ("a", 0.0),
        ("b", 1.0),
    ]
    assert not any(
        "changes/batch=0" in path for path in keyed_table.read().inputFiles()
    )
    keyed_table.upsert(columns(spark, category=["b"], price=[3.0]))
    assert collect_sorted(keyed_table.read(), "category", "price") == [
        ("a", 2.0),
        ("b", 3.0),
    ]


def test_latest_listings_merge_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_dir
):
    latest = LatestListings(spark, str(tmp_path))
    raw = read_table(spark, awkward_dir, "raw_listings")
    latest.merge_records(raw.where("run_id > 1"))
    latest.merge_archive(read_archive(spark, awkward_dir))
    latest.merge_records(raw.where("run_id <= 1"))
    latest.merge_records(raw)
    assert_same_rows(
        latest.read(), run_duckdb_query(awkward_dir, storage_sql.UPSERT_LATEST_LISTINGS)
    )
    assert spark.read.parquet(f"{tmp_path}/changes/batch=3").isEmpty()


def test_replace_scraped_overwrites_entire_lists_and_is_idempotent(spark, tmp_path):
    lists = CurrentLists(spark, str(tmp_path))
    archived = [
        ("Books", "stays"),
        ("Books", "leaves"),
        ("Emptied", "leaves"),
        ("Untouched", "kept"),
    ]
    lists.store_archive(
        table(
            spark,
            "listing_archive",
            [{"category": c, "clean_product_id": p} for c, p in archived],
        )
    )
    scraped = [
        {"run_id": 2, "product_id": "enters"},
        {"run_id": 2, "product_id": "stays"},
        {
            "run_id": 3,
            "product_id": "from an earlier run",
            "scraped_at": DEFAULT_TIMESTAMP - timedelta(days=1),
        },
        {"run_id": 2, "category": "Emptied", "product_name": None},
    ]
    for _ in range(2):
        lists.replace_scraped(table(spark, "raw_listings", scraped))
        assert collect_sorted(
            lists.read(), "category", "clean_product_id", "status", "previous_list_pos"
        ) == [
            ("Books", "enters", "entered", None),
            ("Books", "stays", "stayed", 0),
            ("Untouched", "kept", "kept", None),
        ]
