"""Tests for reading, auditing and cleaning a landing directory. The malformed files in this module are synthetic."""

import json
import logging
from collections import Counter

import pytest

from shelflens.jobs import clean
from shelflens.jobs.resume import IncrementalCleaning
from shelflens.plans.records import sample_feed_fields
from shelflens.sources.audit import profile_json_feeds
from shelflens.sources.feeds import parsed_feeds, read_listing_feed
from shelflens.sources.landing import LandingZone
from shelflens.sources.listings import read_listings_csv
from shelflens.sources.versioned import AppendTable
from tests import by_hand
from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    write_landing_files,
    rows_of,
    read_table_rows,
    collect_sorted,
)

FEED = json.dumps({"Books": [{"product_id": "0000000001", "product_name": "Atlas"}]})


@pytest.fixture
def files(data_dir):
    return read_table_rows(data_dir, "feed_files")


def test_feeds_are_flattened_in_order(spark, tmp_path, files):
    records_df = read_listing_feed(spark, write_landing_files(tmp_path, files))
    assert_same_rows(
        records_df.drop("landing_date"), list(by_hand.parse_feed_records(files))
    )


def test_reads_any_file_name_with_explicit_source(spark, tmp_path):
    (tmp_path / "movers.json").write_text(FEED)
    records_df = read_listing_feed(spark, str(tmp_path / "movers.json"), "trends")
    assert collect_sorted(records_df, "data_source", "product_id") == [
        ("trends", "0000000001")
    ]


def test_every_skipped_file_and_category_is_reported(spark, tmp_path, caplog):
    landing_dir = tmp_path / "landing"
    report_path = str(tmp_path / "problems")
    for run_id in range(100):
        (landing_dir / str(run_id)).mkdir(parents=True)
        (landing_dir / str(run_id) / "trends.json").write_text(FEED[:-1])
    (landing_dir / "new_releases.json").write_bytes(
        FEED.encode().replace(b"Atlas", b"\xff")
    )
    (landing_dir / "bestsellers.json").write_text(
        '{"Odd": {"a": 1, "b": {}}, "Twice": [{"a": 1, "a": 2}], ' + FEED[1:]
    )
    with caplog.at_level(logging.WARNING), parsed_feeds(
        LandingZone(spark, str(landing_dir)).files(), report_path
    ) as feeds:
        assert collect_sorted(
            feeds.records, "data_source", "category", "category_pos"
        ) == [
            ("bestsellers", "Books", 2),
            ("bestsellers", "Twice", 1),
        ]
    assert collect_sorted(
        spark.read.json(report_path), "data_source", "run_id", "category"
    ) == [
        ("bestsellers", 0, "Odd"),
        ("new_releases", 0, None),
        *(("trends", run_id, None) for run_id in range(100)),
    ]
    assert "Skipped 102" in caplog.text and report_path in caplog.text


def test_140_mb_feed_is_split_without_losing_records(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 100_000_000)
    records = [{"product_id": str(i), "image_url": "é" * 1750} for i in range(40_000)]
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / "trends.json").write_bytes(
        json.dumps({"Books": records}, ensure_ascii=False).encode()
    )
    profile_df = profile_json_feeds(LandingZone(spark, str(tmp_path)).files())
    assert collect_sorted(profile_df, "status", "first_list_length") == [("ok", 40_000)]
    actual_df = read_listing_feed(spark, str(tmp_path))
    assert (
        len([path for path in actual_df.inputFiles() if "/split-files/" in path]) >= 4
    )
    assert (
        actual_df.where("product_id = list_pos AND length(image_url) = 1750").count()
        == 40_000
    )


def test_run_and_file_ids_are_independent_of_landing_path(spark, tmp_path):
    contents = {
        "17/bestsellers.json": FEED,
        "june/18/bestsellers.json": FEED,
        "18/my notes.json": "",
    }
    results = []
    contents |= {"18/_SUCCESS": "", "_temporary/19/trends.json": ""}
    for landing_dir in (tmp_path / "a", tmp_path / "deeper" / "with space"):
        for name, text in contents.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_text(text)
        results.append(
            collect_sorted(
                LandingZone(spark, str(landing_dir)).files(),
                "run_id",
                "file_name",
                "file_id",
            )
        )
    assert [row[:2] for row in results[0]] == [
        (17, "bestsellers.json"),
        (18, "bestsellers.json"),
        (18, "my notes.json"),
    ]
    assert results[0] == results[1] and len({row[2] for row in results[0]}) == 3


def test_audit_reports_every_file(spark, tmp_path, files):
    profile_df = profile_json_feeds(
        LandingZone(spark, write_landing_files(tmp_path, files)).files()
    )
    assert_same_rows(profile_df, [by_hand.profile_file(file) for file in files])


def test_samples_fields_from_first_record_of_each_file(spark, data_dir, files):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = []
    for file in files:
        parsed = by_hand.load_json(file["file_text"])
        parsed = (
            next(iter(parsed.values()), None) if isinstance(parsed, dict) else parsed
        )
        record = (
            parsed[0]
            if isinstance(parsed, list) and parsed and isinstance(parsed[0], dict)
            else {}
        )
        expected += [
            {
                "file_id": file["file_id"],
                "file_name": file["file_name"],
                "field_pos": pos,
                "field_name": name,
                "value_kind": json_types.get(type(value), "null"),
                "sample_value": (
                    value[:100] + "..." * (len(value) > 100)
                    if isinstance(value, str)
                    else None
                ),
                "sample_json": None if isinstance(value, str) else json.dumps(value),
            }
            for pos, (name, value) in enumerate(record.items())
        ]
    actual = rows_of(sample_feed_fields(spark, data_dir))
    for row in actual:
        row["sample_json"] = row["sample_json"] and json.dumps(
            json.loads(row["sample_json"])
        )
    assert_same_rows(actual, expected)


def test_cleaning_overwrites_parquet_csv_and_summary_outputs(spark, tmp_path, files):
    output_dir = str(tmp_path / "out")
    expected = by_hand.build_feed_listings(files)
    stale_files = [
        {**files[0], "run_id": -1, "file_name": "trends.json", "file_text": FEED}
    ]
    clean.clean_feed_files(
        LandingZone(
            spark, write_landing_files(tmp_path / "earlier", stale_files)
        ).files(),
        output_dir,
    )
    cleaned_df = clean.clean_feed_files(
        LandingZone(spark, write_landing_files(tmp_path / "landing", files)).files(),
        output_dir,
        DEFAULT_TIMESTAMP,
    )
    assert_same_rows(cleaned_df.select(*expected[0]), expected)
    for export in ("listings.csv", "listings_by_source.csv"):
        assert_same_rows(
            read_listings_csv(spark, f"{output_dir}/clean/{export}"), cleaned_df
        )
    summary = clean.SUMMARY.load(spark, output_dir).first()
    assert (summary.total_products, summary.processed_at) == (
        len(expected),
        DEFAULT_TIMESTAMP,
    )
    assert set(summary.categories) == {row["category"] for row in expected}


def test_incremental_cleaning_resumes_after_failure_and_processes_files_exactly_once(
    spark, tmp_path, awkward_dir, monkeypatch
):
    files = read_table_rows(awkward_dir, "feed_files")
    job = IncrementalCleaning(spark, str(tmp_path / "out"))
    landing_dir = tmp_path / "landing"
    job.run(write_landing_files(landing_dir, files[6::2]))
    committed_rows = rows_of(job.listings())

    def fail_on_ledger_write(table, rows, batch, original_write=AppendTable.write):
        if table.path.endswith("ledger"):
            raise InterruptedError
        original_write(table, rows, batch)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(AppendTable, "write", fail_on_ledger_write)
        job.run(write_landing_files(landing_dir, files[7::2]))
    assert_same_rows(job.listings(), committed_rows)

    job.run(str(landing_dir))
    job.run(write_landing_files(landing_dir, files[:6]))
    output_paths = sorted((tmp_path / "out").rglob("*"))
    job.run(str(landing_dir))
    assert sorted((tmp_path / "out").rglob("*")) == output_paths

    expected = by_hand.build_feed_listings(files)
    assert_same_rows(job.listings().select(*expected[0]), expected)
    assert_same_rows(job.ledger(), by_hand.ledger(files))
    assert Counter(collect_sorted(job.ledger(), "status")).keys() == {
        "cleaned",
        "rejected",
        "ignored",
    }
