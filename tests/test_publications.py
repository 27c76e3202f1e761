"""Test atomic publishing: readers see a complete version of a run even if a write is interrupted."""

import json
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from shelflens import cli
from shelflens.jobs.run_feeds import (
    get_feed_versions,
    publish_run_feeds,
    read_run_feeds,
    diff_run_feeds,
)
from shelflens.schemas import DATASETS_BY_TABLE, TABLE_SCHEMAS
from shelflens.sources.documents import serialize_entries, write_documents
from shelflens.sources.feeds import read_listing_feed
from shelflens.sources.landing import LandingZone, stream_landing
from shelflens.sources.publications import Publications
from shelflens.sources.tables import read_table
from shelflens.sources.versioned import AppendTable
from shelflens.streaming.monitors import start_feed_ingestion
from tests.support import assert_same_rows, columns, rows_read, table, collect_sorted


@contextmanager
def stopping_halfway_through_the_commit(monkeypatch):
    """Simulate an interrupted commit, leaving all data files and a partial catalog batch with no success marker."""

    def write_partial_batch(catalog, rows, batch):
        writer = rows.limit(1).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(f"{catalog.path}/batch={batch}")
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(AppendTable, "write", write_partial_batch)
        yield


def cards(spark, product_name, run_ids, sources=("bestsellers", "trends")):
    rows = [
        {"run_id": run_id, "data_source": source, "product_name": product_name}
        for run_id in run_ids
        for source in sources
    ]
    return table(spark, "raw_listings", rows)


def test_json_lines_round_trip_preserves_all_columns(spark, tmp_path, awkward_dir):
    cli.main(["publish", awkward_dir, str(tmp_path)])
    for name, actual_df in read_run_feeds(spark, str(tmp_path)).items():
        assert_same_rows(
            actual_df.select(*TABLE_SCHEMAS[name].names),
            read_table(spark, awkward_dir, name).distinct(),
        )
        files = tmp_path.glob(
            f"feeds/*/dataset={DATASETS_BY_TABLE[name][0]}/run_id=1/part-*"
        )
        records = [
            json.loads(line)
            for path in sorted(files)
            for line in path.read_bytes().splitlines()
        ]
        assert list(records[0]) == ["feed_key", "feed_pos", *TABLE_SCHEMAS[name].names]
        positions = [
            record["feed_pos"]
            for record in records
            if record["feed_key"] == records[0]["feed_key"]
        ]
        assert positions == list(range(len(positions)))


def test_run_replacement_is_atomic(spark, tmp_path, mounted, monkeypatch):
    def summarize_feeds(feeds):
        return (
            collect_sorted(feeds["raw_listings"], "run_id", "dataset", "product_name"),
            feeds["reviews"].count(),
        )

    assert summarize_feeds(read_run_feeds(spark, mounted)) == ([], 0)
    long_review = table(spark, "reviews", [{"review_text": "A" * 21_000_000}])
    publish_run_feeds(
        {"raw_listings": cards(spark, "old", [1, 2]), "reviews": long_review}, mounted
    )
    old_snapshot = read_run_feeds(spark, mounted)
    old_rows = [
        (run_id, source, "old")
        for run_id in (1, 2)
        for source in ("bestsellers", "trends")
    ]

    update = {"raw_listings": cards(spark, "new", [1, 3], ["trends"])}
    with stopping_halfway_through_the_commit(monkeypatch):
        publish_run_feeds(update, mounted)
    assert summarize_feeds(read_run_feeds(spark, mounted)) == (old_rows, 1)

    publish_run_feeds(update, mounted)
    assert summarize_feeds(read_run_feeds(spark, mounted)) == (
        [(1, "trends", "new"), *old_rows[2:], (3, "trends", "new")],
        0,
    )
    assert summarize_feeds(old_snapshot) == (old_rows, 1)
    assert (
        old_snapshot["reviews"].select(F.length("review_text")).first()[0] == 21_000_000
    )


def test_nested_documents_publish_atomically_for_batch_and_streaming_reads(
    spark, tmp_path, monkeypatch
):
    documents_dir = str(tmp_path / "documents é")

    def publish(product_name, run_ids):
        fields = ["product_id", "product_name"]
        entries = serialize_entries(
            cards(spark, product_name, run_ids),
            F.col("data_source"),
            fields,
            order=["list_pos"],
        )
        write_documents(entries, documents_dir, entries)

    def ingest_and_collect():
        listings = start_feed_ingestion(
            stream_landing(spark, documents_dir), str(tmp_path / "live")
        ).drain()
        return collect_sorted(listings, "run_id", "product_name")

    publish("old", [1])
    file_ids = collect_sorted(LandingZone(spark, documents_dir).files(), "file_id")
    assert ingest_and_collect() == [(1, "old")] * 2
    with stopping_halfway_through_the_commit(monkeypatch):
        publish("lost", [1])
    assert (
        collect_sorted(read_listing_feed(spark, documents_dir), "product_name")
        == ["old"] * 2
    )
    publish("new", [1, 2])
    assert (
        collect_sorted(read_listing_feed(spark, documents_dir), "product_name")
        == ["new"] * 4
    )
    assert (
        collect_sorted(
            LandingZone(spark, documents_dir).files().where("run_id = 1"), "file_id"
        )
        == file_ids
    )
    assert ingest_and_collect() == [(1, "old")] * 2 + [(2, "new")] * 2


def test_failed_publication_cleans_up_staged_files(spark, tmp_path):
    publications = Publications(spark, str(tmp_path))
    contents = columns(spark, run_id=[1], dataset=["a"])
    with pytest.raises(InterruptedError), publications.publishing(
        contents
    ) as staging_dir:
        spark.range(1).write.json(f"{staging_dir}/a")
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == [
        "_catalog"
    ] and publications.current().isEmpty()


def test_time_travel_and_rollback_to_any_version(spark, tmp_path, mounted, monkeypatch):
    def read_product_names(version=None):
        return collect_sorted(
            read_run_feeds(spark, mounted, version)["raw_listings"],
            "run_id",
            "product_name",
        )

    publish_run_feeds(
        {"raw_listings": cards(spark, "old", [1, 2], ["bestsellers"])}, mounted
    )
    publish_run_feeds(
        {"raw_listings": cards(spark, "new", [1, 2, 3], ["trends"])}, mounted
    )
    old_rows = [(1, "old"), (2, "old")]
    new_rows = [(1, "new"), (2, "new"), (3, "new")]
    versions = get_feed_versions(spark, mounted)
    files = set(tmp_path.glob("feeds/publication=*/**/part-*"))
    with stopping_halfway_through_the_commit(monkeypatch):
        versions.roll_back(1)
    assert (read_product_names(0), read_product_names(1), read_product_names()) == (
        [],
        old_rows,
        new_rows,
    )
    with pytest.raises(FileNotFoundError, match="no version 3"):
        read_product_names(3)

    cli.main(["versions", f"{mounted}/feeds", "--back-to", "1", "--runs", "1", "3"])
    assert read_product_names() == [(1, "old"), (2, "new")]
    versions.roll_back(2)
    assert (
        read_product_names() == new_rows
        and set(tmp_path.glob("feeds/publication=*/**/part-*")) == files
    )
    history = versions.history()
    assert collect_sorted(history, *history.columns) == [
        (1, 2, 10, 0),
        (2, 3, 15, 0),
        (3, 2, 5, 5),
        (4, 2, 10, 0),
    ]


def test_diff_reports_changed_fields_and_scans_only_replaced_runs(spark, tmp_path):
    def publish(*rows):
        publish_run_feeds({"reviews": table(spark, "reviews", rows)}, str(tmp_path))

    def build_review(record_id, **fields):
        return {"record_id": record_id, "run_id": 1, "list_pos": record_id, **fields}

    def collect_changes(*versions):
        return collect_sorted(
            diff_run_feeds(spark, str(tmp_path), *versions),
            "record_id",
            "change",
            "changed_fields",
        )

    unchanged_rows = [build_review(n, run_id=2) for n in range(100, 600)]
    publish(
        build_review(1),
        build_review(2),
        build_review(3, review_images=["a", None]),
        *unchanged_rows,
    )
    publish(
        build_review(2),
        build_review(3, review_images=[None, "a"], review_text=""),
        build_review(4),
    )
    with rows_read(spark, f"{tmp_path}/feeds/publication=") as scan_row_counts:
        assert collect_changes(1) == [
            (1, "removed", []),
            (3, "changed", ["review_text", "review_images"]),
            (4, "added", []),
        ]
    assert sum(scan_row_counts) == 6
    assert collect_changes(2, 1) == [
        (1, "added", []),
        (3, "changed", ["review_text", "review_images"]),
        (4, "removed", []),
    ]
    assert collect_changes(2) == []


def test_rolled_back_documents_are_hidden_from_batch_reads_but_first_versions_still_stream(
    spark, tmp_path
):
    documents_dir = str(tmp_path / "documents")
    for run_id in (1, 2):
        records = cards(spark, "Kettle", [run_id], ["trends"])
        entries = serialize_entries(
            records,
            F.col("data_source"),
            ["product_id", "product_name"],
            order=["list_pos"],
        )
        write_documents(entries, documents_dir, entries)
    Publications(spark, documents_dir).roll_back(1)
    assert collect_sorted(read_listing_feed(spark, documents_dir), "run_id") == [1]
    assert collect_sorted(
        start_feed_ingestion(
            stream_landing(spark, documents_dir), f"{tmp_path}/live"
        ).drain(),
        "run_id",
    ) == [1, 2]
