"""Tests that feeds with many runs or very large runs return the same lines across all read and write paths."""

import json

import pytest

from shelflens.jobs.run_feeds import publish_run_feeds, read_run_feeds
from shelflens.schemas import FEED_ORDER
from shelflens.sources import feed_lines, line_files
from shelflens.sources.documents import serialize_entries
from tests.support import (
    assert_same_rows,
    columns,
    physical_plan,
    table,
    collect_sorted,
)


def test_reading_many_runs_avoids_driver_side_file_listing(spark, tmp_path):
    run_ids = range(250)
    rows = [{"run_id": run_id} for run_id in run_ids]
    publish_run_feeds(
        {name: table(spark, name, rows) for name in ("raw_listings", "reviews")},
        str(tmp_path),
    )
    reviews_df = read_run_feeds(spark, str(tmp_path))["reviews"]
    assert not [path for path in reviews_df.inputFiles() if "publication=" in path]
    assert physical_plan(reviews_df).count("MapInArrow") == 1
    assert collect_sorted(reviews_df, "run_id", "record_id", "feed_pos") == [
        (run_id, run_id, 0) for run_id in run_ids
    ]
    assert len(list(tmp_path.glob("feeds/*/dataset=reviews/run_id=*/part-*"))) == len(
        run_ids
    )
    filtered_feeds = read_run_feeds(
        spark, str(tmp_path), runs=columns(spark, run_id=[7, 999])
    )
    assert (
        collect_sorted(filtered_feeds["raw_listings"], "run_id") == [7]
        and filtered_feeds["product_details"].isEmpty()
    )


@pytest.mark.parametrize("max_rows", [10, 1000])
def test_feed_lines_are_deduplicated_and_match_across_readers(
    spark, tmp_path, monkeypatch, max_rows
):
    # Synthetic names with line breaks and multi-byte characters that span read boundaries.
    rows = [
        {
            "record_id": n,
            "run_id": 1 + n // 40,
            "list_pos": 50 - n,
            "product_name": "é🙂\r\n" * n,
        }
        for n in range(43)
    ]
    cards_df = table(spark, "raw_listings", rows + rows[::2])
    feed_dir = str(tmp_path / "feeds é")
    entries_df = serialize_entries(
        cards_df, "cards: 100%", ["record_id", "product_name"], order=FEED_ORDER
    )
    feed_lines.write_feed_lines(entries_df, feed_dir, entries_df, max_rows)
    scanned_df = feed_lines.read_feed_lines(spark, feed_dir)
    positions = sorted(
        (line["record_id"], line["feed_pos"])
        for line in map(json.loads, collect_sorted(scanned_df, "line"))
    )
    assert positions == [(n, (39 if n < 40 else 42) - n) for n in range(43)]
    monkeypatch.setattr(feed_lines, "FOLDERS_PER_SCAN", 0)
    monkeypatch.setattr(line_files, "BYTES_PER_READ", 101)
    assert_same_rows(feed_lines.read_feed_lines(spark, feed_dir), scanned_df)
