"""Tests that bundling shuffles each record once and deduplicates in the same pass."""

import json

import pytest

from shelflens.jobs import publish
from shelflens.schemas import FEED_ORDER
from shelflens.sources.documents import serialize_entries, write_bundles
from tests.support import rows_read, table, collect_sorted


def test_snapshot_bundle_does_not_materialize_entries(spark, tmp_path):
    rows = [{"record_id": n % 5, "list_pos": n % 5} for n in range(8)]
    tables = [
        table(spark, name, rows)
        for name in ("raw_listings", "product_details", "reviews", "search_results")
    ]
    with rows_read(spark, "/shelflens/entries-") as scan_row_counts:
        manifest_df = publish.snapshot_bundle(*tables, str(tmp_path))
    assert not scan_row_counts
    assert collect_sorted(manifest_df, "record_count") == [0, 0, 5, 5, 5, 5]


@pytest.mark.parametrize("max_rows", [10, 1000])
def test_bundles_are_deduplicated_and_ordered_for_any_run_size(
    spark, tmp_path, max_rows
):
    rows = [
        {"record_id": n, "run_id": 1 + n // 40, "list_pos": 50 - n} for n in range(43)
    ]
    entries_df = serialize_entries(
        table(spark, "raw_listings", rows + rows[::2]),
        "trends",
        ["record_id"],
        order=FEED_ORDER,
    )
    counts_df = write_bundles(
        entries_df, str(tmp_path), distinct=True, max_rows=max_rows
    )
    assert collect_sorted(counts_df, "run_id", "record_count") == [(1, 40), (2, 3)]
    for run_id, record_ids in ((1, range(40)), (2, range(40, 43))):
        files = sorted(tmp_path.glob(f"*/run_id={run_id}/part-*"))
        lines = [
            json.loads(line)
            for path in files
            for line in path.read_bytes().splitlines()
        ]
        assert [line["record"]["record_id"] for line in lines] == list(
            reversed(record_ids)
        )
        assert (len(files) > 1) == (len(record_ids) > max_rows)
