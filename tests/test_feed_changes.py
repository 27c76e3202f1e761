"""Tests for diffing versions of feeds that contain many runs."""

import re

from shelflens.jobs.run_feeds import (
    get_feed_versions,
    publish_run_feeds,
    diff_run_feeds,
)
from tests.support import columns, table, collect_sorted


def test_diffs_many_runs_without_file_listing_or_reserializing_text(spark, tmp_path):
    session = spark.newSession()
    output_dir = str(tmp_path)
    session.conf.set("spark.sql.debug.maxToStringFields", 1000)
    original_rows = [{"run_id": run_id} for run_id in range(250)]
    edits = [
        {"review_text": ""},
        {"review_video": False},
        {"review_video": True},
        {"review_images": []},
    ]
    updated_rows = [
        row | edit for row, edit in zip(original_rows, edits)
    ] + original_rows[len(edits) :]
    for rows in (original_rows, updated_rows):
        publish_run_feeds({"reviews": table(session, "reviews", rows)}, output_dir)
    get_feed_versions(session, output_dir).roll_back(
        1, columns(session, run_id=[1, 3, 100])
    )
    publish_diff_df, rollback_diff_df = (
        diff_run_feeds(session, output_dir, version - 1, version) for version in (2, 3)
    )
    assert collect_sorted(publish_diff_df, "run_id", "changed_fields") == [
        (run_id, list(edit)) for run_id, edit in enumerate(edits)
    ]
    assert collect_sorted(rollback_diff_df, "run_id", "changed_fields") == [
        (1, ["review_video"]),
        (3, ["review_images"]),
    ]
    assert not [path for path in publish_diff_df.inputFiles() if "publication=" in path]
    plan = publish_diff_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(
        r"xxhash64\(isnull\(\S+\.review_text\), \S+\.review_text, 42\)", plan
    )
    assert diff_run_feeds(session, output_dir, 3).isEmpty()
