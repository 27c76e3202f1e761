"""Test incremental auditing of a changing landing directory. The malformed files are synthetic."""

import os

import pytest

from shelflens import cli
from shelflens.jobs.standing_audit import HISTORY_COLUMNS, IncrementalAudit
from tests import by_hand
from tests.support import (
    assert_same_rows,
    write_landing_files,
    rows_read,
    collect_sorted,
)
from tests.test_json_files import build_file_rows
from tests.test_publications import stopping_halfway_through_the_commit


def test_refresh_reads_only_changed_files_and_matches_full_audit(
    spark, tmp_path, mounted
):
    local_dir = tmp_path / "landing é%"
    mounted_dir = f"{mounted}/landing é%"
    initial_files = build_file_rows(
        ["", "[1, 2", "[3]", "[4]", "[5]", "", *['{"a": [1]}'] * 20]
    )
    audit = IncrementalAudit(spark, str(tmp_path / "out"))
    write_landing_files(local_dir, initial_files)
    assert collect_sorted(audit.refresh(mounted_dir), "change") == ["added"] * len(
        initial_files
    )

    updated_files = build_file_rows(
        [
            "[0]",
            "[1, 2]",
            "[3}",
            "",
            *(file["file_text"] for file in initial_files[4:]),
            "[]",
        ]
    )
    write_landing_files(local_dir, [*updated_files[:4], updated_files[-1]])
    next(local_dir.glob("*_1_4_trends.json")).unlink()
    for backdated_id in (2, 26):
        os.utime(next(local_dir.glob(f"*_1_{backdated_id}_trends.json")), (1000, 1000))
    with rows_read(spark, f"{mounted}/landing") as scan_row_counts:
        changes_df = audit.refresh(mounted_dir)
    assert collect_sorted(
        changes_df, "file_id", "change", "previous_status", "status"
    ) == [
        (0, "rewritten", "invalid", "ok"),
        (1, "rewritten", "invalid", "ok"),
        (2, "rewritten", "ok", "invalid"),
        (3, "rewritten", "ok", "invalid"),
        (4, "removed", "ok", None),
        (26, "added", None, "empty"),
    ]
    current_files = [file for file in updated_files if file["file_id"] != 4]
    listed_count = sum(bool(file["file_text"]) for file in current_files)
    opened_count = 4
    assert sorted(filter(None, scan_row_counts)) == [opened_count, listed_count]
    assert audit.refresh(mounted_dir).isEmpty()
    assert_same_rows(
        audit.verdicts().drop(*HISTORY_COLUMNS),
        [by_hand.profile_file(file) for file in current_files],
    )


def test_interrupted_refresh_recovers_on_rerun(spark, tmp_path, monkeypatch):
    landing_dir = write_landing_files(
        tmp_path / "landing", build_file_rows(["[1]", "{"])
    )
    audit = IncrementalAudit(spark, str(tmp_path / "out"))
    with stopping_halfway_through_the_commit(monkeypatch):
        audit.refresh(landing_dir)
    assert audit.verdicts().isEmpty()
    cli.main(["audit", landing_dir, "--keep", audit.output])
    assert collect_sorted(audit.verdicts(), "file_id", "change", "status") == [
        (0, "added", "ok"),
        (1, "added", "invalid"),
    ]
