"""Test that incremental statistics match a full recomputation and updates read only the affected runs."""

import pytest

from shelflens import cli
from shelflens.jobs import explore
from shelflens.jobs.refresh import IncrementalExploration
from shelflens.plans.stages_sql import EXPLORE_LISTINGS
from shelflens.sources.tables import read_archive
from tests.support import (
    assert_same_rows,
    columns,
    rows_read,
    run_duckdb_query,
    read_table_rows,
    table,
    write_tables,
)


def test_run_upserts_and_deletes_match_full_recompute_after_interruption(
    spark, tmp_path, awkward_dir, monkeypatch
):
    def recompute_summary(listings):
        return run_duckdb_query(
            write_tables(tmp_path, {"listing_archive": listings}), EXPLORE_LISTINGS
        )

    def interrupt(*_):
        raise InterruptedError

    output_dir = str(tmp_path / "out")
    archive = read_table_rows(awkward_dir, "listing_archive")
    job = IncrementalExploration(spark, f"{output_dir}/exploration")
    assert job.revision() == 0 and job.summary().isEmpty()
    cli.main(["refresh", output_dir, "--deliver", f"{awkward_dir}/listing_archive"])

    outliers = [{"run_id": 1, "category": "Yachts", "price": 1e9}]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(explore, "eda_summary", interrupt)
        job.deliver(table(spark, "listing_archive", [*outliers, {"run_id": 2}]))
    assert_same_rows(job.summary(), recompute_summary(archive))

    unchanged_rows = [row for row in archive if row["run_id"] != 1]
    for _ in range(2):
        assert_same_rows(
            job.deliver(table(spark, "listing_archive", outliers)),
            recompute_summary(unchanged_rows + outliers),
        )
    assert_same_rows(
        job.withdraw(columns(spark, run_id=[1]), "another origin"),
        recompute_summary(unchanged_rows + outliers),
    )
    restarted_job = IncrementalExploration(spark.newSession(), job.output)
    assert_same_rows(
        restarted_job.withdraw(columns(restarted_job.spark, run_id=[1, 999])),
        recompute_summary(unchanged_rows),
    )
    assert job.revision() == 5


def test_incremental_update_skips_archive_and_most_run_counts(
    spark, tmp_path, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    job = IncrementalExploration(session, str(tmp_path))
    job.deliver(read_archive(session, sample_dir))
    run_id = read_table_rows(sample_dir, "listing_archive")[0]["run_id"]
    first_batch_path = f"{tmp_path}/run_counts/changes/batch=1"
    with rows_read(session, sample_dir) as listing_rows_read, rows_read(
        session, first_batch_path
    ) as batch_rows_read:
        job.deliver(table(session, "listing_archive", [{"run_id": run_id}]))
    assert (
        listing_rows_read == []
        and 0
        < sum(batch_rows_read)
        < session.read.parquet(first_batch_path).count() / 2
    )
