"""Tests that worker memory for input pages and extracted results stays bounded. All pages are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelflens.extraction.fallback import extract_with_fallback
from shelflens.extraction.pages import extraction_failures
from shelflens.extraction.spec import read_pages
from shelflens.jobs import analysis, clean, collect
from shelflens.plans import pages as page_plans
from shelflens.sources.tables import read_table
from tests.support import write_tables

PAGE_BYTES, PAGES = 100_000, 300
MAX_BATCH_BYTES = 5_000_000


class MeasurementComplete(Exception):
    """Raised to stop a job early once its maximum Arrow batch size has been measured."""


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    pages = [{"page_type": "bestsellers", "html": "x" * PAGE_BYTES}] * PAGES
    return write_tables(tmp_path_factory.mktemp("large-pages"), {"stored_pages": pages})


@pytest.fixture
def pages(spark, large_dir):
    return read_table(spark, large_dir, "stored_pages").withColumn(
        "origin", F.lit("stored_pages")
    )


@pytest.fixture
def largest_batch(spark, pages, monkeypatch):
    """Return a function that measures the largest Arrow batch, in bytes, at the point a job writes its parsed pages."""
    writer_cls = type(pages.write)
    original_parquet = type(pages.write).parquet

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def measure_or_write(self, path, *args, **options):
        if "parsed-pages" in path:
            raise MeasurementComplete(
                pages.mapInArrow(get_batch_sizes, "size long")
                .agg(F.max("size"))
                .first()[0]
            )
        return original_parquet(self, path, *args, **options)

    def measure_job(job, *args):
        with pytest.raises(MeasurementComplete) as exc_info:
            job(*args)
        return exc_info.value.args[0]

    monkeypatch.setattr(writer_cls, "parquet", measure_or_write)
    return measure_job


def test_read_pages_yields_results_incrementally(pages):
    class TrackedResult(list):
        alive = 0

        def __del__(self):
            TrackedResult.alive -= 1

    def parse_page(_):
        TrackedResult.alive += 1
        return TrackedResult([[[str(TrackedResult.alive)]]])

    rows = read_pages(
        pages, {"bestsellers": parse_page}, "page_type", ["page_id"]
    ).collect()
    assert sorted(row.page_id for row in rows) == list(range(PAGES))
    assert max(int(row.found[0][0][0]) for row in rows) <= 11


def test_collect_competition_records_limits_batch_size(spark, large_dir, largest_batch):
    assert (
        largest_batch(page_plans.collect_competition_records, spark, large_dir)
        < MAX_BATCH_BYTES
    )


def test_extract_with_fallback_limits_batch_size(pages, largest_batch):
    assert largest_batch(extract_with_fallback, pages) < MAX_BATCH_BYTES


def test_collect_and_analyze_limits_batch_size(pages, largest_batch, tmp_path):
    assert (
        largest_batch(analysis.collect_and_analyze, pages, str(tmp_path))
        < MAX_BATCH_BYTES
    )


def test_clean_redesigned_pages_limits_batch_size(pages, largest_batch, tmp_path):
    assert (
        largest_batch(clean.clean_redesigned_pages, pages, str(tmp_path))
        < MAX_BATCH_BYTES
    )


def test_collect_run_snapshot_limits_batch_size_and_restores_config(
    spark, pages, largest_batch, tmp_path
):
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert (
        largest_batch(collect.collect_run_snapshot, pages, str(tmp_path))
        < MAX_BATCH_BYTES
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_clean_pages_limits_batch_size(pages, largest_batch, tmp_path):
    assert largest_batch(clean.clean_pages, pages, str(tmp_path)) < MAX_BATCH_BYTES


def test_extraction_failures_limits_batch_size(pages, largest_batch):
    assert largest_batch(extraction_failures, pages) < MAX_BATCH_BYTES
