"""Tests that streaming results match batch results despite late data, duplicates, restarts and batch replay."""

import os
import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelflens.plans import market_sql, products_sql, records_sql
from shelflens.sources.landing import stream_landing
from shelflens.sources.tables import stream_table
from shelflens.sources.versioned import AppendTable
from shelflens.streaming import monitors
from shelflens.streaming.live import STATE_SETTINGS
from shelflens.workspace import get_shared_folder
from tests import by_hand
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    write_landing_files,
    rows_of,
    run_duckdb_query,
    read_table_rows,
    collect_sorted,
)

SECONDS_PER_YEAR = 365 * 24 * 3600


@contextmanager
def stopping_once_the_table_is_written(monkeypatch):
    """Fail a micro-batch after its output is written but before Spark commits it, forcing a replay."""

    def write_then_fail(table, rows, batch, original_write=AppendTable.write):
        original_write(table, rows, batch)
        if "/table" in table.path:
            raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(AppendTable, "write", write_then_fail)
        yield


@pytest.mark.parametrize(
    ("name", "follow", "statement"),
    [
        ("raw_listings", monitors.follow_clean_listings, records_sql.CLEAN_LISTINGS),
        (
            "raw_listings",
            monitors.follow_daily_prices,
            records_sql.DAILY_CATEGORY_PRICES,
        ),
        (
            "reviews",
            monitors.follow_review_sentiment,
            products_sql.REVIEW_SENTIMENT_WITH_TIMESTAMP,
        ),
        (
            "listing_archive",
            monitors.follow_market_concentration,
            market_sql.TIMED_MARKET_CONCENTRATION,
        ),
    ],
    ids=["listings", "daily prices", "sentiment", "concentration"],
)
def test_row_stream_matches_batch_result(
    spark, tmp_path, awkward_dir, monkeypatch, name, follow, statement
):
    rows = read_table_rows(awkward_dir, name)
    input_dir = tmp_path / "arrivals"
    random.Random(2).shuffle(rows)
    input_dir.mkdir()

    def ingest_batch(batch_index):
        path = input_dir / f"{batch_index}.parquet"
        pq.write_table(make_arrow_table(name, rows[batch_index::3]), path)
        os.utime(path, (path.stat().st_mtime - batch_index * SECONDS_PER_YEAR,) * 2)
        return follow(
            stream_table(spark, str(input_dir), name, files_per_batch=1),
            str(tmp_path / "out"),
        ).drain()

    ingest_batch(0)
    with stopping_once_the_table_is_written(monkeypatch):
        ingest_batch(1)
    # Force state recovery from the checkpoint, as would happen on a new executor.
    spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore.stop()
    assert_same_rows(ingest_batch(2), run_duckdb_query(awkward_dir, statement))
    state_suffixes = {
        path.suffix for path in (tmp_path / "out" / "checkpoint" / "state").rglob("*")
    }
    assert ".changelog" in state_suffixes and ".delta" not in state_suffixes
    assert not any(spark.conf.get(setting, None) for setting in STATE_SETTINGS)


def test_corrected_review_fully_retracts_invalid_rating(spark, tmp_path):
    batches = [[(1, "a", "5"), (2, "b", "9" * 20)], [(3, "b", "4")]]
    (tmp_path / "arrivals").mkdir()
    for batch_index, batch in enumerate(batches):
        rows = [
            {"record_id": n, "review_id": key, "review_rating": f"{rating} out of 5"}
            for n, key, rating in batch
        ]
        pq.write_table(
            make_arrow_table("reviews", rows),
            tmp_path / "arrivals" / f"{batch_index}.parquet",
        )
        reviews = stream_table(spark, str(tmp_path / "arrivals"), "reviews")
        sentiment = monitors.follow_review_sentiment(
            reviews, str(tmp_path / "out")
        ).drain()
    assert collect_sorted(
        sentiment, "sentiment_score", "positive_count", "review_count"
    ) == [(4.5, 2, 2)]


def test_file_stream_matches_batch_result(spark, tmp_path, awkward_dir, monkeypatch):
    files = read_table_rows(awkward_dir, "feed_files")
    scratch_before = set(Path(get_shared_folder(spark)).glob("*/*"))

    def ingest_batch(batch_index):
        landing_stream = stream_landing(
            spark, write_landing_files(tmp_path / "landing", files[batch_index::3])
        )
        return monitors.start_feed_ingestion(
            landing_stream, str(tmp_path / "out")
        ).drain()

    ingest_batch(0)
    with stopping_once_the_table_is_written(monkeypatch):
        ingest_batch(1)
    listings = ingest_batch(2)
    expected = by_hand.build_feed_listings(files)
    assert_same_rows(listings.select(*expected[0]), expected)
    assert_same_rows(
        rows_of(monitors.summarize_landing(listings)), by_hand.landing_summary(files)
    )
    assert set(Path(get_shared_folder(spark)).glob("*/*")) == scratch_before
