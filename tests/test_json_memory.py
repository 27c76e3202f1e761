"""Tests that worker memory for input text and output rows stays bounded when reading JSON. All data is synthetic."""

import json

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.sources import json_files
from shelflens.sources.landing import LandingZone


def test_scan_json_yields_rows_incrementally_within_block(spark):
    class TrackedRow(tuple):
        alive = 0

        def __del__(self):
            TrackedRow.alive -= 1

    def to_rows(entries):
        for entry in entries:
            TrackedRow.alive += 1
            yield TrackedRow((entry.value, TrackedRow.alive))

    files_df = spark.createDataFrame(
        pa.table({"file_text": [json.dumps(list(range(5500)))]})
    )
    rows = json_files.scan_json(
        files_df, [], 1, to_rows, StructType.fromDDL("value long, alive long")
    ).collect()
    assert [row.value for row in rows] == list(range(5500))
    assert max(row.alive for row in rows) <= 1001


def test_arrow_batch_size_is_bounded_for_large_records(spark, tmp_path, monkeypatch):
    (tmp_path / "long.json").write_text(json.dumps([{"text": "x" * 100_000}] * 300))
    session = spark.newSession()
    original_joined = json_files._joined
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    oversized_count = spark.sparkContext.accumulator(0)

    def track_batch(batch):
        oversized_count.add(int(batch.nbytes > 5_000_000))
        return batch

    monkeypatch.setattr(
        json_files,
        "_joined",
        lambda batches: original_joined(map(track_batch, batches)),
    )
    records_df = json_files.read_json_records(
        LandingZone(session, str(tmp_path)).files(),
        [],
        1,
        StructType.fromDDL("text string"),
    )
    rows = records_df.select(F.col("places")[0], F.length("record.text")).collect()
    assert sorted(map(tuple, rows)) == [(position, 100_000) for position in range(300)]
    assert oversized_count.value == 0
