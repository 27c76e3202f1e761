"""Tests that document writers buffer a bounded number of records and runs per task. All records are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from shelflens.sources import documents


@pytest.fixture
def one_task(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def write_with_memory_tracking(df, output_dir, monkeypatch, exceeds_limit):
    """Write documents and return them by run ID, with how often a worker's text or fragments exceeded the limit."""
    original_fragment_texts = documents._fragment_texts
    violations = df.sparkSession.sparkContext.accumulator(0)

    def tracked_fragment_texts(batches, fragments):
        for text in original_fragment_texts(batches, fragments):
            violations.add(int(exceeds_limit(text, fragments)))
            yield text

    monkeypatch.setattr(documents, "_fragment_texts", tracked_fragment_texts)
    entries_df = documents.serialize_entries(df, "trends", ["id", "text"], order=["id"])
    documents.write_documents(entries_df, str(output_dir), entries_df)
    return {
        int(path.parent.name): json.loads(path.read_text())
        for path in output_dir.rglob("trends.json")
    }, violations.value


def test_large_records_are_written_in_bounded_chunks(one_task, tmp_path, monkeypatch):
    df = one_task.range(150).withColumns(
        {
            "run_id": F.lit(1).cast("long"),
            "category": F.lit("toys"),
            "text": F.repeat(F.lit("x"), 100_000),
        }
    )
    actual, violations = write_with_memory_tracking(
        df, tmp_path, monkeypatch, lambda text, _: len(text) > 5_000_000
    )
    assert actual == {
        1: {"toys": [{"id": i, "text": "x" * 100_000} for i in range(150)]}
    }
    assert violations == 0


def test_worker_releases_runs_from_previous_batches(one_task, tmp_path, monkeypatch):
    one_task.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    df = one_task.range(180).selectExpr(
        "id", "id DIV 9 AS run_id", "string(id DIV 3) AS category", "'é' AS text"
    )
    actual, violations = write_with_memory_tracking(
        df, tmp_path, monkeypatch, lambda _, fragments: len(fragments) > 4
    )
    categories = [
        (str(key), [{"id": 3 * key + pos, "text": "é"} for pos in range(3)])
        for key in range(60)
    ]
    assert {run_id: list(document.items()) for run_id, document in actual.items()} == {
        run_id: categories[3 * run_id : 3 * run_id + 3] for run_id in range(20)
    }
    assert violations == 0
