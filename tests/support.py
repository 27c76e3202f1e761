"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from urllib.parse import quote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelflens.schemas import TABLE_SCHEMAS

DEFAULT_TIMESTAMP = datetime(2024, 7, 1, 12)
AUTO_INCREMENT_COLUMNS = (
    "record_id",
    "listing_id",
    "page_id",
    "file_id",
    "nav_pos",
    "list_pos",
)
COLUMN_DEFAULTS = {
    "run_id": 1,
    "data_source": "bestsellers",
    "category": "Books",
    "category_pos": 0,
    "product_name": "Atlas",
    "product_id": "B000000001",
    "clean_product_id": "B000000001",
    "anchor_id": "B000000001",
    "product_url": "https://shop.example/dp/B000000001",
    "url": "/list",
    **dict.fromkeys(
        ("scraped_at", "processed_at", "fetched_at", "landed_at"), DEFAULT_TIMESTAMP
    ),
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table. Omitted IDs and positions auto-increment; omitted required columns get defaults."""
    filled_rows = [
        {**COLUMN_DEFAULTS, **dict.fromkeys(AUTO_INCREMENT_COLUMNS, i), **row}
        for i, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def columns(spark: SparkSession, **values: list) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_landing_files(landing_dir: Path, files: Iterable[Mapping]) -> str:
    """Write ``feed_files`` rows to a landing directory, prefixing file names with the date, run ID and file ID."""
    landing_dir.mkdir(exist_ok=True)
    for file in files:
        name = f"{file['landed_at']:%Y-%m-%d}_{file['run_id']}_{file['file_id']}_{quote(file['file_name'], safe='')}"
        (landing_dir / name).write_bytes(file["file_text"].encode())
    return str(landing_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted(df: DataFrame, *cols: str) -> list:
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in rows_of(df.select(*cols))), key=_sort_key
    )
    return [row[0] for row in rows] if len(cols) == 1 else rows


def _sort_key(values: Iterable) -> list:
    normalized = (
        (
            float(f"{v:.6g}")
            if isinstance(v, float)
            else repr(v) if isinstance(v, list) else v
        )
        for v in values
    )
    return [(value is None, value) for value in normalized]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, in any order and within floating-point tolerance."""
    actual, expected = (
        rows_of(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys(), actual[0].keys() ^ expected[0].keys()
    cols = sorted(
        actual[0], key=lambda c: any(isinstance(row[c], float) for row in actual)
    )
    sorted_sides = (
        sorted(side, key=lambda row: _sort_key(row[c] for c in cols))
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_sides):
        diffs = {
            c: (actual_row[c], expected_row[c])
            for c in cols
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not diffs, f"{diffs} in {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_read(spark: SparkSession, path: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each scan of ``path`` run inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    row_counts = []
    listener_bus.waitUntilEmpty()
    baseline_id = (
        status_store.executionsList().last().executionId()
        if status_store.executionsCount()
        else -1
    )
    yield row_counts
    listener_bus.waitUntilEmpty()
    for execution_id in range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    ):
        values = {
            pair._1(): pair._2()
            for pair in as_list(status_store.executionMetrics(execution_id).toSeq())
        }
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan") and path in node.desc():
                [rows_metric] = (
                    metric
                    for metric in as_list(node.metrics())
                    if metric.name() == "number of output rows"
                )
                row_counts.append(
                    int(values.get(rows_metric.accumulatorId(), "0").replace(",", ""))
                )


def run_in_background(
    request: pytest.FixtureRequest, func: Callable
) -> Iterator[dict[pytest.Item, Future]]:
    """Submit ``func`` to a thread pool with the parameters of each selected test that uses the calling fixture.

    Small Spark jobs are dominated by single-threaded query planning, so running them concurrently saves minutes.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {test: pool.submit(func, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)
