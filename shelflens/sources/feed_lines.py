"""Read and write datasets as splittable JSON Lines: one record per line, with its key and position within that key.

Files are stored in ``<folder>/publication=<id>/dataset=<name>/run_id=<id>``; see `shelflens.sources.publications`.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.operators.ranking import (
    ROWS_PER_TASK,
    distinct_split_by_group_size,
    add_row_numbers,
)
from shelflens.schemas import build_schema
from shelflens.session import get_shuffle_parallelism
from shelflens.sources.files import resolve_folder_if_accessible
from shelflens.sources.line_files import (
    list_line_files,
    read_line_files,
    write_line_files,
)
from shelflens.sources.publications import Publications
from shelflens.sources.results import JSON_OPTIONS, no_rows
from shelflens.workspace import materialize

PARTITIONS = ("dataset", "run_id")
# Spark's built-in file scan holds the whole file listing on the driver, so limit how many folders it is used for.
FOLDERS_PER_SCAN = 1000
# By default Spark's JSON parser rejects strings over 20 million characters, which an inline image can exceed.
STRICT_READING = {**JSON_OPTIONS, "mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def write_feed_lines(
    entries: DataFrame,
    folder: str,
    run_datasets: DataFrame,
    max_rows: int = ROWS_PER_TASK,
) -> None:
    """Atomically publish ``entries`` (see `documents.serialize_entries`) as the new version of ``run_datasets``.

    Entries are deduplicated. Each line gets a ``feed_key``, ``<category>[_<product>]``, and a zero-based ``feed_pos``
    within that key, and lines are written in that order. A run's dataset of up to ``max_rows`` rows is shuffled once
    and written to one file. Larger ones are numbered and written across multiple tasks.
    """
    spark = entries.sparkSession
    key_cols = ["run_id", "dataset", "feed_key"]
    keyed_df = entries.withColumn(
        "feed_key", F.concat_ws("_", "category", "product_id")
    )
    prefix_json = F.to_json(
        F.struct("feed_key", (F.col("number") - 1).alias("feed_pos"))
    )
    line = F.concat(
        F.left(prefix_json, F.length(prefix_json) - 1),
        F.lit(","),
        F.substr("record", F.lit(2)),
    ).alias("line")
    small_groups, large_groups = distinct_split_by_group_size(
        keyed_df, key_cols[:2], ["feed_key", "position"], max_rows
    )
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy("position"))
    lines = small_groups.withColumn("number", row_number).select(
        *key_cols, "number", line
    )
    with Publications(spark, folder).publishing(run_datasets) as staging_path:
        if staging_dir := resolve_folder_if_accessible(spark, staging_path):
            write_line_files(lines, staging_dir, PARTITIONS)
        else:
            _write_partitioned(lines, staging_path)
        if large_groups is not None:
            numbered_df = add_row_numbers(
                materialize(large_groups, "entries"),
                key_cols,
                ["position"],
                "number",
                max_rows,
            )
            materialized_df = materialize(
                numbered_df.select(*key_cols, "number", line), "feed-lines"
            )
            num_partitions = max(
                get_shuffle_parallelism(spark), materialized_df.count() // max_rows
            )
            _write_partitioned(
                materialized_df.repartitionByRange(num_partitions, *key_cols, "number"),
                staging_path,
            )


def read_feed_lines(
    spark: SparkSession,
    folder: str,
    version: int | None = None,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Read each ``line`` with its ``dataset`` and ``run_id``, as of ``version`` (the latest by default).

    Filters on ``dataset`` prune files. If ``runs`` is given, only the files for its ``run_id`` values are read.
    """
    snapshot = Publications(spark, folder).at(version)
    manifest = snapshot.holdings()
    return _scan_dataset_lines(
        snapshot,
        (
            manifest
            if runs is None
            else manifest.join(runs.select("run_id"), "run_id", "left_semi")
        ),
    )


def read_replaced_lines(
    spark: SparkSession, folder: str, since: int, until: int | None
) -> tuple[DataFrame, DataFrame]:
    """Read two versions like `read_feed_lines`, limited to the run datasets that were replaced between them."""
    earlier, later = (
        Publications(spark, folder).at(version) for version in (since, until)
    )
    return _scan_dataset_lines(
        earlier, earlier.holdings(unlike=later)
    ), _scan_dataset_lines(later, later.holdings(unlike=earlier))


def parse_feed_lines(lines: DataFrame, record_schema: StructType) -> DataFrame:
    """Parse lines into ``dataset``, ``feed_key``, ``feed_pos`` and the record's columns. Fails on a malformed line."""
    schema = StructType(
        [*StructType.fromDDL("feed_key string, feed_pos long"), *record_schema]
    )
    parsed_df = lines.select(
        *PARTITIONS,
        F.explode(F.array(F.from_json("line", schema, STRICT_READING))).alias("parsed"),
    )
    return parsed_df.select(
        "dataset",
        *(name if name in PARTITIONS else f"parsed.{name}" for name in schema.names),
    )


def _write_partitioned(lines: DataFrame, path: str) -> None:
    sorted_df = lines.sortWithinPartitions(*PARTITIONS, "feed_key", "number").select(
        *PARTITIONS, "line"
    )
    sorted_df.write.mode("append").partitionBy(*PARTITIONS).text(
        path, compression="none"
    )


def _scan_dataset_lines(published: Publications, wanted: DataFrame) -> DataFrame:
    """Scan each dataset separately with a literal ``dataset`` column, so Spark can prune scans a filter excludes."""
    folder = resolve_folder_if_accessible(published.spark, published.folder)
    if folder is None or published.current().count() <= FOLDERS_PER_SCAN:
        return published.lines(*PARTITIONS, wanted=wanted)
    files = list_line_files(wanted.select("publication", *PARTITIONS).dropna(), folder)
    scans = (
        read_line_files(
            files.where(F.col("dataset") == dataset), folder, ["run_id"], total_bytes
        ).withColumn("dataset", F.lit(dataset))
        for dataset, total_bytes in files.groupBy("dataset").sum("size").collect()
    )
    return reduce(
        DataFrame.unionByName,
        scans,
        no_rows(published.spark, build_schema(*PARTITIONS, "line")),
    )
