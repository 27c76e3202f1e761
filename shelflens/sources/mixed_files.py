"""Read folders whose files differ in columns, column order, types or line endings.

Spark infers a folder's schema from one file, then reads the others by position or fails on them. This module uses each
file's footer or header to form groups that a single scan can read correctly. Footers and headers are read on the
executors, through the session's file systems. Callers conform each group to a schema and union the groups by name.
"""

import csv
import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from functools import partial
from itertools import batched
from math import ceil
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.functions.text import extract_first_group, percent_decode
from shelflens.schemas import build_schema
from shelflens.session import run_concurrently, register_pickle_by_value
from shelflens.sources import storage
from shelflens.sources.storage import COMPRESSED_NAME

SPARK_ERRORS = (Py4JJavaError, PySparkException)
PARTS_PER_SPLIT = 16
PART_NUMBER_PATTERN = re.compile(r"/part-[0-9]+")
PARTITION_VALUE_PATTERN = re.compile(r"=[^/]*")
PARTITION_NAME_PATTERN = re.compile(r"(?:^|/)([^/=]+)=")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UnreadableFileError(OSError):
    """Raised when a file doesn't match its table's format."""


def parquet_groups(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read the Parquet files under ``path``, one DataFrame per group with matching partition columns and types.

    Within a group, a column is null for files that lack it. Footer schemas are merged in parallel, and files are split
    up and retried only when the merge fails, so a table with a uniform schema needs just one pass over its footers.
    """
    depth = storage.depth(spark, path)
    files_by_layout = defaultdict(list)
    # File names from one write differ only in their task number, so ignoring it sorts files with one schema together.
    for uri in sorted(
        storage.list_files(spark, path).inputFiles(),
        key=partial(PART_NUMBER_PATTERN.sub, ""),
    ):
        subpath = _get_subfolder_path(uri, depth)
        files_by_layout[
            PARTITION_VALUE_PATTERN.sub("=", subpath) if "=" in subpath else ""
        ].append(storage.literal_path(uri))
    scans = []
    for subpath, files in files_by_layout.items():
        options = {
            "mergeSchema": True,
            **({"basePath": path} if subpath else {"recursiveFileLookup": True}),
        }
        if len(files_by_layout) == 1:
            with suppress(*SPARK_ERRORS):
                return [spark.read.options(**options).parquet(path)]
        files_by_schema = defaultdict(list)
        for schema, paths in _group_by_mergeable_schema(spark, files, options):
            files_by_schema[schema] += paths
        with storage.batched_listing(spark):
            scans += [
                spark.read.schema(schema).options(**options).parquet(*paths)
                for schema, paths in files_by_schema.items()
            ]
    return scans


def read_csv_groups(
    spark: SparkSession,
    path: str,
    options: Mapping[str, str],
    known_cols: Sequence[str],
) -> list[DataFrame]:
    """Read the CSV files under ``path`` as strings, one DataFrame per group with the same header and line ending.

    Line endings may be LF, CR or CRLF, and files may be compressed. If a file lacks one of ``known_cols``, the value
    comes from a ``<column>=<value>`` partition folder between ``path`` and the file, if there is one.

    A file whose first line contains none of ``known_cols`` is rejected, unless that is its only line.
    """
    options = {**options, "recursiveFileLookup": True}
    depth = storage.depth(spark, path)
    scans = []
    groups = (
        _read_headers(spark, path)
        .groupBy("header", "line_end")
        .agg(F.collect_list("file_path"))
    )
    for header, line_sep, uris in sorted(groups.collect()):
        files, header_cols = list(map(storage.literal_path, uris)), _parse_column_names(
            header
        )
        if set(known_cols).isdisjoint(header_cols):
            raise UnreadableFileError(
                f"Can't read {min(files)}: its first line isn't a header of known columns."
            )
        # Setting the line separator explicitly, instead of auto-detecting it, preserves line breaks inside values.
        reader = (
            spark.read.schema(build_schema(*header_cols, as_text=header_cols))
            .options(**options)
            .option("lineSep", line_sep)
        )
        partition_cols = {
            name.lower()
            for uri in uris
            for name in PARTITION_NAME_PATTERN.findall(_get_subfolder_path(uri, depth))
        }
        partition_values = {
            name: _extract_partition_value(name, depth)
            for name in known_cols
            if name in partition_cols - set(header_cols)
        }
        with storage.batched_listing(spark):
            scans.append(reader.csv(files).withColumns(partition_values))
    return scans


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path``, ``header`` and ``line_end`` of each text file with more than one line."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).where(
        "_metadata.file_block_start = 0"
    )
    lines = lines.select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.col("value").cast("binary").alias("line"),
    )
    line = F.make_valid_utf8(F.col("line").cast("string"))
    line_sep = (
        F.when(line.rlike(r"\r[^\r]"), "\r")
        .when(line.endswith("\r"), "\r\n")
        .otherwise("\n")
    )
    # A compressed file can be smaller than its first line.
    is_single_line = (F.col("file_size") - F.length("line")).between(0, 1) & ~F.col(
        "file_path"
    ).rlike(COMPRESSED_NAME)
    return (
        lines.mapInArrow(_extract_first_lines, lines.schema)
        .where(~is_single_line | (line_sep == "\r"))
        .select(
            "file_path",
            F.substring_index(line, "\r", 1).alias("header"),
            line_sep.alias("line_end"),
        )
    )


def _get_subfolder_path(uri: str, depth: int) -> str:
    """Return a file's parent path without its first ``depth`` segments."""
    return "/".join(urlsplit(uri).path.split("/")[1 + depth : -1])


def _extract_partition_value(name: str, depth: int) -> Column:
    """Extract a partition value from the file path. It is percent-encoded twice: by the writer and again in the URI."""
    pattern = (
        rf"(?i){storage.uri_prefix_pattern(depth)}(?:/.*)?/{re.escape(name)}=([^/]*)/"
    )
    escaped = extract_first_group("_metadata.file_path", pattern)
    return F.nullif(percent_decode(percent_decode(escaped)), F.lit(NULL_PARTITION))


def _group_by_mergeable_schema(
    spark: SparkSession, files: Sequence[str], options: Mapping
) -> list[tuple[StructType, Sequence[str]]]:
    try:
        return [(spark.read.options(**options).parquet(*files).schema, files)]
    except SPARK_ERRORS as error:
        if len(files) == 1:
            raise UnreadableFileError(f"Can't read {files[0]} as Parquet.") from error
    subsets = batched(files, ceil(len(files) / PARTS_PER_SPLIT))
    results = run_concurrently(
        spark,
        *(
            partial(_group_by_mergeable_schema, spark, subset, options)
            for subset in subsets
        ),
    )
    return [group for groups in results for group in groups]


def _parse_column_names(header: str) -> tuple[str, ...]:
    """Parse a header into lowercase column names, replacing empty or duplicate names with ``_c<index>``."""
    names = [name.strip() for name in next(csv.reader(header.lower().split("\r")))]
    return tuple(
        name if name and name not in names[:index] else f"_c{index}"
        for index, name in enumerate(names)
    )


def _extract_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_file = None
    for batch in filter(len, batches):
        files = batch["file_path"]
        run_starts = [0, *pc.run_end_encode(files).run_ends.to_pylist()[:-1]]
        yield batch.take(run_starts).slice(int(files[0].as_py() == last_file))
        last_file = files[-1].as_py()


register_pickle_by_value(sys.modules[__name__])
