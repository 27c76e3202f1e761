"""The landing zone, where collection runs deliver their JSON files.

Jobs work from a *manifest*: a DataFrame with each file's ``file_id``, ``run_id``, ``file_name``, ``landing_date`` and
``file_uri``. It can be filtered and joined like any other, and only the remaining files are opened. These layouts are
supported at any depth:

* ``<run id>/bestsellers.json``: one folder per run. Other files default to run 0.
* ``<yyyy-mm-dd>_<run id>_<file id>_<name>``: for producers that assign their own ids and dates. The name is
  percent-decoded.

In the first layout, the file id is a hash of the relative path, and the date is the modification date, populated when
the file is read. Files in a `publications.Publications` folder come from its catalog instead of a directory listing.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelflens.functions.text import (
    ColumnOrName,
    column,
    extract_first_group,
    null_if_empty,
    percent_decode,
)
from shelflens.session import (
    LISTING_PARALLELISM_KEY,
    get_shuffle_parallelism,
    load_with_isolated_settings,
)
from shelflens.sources import storage
from shelflens.sources.publications import PUBLICATION_PREFIX, Publications
from shelflens.sources.tables import get_file_stream_options
from shelflens.workspace import materialize

FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"
FILE_URI = "_metadata.file_path"
STAMPED_NAME = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})_(-?[0-9]+)_(-?[0-9]+)_([^/]*)$"
RUN_FOLDER = r"/(?:run_id=)?(-?[0-9]+)/[^/]+$"
FILES_PER_PAGE = 100_000
WAVES_PER_PAGE = 2


class LandingZone:
    """The files in a landing folder. Producers must move a file in only after it is fully written."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def files(self) -> DataFrame:
        """Return a materialized manifest of the current files, including empty ones, without opening them."""
        publications = Publications(self._spark, self._folder)
        if publications.exist():
            uris = _get_document_uris(publications.current(), self._folder)
        else:
            uris = storage.list_file_uris(self._spark, self._folder)
        return materialize(build_manifest(uris, self._folder), "manifest")

    def versioned_files(self) -> DataFrame:
        """Return `files` with a ``version`` derived from file size and modification time, without opening any file.

        The version is an empty string for zero-byte files and for published files, which are immutable.
        """
        files = self.files()
        if Publications(self._spark, self._folder).exist():
            return files.withColumn("version", F.lit(""))
        version = F.concat_ws(" ", "length", F.unix_millis("modificationTime")).alias(
            "version"
        )
        file_listing = storage.list_files(self._spark, self._folder).select(
            file_key(FILE_URI), version
        )
        versions = materialize(
            file_listing.coalesce(
                WAVES_PER_PAGE * get_shuffle_parallelism(self._spark)
            ),
            "file-versions",
        )
        return (
            files.select("*", file_key())
            .join(versions, "file", "left")
            .drop("file")
            .fillna({"version": ""})
        )


def stream_landing(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_PAGE
) -> DataFrame:
    """Stream the manifest of a landing folder. Each file is emitted once, when it first arrives or is published."""
    publications = Publications(spark, folder)
    if publications.exist():
        return build_manifest(
            _get_document_uris(publications.first_editions(), folder), folder
        )

    def stream_file_uris(session: SparkSession) -> DataFrame:
        reader = session.readStream.format("binaryFile").schema(FILE_COLUMNS)
        return reader.load(folder, **get_file_stream_options(files_per_batch)).select(
            F.col(FILE_URI).alias("file_uri")
        )

    # Without these limits, Spark launches one listing task per file in a batch, plus one scan task per 32 files.
    task_limits = dict.fromkeys(
        (LISTING_PARALLELISM_KEY, "spark.sql.files.maxPartitionNum"),
        storage.get_listing_parallelism(spark),
    )
    return build_manifest(
        load_with_isolated_settings(spark, task_limits, stream_file_uris), folder
    )


def build_manifest(uris: DataFrame, folder: str) -> DataFrame:
    """Build a manifest from percent-encoded ``file_uri`` values under ``folder``, e.g. from a storage inventory."""
    uri = _normalize_uri("file_uri")
    depth = storage.depth(uris.sparkSession, folder)
    root_pattern = (
        f"{storage.uri_prefix_pattern(depth)}/(?:{PUBLICATION_PREFIX}[^/]*/)?"
    )
    date, run_id, file_id, name = (
        F.regexp_extract(uri, STAMPED_NAME, group) for group in (1, 2, 3, 4)
    )
    path_hash = F.xxhash64(percent_decode(F.regexp_replace(uri, root_pattern, "")))
    escaped_name = F.when(uri.rlike(STAMPED_NAME), percent_decode(name)).otherwise(
        F.substring_index(uri, "/", -1)
    )
    return uris.select(
        F.coalesce(null_if_empty(file_id).try_cast("long"), path_hash).alias("file_id"),
        F.zeroifnull(
            F.coalesce(
                null_if_empty(run_id), extract_first_group(uri, RUN_FOLDER)
            ).try_cast("long")
        ).alias("run_id"),
        percent_decode(escaped_name).alias("file_name"),
        null_if_empty(date).try_cast("date").alias("landing_date"),
        uri.alias("file_uri"),
    )


def file_key(uri: ColumnOrName = "file_uri") -> Column:
    """Return a compact join key for a file, independent of producer-assigned ids and URI encoding."""
    return F.xxhash64(percent_decode(column(uri))).alias("file")


def read_file_chunks(
    files: DataFrame, keep: Sequence[str], piece_end: str
) -> Iterator[DataFrame]:
    """Read a manifest's files as binary chunks, yielding one or more pages of up to `FILES_PER_PAGE` files.

    Each row holds a chunk (``piece``) ending in the ``piece_end`` delimiter, which may be appended to a file's last
    chunk even if the file lacks it. Rows also carry the ``file`` key, the file ``size``, the ``start`` of the split and
    the manifest's ``keep`` columns. The chunks of a split are consecutive within one task. Spark's readers take paths
    rather than DataFrames, so paths are collected to the driver one page at a time.
    """
    spark = files.sparkSession
    file_listing = files.select("file_uri", *keep)
    pages = batched(file_listing.toLocalIterator(), FILES_PER_PAGE)
    for page in chain([next(pages, ())], pages):
        entries = pa.Table.from_pylist(
            [file.asDict() for file in page], to_arrow_schema(file_listing.schema)
        )
        manifest = spark.createDataFrame(entries, file_listing.schema).select(
            file_key(), *keep
        )
        chunks = _read_chunks(spark, [file.file_uri for file in page], piece_end).join(
            F.broadcast(manifest), "file"
        )
        if "landing_date" in keep:
            chunks = chunks.withColumn(
                "landing_date", F.coalesce("landing_date", "changed_on")
            )
        yield chunks.drop("changed_on")


def _read_chunks(spark: SparkSession, uris: Sequence[str], piece_end: str) -> DataFrame:
    """Read files as raw byte chunks. Files that the text reader would try to decompress are read as a single chunk."""
    splittable = [
        storage.literal_path(uri)
        for uri in uris
        if not re.search(storage.COMPRESSED_NAME, uri)
    ]
    unsplittable = [
        storage.literal_path(uri)
        for uri in uris
        if re.search(storage.COMPRESSED_NAME, uri)
    ]
    with storage.batched_listing(spark):
        lines = spark.read.text(splittable, lineSep=piece_end)
        contents = spark.read.format("binaryFile").load(unsplittable)
    metadata_cols = (
        file_key(FILE_URI),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("start"),
        F.to_date("_metadata.file_modification_time").alias("changed_on"),
    )
    chunks = lines.select(
        *metadata_cols,
        F.concat("value", F.lit(piece_end)).cast("binary").alias("piece"),
    )
    # Coalesce because Spark launches one task per 32 files, however small they are.
    return chunks.union(contents.select(*metadata_cols, "content")).coalesce(
        WAVES_PER_PAGE * get_shuffle_parallelism(spark)
    )


def _get_document_uris(catalog: DataFrame, folder: str) -> DataFrame:
    prefix = F.lit(
        f"{storage.get_qualified_uri(catalog.sparkSession, folder)}/{PUBLICATION_PREFIX}"
    )
    uri = F.format_string("%s%s/%d/%s.json", prefix, "publication", "run_id", "dataset")
    return catalog.select(uri.alias("file_uri"))


def _normalize_uri(uri: ColumnOrName) -> Column:
    """Remove an empty authority from a URI to match the format reported by Spark's file scans."""
    return F.regexp_replace(uri, "^([^:/]+):///", "$1:/")
