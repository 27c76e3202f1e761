"""Path helpers built on the session's Hadoop file systems, so they support every URI scheme that Spark does."""

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelflens.session import LISTING_PARALLELISM_KEY, overridden

SUCCESS_MARKER = "_SUCCESS"
GLOB_CHARACTER = re.compile(r"[\[\]{}*?\\]")
NAMES_PER_TASK = 5000
# File extensions that Spark's text readers treat as compressed.
COMPRESSED_NAME = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_readable(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is not the partial output of an interrupted write.

    A success marker is not required, because external tools don't write one.
    """
    return exists(spark, path) and not exists(spark, f"{path}/_temporary")


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of segments in the absolute form of ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def uri_prefix_pattern(num_segments: int) -> str:
    """Build a regex matching a URI's scheme, authority and first ``num_segments`` path segments."""
    return rf"^[^:/]*:(?://[^/]*)?+(?:/[^/]++){{{num_segments}}}"


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the decoded form of `get_qualified_uri`, which is how Spark expects paths."""
    return unquote(get_qualified_uri(spark, path))


def literal_path(uri: str) -> str:
    """Decode ``uri`` and escape its glob characters so that Spark's readers match exactly that file."""
    return GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a scan of all non-hidden files at or under ``path``. Subdirectories are listed in parallel."""
    with batched_listing(spark):
        return spark.read.format("binaryFile").load(path, recursiveFileLookup=True)


def list_file_uris(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_uri`` of each file in `list_files`, with up to `NAMES_PER_TASK` rows per partition.

    The scan skips zero-byte files, so the URIs are taken from its file index instead, without leaving the JVM.
    """
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        list_files(spark, path)._jdf.inputFiles()
    )
    java_uris = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(uris)
    uri_rdd = spark._jsc.parallelize(
        java_uris, len(java_uris) // NAMES_PER_TASK + 1
    ).rdd()
    uri_dataset = spark._jsparkSession.createDataset(
        uri_rdd, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("file_uri")


@contextmanager
def new_folder(spark: SparkSession, prefix: str, keep: bool = False) -> Iterator[str]:
    """Create a directory at ``prefix`` plus a random ID, yield its path and delete it on exit.

    If ``keep`` is true, it is deleted only if the block raises.
    """
    folder = f"{prefix}{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    with ExitStack() as cleanup:
        cleanup.callback(file_system.delete, hadoop_path, True)
        yield folder
        if keep:
            cleanup.pop_all()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return when the last write to ``folder`` completed, in epoch milliseconds, or None if it didn't complete."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return (
        file_system.getFileStatus(marker).getModificationTime()
        if file_system.exists(marker)
        else None
    )


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all existing output and adds a success marker, regardless of cluster defaults."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def get_listing_parallelism(spark: SparkSession) -> int:
    """Return the maximum number of file listing tasks, independent of the number of paths."""
    return min(
        int(spark.conf.get(LISTING_PARALLELISM_KEY)),
        2 * spark.sparkContext.defaultParallelism,
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing at a few tasks per core. By default Spark starts one task per directory."""
    return overridden(spark, {LISTING_PARALLELISM_KEY: get_listing_parallelism(spark)})
