"""Materialize intermediate tables in the cluster's shared directory."""

import tempfile
import uuid
from collections.abc import Mapping
from contextlib import AbstractContextManager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelflens.session import is_local
from shelflens.sources.storage import new_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shelflens-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return Path(_get_local_temp_dir().name).as_uri()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/shelflens/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager for a shared scratch directory that is deleted on exit, for jobs that run repeatedly."""
    return new_folder(spark, f"{get_shared_folder(spark)}/shelflens/{label}-")


def store(
    df: DataFrame, path: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    The result is computed once and survives executor loss. Spark also gets accurate size statistics, so a join
    broadcasts it only if it is under the broadcast threshold, and otherwise shuffles it and splits skewed keys.
    """
    return store(df, make_scratch_path(df.sparkSession, label))
