"""Spark session creation, scoped configuration and job execution helpers."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from threading import RLock
from types import ModuleType

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
BYTES_PER_BATCH = 1 << 22
_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("shelflens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for conf_key in (SHUFFLE_PARTITIONS_KEY, LISTING_PARALLELISM_KEY):
        if is_local(spark) and spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to use the whole cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings. Overrides from other threads block until the context exits."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches sent to Python workers at about `BYTES_PER_BATCH`, regardless of row width."""
    return overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BYTES_PER_BATCH}
    )


def load_with_isolated_settings(
    spark: SparkSession,
    settings: Mapping[str, object],
    load: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Load a file source with ``settings`` pinned for its lifetime, and return it as a DataFrame of ``spark``.

    A streaming source rereads its session's config on every micro-batch, so ``load`` runs in a copy of the session.
    """
    isolated_session = spark.newSession()
    view_name = f"source_{uuid.uuid4().hex}"
    for name, value in {**spark.conf.getAll, **settings}.items():
        # Spark rejects static, application-level settings on a session.
        with suppress(AnalysisException):
            isolated_session.conf.set(name, value)
    load(isolated_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that short stages don't leave the cluster idle.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(*modules: ModuleType) -> None:
    """Pickle ``modules`` by value with the tasks that use them, so executors don't need the package installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
