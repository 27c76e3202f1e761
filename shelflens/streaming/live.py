"""Tables maintained incrementally by streaming queries.

Each micro-batch is written under its batch ID, so a replay after a restart overwrites it without losing or duplicating
rows. A job's checkpoint is stored in its output directory, because the two are only valid together.

No watermarks are used: arbitrarily late records are still processed, so the state holds a small row for every key ever
seen. State is therefore stored in RocksDB on the executors' disks, with a memory limit shared by all stores on an
executor. Each batch uploads only a changelog, and on failover an executor replays the changelogs on top of the last
snapshot. Settings already configured on the session take precedence.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflens.operators.cleaning import union_sources
from shelflens.session import overridden
from shelflens.sources.storage import batched_listing
from shelflens.sources.versioned import KeyedTable

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming ``query`` and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    output: str,
    on_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Run ``on_batch`` every ``interval``, such as ``"5 minutes"``; if None, process the available data and stop."""
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    # A query copies the session config at startup, so the overrides are only needed during this call.
    settings = {
        name: spark.conf.get(name, default) for name, default in STATE_SETTINGS.items()
    }
    with overridden(spark, settings), batched_listing(spark):
        return triggered_writer.foreachBatch(on_batch).start()


def start_upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], output: str, interval: str | None
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregation into ``<output>/table`` on each micro-batch."""
    table = KeyedTable(agg_df.sparkSession, f"{output}/table", agg_df.schema, keys)
    return LiveTable(start(agg_df, output, table.upsert, interval), table.read)


def start_rollup_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    sums: Mapping[str, Column],
    latest: str,
    summarize: Callable[[DataFrame], DataFrame],
    output: str,
    interval: str | None,
) -> LiveTable:
    """Incrementally roll up a streaming aggregation, since Spark can't chain aggregations in update mode.

    The ``sums`` and the maximum of ``latest`` are maintained per combination of the ``by`` columns. The first of those
    is the group key, and ``summarize`` reduces each group's totals to one row in ``<output>/table``. Each batch
    retracts the previous contributions of its changed rows and adds the new ones, so the unchanged rows of a hot group
    aren't re-aggregated.
    """
    spark, group_keys = agg_df.sparkSession, by[:1]

    def compute_contributions(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *by, latest, *((sign * expr).alias(name) for name, expr in sums.items())
        )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*by).agg(
            F.max(latest).alias(latest), *(F.sum(name).alias(name) for name in sums)
        )

    template_df = aggregate_totals(compute_contributions(agg_df, 1))
    details = KeyedTable(spark, f"{output}/details", agg_df.schema, keys)
    totals = KeyedTable(
        spark, f"{output}/totals", template_df.schema, group_keys, unique=len(by) == 1
    )
    table = KeyedTable(
        spark, f"{output}/table", summarize(template_df).schema, group_keys
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        details.upsert(batch_df, batch_id)
        changed_df = details.changes.scan([batch_id])
        contributions_df = union_sources(
            totals.read(
                before=batch_id, keys_of=changed_df.select(*group_keys).distinct()
            ),
            compute_contributions(
                details.read(before=batch_id, keys_of=changed_df), -1
            ),
            compute_contributions(changed_df, 1),
        )
        totals.upsert(aggregate_totals(contributions_df), batch_id)
        table.upsert(summarize(totals.changes.scan([batch_id])), batch_id)

    return LiveTable(start(agg_df, output, apply_batch, interval), table.read)
