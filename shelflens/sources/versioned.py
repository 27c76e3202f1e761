"""Parquet tables written in numbered batches, so that an interrupted job never leaves a partial update.

Each batch is a plain Parquet directory that is committed once Spark writes its success marker. Rewriting a batch
overwrites it, which makes retries idempotent. A table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelflens.operators.ranking import last_row_per_group
from shelflens.sources import storage
from shelflens.sources.results import no_rows

BATCH_PREFIX = "batch="
KEY_BUCKETS = 1 << 16
# Use small row groups with a Bloom filter on key_part so that key lookups can skip row groups.
PARQUET_OPTIONS = {
    "parquet.block.size": 1 << 23,
    "parquet.bloom.filter.enabled#key_part": True,
    "parquet.bloom.filter.expected.ndv#key_part": KEY_BUCKETS // 8,
}


@dataclass(frozen=True)
class AppendTable:
    """A table consisting of all committed batches in ``<path>/batch=<n>``."""

    spark: SparkSession
    path: str
    schema: StructType

    def batches(self, start: int = 0, stop: int | None = None) -> list[int]:
        """Return the committed batch IDs in ``[start, stop)``. Only the last batch written can be incomplete."""
        names = (
            name
            for name in storage.children(self.spark, self.path)
            if name.startswith(BATCH_PREFIX)
        )
        batch_ids = sorted(int(name.removeprefix(BATCH_PREFIX)) for name in names)
        if batch_ids and not storage.is_complete(
            self.spark, self._folder(batch_ids[-1])
        ):
            batch_ids.pop()
        return [n for n in batch_ids if n >= start and (stop is None or n < stop)]

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as batch ``batch``, overwriting any previous attempt."""
        writer = storage.overwrite_writer(df.select(*self.schema.names))
        writer.options(**PARQUET_OPTIONS).parquet(self._folder(batch))

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batch_ids:
            return no_rows(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batch_ids))
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.scan(self.batches()).drop("batch")

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{BATCH_PREFIX}{batch}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each batch supersedes earlier rows with the same keys.

    An upsert writes only the changed rows. A full snapshot is written every ``snapshot_every`` batches, and readers
    start from there; older directories are then no longer read and may be expired.

    Rows are clustered by ``key_part``, a hash bucket of their key, so key lookups read only the Parquet row groups
    that contain the matching buckets.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    unique: bool = True
    snapshot_every: int = 25

    @property
    def changes(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.path}/changes",
            StructType([*self.schema]).add("key_part", "integer"),
        )

    @property
    def snapshots(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/snapshots", self.changes.schema)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``df`` by key. If keys aren't ``unique``, all rows for a key are replaced together."""
        batch = (
            max(self.changes.next_batch(), self.snapshots.next_batch())
            if batch is None
            else batch
        )
        if (
            batch
            and batch % self.snapshot_every == 0
            and not self.snapshots.batches(batch - 1, batch)
        ):
            self.snapshots.write(self._clustered(self.read(before=batch)), batch - 1)
        self.changes.write(self._clustered(df), batch)

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or the state prior to batch ``before``.

        If given, ``keys_of`` restricts the result to its keys and should already be materialized.
        """
        keys = list(self.keys)
        snapshot_ids = self.snapshots.batches(stop=before)[-1:]
        change_ids = self.changes.batches(
            snapshot_ids[0] + 1 if snapshot_ids else 0, before
        )
        df = self.snapshots.scan(snapshot_ids).unionByName(
            self.changes.scan(change_ids)
        )
        if keys_of is not None and snapshot_ids + change_ids:
            buckets = keys_of.agg(
                F.array_join(F.collect_set(self._key_part()).cast("array<string>"), ",")
            ).first()[0]
            df = df.where(f"key_part IN ({buckets or 'NULL'})").join(
                keys_of.select(*keys), keys, "left_semi"
            )
        if len(snapshot_ids) + len(change_ids) > 1:
            if self.unique:
                df = last_row_per_group(df, keys, ["batch"])
            else:
                df = df.join(
                    df.groupBy(*keys).agg(F.max("batch").alias("batch")),
                    [*keys, "batch"],
                    "left_semi",
                )
        return df.select(*self.schema.names)

    def _key_part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(KEY_BUCKETS)).cast("int")

    def _clustered(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("key_part", self._key_part())
        return hashed_df.hint("rebalance", "key_part").sortWithinPartitions("key_part")
