"""Incrementally update the exploration statistics as whole runs are added, redelivered or deleted.

Every statistic can be computed exactly from value counts, which are additive, so the job stores per-run counts along
with their totals. An update subtracts the affected runs' old counts from the totals and adds their new counts. It
reads no other run's listings and looks up only the stored counts that it replaces.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.jobs.explore import STATISTICS, save_statistics
from shelflens.operators.cleaning import union_sources
from shelflens.operators.statistics import count_measure_values
from shelflens.schemas import build_schema
from shelflens.sources import storage
from shelflens.sources.results import no_rows
from shelflens.sources.versioned import AppendTable, KeyedTable

RUN_KEYS = ("origin", "run_id")
VALUES_SCHEMA = build_schema("measure", "category", "data_source", "is_prime").add(
    "value", "double"
)
COUNTS_SCHEMA = StructType([*VALUES_SCHEMA]).add("weight", "long")
RUN_COUNTS_SCHEMA = StructType([*build_schema(*RUN_KEYS), *COUNTS_SCHEMA])


@dataclass(frozen=True)
class IncrementalExploration:
    """Statistics for all current runs, stored under ``output`` with the state needed for incremental updates.

    Each update creates a revision, with results in ``<output>/revisions/<n>/explore``. The summary is written last and
    commits the revision. The next update overwrites an uncommitted revision, so nothing is double-counted. Runs are
    keyed by both origin and run ID. Concurrent writers are not supported.
    """

    spark: SparkSession
    output: str

    @property
    def _run_counts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/run_counts",
            RUN_COUNTS_SCHEMA,
            RUN_KEYS,
            unique=False,
        )

    @property
    def _totals(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/totals", COUNTS_SCHEMA)

    def revision(self) -> int:
        """Return the latest committed revision number, or 0 if there is none."""
        latest = max(self._totals.batches(), default=1)
        return (
            latest
            if storage.is_complete(self.spark, STATISTICS.path(self._results(latest)))
            else latest - 1
        )

    def summary(self) -> DataFrame:
        """Return the latest revision's summary, matching `explore.explore`. Empty before the first revision."""
        return STATISTICS.load(self.spark, self._results(self.revision()))

    def deliver(self, listings: DataFrame, origin: str = "") -> DataFrame:
        """Upsert the runs in the clean ``listings``, fully replacing their stored counts, and return the new summary."""
        return self._apply(
            count_measure_values(listings, by=["run_id"]).withColumn(
                "origin", F.lit(origin)
            )
        )

    def withdraw(self, runs: DataFrame, origin: str = "") -> DataFrame:
        """Remove each ``run_id`` from the statistics, and return the new summary. Unknown runs are ignored."""
        tombstones = (
            runs.select("run_id")
            .distinct()
            .withColumns({"origin": F.lit(origin), "weight": F.lit(0)})
        )
        return self._apply(tombstones)

    def _apply(self, counts: DataFrame) -> DataFrame:
        previous = self.revision()
        revision = previous + 1
        self._run_counts.upsert(
            union_sources(no_rows(self.spark, RUN_COUNTS_SCHEMA), counts), revision
        )
        new_counts = self._run_counts.changes.scan([revision])
        old_counts = self._run_counts.read(
            before=revision, keys_of=new_counts.select(*RUN_KEYS).distinct()
        )
        parts = (
            self._totals.scan([previous] if previous else []),
            new_counts,
            old_counts.withColumn("weight", -F.col("weight")),
        )
        totals = (
            union_sources(*parts)
            .groupBy(*VALUES_SCHEMA.names)
            .agg(F.sum("weight").alias("weight"))
        )
        self._totals.write(totals.where("weight > 0"), revision)
        save_statistics(
            self._totals.scan([revision]).drop("batch"), self._results(revision)
        )
        return self.summary()

    def _results(self, revision: int) -> str:
        return f"{self.output}/revisions/{revision}"
