"""Atomically publish the files of multiple runs using a two-phase commit.

A publication first stages all its files in its own directory, ``<folder>/publication=<id>``, which is not yet visible
to readers. It then appends one batch to the catalog in ``<folder>/_catalog``, mapping each of its runs and datasets to
its ID. The batch is committed once its success marker exists, so nothing relies on renames, which are not atomic on
object stores.

Published files are immutable. A reader that has loaded the catalog therefore sees a consistent snapshot of each run,
regardless of later publications. Each catalog batch creates a *version* of the folder, numbered from 1. Any version
can be read later, and a rollback only appends a batch. A folder supports only one publisher at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.schemas import build_schema
from shelflens.sources import storage
from shelflens.sources.results import no_rows
from shelflens.sources.tables import get_file_stream_options
from shelflens.sources.versioned import KeyedTable
from shelflens.workspace import materialize

PUBLICATION_PREFIX = "publication="
DATASET_KEYS = ("run_id", "dataset")
CATALOG_SCHEMA = build_schema(*DATASET_KEYS, "publication")
CATALOG_FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Publications:
    """A versioned folder of publications, read as of ``version`` (the latest by default)."""

    spark: SparkSession
    folder: str
    version: int | None = None

    @property
    def _catalog(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/_catalog", CATALOG_SCHEMA, DATASET_KEYS
        )

    def exist(self) -> bool:
        """Return whether a publication has ever been started in this folder."""
        return storage.exists(self.spark, self._catalog.path)

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return self._catalog.changes.next_batch()

    def at(self, version: int | None = None) -> "Publications":
        """Return a view pinned to ``version`` (the latest by default). Version 0 is empty."""
        latest = self.latest_version()
        if version is not None and not 0 <= version <= latest:
            raise FileNotFoundError(
                f"{self.folder} has no version {version}; its latest is {latest}."
            )
        return replace(self, version=latest if version is None else version)

    @contextmanager
    def publishing(self, datasets_df: DataFrame) -> Iterator[str]:
        """Yield a staging directory and commit it on exit, replacing each (run_id, dataset) in ``datasets_df``.

        If the block raises, the directory is deleted. If the process crashes, it is orphaned and never read.
        """
        storage.make_folder(self.spark, self._catalog.changes.path)
        prefix = f"{self.folder}/{PUBLICATION_PREFIX}"
        with storage.new_folder(self.spark, prefix, keep=True) as staging_dir:
            yield staging_dir
        publication = F.lit(staging_dir.removeprefix(prefix))
        self._catalog.upsert(
            datasets_df.select(*DATASET_KEYS)
            .distinct()
            .withColumn("publication", publication)
        )

    def roll_back(self, version: int, runs: DataFrame | None = None) -> None:
        """Commit a new version that restores all runs, or each ``run_id`` in ``runs``, to ``version``.

        Datasets absent from that version are unpublished. No files are copied or deleted, so a rollback is reversible.
        """
        diff_df = self.at(version).differences(self.at())
        self._catalog.upsert(
            diff_df
            if runs is None
            else diff_df.join(runs.select("run_id"), "run_id", "left_semi")
        )

    def current(self) -> DataFrame:
        """Return the ``publication`` for each run and dataset, as a snapshot unaffected by later commits."""
        return self._catalog.read(before=self.version).dropna(subset="publication")

    def differences(self, other: "Publications") -> DataFrame:
        """Return the catalog entries that differ from ``other``, with this version's ``publication``, if any."""
        joined = self.current().join(
            other.current().withColumnRenamed("publication", "other"),
            [*DATASET_KEYS],
            "full",
        )
        return joined.where("publication IS DISTINCT FROM other").drop("other")

    def history(self) -> DataFrame:
        """Count the affected runs and the published and unpublished datasets for each ``version`` with changes."""
        changes = self._catalog.changes
        by_version = changes.scan(changes.batches(stop=self.version)).groupBy(
            (F.col("batch") + 1).alias("version")
        )
        return by_version.agg(
            F.count_distinct("run_id").alias("run_count"),
            F.count("publication").alias("set_count"),
            F.count_if(F.isnull("publication")).alias("withdrawn_count"),
        )

    def first_editions(self) -> DataFrame:
        """Stream the first publication of each run and dataset."""
        changes = self._catalog.changes
        reader = self.spark.readStream.schema(changes.schema).options(
            **get_file_stream_options(CATALOG_FILES_PER_BATCH)
        )
        return (
            reader.parquet(changes.path)
            .dropna(subset="publication")
            .dropDuplicates(list(DATASET_KEYS))
        )

    def holdings(self, unlike: "Publications | None" = None) -> DataFrame:
        """Return the `current` datasets, excluding those unchanged from the ``unlike`` version, if given."""
        return (
            self.current()
            if unlike is None
            else self.differences(unlike).dropna(subset="publication")
        )

    def lines(self, *partition_cols: str, wanted: DataFrame | None = None) -> DataFrame:
        """Read each text ``line`` of all `holdings`, or only the ``wanted`` ones, with Spark's native listing and scan.

        The publications must be partitioned by ``partition_cols``, which must be catalog columns.
        """
        join_keys = ["publication", *partition_cols]
        wanted = self.holdings() if wanted is None else wanted
        current_df = materialize(
            wanted.select(*join_keys).distinct(), "current-publications"
        )
        publication_ids = (
            current_df.select("publication")
            .distinct()
            .toArrow()["publication"]
            .to_pylist()
        )
        schema = build_schema("line", *join_keys)
        if not publication_ids:
            return no_rows(self.spark, schema).drop("publication")
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        with storage.batched_listing(self.spark):
            lines_df = reader.text(
                [
                    f"{self.folder}/{PUBLICATION_PREFIX}{pub_id}"
                    for pub_id in publication_ids
                ]
            )
        return lines_df.join(current_df, join_keys, "left_semi").drop("publication")
