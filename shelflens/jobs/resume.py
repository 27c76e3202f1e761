"""Incremental batch cleaning of a landing folder, processing each file exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.jobs.clean import FEED_LISTINGS_SCHEMA, build_feed_listings
from shelflens.schemas import build_schema
from shelflens.sources.feeds import (
    NOT_AN_OBJECT_ERROR,
    ParsedFeeds,
    is_feed,
    parsed_feeds,
)
from shelflens.sources.landing import LandingZone
from shelflens.sources.versioned import AppendTable
from shelflens.workspace import materialize

LEDGER_SCHEMA = build_schema(
    "file_id", "run_id", "file_name", "status", "record_count", "listing_count"
)


def _build_ledger_entries(
    files: DataFrame, feeds: ParsedFeeds, listings: DataFrame
) -> DataFrame:
    parsed_rows = feeds.rows.where(~F.col("problem").eqNullSafe(NOT_AN_OBJECT_ERROR))
    status = (
        F.when(~is_feed(), "ignored")
        .when(F.isnull("record_count"), "rejected")
        .otherwise("cleaned")
    )
    return (
        files.join(
            parsed_rows.groupBy("file_id").agg(F.count("n_keys").alias("record_count")),
            "file_id",
            "left",
        )
        .join(
            listings.groupBy("file_id").agg(F.count("*").alias("listing_count")),
            "file_id",
            "left",
        )
        .withColumn("status", status)
        .fillna(0, ["record_count", "listing_count"])
    )


@dataclass(frozen=True)
class IncrementalCleaning:
    """Maintains cleaned listings in ``<output>/listings`` and each processed file's status in ``<output>/ledger``.

    A run writes its listings first and its ledger entries last, under the same batch number. Listings become visible
    only once their ledger batch is committed, so an interrupted run has no effect and the next run retries its files.
    """

    spark: SparkSession
    output: str

    @property
    def _ledger(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/ledger", LEDGER_SCHEMA)

    @property
    def _listings(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/listings", FEED_LISTINGS_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return one row per file with its status (``cleaned``, ``rejected`` or ``ignored``) and row counts."""
        return self._ledger.read()

    def listings(self) -> DataFrame:
        """Return the listings of all files recorded in the ledger."""
        return self._listings.scan(self._ledger.batches()).drop("batch")

    def run(self, folder: str) -> None:
        """Clean the files in the landing folder that are not yet in the ledger. No other file is opened."""
        new_files = materialize(
            LandingZone(self.spark, folder)
            .files()
            .join(self.ledger(), "file_id", "left_anti"),
            "new-files",
        )
        if new_files.isEmpty():
            return
        batch_id = self._ledger.next_batch()
        with parsed_feeds(
            new_files, f"{self.output}/problems/batch={batch_id}"
        ) as feeds:
            self._listings.write(build_feed_listings(feeds), batch_id)
            self._ledger.write(
                _build_ledger_entries(
                    new_files, feeds, self._listings.scan([batch_id])
                ),
                batch_id,
            )
