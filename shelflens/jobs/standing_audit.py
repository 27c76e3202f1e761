"""Incremental audit of a very large landing folder, reading only the files that changed.

Each audit result is stored with the version of its file. A refresh joins the folder listing to the stored results and
parses only new or rewritten files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.operators.cleaning import union_sources
from shelflens.sources.audit import FILE_ID_COLUMNS, profile_json_feeds
from shelflens.sources.landing import LandingZone
from shelflens.sources.results import no_rows
from shelflens.sources.versioned import KeyedTable
from shelflens.workspace import materialize

HISTORY_COLUMNS = ("location", "version", "change", "previous_status")
AUDIT_RESULT_SCHEMA = (
    "file_id long, run_id long, file_name string, status string, shape string, key_count long, top_keys array<string>, "
    "first_list_length long, item_count long, location string, version string, change string, previous_status string"
)


@dataclass(frozen=True)
class IncrementalAudit:
    """Maintains the `profile_json_feeds` results for one landing folder in ``<output>/audit``.

    Refreshes are atomic, so the next refresh catches up after an interrupted one. They must not run concurrently.
    """

    spark: SparkSession
    output: str

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/audit",
            StructType.fromDDL(AUDIT_RESULT_SCHEMA),
            ["location"],
        )

    def verdicts(self) -> DataFrame:
        """Return the profile of each file present at the last refresh, with its ``location`` and latest ``change``."""
        return self._table.read().where(F.col("change") != "removed")

    def refresh(self, folder: str) -> DataFrame:
        """Upsert the audit results of changed files and return those rows.

        ``change`` is ``added``, ``rewritten`` or ``removed``, and ``previous_status`` shows whether a file became
        invalid or was fixed. Unchanged files are not opened.
        """
        changes = materialize(
            self._changes(LandingZone(self.spark, folder).versioned_files()),
            "changed-files",
        )
        if changes.isEmpty():
            return no_rows(self.spark, self._table.schema)
        is_removed = F.col("change") == "removed"
        batch_id = self._table.changes.next_batch()
        profiles = profile_json_feeds(changes.where(~is_removed), HISTORY_COLUMNS)
        self._table.upsert(union_sources(profiles, changes.where(is_removed)), batch_id)
        return self._table.changes.scan([batch_id]).select(*self._table.schema.names)

    def _changes(self, files: DataFrame) -> DataFrame:
        previous_df = self.verdicts().select(
            "location", F.struct(*FILE_ID_COLUMNS, "version", "status").alias("before")
        )
        change = (
            F.when(F.isnull("before"), "added")
            .when(F.isnull("version"), "removed")
            .otherwise("rewritten")
        )
        return (
            files.withColumn("location", F.col("file_uri"))
            .join(previous_df, "location", "full")
            .where(~F.col("version").eqNullSafe(F.col("before.version")))
            .withColumns({"change": change, "previous_status": F.col("before.status")})
            .select(
                *(
                    F.coalesce(name, f"before.{name}").alias(name)
                    for name in FILE_ID_COLUMNS
                ),
                *HISTORY_COLUMNS,
                "file_uri",
            )
        )
