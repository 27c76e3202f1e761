"""Current-state market tables, updated incrementally from newly cleaned runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelflens.operators.cleaning import clean_listings
from shelflens.operators.sketches import estimate_unique_products, product_sketches
from shelflens.schemas import LIST_KEYS, build_schema
from shelflens.sources.versioned import AppendTable, KeyedTable
from shelflens.workspace import materialize

LIST = ("data_source", "category")
LIST_PRODUCT_KEYS = (*LIST, "clean_product_id")
OBSERVATION_COLUMNS = (
    "product_name",
    "price",
    "rating_value",
    "review_count_value",
    "is_prime",
)
LIST_VALUE_COLUMNS = ("run_id", "list_pos", "product_name", "price")


class LatestListings:
    """Each product's latest listing per source and category, with first-seen and last-seen timestamps.

    Merges are idempotent, and the result does not depend on how observations are ordered or batched.
    """

    SCHEMA = build_schema(
        *LIST_PRODUCT_KEYS,
        "run_id",
        "origin",
        "first_seen_at",
        "last_seen_at",
        *OBSERVATION_COLUMNS
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self.SCHEMA, LIST_PRODUCT_KEYS)

    def read(self) -> DataFrame:
        """Return the table as of the last completed merge."""
        return self._table.read()

    def merge_archive(self, archive: DataFrame) -> None:
        """Upsert archived listings, using ``processed_at`` as the observation time."""
        self._merge(archive.fillna({"is_prime": False}), "archive", "processed_at")

    def merge_records(self, raw: DataFrame) -> None:
        """Clean and upsert scraped records, using ``scraped_at`` as the observation time."""
        self._merge(
            clean_listings(raw, ["scraped_at", *OBSERVATION_COLUMNS]),
            "feed",
            "scraped_at",
        )

    def _merge(self, listings: DataFrame, origin: str, timestamp_col: str) -> None:
        # "feed" sorts after "archive", so timestamp ties are broken in favour of the feed record.
        observation = F.struct("last_seen_at", "origin", "run_id", *OBSERVATION_COLUMNS)
        changes = (
            listings.withColumns(
                {"origin": F.lit(origin), "last_seen_at": F.col(timestamp_col)}
            )
            .groupBy(*LIST_PRODUCT_KEYS)
            .agg(
                F.min(timestamp_col).alias("first_seen_at"),
                F.max(observation).alias("latest"),
            )
        )
        if self._table.changes.batches():
            incoming = materialize(changes, "observations")
            existing = self._table.read(keys_of=incoming).select(
                *LIST_PRODUCT_KEYS,
                F.col("first_seen_at").alias("stored_first"),
                observation.alias("stored_latest")
            )
            changes = (
                incoming.join(existing, list(LIST_PRODUCT_KEYS), "left")
                .withColumn("first_seen_at", F.least("first_seen_at", "stored_first"))
                .withColumn("latest", F.greatest("latest", "stored_latest"))
                .where(
                    ~F.equal_null("first_seen_at", "stored_first")
                    | ~F.equal_null("latest", "stored_latest")
                )
            )
        self._table.upsert(changes.select("*", "latest.*"))


def _get_latest_runs(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return the latest run for each list, ordered by ``timestamp_col``."""
    runs = df.groupBy(*LIST_KEYS).agg(F.max(timestamp_col).alias("seen_at"))
    return runs.groupBy(*LIST).agg(
        F.max(F.struct("seen_at", "run_id"))["run_id"].alias("run_id")
    )


class CurrentLists:
    """The latest version of every list. A new run fully replaces the lists it scraped and leaves the rest unchanged."""

    SCHEMA = build_schema(
        *LIST_PRODUCT_KEYS, *LIST_VALUE_COLUMNS, "status", "previous_list_pos"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self.SCHEMA, LIST, unique=False)

    def read(self) -> DataFrame:
        """Return each list's products, with status ``kept`` until it is replaced, then ``stayed`` or ``entered``."""
        return self._table.read().where(F.isnotnull("clean_product_id"))

    def store_archive(self, archive: DataFrame) -> None:
        """Initialize the table with the latest archived version of each list."""
        latest_runs = materialize(
            _get_latest_runs(archive, "processed_at"), "last-runs"
        )
        initial_values = {
            "status": F.lit("kept"),
            "previous_list_pos": F.lit(None).cast("long"),
        }
        self._table.upsert(
            archive.join(latest_runs, list(LIST_KEYS), "left_semi").withColumns(
                initial_values
            )
        )

    def replace_scraped(self, raw: DataFrame) -> None:
        """Replace each list in ``raw`` with the listings from its latest run, unless that run is already stored.

        Each replaced list also gets a marker row with a null product, so versions with no valid listings are recorded.
        """
        existing = self._table.read()
        applied_runs = existing.where(F.isnull("clean_product_id"))
        new_runs = materialize(
            _get_latest_runs(raw, "scraped_at").join(
                applied_runs, list(LIST_KEYS), "left_anti"
            ),
            "last-runs",
        )
        previous_positions = self._table.read(keys_of=new_runs).select(
            *LIST_PRODUCT_KEYS, F.col("list_pos").alias("previous_list_pos")
        )
        new_listings = (
            clean_listings(
                raw.join(new_runs, list(LIST_KEYS), "left_semi"),
                ["product_name", "price"],
            )
            .join(previous_positions, list(LIST_PRODUCT_KEYS), "left")
            .withColumn(
                "status",
                F.when(F.isnull("previous_list_pos"), "entered").otherwise("stayed"),
            )
        )
        self._table.upsert(new_listings.unionByName(new_runs, allowMissingColumns=True))


class ProductCounts:
    """Approximate distinct product counts, updated incrementally without rescanning earlier listings."""

    SCHEMA = build_schema("month", *LIST, "listing_count").add("sketch", BinaryType())

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, self.SCHEMA)

    def add(self, listings: DataFrame) -> None:
        """Append sketches for ``listings``, which must not have been added before."""
        self._table.write(product_sketches(listings), self._table.next_batch())

    def read(self) -> DataFrame:
        """Return the distinct product estimates across all batches."""
        return estimate_unique_products(self._table.read())
