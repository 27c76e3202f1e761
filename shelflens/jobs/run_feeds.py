"""Publish complete runs as JSON Lines feeds under ``<output>/feeds`` for downstream consumers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelflens.operators.cleaning import union_sources
from shelflens.schemas import DATASETS_BY_TABLE, FEED_ORDER, TABLE_SCHEMAS
from shelflens.sources.documents import serialize_entries, cross_join_datasets
from shelflens.sources.feed_lines import (
    parse_feed_lines,
    read_feed_lines,
    read_replaced_lines,
    write_feed_lines,
)
from shelflens.sources.publications import Publications

DATASETS = tuple(
    dataset for datasets in DATASETS_BY_TABLE.values() for dataset in datasets
)
RECORD_KEYS = ("dataset", "run_id", "record_id")


def publish_run_feeds(tables: Mapping[str, DataFrame], output: str) -> None:
    """Publish every run found in ``tables``: any of ``raw_listings``, ``product_details`` and ``reviews``.

    Each run is fully overwritten, which removes any dataset it no longer contains. Other runs are unaffected. Readers
    see the previous version unless and until the job succeeds. Repeated deliveries are deduplicated.
    """
    entries = union_sources(
        *(_entries(table, records) for table, records in tables.items())
    )
    write_feed_lines(
        entries,
        f"{output}/feeds",
        cross_join_datasets(entries.select("run_id").distinct(), DATASETS),
    )


def read_run_feeds(
    spark: SparkSession,
    output: str,
    version: int | None = None,
    runs: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Read the three tables at ``version`` (default: latest), with ``dataset``, ``feed_key`` and ``feed_pos`` columns.

    If ``runs`` is given, only its ``run_id`` values are read.
    """
    return _parse_tables(read_feed_lines(spark, f"{output}/feeds", version, runs))


def get_feed_versions(spark: SparkSession, output: str) -> Publications:
    """Return the version history of the published feeds, for listing versions or rolling back."""
    return Publications(spark, f"{output}/feeds")


def diff_run_feeds(
    spark: SparkSession, output: str, since: int, until: int | None = None
) -> DataFrame:
    """Return the record-level changes from version ``since`` to version ``until`` (default: latest).

    Each row has a ``change`` of added, removed or changed, and changed records list their ``changed_fields``. Null and
    empty values are distinct, and reordering records within a feed key is not a change. Only replaced datasets are
    parsed, and field hashes are shuffled instead of the values.
    """
    old_hashes, new_hashes = (
        union_sources(
            *(
                _hash_records(table, records, side)
                for table, records in _parse_tables(lines).items()
            )
        )
        for side, lines in zip(
            ("old", "new"), read_replaced_lines(spark, f"{output}/feeds", since, until)
        )
    )
    dataset = F.col("dataset")
    field_names = (
        F.when(dataset.isin(*datasets), F.lit(TABLE_SCHEMAS[table].names))
        for table, datasets in DATASETS_BY_TABLE.items()
    )
    changed_fields = F.filter(
        F.coalesce(*field_names), lambda _, i: F.col("old")[i] != F.col("new")[i]
    )
    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    diff_df = old_hashes.join(new_hashes, [*RECORD_KEYS], "full").where(
        "old IS DISTINCT FROM new"
    )
    return diff_df.select(
        *RECORD_KEYS, change.alias("change"), changed_fields.alias("changed_fields")
    )


def _parse_tables(lines: DataFrame) -> dict[str, DataFrame]:
    return {
        table: parse_feed_lines(
            lines.where(F.col("dataset").isin(*datasets)), TABLE_SCHEMAS[table]
        )
        for table, datasets in DATASETS_BY_TABLE.items()
    }


def _hash_records(table: str, records: DataFrame, output_column: str) -> DataFrame:
    """Hash each field. Spark's hash skips nulls, even in arrays, so include a null flag and hash arrays as JSON."""
    hashes = (
        F.xxhash64(
            F.isnull(field.name),
            (
                F.to_json(field.name)
                if isinstance(field.dataType, ArrayType)
                else field.name
            ),
        )
        for field in TABLE_SCHEMAS[table]
    )
    return records.select(*RECORD_KEYS, F.array(*hashes).alias(output_column))


def _entries(table: str, records: DataFrame) -> DataFrame:
    """Serialize listings and reviews in page order. Product details have no page order, so they sort by scrape time."""
    scraped_at_micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "scraped_at"
    )
    dataset, product_column, order_by = {
        "raw_listings": (F.col("data_source"), None, FEED_ORDER),
        "product_details": (table, None, (scraped_at_micros, "record_id")),
        "reviews": (table, "product_id", FEED_ORDER),
    }[table]
    return serialize_entries(
        records, dataset, TABLE_SCHEMAS[table].names, product_column, order_by
    )
