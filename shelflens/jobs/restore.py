"""Restore flat tables from combined documents: nested JSON files that each hold all of a collector's datasets.

Documents have the structure ``{dataset: {key: [record]}}`` and may have other top-level entries, such as a timestamp.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelflens.schemas import DATASETS_BY_TABLE, TABLE_SCHEMAS, build_schema
from shelflens.session import run_concurrently
from shelflens.sources import storage
from shelflens.sources.json_files import LARGE_ROWS, read_json_records
from shelflens.workspace import scratch_folder

log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ("file_id", "file_name", "landing_date")
RECORD_NESTING_PATH = "{{[{"
# Union of the columns of all three tables. JSON has no timestamp type, so timestamps are read as strings.
UNIFIED_RECORD_SCHEMA = build_schema(
    *dict.fromkeys(
        name for table in DATASETS_BY_TABLE for name in TABLE_SCHEMAS[table].names
    ),
    as_text=("scraped_at",),
)


def restore_tables(files: DataFrame, output: str) -> dict[str, DataFrame]:
    """Overwrite ``raw_listings``, ``product_details`` and ``reviews`` in the data folder ``output``, and return them.

    In addition to the table's columns, each row has lineage columns (the source file, ``dataset``, ``feed_key`` and
    ``array_index``) and the record's key count, ``n_keys``. Records are never dropped or truncated because of document
    or value size. Entries that aren't datasets are ignored. Files that aren't valid JSON are skipped entirely, logged,
    and listed in ``<output>/skipped.json``.
    """
    spark = files.sparkSession
    with scratch_folder(spark, "combined-documents") as scratch_dir:
        entries = read_json_records(
            files, DOCUMENT_COLUMNS, 3, UNIFIED_RECORD_SCHEMA, scratch_dir
        )
        write_tasks = (
            partial(_write_table, entries, table, output) for table in DATASETS_BY_TABLE
        )
        *tables, _ = run_concurrently(
            spark,
            *write_tasks,
            lambda: _log_skipped_files(entries, f"{output}/skipped.json"),
        )
    return dict(zip(DATASETS_BY_TABLE, tables))


def _write_table(entries: DataFrame, table: str, output: str) -> DataFrame:
    dataset = F.get("keys", 0)
    path = f"{output}/{table}.parquet"
    records = entries.where(
        (F.col("shape") == RECORD_NESTING_PATH)
        & dataset.isin(*DATASETS_BY_TABLE[table])
    ).select(
        *(
            F.col("record")[field.name].try_cast(field.dataType).alias(field.name)
            for field in TABLE_SCHEMAS[table]
        ),
        *DOCUMENT_COLUMNS,
        dataset.alias("dataset"),
        F.get("keys", 1).alias("feed_key"),
        F.get("places", 2).alias("array_index"),
        "n_keys",
    )
    storage.overwrite_writer(records).options(**LARGE_ROWS).parquet(path)
    return entries.sparkSession.read.schema(records.schema).parquet(path)


def _log_skipped_files(entries: DataFrame, path: str) -> None:
    observation = Observation()
    skipped_files = entries.where(F.isnull("shape")).select(*DOCUMENT_COLUMNS)
    storage.overwrite_writer(
        skipped_files.observe(observation, F.count("*").alias("files"))
    ).json(path)
    if count := observation.get.get("files"):
        log.warning(
            "Skipped %d files that aren't valid JSON; they are listed in %s",
            count,
            path,
        )
