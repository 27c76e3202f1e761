"""Read and write the clean listings table.

A table is identified by its path without an extension: ``<table>.parquet`` is the primary copy, ``<table>.csv`` the
combined export and ``<table>_by_source.csv`` the export partitioned by source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from shelflens.operators.cleaning import union_sources
from shelflens.schemas import TABLE_SCHEMAS, build_schema
from shelflens.session import run_concurrently
from shelflens.sources import storage
from shelflens.sources.mixed_files import read_csv_groups, parquet_groups

# RFC 4180 quoting. An explicit line separator preserves carriage returns inside names.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With the default null marker, Spark also reads quoted empty strings as null. This marker uses Unicode noncharacters.
UNUSED_NULL_MARKER = "\ufdd0\ufdd1"
# Multiline CSV files aren't splittable (one task reads each file), so cap their size.
ROWS_PER_CSV_FILE = 500_000


def get_listings_path(output_dir: str) -> str:
    """Return the path of the clean listings table within a job's output folder."""
    return f"{output_dir}/clean/listings"


def write_listings_parquet(listings: DataFrame, table: str) -> DataFrame:
    """Overwrite the table's Parquet copy, partitioned by source, and read it back."""
    path = f"{table}.parquet"
    storage.overwrite_writer(listings).partitionBy("data_source").parquet(path)
    return (
        listings.sparkSession.read.schema(listings.schema)
        .parquet(path)
        .select(*listings.columns)
    )


def write_listings_csv(listings: DataFrame, table: str) -> None:
    """Overwrite the table's combined and per-source CSV exports. Both include all columns."""
    options = {**CSV_OPTIONS, "maxRecordsPerFile": ROWS_PER_CSV_FILE}
    combined_writer = storage.overwrite_writer(listings).options(**options)
    by_source_writer = storage.overwrite_writer(
        listings.withColumn("source", F.col("data_source"))
    ).options(**options)
    run_concurrently(
        listings.sparkSession,
        lambda: combined_writer.csv(f"{table}.csv"),
        lambda: by_source_writer.partitionBy("source").csv(f"{table}_by_source.csv"),
    )


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` from ``source_type`` to ``target_type``, returning null for NaN or values that can't be cast."""
    if target_type == DoubleType():
        return F.nanvl(value.try_cast(target_type), F.lit(None).cast(target_type))
    if target_type == LongType() and source_type != target_type:
        number = value.try_cast("double")
        cast_via_double = F.when(number < 2.0**63, number).try_cast(target_type)
        return F.when(
            value.rlike(r"^-?[0-9]+$"), value.try_cast(target_type)
        ).otherwise(cast_via_double)
    return value.try_cast(target_type)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, tolerating output from single-machine tools.

    NaN values and missing columns become null. Counts may be floats, and timestamps and booleans may be strings.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in schema.names
        if name not in source_types
    }
    return df.withColumns(missing_cols).select(
        *(
            safe_cast(
                F.col(field.name),
                source_types.get(field.name, StringType()),
                field.dataType,
            ).alias(field.name)
            for field in schema
        )
    )


def _read_csv_as_strings(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read all columns as strings, since schema inference would strip leading zeros from all-digit ids."""
    options = {
        **CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": UNUSED_NULL_MARKER,
        "mode": "FAILFAST",
    }
    return read_csv_groups(spark, path, options, TABLE_SCHEMAS["listing_archive"].names)


def _union_file_groups(
    spark: SparkSession, groups: Sequence[DataFrame], schema: StructType
) -> DataFrame:
    return union_sources(
        *(
            conform_to_schema(group, schema)
            for group in groups or [spark.range(0).limit(0)]
        )
    )


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns in the CSV files at ``path`` and cast them to their declared types."""
    groups = _read_csv_as_strings(spark, path)
    return _union_file_groups(
        spark,
        groups,
        build_schema(
            *dict.fromkeys(name.lower() for group in groups for name in group.columns)
        ),
    )


def read_listings(spark: SparkSession, table: str) -> DataFrame:
    """Read the columns used by the analyses from the table's Parquet copy, falling back to its CSV export.

    Files may differ in columns, column order, types and line endings; columns are matched by name as described in
    `conform_to_schema`. A file in the wrong format raises `mixed_files.UnreadableFileError` with its path.
    """
    return _union_file_groups(
        spark, read_file_groups(spark, table), TABLE_SCHEMAS["listing_archive"]
    )


def read_file_groups(spark: SparkSession, table: str) -> list[DataFrame]:
    """Return the DataFrames that `read_listings` unions, each with the original schema of its files."""
    for path, read_groups in (
        (f"{table}.parquet", parquet_groups),
        (f"{table}.csv", _read_csv_as_strings),
    ):
        if storage.is_readable(spark, path):
            return read_groups(spark, path)
    raise FileNotFoundError(
        f"No clean listings at {table}.parquet or {table}.csv. Run the cleaning job first."
    )
