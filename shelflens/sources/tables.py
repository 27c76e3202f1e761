"""Readers for the input tables, each stored as a Parquet file or directory in a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelflens.schemas import TABLE_SCHEMAS

ARCHIVE_TABLE = "listing_archive"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables."""
    return [read_table(spark, data_dir, name) for name in names]


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived listings of previously cleaned runs."""
    return read_table(spark, data_dir, ARCHIVE_TABLE)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of table ``name``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**get_file_stream_options(files_per_batch))
        .parquet(folder)
    )


def get_file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options that include old files. By default Spark skips those a week older than the newest."""
    return {
        "maxFilesPerTrigger": str(files_per_batch),
        "maxFileAge": "36500d",
        "recursiveFileLookup": "true",
    }


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores before costly per-row work. Skip the shuffle if it has enough partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
