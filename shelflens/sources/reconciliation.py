"""Column-level reconciliation report for listings tables produced by external tools.

The loader is permissive: missing columns and values that fail to cast become null, and unknown columns are ignored.
A renamed column or a price with a currency symbol would therefore be lost silently. This report surfaces those cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from shelflens.operators.cleaning import union_sources
from shelflens.schemas import TABLE_SCHEMAS
from shelflens.sources.listings import safe_cast, read_file_groups

FINDING_KEYS = ("column_name", "found_type", "wanted_type")
COUNT_COLUMNS = ("row_count", "value_count", "lost_count")
# Strings that single-machine tools write for missing numeric values.
NULL_MARKERS = ("", "nan")


def reconcile_listings(spark: SparkSession, *tables: str) -> DataFrame:
    """Return metrics per ``column_name`` and ``found_type`` in ``tables``, computed in a single scan.

    ``found_type`` is null for columns missing from the files, and ``wanted_type`` for columns the loader ignores. Of
    ``row_count`` rows, ``value_count`` are non-null after loading (or in the source, for ignored columns).
    ``lost_count`` counts values that are nulled or truncated by the cast; ``lost_value`` is the lexicographically
    smallest of them, and ``lost_file`` is its source file.

    Parquet files with matching types are read together, so a column present in only some counts as found in all.
    """
    groups = [group for table in tables for group in read_file_groups(spark, table)]
    scans = [group.select("*", "_metadata.file_path") for group in groups] or [
        spark.range(0).select(F.lit(""))
    ]
    findings = union_sources(
        *(_compute_findings(scan, TABLE_SCHEMAS["listing_archive"]) for scan in scans)
    )
    return (
        findings.where("row_count > 0")
        .groupBy(*FINDING_KEYS)
        .agg(
            *(F.sum(col_name).alias(col_name) for col_name in COUNT_COLUMNS),
            F.min("example").alias("example"),
        )
        .select(*FINDING_KEYS, *COUNT_COLUMNS, "example.*")
    )


def _compute_findings(df: DataFrame, schema: StructType) -> DataFrame:
    """Compute per-column metrics for ``df`` against the target ``schema``.

    The last column must be the source file path. The others are referenced by position, as their names are arbitrary.
    """
    fields = df.schema.fields[:-1]
    source = {
        field.name.lower(): (F.col(str(index)), field.dataType)
        for index, field in enumerate(fields)
    }
    target = {field.name: field.dataType for field in schema}
    missing = (F.lit(None).cast("string"), None)
    metrics = [
        _build_column_metrics(name, *source.get(name, missing), target.get(name))
        for name in {**target, **source}
    ]
    return (
        df.toDF(*map(str, range(len(fields))), "file")
        .agg(F.array(*metrics).alias("all"))
        .select(F.inline("all"))
    )


def _build_column_metrics(
    name: str, value: Column, source_type: DataType | None, target_type: DataType | None
) -> Column:
    text = value.cast("string")
    cast_value = (
        safe_cast(value, source_type or StringType(), target_type)
        if target_type
        else value
    )
    is_lost = cast_value.isNull() & ~F.lower(F.trim(text)).isin(*NULL_MARKERS)
    if target_type == LongType():
        is_lost |= cast_value != value.try_cast("double")
    keys = (
        name,
        *(dtype and dtype.simpleString() for dtype in (source_type, target_type)),
    )
    counts = (F.count("*"), F.count(cast_value), F.count_if(is_lost))
    return F.struct(
        *(
            F.lit(key).cast("string").alias(label)
            for label, key in zip(FINDING_KEYS, keys)
        ),
        *(count.alias(label) for label, count in zip(COUNT_COLUMNS, counts)),
        F.min(
            F.when(
                is_lost,
                F.struct(text.alias("lost_value"), F.col("file").alias("lost_file")),
            )
        ).alias("example"),
    )
