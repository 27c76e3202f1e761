"""Ranking and row numbering within groups, with handling for skewed groups that are too large for one task."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.text import ColumnOrName
from shelflens.session import get_shuffle_parallelism
from shelflens.workspace import materialize

ROWS_PER_TASK = 200_000


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int | None,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit of up to 1,000 to each input partition before the shuffle, so a skewed group shuffles at most
    ``n`` rows per partition. If ``n`` is None, all rows are kept and numbered by `add_row_numbers`.
    """
    if n is None:
        return add_row_numbers(df, by, order_by, rank_col)
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).where(F.col(rank_col) <= n)


def first_row_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, by, order_by, 1, "_place").drop("_place")


def last_row_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group."""
    return first_row_per_group(df, by, [F.desc(name) for name in order_by])


def top_rankings(
    candidates: Mapping[str, DataFrame], tie_breakers: Sequence[str], n: int
) -> DataFrame:
    """Union the top ``n`` rows by ``score`` from each named DataFrame, adding ``ranking`` and ``place`` columns."""
    order_by = [F.desc_nulls_last("score"), *tie_breakers]
    top_dfs = [
        df.orderBy(*order_by).limit(n).withColumn("ranking", F.lit(name))
        for name, df in candidates.items()
    ]
    rank = F.row_number().over(Window.partitionBy("ranking").orderBy(*order_by))
    return (
        reduce(DataFrame.unionByName, top_dfs).withColumn("place", rank).drop("score")
    )


def distinct_split_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    max_rows: int = ROWS_PER_TASK,
) -> tuple[DataFrame, DataFrame | None]:
    """Deduplicate rows and split them into groups that fit in one task and oversized groups (None if there are none).

    A group that fits is shuffled only once: it lands in a single partition, where sorting by ``order_by`` also makes
    duplicates adjacent. Oversized groups are returned unsorted and are partially deduplicated before their shuffle.
    """
    group_sizes = materialize(df.groupBy(*by).count(), "group-sizes")
    total_rows, max_group_size = (
        group_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    regular_df, oversized_df = df, None
    if max_group_size > max_rows:
        oversized_keys = materialize(
            group_sizes.where(F.col("count") > max_rows).select(*by), "oversized-groups"
        )
        regular_df = df.join(oversized_keys, list(by), "left_anti")
        oversized_df = df.join(oversized_keys, list(by), "left_semi").distinct()
    partitioned_df = regular_df.repartition(
        max(get_shuffle_parallelism(df.sparkSession), math.ceil(total_rows / max_rows)),
        *by,
    )
    deduplicated_df = first_row_per_group(
        partitioned_df, list(dict.fromkeys([*by, *order_by, *df.columns])), by
    )
    return deduplicated_df.sortWithinPartitions(*by, *order_by), oversized_df


def slice_oversized_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    max_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a ``slice`` column that splits oversized groups into contiguous ranges of about ``max_rows`` rows.

    Groups that fit in one task get slice 0. Larger groups are range-partitioned, so their slice numbers increase with
    ``order_by``. Range boundaries are sampled, so the sliced rows are materialized to keep them consistent across task
    retries. The ``by`` columns must not be null.
    """
    oversized_groups = materialize(
        df.groupBy(*by).count().where(F.col("count") > max_rows), "oversized-groups"
    )
    oversized_row_count = oversized_groups.agg(F.sum("count")).first()[0]
    if not oversized_row_count:
        return df.withColumn("slice", F.lit(0))
    oversized_keys = oversized_groups.select(*by)
    sliced_df = (
        df.join(oversized_keys, list(by), "left_semi")
        .repartitionByRange(math.ceil(oversized_row_count / max_rows), *by, *order_by)
        .withColumn("slice", F.spark_partition_id() + 1)
    )
    regular_df = df.join(oversized_keys, list(by), "left_anti").withColumn(
        "slice", F.lit(0)
    )
    return regular_df.unionByName(materialize(sliced_df, "sliced-groups"))


def add_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    rank_col: str,
    max_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Number the rows of each group from 1. Slices of a skewed group are numbered independently and then offset."""
    sliced_df = slice_oversized_groups(df, by, order_by, max_rows)
    preceding_slices = (
        Window.partitionBy(*by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced_df.where(F.col("slice") > 0)
        .groupBy(*by, "slice")
        .count()
        .select(*by, "slice", F.sum("count").over(preceding_slices).alias("_offset"))
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*by, "slice").orderBy(*order_by)
    )
    return (
        sliced_df.join(offsets, [*by, "slice"], "left")
        .withColumn(rank_col, F.coalesce("_offset", F.lit(0)) + slice_row_number)
        .drop("slice", "_offset")
    )
