"""Exact distributed quantiles that never collect a group's values in a single task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module counts the values,
sums the counts into narrow log-scale bands, and sorts only the bands that contain a target rank.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.text import ColumnOrName, column

BANDS_PER_DOUBLING = 1024
# Every positive double is greater than 2 ** MIN_EXPONENT.
MIN_EXPONENT = -1075

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def band(value: ColumnOrName) -> Column:
    """Return the index of the log-scale band (0.07% wide) containing a value. The index is monotonic in the value.

    Band boundaries are independent of the data, and the band count is bounded by the range of doubles rather than the
    row count: all prices from a cent to a million fall in fewer than 30,000 bands.
    """
    value = column(value)
    magnitude_index = F.floor(
        (F.log2(F.abs(value)) - MIN_EXPONENT) * BANDS_PER_DOUBLING
    )
    return F.coalesce(F.signum(value).cast("long") * magnitude_index, F.lit(0))


def value_counts(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count each non-null ``value`` per group into a ``weight`` column, summing the input weights if given."""
    values = df.withColumn("value", column(value).cast("double")).where(
        F.isnotnull("value")
    )
    return values.groupBy(*by, "value").agg(
        (F.sum(weight) if weight else F.count("*")).alias("weight")
    )


def stack_measures(
    df: DataFrame, measures: Mapping[str, str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns in ``measures`` into ``measure`` and ``value`` rows, so that one scan covers them all."""
    values = [
        F.col(source).cast("double").alias(name) for name, source in measures.items()
    ]
    return df.unpivot(list(id_cols), values, "measure", "value")


def weighted_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    fractions: Mapping[str, float | Column],
    interpolate: bool = True,
) -> DataFrame:
    """Compute quantiles from ``counts`` (``value``, ``weight``), with one row per group and one column per fraction.

    A quantile between two values is interpolated linearly, or takes the upper value if ``interpolate`` is false.
    A fraction may be an expression over the ``by`` columns.
    """
    # Pack the group columns into a struct so that the join below is null-safe.
    banded = counts.select(
        F.struct(*by).alias("group"), band("value").alias("band"), "value", "weight"
    )
    group_window = Window.partitionBy("group").orderBy("band")
    group_weight = F.sum("band_weight").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    bands = (
        banded.groupBy("group", "band")
        .agg(F.sum("weight").alias("band_weight"))
        .select(
            "*",
            "group.*",
            (F.sum("band_weight").over(group_window) - F.col("band_weight")).alias(
                "before"
            ),
            (group_weight - 1).alias("last_rank"),
        )
    )
    ranks = {
        name: F.col("last_rank") * fraction for name, fraction in fractions.items()
    }
    band_offset = F.col("before")
    has_target_rank = reduce(
        or_,
        (
            (r > band_offset - 1) & (r < band_offset + F.col("band_weight"))
            for r in ranks.values()
        ),
    )
    band_window = Window.partitionBy("group", "band").orderBy("value")
    candidates = banded.join(
        bands.where(has_target_rank), ["group", "band"]
    ).withColumn("through", band_offset + F.sum("weight").over(band_window))

    def value_at_rank(rank: Column) -> Column:
        lower, upper = (
            F.min(F.when(F.col("through") > round_fn(rank), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return (
            lower + (upper - lower) * F.max(rank - F.floor(rank))
            if interpolate
            else upper
        )

    return candidates.groupBy(*by).agg(
        *(value_at_rank(rank).alias(name) for name, rank in ranks.items())
    )


def quantiles(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str],
    fractions: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Compute exact quantiles of ``value`` for each group with a non-null value. See `weighted_quantiles`."""
    return weighted_quantiles(value_counts(df, value, by), by, fractions, interpolate)


def compute_cutoffs(
    df: DataFrame, fractions: Mapping[str, float]
) -> dict[str, float | None]:
    """Compute the exact global quantile of each named column, or None if it has no non-null values.

    Cutoffs are collected to the driver so that filters on them can be pushed down to the file scan.
    """
    stacked = stack_measures(df, {name: name for name in fractions})
    return compute_measure_cutoffs(
        value_counts(stacked, "value", ["measure"]), fractions
    )


def compute_measure_cutoffs(
    counts: DataFrame, fractions: Mapping[str, float]
) -> dict[str, float | None]:
    """Compute the cutoff of each named ``measure`` from a table of ``value`` and ``weight``. See `compute_cutoffs`."""
    counts = counts.where(F.col("measure").isin(*fractions) & F.isnotnull("value"))
    fraction = F.coalesce(
        *(F.when(F.col("measure") == name, q) for name, q in fractions.items())
    )
    cutoffs = dict(
        weighted_quantiles(counts, ["measure"], {"cutoff": fraction}).collect()
    )
    return {name: cutoffs.get(name) for name in fractions}


def is_within_limits(limits: Mapping[str, float | None]) -> Column:
    """Return whether every named column is at or below its limit. Nulls never match."""
    return reduce(
        and_,
        (F.col(name) <= F.lit(limit).cast("double") for name, limit in limits.items()),
    )


def trim_upper_quantile(df: DataFrame, fractions: Mapping[str, float]) -> DataFrame:
    """Keep the rows where each named column is at or below its quantile over all of ``df``."""
    return df.where(is_within_limits(compute_cutoffs(df, fractions)))
