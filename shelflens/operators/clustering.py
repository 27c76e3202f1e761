"""One-dimensional k-means and exact silhouette scores, computed for many groups and every k at once.

All functions take ``counts``, a table of ``value`` and ``weight`` per group as returned by `quantiles.value_counts`.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from shelflens.operators import optimal_cuts
from shelflens.operators.quantiles import band
from shelflens.session import register_pickle_by_value, get_shuffle_parallelism
from shelflens.workspace import materialize

register_pickle_by_value(optimal_cuts)

CELLS_PER_SPLIT = 16


def kmeans(counts: DataFrame, by: Sequence[str], ks: Sequence[int]) -> DataFrame:
    """Return the ascending ``centres`` for each group and each ``k`` that its distinct values and row count allow.

    Spark pre-aggregates the values into narrow cells (bins), and one task per group finds their optimal clustering.
    There is no random initialization. In the rare case that a cell is coarse enough to affect the result, it is split
    and the fit is repeated.
    """
    value, weight, ks = F.col("value"), F.col("weight"), list(ks)
    result_fields = [
        StructField("solutions", ArrayType(ArrayType(DoubleType()))),
        StructField("coarse", ArrayType(LongType())),
    ]
    schema = StructType([*(counts.schema[name] for name in by), *result_fields])
    fit_cells = optimal_cuts.fit_cells

    def fit_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *fit_cells(group, ks))], columns=schema.names)

    values = counts.withColumn("cell", band(value))
    prev_cell_count = 0
    while True:
        cells = values.groupBy(*by, "cell").agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            (F.sum(value * weight) / F.sum(weight)).alias("mean"),
            F.sum(weight).alias("weight"),
            F.count("*").alias("distinct"),
        )
        # The data is small but fitting is expensive, so fix the partition count to prevent AQE coalescing.
        groups = cells.repartition(
            get_shuffle_parallelism(counts.sparkSession), *by
        ).groupBy(*by)
        fits = materialize(groups.applyInPandas(fit_group, schema), "centres")
        coarse_cells = fits.select(*by, F.explode("coarse").alias("cell"))
        if coarse_cells.isEmpty():
            return fits.select(*by, F.explode("solutions").alias("centres")).withColumn(
                "k", F.size("centres")
            )
        if prev_cell_count == (prev_cell_count := cells.count()):
            raise RuntimeError(
                "The clustering needs finer cells, but they can't be split any further."
            )
        cell_bounds = cells.join(coarse_cells, [*by, "cell"]).select(
            *by, "cell", "low", "high"
        )
        subcell = F.floor(
            (value - F.col("low")) / (F.col("high") - F.col("low")) * CELLS_PER_SPLIT
        )
        refined = values.join(cell_bounds, [*by, "cell"], "left").withColumn(
            "cell", F.xxhash64("cell", subcell)
        )
        values = materialize(refined.drop("low", "high"), "finer-cells")


def _join_clusters(
    values: DataFrame, clusters: DataFrame, by: Sequence[str], one_group: bool
) -> DataFrame:
    return values.join(F.broadcast(clusters) if one_group else clusters, list(by))


def describe_clusters(
    counts: DataFrame, centres: DataFrame, by: Sequence[str], one_group: bool = False
) -> DataFrame:
    """Compute the centre, size, range and squared error of each cluster.

    Each value is assigned to its nearest centre, with ties going to the lower one. With ``one_group`` the cluster table
    has only one row per cluster and k, so it is broadcast.
    """
    value = F.col("value")
    weight = F.col("weight")
    centre = F.col("centre")
    segment = F.col("segment")
    lower, upper = F.col("lower"), F.col("upper")
    segments = centres.select(
        "*", F.posexplode("centres").alias("segment", "centre")
    ).withColumns(
        {"lower": F.get("centres", segment - 1), "upper": F.get("centres", segment + 1)}
    )
    return (
        _join_clusters(counts, segments, by, one_group)
        .where(lower.isNull() | (value - lower > centre - value))
        .where(upper.isNull() | (value - centre <= upper - value))
        .groupBy(*by, "k", "segment")
        .agg(
            F.max(centre).alias("centre"),
            F.sum(weight).alias("listing_count"),
            F.min(value).alias("price_min"),
            F.max(value).alias("price_max"),
            F.sum(weight * (value - centre) * (value - centre)).alias("squared_error"),
            F.sum(weight * value).alias("price_sum"),
        )
    )


def _with_running_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the cumulative count and sum per group. Each band is sorted separately, then offset by the earlier bands."""
    banded = counts.withColumns(
        {"band": band("value"), "amount": F.col("value") * F.col("weight")}
    )
    sum_cols = ("weight", "amount")
    band_window = Window.partitionBy(*by).orderBy("band")
    value_window = Window.partitionBy(*by, "band").orderBy("value")
    offsets = (
        banded.groupBy(*by, "band")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *by,
            "band",
            *(
                (F.sum(name).over(band_window) - F.col(name)).alias(f"{name}_before")
                for name in sum_cols
            ),
        )
    )
    running_totals = (
        (F.col(f"{name}_before") + F.sum(name).over(value_window)).alias(
            f"{name}_so_far"
        )
        for name in sum_cols
    )
    return banded.join(offsets, [*by, "band"]).select(
        *by, "value", "weight", *running_totals
    )


def score_clusters(
    counts: DataFrame, centres: DataFrame, by: Sequence[str], one_group: bool = False
) -> DataFrame:
    """Extend `describe_clusters` with the exact mean ``silhouette`` of each clustering, without pairwise distances.

    Clusters are intervals, so a value's mean distance to another cluster is its distance to that cluster's mean,
    and its intra-cluster distance can be derived from the cumulative count and sum.
    """
    cluster_keys = [*by, "k", "segment"]
    value = F.col("value")
    size = F.col("listing_count")
    total = F.col("price_sum")
    clustering_window = Window.partitionBy(*by, "k")
    segment_window = clustering_window.orderBy("segment")
    cluster_stats = describe_clusters(counts, centres, by, one_group)
    neighbour_stats = {
        "weight_below": F.sum(size).over(segment_window) - size,
        "amount_below": F.sum(total).over(segment_window) - total,
        "lower_mean": F.lag(total / size).over(segment_window),
        "upper_mean": F.lead(total / size).over(segment_window),
    }
    clusters = materialize(cluster_stats.withColumns(neighbour_stats), "clusters")

    cum_weight, cum_amount = (
        F.col(f"{name}_so_far") - F.col(f"{name}_below")
        for name in ("weight", "amount")
    )
    intra_distance = F.try_divide(
        value * (2 * cum_weight - size) + total - 2 * cum_amount, size - 1
    )
    inter_distance = F.least(value - F.col("lower_mean"), F.col("upper_mean") - value)
    score = (
        F.when(size == 1, 0.0)
        .when(F.col("price_min") == F.col("price_max"), 1.0)
        .otherwise(
            F.try_divide(
                inter_distance - intra_distance,
                F.greatest(intra_distance, inter_distance),
            )
        )
    )
    metrics = (
        F.max(name).alias(name)
        for name in cluster_stats.columns
        if name not in cluster_keys
    )
    return (
        _join_clusters(_with_running_totals(counts, by), clusters, by, one_group)
        .where(value.between(F.col("price_min"), F.col("price_max")))
        .groupBy(*cluster_keys)
        .agg(*metrics, F.sum(F.col("weight") * score).alias("score_sum"))
        .repartition(*by)
        .withColumn(
            "silhouette",
            F.sum("score_sum").over(clustering_window)
            / F.sum(size).over(clustering_window),
        )
        .drop("score_sum")
    )


def is_best_k(by: Sequence[str]) -> Column:
    """Return whether a row belongs to its group's highest-silhouette clustering. Ties go to the smallest k."""
    return (
        F.rank().over(Window.partitionBy(*by).orderBy(F.desc("silhouette"), "k")) == 1
    )
