"""Ordinary least squares (OLS) regression of review count and rating on price."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.stats import (
    correlation_p_value,
    grid_index,
    grid_value,
    zero_below,
)
from shelflens.operators.quantiles import trim_upper_quantile

TARGETS = {"reviews": "review_count_value", "rating": "rating_value"}
MIN_CATEGORY_SAMPLE = 10
LEAST_P_VALUE = 1e-12
ROUNDING_NOISE = 1e-14
NORMAL_95 = 1.96

BOOTSTRAP_BLOCKS = 2**15
BOOTSTRAP_TASKS = 8


def regression_sample(listings: DataFrame, trim: float = 0.99) -> DataFrame:
    """Keep listings with a price, rating and review count, then trim their upper price and review count outliers."""
    complete_df = listings.where(
        F.isnotnull("price")
        & F.isnotnull("rating_value")
        & F.isnotnull("review_count_value")
    )
    return trim_upper_quantile(complete_df, {"price": trim, "review_count_value": trim})


def fit_lines(sample: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Regress each target on price in a single pass, returning one row per group and ``target``.

    The coefficients are null with fewer than two distinct prices. A constant target has slope 0 and a null correlation.
    """

    def aggregate_moments(target: str) -> Column:
        y = F.col(TARGETS[target]).cast("double")
        is_constant = F.min(y) == F.max(y)
        return F.struct(
            F.lit(target).alias("target"),
            F.when(is_constant, F.min(y)).otherwise(F.avg(y)).alias("target_mean"),
            F.when(is_constant, 0.0).otherwise(F.regr_syy(y, "price")).alias("syy"),
            F.when(is_constant, 0.0).otherwise(F.regr_sxy(y, "price")).alias("sxy"),
        )

    moments_df = sample.groupBy(*by).agg(
        F.count("*").alias("sample_size"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.avg("price").alias("price_mean"),
        F.when(F.min("price") < F.max("price"), F.regr_sxx("price", "price")).alias(
            "sxx"
        ),
        F.array(*map(aggregate_moments, TARGETS)).alias("targets"),
    )
    n, sxx, sxy, syy, slope = map(F.col, ("sample_size", "sxx", "sxy", "syy", "slope"))
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    residual_ss = syy - slope * sxy
    thresholded_ss = F.when(residual_ss > syy * ROUNDING_NOISE, residual_ss).otherwise(
        0.0
    )
    residual_variance = F.when((n > 2) & slope.isNotNull(), thresholded_ss / (n - 2))
    return (
        moments_df.select("*", F.inline("targets"))
        .drop("targets")
        .withColumns(
            {
                "slope": F.try_divide(sxy, sxx),
                "correlation": F.when(F.abs(r) > 1, F.signum(r)).otherwise(r),
            }
        )
        .withColumns(
            {
                "r_squared": F.pow("correlation", 2),
                "intercept": F.col("target_mean") - slope * F.col("price_mean"),
                "residual_variance": residual_variance,
                "slope_std_error": F.sqrt(F.try_divide(residual_variance, sxx)),
                "p_value": correlation_p_value("correlation", n),
            }
        )
        .withColumn("p_value", zero_below(F.col("p_value"), LEAST_P_VALUE))
    )


def price_elasticity(sample: DataFrame) -> DataFrame:
    """Return the market-wide regressions of review count and rating on price, with goodness of fit and p-values."""
    return fit_lines(sample).select(
        "target",
        "sample_size",
        "correlation",
        "r_squared",
        "slope",
        "intercept",
        "slope_std_error",
        "p_value",
    )


def price_elasticity_by_category(
    sample: DataFrame, min_rows: int = MIN_CATEGORY_SAMPLE
) -> DataFrame:
    """Pivot both regressions into one row per category with at least ``min_rows`` listings in the sample."""
    pivot_aggs = [
        F.max(F.when(F.col("target") == target, F.col(metric))).alias(
            f"{prefix}_{metric}"
        )
        for target, prefix in (("reviews", "price_review"), ("rating", "price_rating"))
        for metric in ("correlation", "r_squared", "p_value", "slope")
    ]
    fits_df = fit_lines(sample, ["category"]).where(F.col("sample_size") >= min_rows)
    return fits_df.groupBy("category", "sample_size").agg(*pivot_aggs)


def regression_line(sample: DataFrame, points: int = 100) -> DataFrame:
    """Evaluate each regression at ``points`` prices across the sample's range, with an analytic 95% confidence band."""
    centered_price = F.col("price") - F.col("price_mean")
    fitted = F.col("target_mean") + F.col("slope") * centered_price
    std_error = F.sqrt(
        F.col("residual_variance")
        * (1 / F.col("sample_size") + centered_price * centered_price / F.col("sxx"))
    )
    return (
        fit_lines(sample)
        .where(F.isnotnull("residual_variance"))
        .withColumn("point_index", grid_index(points))
        .withColumn(
            "price", grid_value("price_min", "price_max", "point_index", points - 1)
        )
        .select(
            "target",
            "point_index",
            "price",
            fitted.alias("fitted"),
            std_error.alias("fit_std_error"),
            (fitted - NORMAL_95 * std_error).alias("band_low"),
            (fitted + NORMAL_95 * std_error).alias("band_high"),
        )
    )


def _fit_bootstrap_lines(sample: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Fit each target's intercept and slope on every resample that has at least two distinct prices."""
    mean_price = sample.agg(F.avg("price")).first()[0] or 0.0
    x = F.col("price") - mean_price
    targets = list(TARGETS)
    ys = [F.col(name).cast("double") for name in TARGETS.values()]
    terms = [F.lit(1.0), x, x * x, *ys, *(x * y for y in ys)]
    sum_cols = [f"sum_{i}" for i in range(len(terms))]
    blocks_df = sample.groupBy(
        F.pmod(F.xxhash64("listing_id", F.lit(seed)), F.lit(BOOTSTRAP_BLOCKS)).alias(
            "block"
        )
    ).agg(
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        *(F.sum(term).alias(name) for name, term in zip(sum_cols, terms)),
    )

    def fit_resamples(key: tuple[int], pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block")
        block_sums = pdf[sum_cols].to_numpy()
        min_prices = pdf["low"].to_numpy()
        max_prices = pdf["high"].to_numpy()
        fits = []
        for resample_id in range(key[0], num_resamples, BOOTSTRAP_TASKS):
            indices = np.random.default_rng([seed, resample_id]).integers(
                len(pdf), size=len(pdf)
            )
            if min_prices[indices].min() < max_prices[indices].max():
                n, sx, sxx, *target_sums = (
                    np.bincount(indices, minlength=len(pdf)) @ block_sums
                )
                sy, sxy = np.reshape(target_sums, (2, -1))
                slopes = (n * sxy - sx * sy) / (n * sxx - sx * sx)
                fits += zip(targets, sy / n - slopes * (sx / n + mean_price), slopes)
        return pd.DataFrame(fits, columns=["target", "intercept", "slope"])

    return (
        blocks_df.withColumn("task", grid_index(BOOTSTRAP_TASKS))
        .repartitionById(BOOTSTRAP_TASKS, "task")
        .groupBy("task")
        .applyInPandas(fit_resamples, "target string, intercept double, slope double")
    )


def bootstrap_regression_band(
    sample: DataFrame, points: int = 100, num_resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Evaluate each regression with a bootstrap 95% confidence band, which assumes no particular error distribution.

    Listings are hashed into a fixed number of blocks, and each resample draws blocks with replacement
    (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012). A small sample has one listing per
    block, which is the standard bootstrap; a large one needs a single aggregation instead of one pass per resample.
    """
    fits_df = _fit_bootstrap_lines(sample, num_resamples, seed)
    # An exact percentile is cheap here: each point has one value per resample, regardless of sample size.
    band = F.percentile(
        F.col("intercept") + F.col("slope") * F.col("price"), [0.025, 0.975]
    )
    return (
        regression_line(sample, points)
        .join(fits_df, "target")
        .groupBy("target", "point_index", "price", "fitted")
        .agg(band[0].alias("band_low"), band[1].alias("band_high"))
    )
