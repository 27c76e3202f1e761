"""Compute market size, concentration and source overlap from listings bucketed by product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.jobs.clean import SUMMARY
from shelflens.jobs.model import CONCENTRATION, SOURCE_OVERLAP
from shelflens.operators import market
from shelflens.operators.cleaning import union_sources
from shelflens.operators.statistics import dataset_summary
from shelflens.session import run_concurrently
from shelflens.sources.product_table import read_by_product


def analyze_market_structure(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Save the three product-count analyses and return their metrics as one long-format table.

    They read the copy of ``table`` written by `product_table.write_by_product`, which avoids a shuffle by product.
    """
    listings = read_by_product(spark, table)
    run_concurrently(
        spark,
        lambda: SUMMARY.save(dataset_summary(listings), output),
        lambda: CONCENTRATION.save(market.category_competition(listings), output),
        lambda: SOURCE_OVERLAP.save(market.source_overlap(listings), output),
    )
    return union_sources(
        _unpivot_metrics("size", F.lit("all"), SUMMARY.load(spark, output)),
        _unpivot_metrics(
            "concentration", F.col("category"), CONCENTRATION.load(spark, output)
        ),
        _unpivot_metrics(
            "overlap",
            F.concat_ws(" and ", "source1", "source2"),
            SOURCE_OVERLAP.load(spark, output),
        ),
    )


def _unpivot_metrics(analysis: str, subject: Column, df: DataFrame) -> DataFrame:
    metric_columns = [
        F.col(name).cast("double").alias(name)
        for name, dtype in df.dtypes
        if dtype in ("bigint", "double")
    ]
    id_columns = [F.lit(analysis).alias("analysis"), subject.alias("subject")]
    return df.unpivot(id_columns, metric_columns, "metric", "metric_value")
