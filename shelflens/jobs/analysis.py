"""The end-to-end analysis pipeline: clean, explore, model and report. Stages share data only through saved outputs."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.stats import total
from shelflens.jobs.clean import SUMMARY, clean_feed_files
from shelflens.jobs.collect import DATASETS, collect_run_snapshot
from shelflens.jobs.explore import STATISTICS, explore
from shelflens.jobs.model import model, read_model_summary
from shelflens.jobs.publish import documents_path
from shelflens.jobs.report import HEADLINES, overall_statistic, report
from shelflens.operators.cleaning import union_sources
from shelflens.sources.landing import LandingZone
from shelflens.sources.listings import get_listings_path

log = logging.getLogger(__name__)


@contextmanager
def _stage_context(name: str, essential: bool = False) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.exception(
            "Stage %s failed after %.1f s", name, time.monotonic() - start_time
        )
        if essential:
            raise
    else:
        log.info("Stage %s finished in %.1f s", name, time.monotonic() - start_time)


def _unpivot_metrics(stage: str, metrics: DataFrame) -> DataFrame:
    value_columns = [F.col(name).cast("double").alias(name) for name in metrics.columns]
    return metrics.unpivot(
        [F.lit(stage).alias("stage")], value_columns, "metric", "metric_value"
    )


def read_stage_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read key metrics from each stage's saved output, for a quick sanity check of a run."""
    metrics_by_stage = {
        "clean": SUMMARY.load(spark, output)
        .withColumn("category_count", F.array_size("categories"))
        .drop("categories", "processed_at"),
        "explore": STATISTICS.load(spark, output).agg(
            overall_statistic("price", "mean").alias("price_mean"),
            overall_statistic("price", "median").alias("price_median"),
            overall_statistic("rating", "mean").alias("rating_mean"),
            overall_statistic("review", "sum").alias("review_sum"),
            overall_statistic("prime", "prime_percentage").alias("prime_percentage"),
        ),
        "model": read_model_summary(spark, output).select(
            "price_review_correlation",
            "price_rating_correlation",
            "max_hhi",
            "segmented_listings",
        ),
        "report": HEADLINES.load(spark, output).agg(
            F.max("results_found").alias("results_found")
        ),
    }
    return union_sources(
        *(
            _unpivot_metrics(stage, metrics)
            for stage, metrics in metrics_by_stage.items()
        )
    )


def run_full_analysis(files: DataFrame, output: str, charts: bool = True) -> DataFrame:
    """Run all four stages on feed files from the landing zone and return the metrics from `read_stage_metrics`.

    A failure in the clean stage aborts the run, since every other stage depends on it. Later failures are logged and
    the run continues with the available results. If ``charts`` is true, the stages also save their chart data.
    """
    spark = files.sparkSession
    listings_path = get_listings_path(output)
    with _stage_context("clean", essential=True):
        clean_feed_files(files, output)
    with _stage_context("explore"):
        explore(spark, listings_path, output, charts)
    with _stage_context("model"):
        model(spark, listings_path, output, charts)
    with _stage_context("report"):
        report(spark, output)
    return read_stage_metrics(spark, output)


def collect_and_analyze(
    pages: DataFrame, output: str, charts: bool = True
) -> DataFrame:
    """Collect stored pages into ``<output>/collect``, then run the four analysis stages on the files written there.

    Returns the metrics from `read_stage_metrics`, plus the collect stage's file count and per-dataset record counts.
    """
    collect_path = f"{output}/collect"
    with _stage_context("collect", essential=True):
        manifest = collect_run_snapshot(pages, collect_path)
    files = LandingZone(pages.sparkSession, documents_path(collect_path)).files()
    record_counts = (
        total(F.when(F.col("dataset") == name, F.col("record_count"))).alias(name)
        for name in DATASETS
    )
    return union_sources(
        _unpivot_metrics("collect", files.agg(F.count("*").alias("dataset_files"))),
        _unpivot_metrics("collect", manifest.agg(*record_counts)),
        run_full_analysis(files, output, charts),
    )
