"""Test the four pipeline stages individually, end to end and through the CLI."""

import json
import logging

import pytest

from shelflens import cli
from shelflens.jobs import analysis, charts, clean, explore, model, report
from shelflens.operators.segmentation import silhouette_sweep
from shelflens.plans import exploration_sql, market_sql, models_sql, stages
from shelflens.sources.landing import LandingZone
from shelflens.sources.tables import read_archive, read_table
from tests import by_hand
from tests.support import (
    assert_same_rows,
    write_landing_files,
    rows_of,
    run_duckdb_query,
    read_table_rows,
    table,
    collect_sorted,
    write_tables,
)

MODEL_METRICS_SQL = f"""
WITH lines AS ({models_sql.PRICE_ELASTICITY}),
     concentration AS ({market_sql.MARKET_CONCENTRATION}),
     overlap AS ({market_sql.SOURCE_OVERLAP})
SELECT (SELECT count(*) FROM {exploration_sql.KEPT_LISTINGS}) AS segmented_listings,
       (SELECT max(sample_size) FROM lines) AS regression_rows,
       (SELECT correlation FROM lines WHERE target = 'reviews') AS price_review_correlation,
       (SELECT correlation FROM lines WHERE target = 'rating') AS price_rating_correlation,
       (SELECT count(*) FROM ({models_sql.PRICE_ELASTICITY_BY_CATEGORY})) AS elasticity_categories,
       (SELECT count(*) FROM concentration) AS concentration_categories,
       (SELECT max(hhi) FROM concentration) AS max_hhi,
       (SELECT count(*) FROM overlap) AS source_pairs,
       (SELECT sum(overlap_count)::BIGINT FROM overlap) AS shared_products
"""
STAGE_METRICS_SQL = {
    "clean": """
        SELECT count(*) AS total_products, count(DISTINCT clean_product_id) AS unique_products,
               count(DISTINCT category) AS category_count,
               count(*) FILTER (data_source = 'bestsellers') AS bestsellers_count,
               count(*) FILTER (data_source = 'trends') AS trends_count,
               count(*) FILTER (data_source = 'new_releases') AS new_releases_count
        FROM listing_archive""",
    "explore": """
        SELECT avg(price) AS price_mean, median(price) AS price_median, avg(rating_value) AS rating_mean,
               sum(review_count_value)::BIGINT AS review_sum, avg(is_prime::INT) AS prime_percentage
        FROM listing_archive""",
    "model": f"""
        SELECT price_review_correlation, price_rating_correlation, max_hhi, segmented_listings
        FROM ({MODEL_METRICS_SQL})""",
    "report": "SELECT 4 AS results_found",
}


def compute_expected_stage_metrics(files, work_dir):
    cleaned_dir = write_tables(
        work_dir, {"listing_archive": by_hand.build_feed_listings(files)}
    )
    return [
        {"stage": stage, "metric": metric, "metric_value": value}
        for stage, query in STAGE_METRICS_SQL.items()
        for metric, value in run_duckdb_query(cleaned_dir, query)[0].items()
    ]


def get_best_silhouette_and_k(spark, data_dir):
    return max(
        collect_sorted(
            silhouette_sweep(read_archive(spark, data_dir)), "silhouette", "k"
        )
    )


def compute_expected_chart_data(data_dir):
    for chart, (series_col, item_col) in charts.CHART_LAYOUTS.items():
        name = chart.name.rpartition("/")[2]
        query = {**vars(exploration_sql), **vars(market_sql), **vars(models_sql)}[
            name.upper()
        ]
        for row in run_duckdb_query(data_dir, query):
            keys = {
                "chart": name,
                "series": row.pop(series_col, "all"),
                "item": str(row.pop(item_col)),
            }
            yield from (
                {**keys, "metric": metric, "metric_value": value}
                for metric, value in row.items()
            )


def test_modelling_stage_saves_all_four_analyses(spark, data_dir):
    [actual] = rows_of(stages.deep_market_analysis(spark, data_dir))
    assert (
        actual.pop("best_silhouette"),
        actual.pop("optimal_clusters"),
    ) == pytest.approx(get_best_silhouette_and_k(spark, data_dir))
    assert_same_rows([actual], run_duckdb_query(data_dir, MODEL_METRICS_SQL))


def test_report_reads_metrics_from_saved_results(spark, awkward_dir):
    expected_sql = f"""
        SELECT count(*) AS total_products, count(DISTINCT clean_product_id) AS unique_products,
               count(DISTINCT category) AS category_count, format('${{:,.2f}}', avg(price)) AS avg_price_text,
               format('{{:.1f}}/5.0', avg(rating_value)) AS avg_rating_text,
               (SELECT price_rating_correlation FROM ({MODEL_METRICS_SQL})) AS price_rating_r
        FROM listing_archive"""
    [actual] = rows_of(stages.executive_report(spark, awkward_dir))
    assert (
        actual.pop("segment_count") == get_best_silhouette_and_k(spark, awkward_dir)[1]
    )
    assert (
        actual.pop("correlation_label")
        == f"{'Positive' if actual['price_rating_r'] > 0 else 'Negative'} correlation"
    )
    assert_same_rows([actual], run_duckdb_query(awkward_dir, expected_sql))


def test_report_uses_placeholders_for_missing_or_corrupt_results(spark, tmp_path):
    output_dir = str(tmp_path)
    price_record = {
        "section": "price",
        "stat_scope": "overall",
        "metric": "mean",
        "metric_value": 1234.5,
    }
    explore.STATISTICS.save_record(spark, price_record, output_dir)
    # Simulate a result file that was corrupted after a successful write.
    corrupt_dir = tmp_path / f"{clean.SUMMARY.name}.json"
    corrupt_dir.mkdir(parents=True)
    (corrupt_dir / "part-0.json").write_text('{"total_products": 1')
    (corrupt_dir / "_SUCCESS").touch()
    actual = {
        name: value
        for name, value in rows_of(report.report(spark, output_dir))[0].items()
        if value is not None
    }
    assert actual == {
        "avg_price_text": "$1,234.50",
        "avg_rating_text": "N/A",
        "correlation_label": "No strong correlation",
        "results_found": 1,
    }


def test_summary_skips_missing_sections(spark, tmp_path):
    count_record = {"category": "Books", "data_source": "trends", "listing_count": 2}
    explore.CATEGORIES.save_record(spark, count_record, str(tmp_path))
    summary_df = explore.eda_summary(spark, str(tmp_path))
    assert collect_sorted(summary_df, *summary_df.columns) == [
        ("category", "by_category", "Books", "trends", 2.0)
    ]


def test_cleaning_invalidates_stale_downstream_results(spark, tmp_path):
    explore.CATEGORIES.save_record(spark, {"category": "Books"}, str(tmp_path))
    clean.clean_records(table(spark, "raw_listings", [{}]), str(tmp_path))
    assert explore.CATEGORIES.load(spark, str(tmp_path)).isEmpty()


def fail(*_):
    raise InterruptedError


def test_pipeline_continues_after_model_failure_and_completes_on_rerun(
    spark, tmp_path, awkward_dir, monkeypatch, caplog
):
    files = read_table_rows(awkward_dir, "feed_files")
    output_dir = str(tmp_path / "out")
    landing_dir = write_landing_files(tmp_path / "landing", files)
    with monkeypatch.context() as patched, caplog.at_level(logging.INFO, "shelflens"):
        patched.setattr(analysis, "model", fail)
        partial_metrics_df = analysis.run_full_analysis(
            LandingZone(spark, landing_dir).files(), output_dir
        )
    assert (
        dict(collect_sorted(partial_metrics_df, "metric", "metric_value"))[
            "results_found"
        ]
        == 2
    )
    assert (
        "Stage model failed" in caplog.text and "Stage report finished" in caplog.text
    )

    cli.main(["analyze", landing_dir, output_dir, "--save", str(tmp_path / "metrics")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "metrics")),
        compute_expected_stage_metrics(files, tmp_path),
    )
    assert_same_rows(
        charts.read_chart_data(spark, output_dir),
        list(compute_expected_chart_data(tmp_path)),
    )
    assert all(
        chart.load(spark, output_dir).count()
        for chart in (charts.RATING_POINTS, charts.TIER_BOXES)
    )


def test_end_to_end_pipeline_analyzes_collected_files(spark, tmp_path, sample_dir):
    pages_df = read_table(spark, sample_dir, "stored_pages")
    metrics_df = analysis.collect_and_analyze(
        pages_df, str(tmp_path / "out"), charts=False
    )
    files = [
        {
            "file_id": file_id,
            "run_id": int(path.parent.name),
            "file_name": path.name,
            "file_text": path.read_bytes(),
        }
        for file_id, path in enumerate(
            tmp_path.glob("out/collect/documents/publication=*/*/*")
        )
    ]
    assert_same_rows(
        metrics_df.where("stage != 'collect'"),
        compute_expected_stage_metrics(files, tmp_path),
    )
    collection_metrics = dict(
        collect_sorted(metrics_df.where("stage = 'collect'"), "metric", "metric_value")
    )
    trends = [
        json.loads(file["file_text"])
        for file in files
        if file["file_name"] == "trends.json"
    ]
    assert (
        collection_metrics["dataset_files"]
        == len(files)
        == 7 * len(set(collect_sorted(pages_df, "run_id")))
    )
    assert collection_metrics["trends"] == sum(
        len(records) for feed in trends for records in feed.values()
    )


def test_cleaning_failure_aborts_pipeline(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(analysis, "clean_feed_files", fail)
    with pytest.raises(InterruptedError):
        analysis.run_full_analysis(table(spark, "feed_files", []), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_empty_archive_produces_null_metrics_and_scores(spark, tmp_path, empty_dir):
    summary_df = stages.explore_listings(spark, empty_dir)
    assert summary_df.count() == 23
    non_null_metrics = dict(
        collect_sorted(summary_df.dropna(), "metric", "metric_value")
    )
    assert non_null_metrics == {"non_prime_count": 0, "prime_count": 0, "sum": 0}
    model.save_price_model(
        read_table(spark, empty_dir, "listing_archive"), str(tmp_path)
    )
    scored_df = model.score_listings(
        table(spark, "listing_archive", [{"price": 5.0}]).select("price"), str(tmp_path)
    )
    assert collect_sorted(scored_df, *scored_df.columns) == [(5.0, *[None] * 6)]


def test_cli_lists_and_runs_analyses(spark, awkward_dir, capsys):
    cli.main(["list"])
    assert "market_concentration" in capsys.readouterr().out
    cli.main(["query", "source_overlap", awkward_dir])
    assert "overlap_count" in capsys.readouterr().out
    assert all(plan.__doc__ for plan in cli.get_analyses().values())
