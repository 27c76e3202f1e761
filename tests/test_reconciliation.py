"""Test the per-column load reconciliation report. The invalid values are synthetic."""

import math

from shelflens import cli
from shelflens.sources.listings import read_listings
from shelflens.sources.reconciliation import (
    COUNT_COLUMNS,
    FINDING_KEYS,
    reconcile_listings,
)
from tests.support import rows_of
from tests.test_mixed_files import write


def test_reports_lost_values_and_renamed_columns(spark, tmp_path):
    typed_columns = {
        "Review_Count_Value": [1.0, 2.5, math.nan, 1e30],
        "price": [1.0, math.nan, None, 2.0],
        "a.b`": [[1]] * 4,
    }
    csv_files = {
        "a.csv": b"price,stars\n1.5,4\n$10,\nNaN,5\n",
        "b.csv": b'price,stars\n"12,99",3\n"",3\n',
    }
    write(tmp_path / "typed.parquet", {"part": typed_columns})
    write(tmp_path / "texts.csv", csv_files)
    table_paths = [f"{tmp_path}/typed", f"{tmp_path}/texts"]
    cli.main(["reconcile", *table_paths, "--save", f"{tmp_path}/report"])
    report = rows_of(spark.read.parquet(f"{tmp_path}/report"))
    findings = {
        tuple(map(row.get, FINDING_KEYS)): tuple(
            map(row.get, (*COUNT_COLUMNS, "lost_value"))
        )
        for row in report
    }
    assert {key: metrics for key, metrics in findings.items() if key[1]} == {
        ("review_count_value", "double", "bigint"): (4, 2, 2, "1.0E30"),
        ("price", "double", "double"): (4, 2, 0, None),
        ("price", "string", "double"): (5, 1, 2, "$10"),
        ("a.b`", "array<bigint>", None): (4, 4, 0, None),
        ("stars", "string", None): (5, 4, 0, None),
    }
    assert findings["rating_value", None, "double"] == (9, 0, 0, None)
    assert [row["lost_file"][-15:] for row in report if row["lost_value"] == "$10"] == [
        "texts.csv/a.csv"
    ]
    assert (
        sum(
            read_listings(spark, path).where("price IS NOT NULL").count()
            for path in table_paths
        )
        == 2 + 1
    )


def test_empty_table_has_no_findings(spark, tmp_path):
    write(tmp_path / "listings.csv", {"no_rows.csv": b"price\n"})
    assert reconcile_listings(spark, f"{tmp_path}/listings").isEmpty()
