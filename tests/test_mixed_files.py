"""Tests for loading tables whose files differ in schema or format. All corrupt files are synthetic."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelflens import cli
from shelflens.jobs import clean
from shelflens.sources.listings import (
    get_listings_path,
    read_listings,
    read_listings_csv,
)
from shelflens.sources.mixed_files import UnreadableFileError, parquet_groups
from tests.support import assert_same_rows, collect_sorted


def write(base_dir, files):
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, bytes):
            (base_dir / name).write_bytes(content)
        else:
            pq.write_table(pa.table(content), base_dir / name)


def test_csv_header_and_line_endings_are_detected_per_file(spark, tmp_path, mounted):
    files = {
        "windows.csv": b'\xef\xbb\xbfproduct_name,price\r\n"a\r\nb\nc",10.0\r\nNA,\r\n',
        "name last.csv": b'Price,product_name\r\n1.5," d\r"\r\n2.5, e \r\n',
        "more/[ratings].csv": b'product_name,rating_value\n"f\r\n",3.5',
        "no_rows.csv": b"data_source,processed_at\n",
        "no_columns.csv": b'""\n',
        "no_bytes.csv": b"",
    }
    write(tmp_path / "listings.csv", files)
    assert collect_sorted(
        read_listings(spark, f"{mounted}/listings"),
        "product_name",
        "price",
        "rating_value",
    ) == [
        (" d\r", 1.5, None),
        (" e ", 2.5, None),
        ("NA", None, None),
        ("a\r\nb\nc", 10.0, None),
        ("f\r\n", None, 3.5),
    ]


def test_cr_delimited_and_gzipped_csv_files_are_not_treated_as_header_only(
    spark, tmp_path
):
    wide_csv = (
        ",".join(["price", *["a_column_that_is_not_used"] * 50]).encode()
        + b"\n3.5"
        + b"," * 50
    )
    assert len(gzip.compress(wide_csv)) < wide_csv.index(b"\n")
    files = {
        "returns.csv": b'product_name,price\r"a\nb",1.5\rc,2.5\r',
        "wide.csv.gz": gzip.compress(wide_csv),
    }
    write(tmp_path / "listings.csv", {**files, "only_returns.csv": b"price\r4.5"})
    actual = collect_sorted(
        read_listings(spark, f"{tmp_path}/listings"), "price", "product_name"
    )
    assert actual == [(1.5, "a\nb"), (2.5, "c"), (3.5, None), (4.5, None)]


def test_csv_partition_columns_are_inferred_from_directories(spark, tmp_path, mounted):
    files = {
        "data_source=trends/Category=Toys %26 G%2Fames+/a.csv": b"price\n1\n",
        "data_source=trends/category=__HIVE_DEFAULT_PARTITION__/a.csv": b"price\n2\n",
        "data_source=trends/own.csv": b"price,data_source\n3,bestsellers\n",
        "category=a file name.csv": b"price\n4\n",
    }
    write(tmp_path / "data_source=above the table" / "listings.csv", files)
    listings_df = read_listings(
        spark, f"{mounted}/data_source=above the table/listings"
    )
    assert collect_sorted(listings_df, "price", "data_source", "category") == [
        (1.0, "trends", "Toys & G/ames+"),
        (2.0, "trends", None),
        (3.0, "bestsellers", None),
        (4.0, None, None),
    ]


def test_parquet_schema_merge_keeps_column_added_in_later_file(spark, tmp_path):
    write(
        tmp_path / "listings.parquet",
        {"a": {"listing_id": [1]}, "b": {"price": [2.5], "listing_id": [2]}},
    )
    assert collect_sorted(
        read_listings(spark, f"{tmp_path}/listings"), "listing_id", "price"
    ) == [(1, None), (2, 2.5)]


def test_reads_parquet_files_with_mixed_types_and_partition_layouts(
    spark, tmp_path, mounted
):
    files = {
        f"{n:02d}": {
            "review_count_value": [float(n) if n % 2 else n],
            "data_source": ["a"],
        }
        for n in range(20)
    }
    files["data_source=b/big"] = {"review_count_value": [2**62 + 1]}
    files["data_source=c/text"] = {"review_count_value": ["7"]}
    write(tmp_path / "listings.parquet", files)
    actual = collect_sorted(
        read_listings(spark, f"{mounted}/listings"), "data_source", "review_count_value"
    )
    assert actual == [*(("a", n) for n in range(20)), ("b", 2**62 + 1), ("c", 7)]
    assert len(parquet_groups(spark, f"{tmp_path}/listings.parquet")) == 4


@pytest.mark.parametrize(
    ("kind", "sound"), [("parquet", {"price": [1.0]}), ("csv", b"price\n1.0\n")]
)
def test_unreadable_file_error_includes_path(spark, tmp_path, kind, sound):
    write(
        tmp_path / f"listings.{kind}",
        {"sound": sound, "damaged": b"\xff\x00 neither\nformat"},
    )
    with pytest.raises(
        UnreadableFileError, match=rf"Can't read .*listings\.{kind}/damaged"
    ):
        read_listings(spark, f"{tmp_path}/listings")


def test_combine_overwrites_parquet_csv_and_summary_outputs(spark, tmp_path):
    parquet_data = {
        "listing_id": [1],
        "data_source": ["trends"],
        "clean_product_id": ["007"],
    }
    write(
        tmp_path,
        {
            "a.parquet": parquet_data,
            "b.csv": b"is_prime,data_source,listing_id\r\nTrue,bestsellers,2\r\n",
        },
    )
    output_dir = str(tmp_path / "out")
    cli.main(["combine", output_dir, f"{tmp_path}/a"])
    combined_df = clean.combine_clean_tables(
        spark, [f"{tmp_path}/a", f"{tmp_path}/b"], output_dir
    )
    assert collect_sorted(
        combined_df, "listing_id", "clean_product_id", "is_prime"
    ) == [(1, "007", False), (2, None, True)]
    assert_same_rows(
        read_listings_csv(spark, f"{get_listings_path(output_dir)}.csv"), combined_df
    )
    assert collect_sorted(
        clean.SUMMARY.load(spark, output_dir), "total_products", "trends_count"
    ) == [(2, 1)]
    with pytest.raises(ValueError, match="replaced while it is read"):
        clean.combine_clean_tables(spark, [get_listings_path(output_dir)], output_dir)
