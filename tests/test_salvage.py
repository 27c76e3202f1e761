"""Test record recovery from malformed feeds up to the first parse error. The malformed files are synthetic."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflens import cli
from shelflens.jobs.salvage import FAULTS, salvaged_table_path
from shelflens.plans.records import locate_feed_faults, salvage_feed_records
from shelflens.schemas import build_schema
from shelflens.sources.feeds import FEED_FILE_NAMES, salvage_feeds
from shelflens.sources.json_blocks import parse_until_error
from shelflens.sources.json_files import read_json_records
from shelflens.sources.landing import LandingZone
from shelflens.sources.listings import get_listings_path, read_listings
from tests import awkward, by_hand
from tests.support import (
    assert_same_rows,
    write_landing_files,
    read_table_rows,
    collect_sorted,
    write_tables,
)
from tests.test_json_files import build_file_rows, generate_adversarial_documents

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=6,
)


def reference_repair_feeds(files):
    """Yield each malformed feed, truncated and closed after the last record that results in valid JSON."""
    for file in files:
        text = file["file_text"]
        if (
            file["file_name"] in FEED_FILE_NAMES
            and by_hand.load_json(text) is by_hand.INVALID_JSON
        ):
            candidates = (
                f"{text[: brace.end()]}]}}"
                for brace in reversed(list(re.finditer("}", text)))
            )
            valid_candidates = (
                candidate
                for candidate in candidates
                if by_hand.load_json(candidate) is not by_hand.INVALID_JSON
            )
            yield {**file, "file_text": next(valid_candidates, "{}")}


def cards(count, start_id=0):
    return ",".join(
        f'{{"product_id": "B{n:09}", "product_name": "Kettle"}}'
        for n in range(start_id, start_id + count)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUES, max_size=3), st.booleans(), st.sampled_from([None, 1]))
def test_truncation_at_any_byte_reports_error_at_end_of_input(
    values, ensure_ascii, indent
):
    data = json.dumps({"é": values}, ensure_ascii=ensure_ascii, indent=indent).encode()
    assert [
        parse_until_error(data[:length], 2)[1] for length in range(len(data) + 1)
    ] == [*range(len(data)), None]


@pytest.mark.parametrize(
    ("sound", "rest"),
    [
        (b'{"a": [{}', b"{}]}"),
        (b'{"a": [{}, ', b"]}"),
        (b'{"a": [{}]} ', b"t"),
        ('{"é": [{}, {"b": '.encode(), b"oops}]}"),
        (b'{"a": [{}, {"b": "', b'\xff"}]}'),
        (b'{"a": [{}, {"b": "', b'\n"}]}'),
        (b'{"a": [{}, ', b'{"b": NaN}]}'),
    ],
)
def test_parsing_stops_at_first_error(sound, rest):
    entries, error_offset = parse_until_error(sound + rest, 2)
    assert ([entry.value for entry in entries], error_offset) == ([{}], len(sound))


def test_salvaged_archive_feeds_match_reference(spark, data_dir):
    repaired_files = list(
        reference_repair_feeds(read_table_rows(data_dir, "feed_files"))
    )
    assert_same_rows(
        salvage_feed_records(spark, data_dir),
        list(by_hand.parse_feed_records(repaired_files)),
    )
    expected_counts = sorted(
        (file["file_id"], len(list(by_hand.parse_feed_records([file]))))
        for file in repaired_files
    )
    assert (
        expected_counts
        and collect_sorted(
            locate_feed_faults(spark, data_dir), "file_id", "salvaged_count"
        )
        == expected_counts
    )


def test_split_reads_match_whole_file_records_and_errors(tiny_ranges, tmp_path):
    texts = list(generate_adversarial_documents(240))
    feed = f'{{"Books": [{cards(40)}], "Toys": [{cards(40)}]}}'
    texts += [text[: len(text) * 2 // 3] for text in texts[::4]] + [
        *awkward.BROKEN_JSON,
        f"\ufeff{feed}",
        feed,
    ]
    texts += [feed[:length] for length in range(len(feed) - 60, len(feed))] + [
        feed.replace("}]", "}, ]"),
        f"{feed}{{",
    ]
    files = build_file_rows(texts)
    salvaged = salvage_feeds(
        LandingZone(
            tiny_ranges, write_landing_files(tmp_path / "landing", files)
        ).files()
    )
    assert_same_rows(
        salvaged.feeds.records.drop("landing_date"),
        list(by_hand.parse_feed_records(reference_repair_feeds(files))),
    )
    whole_file_faults_df = locate_feed_faults(
        tiny_ranges, write_tables(tmp_path, {"feed_files": files})
    )
    assert_same_rows(salvaged.faults.drop("landing_date"), whole_file_faults_df)
    assert set(collect_sorted(whole_file_faults_df, "fault")) == {
        "cut_off",
        "damaged",
        "not_json",
    }


@pytest.mark.parametrize(("opening", "closing"), ['""', "{}"])
def test_split_context_stays_bounded_with_balanced_stray_delimiters(
    tiny_ranges, tmp_path, opening, closing
):
    records = ",".join(['{"product_id": "B000000001"}'] * 200)
    text = f'{{"Books": [{records},{opening}{records}{closing},{records}]}}'
    files_df = LandingZone(
        tiny_ranges, write_landing_files(tmp_path / "landing", build_file_rows([text]))
    ).files()
    assert collect_sorted(
        read_json_records(files_df, [], 2, build_schema("rank"), f"{tmp_path}/work"),
        "shape",
    ) == [None]
    contexts_df = tiny_ranges.read.parquet(f"{tmp_path}/work/contexts")
    assert contexts_df.selectExpr("max(length(before))").first()[0] < 200


def test_salvaged_listings_combine_with_clean_table(spark, tmp_path, mounted):
    valid_feed = f'{{"Books": [{cards(2)}]}}'
    truncated_feed = f'{{"Books": [{cards(1, 2)}], "Toys": [{cards(3, 3)}'[:-4]
    write_landing_files(
        tmp_path / "landing",
        build_file_rows(
            [
                valid_feed,
                truncated_feed,
                f'{{"Toys": [{cards(1, 6)};{cards(1, 7)}]}}',
                "",
                "<html>",
            ]
        ),
    )
    for command in ("clean", "salvage"):
        cli.main([command, f"{mounted}/landing", mounted])
    faults_df = FAULTS.load(spark, mounted).drop("run_id", "data_source")
    assert collect_sorted(faults_df, *faults_df.columns) == [
        (1, "cut_off", len(truncated_feed), 3, "Toys", 1),
        (2, "damaged", 64, 1, "Toys", 0),
        (3, "not_json", 0, 0, None, None),
        (4, "not_json", 0, 0, None, None),
    ]
    cli.main(
        [
            "combine",
            f"{mounted}/all",
            get_listings_path(mounted),
            salvaged_table_path(mounted),
        ]
    )
    combined_df = read_listings(spark, get_listings_path(f"{mounted}/all"))
    assert collect_sorted(combined_df, "clean_product_id") == [
        f"B{n:09}" for n in (0, 1, 2, 3, 4, 6)
    ]
