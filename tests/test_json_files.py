"""Tests for splitting nested JSON across tasks and for the file manifest. All malformed files are synthetic."""

import json
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from shelflens import cli
from shelflens.jobs.restore import restore_tables
from shelflens.jobs.resume import IncrementalCleaning
from shelflens.schemas import build_schema
from shelflens.sources import landing, storage
from shelflens.sources.audit import profile_json_feeds, sample_json_fields
from shelflens.sources.feeds import read_listing_feed
from shelflens.sources.json_blocks import iter_entries
from shelflens.sources.json_files import read_json_records
from shelflens.sources.landing import LandingZone
from tests import awkward, by_hand
from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    write_landing_files,
    rows_of,
    rows_read,
    table,
    collect_sorted,
)

JSON_FRAGMENTS = [
    *'{}[],:" \n',
    '"a"',
    '"b":',
    '"\\"',
    "1",
    "-0",
    ".5",
    "e+",
    "null",
    "true",
    "NaN",
    "[]",
    "{}",
    "é",
]
ADVERSARIAL_STRINGS = [
    "{",
    "}",
    '",{"',
    "\\",
    '\\"',
    "],[",
    "é😀",
    "a",
    ":",
    '{"a": [{',
]


def generate_adversarial_documents(count):
    """Yield documents whose strings contain JSON delimiters, mutating one or two characters in every second one."""
    rng = random.Random(8)

    def random_string():
        return "".join(rng.choices(ADVERSARIAL_STRINGS, k=rng.randrange(4)))

    def random_value(kinds):
        kind = (
            kinds[0]
            if kinds and rng.random() < 0.85
            else rng.choice("ssn{[" if kinds else "ssn")
        )
        indices = range(rng.randrange(5))
        if kind == "{":
            return {
                "product_id" if n == 1 else f"{random_string()}{n}": random_value(
                    kinds[1:]
                )
                for n in indices
            }
        return (
            [random_value(kinds[1:]) for _ in indices]
            if kind == "["
            else random_string() if kind == "s" else rng.choice([12, None])
        )

    for doc_index in range(count):
        document = random_value(rng.choice(["{[{s", "{{[{", "[{[", "{[{{["]))
        json_text = json.dumps(
            document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        for _ in range(doc_index % 2 * rng.randint(1, 2)):
            offset = rng.choice(
                [n for n, char in enumerate(json_text) if char in '{}[],:"'] or [0]
            )
            json_text = (
                json_text[:offset]
                + rng.choice(["", *',,{]"x'])
                + json_text[offset + rng.randrange(2) :]
            )
        yield json_text


def build_file_rows(texts):
    return [
        {
            "file_id": file_id,
            "run_id": 1,
            "file_name": "trends.json",
            "landed_at": DEFAULT_TIMESTAMP,
            "file_text": text,
        }
        for file_id, text in enumerate(texts)
    ]


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(awkward.BROKEN_JSON)
    | st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=8).map("".join)
)
def test_iter_entries_matches_strict_json_validation(text):
    for candidate in (text, f"[{text}]", f'{{"k":{text}}}'):
        if by_hand.load_json(candidate) is by_hand.INVALID_JSON:
            with pytest.raises(ValueError):
                list(iter_entries(candidate, 2))
        else:
            assert list(iter_entries(candidate, 2))


def test_read_and_audit_results_are_independent_of_split_boundaries(
    tiny_ranges, tmp_path
):
    record = '{"product_id": "a long enough text to fill a block of its own"}'
    malformed_templates = [
        "\ufeff{}",
        "{}{{",
        "{} x",
        "{},",
        "[{},]",
        '{{"a": [{},], "b": [{{}}]}}',
        '{{"a": [1, 2] "b": [{}]}}',
    ]
    texts = [
        *generate_adversarial_documents(300),
        *awkward.BROKEN_JSON,
        "\ufeff",
        *(template.format(record) for template in malformed_templates),
    ]
    files = build_file_rows(
        [
            *texts,
            json.dumps({f"key {{{n}": [json.loads(record)] * n for n in range(30)}),
        ]
    )
    landing_dir = write_landing_files(tmp_path, files)
    manifest = LandingZone(tiny_ranges, landing_dir).files()
    assert_same_rows(
        read_listing_feed(tiny_ranges, landing_dir).drop("landing_date"),
        list(by_hand.parse_feed_records(files)),
    )
    assert_same_rows(
        profile_json_feeds(manifest), [by_hand.profile_file(file) for file in files]
    )
    assert_same_rows(
        sample_json_fields(manifest),
        sample_json_fields(table(tiny_ranges, "feed_files", files)),
    )


def test_tracks_positions_and_keys_to_depth_three(tiny_ranges, tmp_path):
    def flatten(value, positions=(), keys=()):
        if len(positions) == 3 or not isinstance(value, dict | list) or not value:
            n_keys = len(value) if isinstance(value, dict) else None
            yield {"places": list(positions), "keys": list(keys), "n_keys": n_keys}
        else:
            members = (
                value.items()
                if isinstance(value, dict)
                else ((None, element) for element in value)
            )
            for position, (key, member) in enumerate(members):
                yield from flatten(member, (*positions, position), (*keys, key))

    files = build_file_rows(generate_adversarial_documents(200))
    docs = enumerate(by_hand.load_json(file["file_text"]) for file in files)
    expected = [
        {"file_id": n, **entry}
        for n, doc in docs
        if doc is not by_hand.INVALID_JSON
        for entry in flatten(doc)
    ]
    records_df = read_json_records(
        LandingZone(tiny_ranges, write_landing_files(tmp_path, files)).files(),
        ["file_id"],
        3,
        build_schema("product_id"),
    )
    assert_same_rows(
        records_df.where("shape IS NOT NULL").drop("shape", "record"), expected
    )


def test_reads_large_and_deeply_nested_records_from_spark_only_path(
    spark, tmp_path, mounted
):
    fields = {
        "image_url": f'"{"A" * 21_000_000}"',
        "serial": "7" * 5000,
        "trail": "[" * 1100 + "]" * 1100,
        "seller": '"half a pair: \\ud800"',
    }
    records = [
        f'{{"product_id": "{name}", "{name}": {value}}}'
        for name, value in fields.items()
    ]
    write_landing_files(
        tmp_path,
        build_file_rows(
            [
                f'{{"Books": [{",".join(records)}, {{}}]}}',
                *(f"[{record}]" for record in records[1:3]),
            ]
        ),
    )
    listings_df = read_listing_feed(spark, mounted).selectExpr(
        "*", "length(image_url) AS letters"
    )
    assert collect_sorted(
        listings_df, "list_pos", "product_id", "n_keys", "letters", "seller"
    ) == [
        (0, "image_url", 2, 21_000_000, None),
        (1, "serial", 2, None, None),
        (2, "trail", 2, None, None),
        (3, "seller", 2, None, "half a pair: ?"),
        (4, None, 0, None, None),
    ]
    samples_df = sample_json_fields(LandingZone(spark, mounted).files()).where(
        "field_pos = 1"
    )
    assert collect_sorted(
        samples_df, "file_id", "value_kind", "sample_value", "sample_json"
    ) == [
        (0, "string", "A" * 100 + "...", None),
        (1, "number", None, fields["serial"]),
        (2, "array", None, fields["trail"]),
    ]


def test_excessive_nesting_fails_job_unless_file_is_malformed(spark):
    def get_status(text):
        return collect_sorted(
            profile_json_feeds(table(spark, "feed_files", build_file_rows([text]))),
            "status",
        )

    assert get_status("[" * 200_000) == ["invalid"]
    with pytest.raises(PythonException, match="RecursionError"):
        get_status("[" * 200_000 + "]" * 200_000)


@pytest.mark.parametrize("fault", ["oops", '"', "{"])
def test_reports_malformed_file_without_reassembling_it(tiny_ranges, tmp_path, fault):
    records = ",".join(['{"product_id": "B000000001"}'] * 200)
    landing_dir = write_landing_files(
        tmp_path / "landing",
        build_file_rows([f'{{"Books": [{records},{fault}{records}]}}']),
    )
    records_df = read_json_records(
        LandingZone(tiny_ranges, landing_dir).files(),
        ["file_id"],
        2,
        build_schema("rank"),
        f"{tmp_path}/work",
    )
    assert collect_sorted(records_df, "file_id", "shape") == [(0, None)]
    assert all(
        len(row["before"]) < 50
        for row in rows_of(tiny_ranges.read.parquet(f"{tmp_path}/work/contexts"))
    )


def test_manifest_is_partitioned_and_paginated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "NAMES_PER_TASK", 10)
    monkeypatch.setattr(landing, "FILES_PER_PAGE", 20)
    files = build_file_rows(f"[{','.join('1' * n)}]" for n in range(50))
    manifest = LandingZone(spark, write_landing_files(tmp_path, files)).files()
    assert len(manifest.inputFiles()) == 6
    assert [
        len(page.inputFiles()) for page in landing.read_file_chunks(manifest, [], "{")
    ] == [20, 20, 10]
    assert_same_rows(
        profile_json_feeds(manifest), [by_hand.profile_file(file) for file in files]
    )


def test_incremental_run_reads_only_late_arriving_file_with_old_mtime(spark, tmp_path):
    files = build_file_rows(["{}"] * 30)
    job = IncrementalCleaning(spark, str(tmp_path / "out"))
    job.run(write_landing_files(tmp_path / "landing", files[1:]))
    landing_dir = write_landing_files(tmp_path / "landing", files[:1])
    os.utime(next((tmp_path / "landing").glob("*_1_0_trends.json")), (0, 0))
    with rows_read(spark, landing_dir) as chunk_counts:
        job.run(landing_dir)
    assert (
        sum(chunk_counts) == len(["{", "}"])
        and collect_sorted(job.ledger(), "status") == ["cleaned"] * 30
    )


def test_restore_skips_only_non_dataset_keys_and_invalid_json(spark, tmp_path, caplog):
    document = {
        "timestamp": 12.5,
        "bestsellers": {"Toys": []},
        "trends": {
            "Books": [
                {"product_id": "007", "unknown": None},
                4,
                {"scraped_at": "2024-07-01T12:00:00"},
            ]
        },
        "categories_scraped": ["Books"],
        "price_history": {"Books_007": [{"product_id": "no dataset"}]},
        "reviews": {
            "Books_007": [
                {
                    "record_id": 2**62 + 1,
                    "review_images": ["a", None, ""],
                    "review_video": False,
                }
            ]
        },
    }
    landing_dir = write_landing_files(
        tmp_path / "landing",
        build_file_rows([json.dumps(document), json.dumps(document)[:-1]]),
    )
    output_dir = tmp_path
    cli.main(["restore", landing_dir, str(output_dir)])
    cards_df, details_df, reviews_df = restore_tables(
        LandingZone(spark, landing_dir).files(), str(output_dir)
    ).values()
    assert collect_sorted(
        cards_df,
        "dataset",
        "feed_key",
        "array_index",
        "n_keys",
        "product_id",
        "scraped_at",
    ) == [
        ("trends", "Books", 0, 2, "007", None),
        ("trends", "Books", 2, 1, None, DEFAULT_TIMESTAMP),
    ]
    assert collect_sorted(reviews_df, "record_id", "review_images", "review_video") == [
        (2**62 + 1, ["a", None, ""], False)
    ]
    assert details_df.isEmpty() and "Skipped 1 files" in caplog.text
    assert collect_sorted(spark.read.json(f"{output_dir}/skipped.json"), "file_id") == [
        1
    ]
