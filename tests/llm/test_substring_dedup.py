import random
from itertools import chain

import pyarrow as pa
import pytest

from shelflens.llm import substring_dedup
from shelflens.llm.batches import split_words
from shelflens.llm.substring_dedup import remove_repeated_passages, super_kmers
from tests.llm.samples import (
    document,
    frame,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, rows_of, collect_sorted


def reference_substring_dedup(rows, window):
    def get_windows(row):
        words = words_of(row["text"]) if row["doc_id"] is not None else []
        return [
            (pos, " ".join(words[pos : pos + window]))
            for pos in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for row in rows:
        for _, passage in get_windows(row):
            min_doc_ids[passage] = min(
                min_doc_ids.get(passage, row["doc_id"]), row["doc_id"]
            )
    for row in rows:
        words = words_of(row["text"])
        removed = {
            pos + n
            for pos, passage in get_windows(row)
            if min_doc_ids[passage] < row["doc_id"]
            for n in range(window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "n_removed": len(removed),
            "text": deduped_text,
        }


def make_overlapping_documents():
    rng = random.Random(3)
    passages = [
        generate_text(length, length).split() for length in (20, 49, 50, 51, 130, 400)
    ]
    for doc_id in rng.sample(range(1000), 90):
        parts = [
            generate_text(rng.randint(0, 30), doc_id),
            *rng.choice(passages)[rng.choice([0, 0, 1, 9]) :],
        ]
        yield document(
            doc_id,
            rng.choice([" ", "\n", " \t"]).join(
                [*parts, generate_text(rng.randint(0, 30), -doc_id)]
            ),
        )
    yield from (document(2000 + n, "la " * 300) for n in range(3))
    yield document(3000, " ".join([generate_text(60, "self")] * 2))


@pytest.mark.parametrize(
    "window, strings_per_bucket", [(50, 2048), (50, 3), (4, 5), (1, 100)]
)
def test_matches_brute_force_reference(spark, window, strings_per_bucket):
    rows = [*make_edge_case_documents(), *make_overlapping_documents()]
    result = remove_repeated_passages(frame(spark, rows), window, strings_per_bucket)
    assert_same_rows(
        result.drop("removed"), list(reference_substring_dedup(rows, window))
    )


def test_spans_are_merged_and_windows_are_matched_against_original_text(spark):
    texts = {1: "a b c d", 2: "x a b c d y z b c d", 3: "c d y", 4: "x y z", 5: "A b c"}
    result = rows_of(
        remove_repeated_passages(
            frame(spark, [document(*item) for item in texts.items()]), 3
        )
    )
    assert {
        row["doc_id"]: (row["text"], [tuple(span.values()) for span in row["removed"]])
        for row in result
    } == {
        1: ("a b c d", []),
        2: ("x y z", [(1, 5), (7, 10)]),
        3: ("", [(0, 3)]),
        4: ("x y z", []),
        5: ("A b c", []),
    }


def test_super_kmers_cover_each_window_once_with_fewer_strings():
    _, runs = super_kmers(split_words(pa.array([generate_text(5000, 1)])), 50)
    assert (runs["length"] - 49).sum() == 4951
    assert len(runs["length"]) < 4951 / 15


def test_empty_table(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0


@pytest.fixture
def bucket_loads(monkeypatch):
    """Record the number of strings per bucket at each level."""
    bucket_sizes = []

    def spy_repeats(strings, *args, original=substring_dedup._repeats):
        bucket_sizes.append(collect_sorted(strings.groupBy("bucket").count(), "count"))
        return original(strings, *args)

    monkeypatch.setattr(substring_dedup, "_repeats", spy_repeats)
    return bucket_sizes


def test_repetitive_document_emits_each_distinct_string_once(spark, bucket_loads):
    rows = [
        document(1, "la " * 400_000),
        document(2, "la " * 60),
        document(3, "la " * 100_000),
    ]
    assert collect_sorted(
        remove_repeated_passages(frame(spark, rows)), "n_removed"
    ) == [0, 60, 100_000]
    assert sum(chain(*bucket_loads)) == 2 + 1 + 2


def test_common_passage_shorter_than_window_causes_no_skew_or_row_explosion(
    spark, bucket_loads
):
    rows = [
        document(
            n,
            f"{generate_text(40, n)} {n} {generate_text(45, 'shared')} {n} {generate_text(40, -n)}",
        )
        for n in range(2200)
    ]
    assert set(
        collect_sorted(remove_repeated_passages(frame(spark, rows)), "n_removed")
    ) == {0}
    assert max(chain(*bucket_loads)) < 1.5 * substring_dedup.STRINGS_PER_BUCKET
    assert 0 < sum(chain(*bucket_loads[1:])) < 2 * len(rows)
