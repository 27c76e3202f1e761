from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelflens.llm import exact_dedup
from shelflens.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.samples import (
    document,
    frame,
    make_edge_case_documents,
    add_passthrough_columns,
    generate_text,
    sha256,
    words_of,
)
from tests.support import assert_same_rows, physical_plan, collect_sorted

ROWS = [
    *make_edge_case_documents(),
    *(document(i, generate_text(5, i)) for i in range(200)),
    *(document(1000 + i, "hot" + " " * (i % 3) + "text") for i in range(100)),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (-len(row["text"] or ""), row["doc_id"] is None, row["doc_id"]),
    ):
        groups["".join(words_of(row["text"]))].append(row)
    return groups


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = {1: "ab", 2: "a b ", 3: "a\t\nb", 4: "a b", 5: "AB", 6: None, 7: " "}
    marked_df = mark_exact_duplicates(
        frame(spark, [document(*item) for item in texts.items()])
    )
    assert collect_sorted(marked_df, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]


@pytest.mark.parametrize("max_broadcast_blocks", [1, 1000])
def test_edge_case_documents_match_reference(spark, max_broadcast_blocks):
    docs_df = frame(spark, ROWS)
    groups = group_duplicates(ROWS)
    expected = [
        {
            "doc_id": row["doc_id"],
            "keep_id": group[0]["doc_id"],
            "group_size": len(group),
            "kept": row == group[0],
            "text_sha256": sha256(normalized_text),
        }
        for normalized_text, group in groups.items()
        for row in group
    ]
    assert_same_rows(mark_exact_duplicates(docs_df, max_broadcast_blocks), expected)
    deduplicated_df = drop_exact_duplicates(docs_df, max_broadcast_blocks)
    assert_same_rows(
        deduplicated_df,
        add_passthrough_columns([group[0] for group in groups.values()]),
    )


def test_filter_has_few_false_positives_and_unique_rows_skip_shuffle(spark):
    digests_df = spark.range(20_000).select(
        F.sha2((F.col("id") % 19_900).cast("string"), 256).alias("digest")
    )
    unique_df, candidates_df = exact_dedup.build_duplicate_filter(digests_df).split(
        digests_df
    )
    assert 200 <= candidates_df.count() < 300
    assert "hashpartitioning" not in physical_plan(unique_df)


def test_no_python_runs_in_tasks(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for result_df in (mark_exact_duplicates(docs_df), drop_exact_duplicates(docs_df)):
        assert not any(
            keyword in physical_plan(result_df)
            for keyword in ("Python", "Arrow", "Pandas", "RDD")
        )


def test_empty_table(spark):
    assert (
        mark_exact_duplicates(frame(spark, [])).count()
        == drop_exact_duplicates(frame(spark, [])).count()
        == 0
    )
