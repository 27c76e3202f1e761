from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelflens.llm.mixing import plan_mix, with_sequence
from shelflens.llm.queries import CURRICULUM
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    document,
    frame,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, physical_plan, rows_of, collect_sorted


def make_sources(**doc_counts):
    """Build the given number of ten-word documents for each source."""
    sources = [
        None if source == "unnamed" else source
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    return [
        document(doc_id, generate_text(10, doc_id), source)
        for doc_id, source in enumerate(sources)
    ]


def test_excess_budget_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # In code point order, B, a, b and null get weights 5, 2, 1 and 5. Of the 3,000-word budget, B is capped at 200;
    # null is then allocated 1,750 but capped at 1,600; a and b split the remaining 1,200.
    usage = plan_mix(
        frame(spark, make_sources(a=60, B=10, b=50, unnamed=80)), CURRICULUM
    ).usage()
    totals = usage.groupBy("source", "source_size", "target").sum("taken")
    assert collect_sorted(totals, *totals.columns) == [
        ("B", 100, 200, 200),
        ("a", 600, 800, 800),
        ("b", 500, 400, 400),
        (None, 800, 1600, 1600),
    ]


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedules = {"rising": (0, 2), "flat": (1, 1), "late": (0, 0, 4)}
    docs = frame(spark, make_sources(rising=100, flat=100, late=100, unused=100))
    positions = defaultdict(list)
    for row in rows_of(plan_mix(docs, schedules, budget=0.75).usage()):
        positions[row["source"]] += row["positions"]
    quantiles = (np.arange(100) + 0.5) / 100
    assert sorted(positions["flat"]) == pytest.approx(quantiles)
    assert sorted(positions["rising"]) == pytest.approx(np.sqrt(quantiles))
    assert sorted(positions["late"]) == pytest.approx(0.5 + np.sqrt(quantiles) / 2)
    assert not positions["unused"]


def test_arrange_orders_rows_by_position(spark):
    docs = frame(spark, make_sources(a=30, b=50, c=200))
    mix = plan_mix(docs, CURRICULUM)
    draws = sorted(
        (pos, row["source"], row["doc_id"])
        for row in rows_of(mix.usage())
        for pos in row["positions"]
    )
    ordered = mix.arrange(docs)
    assert ordered.columns == docs.columns
    assert [row["doc_id"] for row in ordered.collect()] == [
        doc_id for *_, doc_id in draws
    ]


def test_sequence_follows_write_order_regardless_of_read_order(spark, tmp_path):
    files = {
        "part-99998": range(3),
        "part-99999": range(3, 3),
        "part-100000": range(3, 500),
        "part-100001": [500],
    }
    for name, ids in files.items():
        table = pa.Table.from_pylist(
            [document(n, generate_text(20, n)) for n in ids], DOCUMENT_SCHEMA
        )
        pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=50)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    numbered = with_sequence(session.read.parquet(str(tmp_path)))
    read_order = [(row["sequence"], row["doc_id"]) for row in numbered.collect()]
    assert read_order != sorted(read_order) == [(n, n) for n in range(501)]
    assert "Exchange hashpartitioning" not in physical_plan(numbered)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_sequence_follows_row_order_for_in_memory_input(spark, rows):
    docs = frame(spark, rows).orderBy("text", "doc_id")
    numbered = with_sequence(docs)
    assert numbered.columns == docs.columns
    assert_same_rows(
        numbered,
        [{**row.asDict(), "sequence": n} for n, row in enumerate(docs.collect())],
    )


def test_mix_handles_edge_cases_and_is_deterministic(spark):
    rows = [
        *make_edge_case_documents(),
        *(
            document(n, generate_text(n % 90, n), "hot" if n % 3 else f"s{n % 7}")
            for n in range(400)
        ),
    ]
    mix = plan_mix(frame(spark, rows), CURRICULUM)
    usage = rows_of(mix.usage())
    by_source = defaultdict(list)
    sizes = Counter((row["doc_id"], len(words_of(row["text"]))) for row in rows)
    assert Counter((row["doc_id"], row["size"]) for row in usage) == sizes
    for row in usage:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        by_source[row["source"]].append(row)
    for group in by_source.values():
        assert (
            abs(sum(row["taken"] for row in group) - group[0]["target"])
            <= max(row["size"] for row in group) / 2
        )
    assert sum(group[0]["target"] for group in by_source.values()) == pytest.approx(
        1.5 * sum(r["size"] for r in usage)
    )
    ordered = rows_of(mix.arrange(frame(spark, rows)))
    assert sum(len(words_of(row["text"])) for row in ordered) == sum(
        row["taken"] for row in usage
    )
    assert_same_rows(
        plan_mix(frame(spark, rows[::-1]).repartition(7), CURRICULUM).usage(), usage
    )


@pytest.mark.parametrize("rows", [[], [document(1, None), document(2, " ", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(frame(spark, rows), CURRICULUM)
    assert collect_sorted(mix.usage(), "target", "taken") == [(0, 0)] * len(rows)
    assert mix.arrange(frame(spark, rows)).count() == 0
