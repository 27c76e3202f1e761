"""Tests for the corpus pipeline and predefined queries on the sample tables."""

import re
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from shelflens.llm import queries, queries_sql
from shelflens.llm.mixing import plan_mix
from shelflens.llm.substring_dedup import remove_repeated_passages
from shelflens.workspace import materialize
from tests.llm.samples import (
    document,
    frame,
    make_edge_case_documents,
    add_passthrough_columns,
    generate_text,
    sha256,
    words_of,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    rows_of,
    read_table_rows,
    collect_sorted,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
    ],
    ids=["exact", "substring", "warc"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, sample_dir),
            connection.sql(statement).to_arrow_table().to_pylist(),
        )


@pytest.mark.parametrize(
    "stage, lookups",
    [
        (corpus_pipeline.remove_near_copies, 1),
        (corpus_pipeline.mix_sources, 1),
        (lambda spark, docs, data_dir: remove_repeated_passages(docs), 1),
    ],
    ids=["near copies", "mixing", "passages"],
)
def test_texts_are_shuffled_by_join_key_only_once(spark, sample_dir, stage, lookups):
    """``lookups`` is the number of lookup tables (which carry no text) joined to the documents."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    plan = physical_plan(
        stage(session, queries.read_corpus_table(session, sample_dir), sample_dir)
    )
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\((?:cast\()?(?:origin|document)", plan
            )
        )
        == lookups + 1
    )


def test_held_out_toxicity_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    scores = rows_of(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scores
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scores
        if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
    )


def test_output_is_filtered_deduplicated_and_decodes_to_source_text(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    toxic_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["toxic"]
    }
    result = rows_of(corpus_pipeline.run(spark, sample_dir))
    doc_counts = Counter(row["doc_id"] for row in result)
    assert all(row["decoded_sha256"] == sha256(texts[row["doc_id"]]) for row in result)
    assert set(doc_counts.values()) == {1, 2} and len(doc_counts) > len(texts) / 2
    assert len({"".join(words_of(texts[doc_id])) for doc_id in doc_counts}) == len(
        doc_counts
    )
    assert len(toxic_ids & doc_counts.keys()) < len(toxic_ids) / 5


def test_tokenize_preserves_training_order(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = frame(
        session,
        [
            document(n, generate_text(1 + n % 40, n), f"source {n % 3}")
            for n in range(200)
        ],
    )
    draws = rows_of(
        plan_mix(docs, queries.CURRICULUM).draws.orderBy("position", "origin")
    )
    mixed = materialize(corpus_pipeline.mix_sources(session, docs, sample_dir), "mixed")
    tokens = corpus_pipeline.tokenize(session, mixed, sample_dir)
    assert collect_sorted(tokens, "sequence", "doc_id") == list(
        enumerate(draw["document"]["doc_id"] for draw in draws)
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_preserve_columns(spark, sample_dir, rows):
    tables = [frame(spark, rows)]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], sample_dir), name))
    assert all(table.columns == tables[0].columns for table in tables[:-1])
    non_toxic, exact_deduped, near_deduped, mixed, encoded = map(rows_of, tables[1:])
    assert_same_rows(non_toxic, add_passthrough_columns(rows))
    # Deduplication keeps the blank text over the null and empty ones, and one of the three duplicates (with a non-null id).
    expected = add_passthrough_columns(
        [row for i, row in enumerate(rows) if i not in (0, 1, 7, 10)]
    )
    assert_same_rows(exact_deduped, expected)
    assert_same_rows(near_deduped, expected)
    assert bool(mixed) == bool(rows)
    assert all(
        row in expected and words_of(row["text"]) and mixed.count(row) <= 2
        for row in mixed
    )
    assert Counter(
        (row["doc_id"], row["decoded_sha256"]) for row in encoded
    ) == Counter((row["doc_id"], sha256(row["text"])) for row in mixed)
