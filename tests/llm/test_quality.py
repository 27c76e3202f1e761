"""Tests for quality metrics (against a pure-Python reference) and per-group adaptive limits."""

import math
import random
import re
from collections import Counter

import pytest

from shelflens.llm import quality
from shelflens.llm.quality import (
    adaptive_limits,
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
    sketch_signals,
)
from shelflens.workspace import store
from tests.llm.samples import (
    document,
    frame,
    make_edge_case_documents,
    add_passthrough_columns,
    words_of,
)
from tests.support import assert_same_rows, physical_plan, rows_of, collect_sorted


def counts_by_hand(row):
    words = words_of(row["text"])
    lines = [line for line in (row["text"] or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in row["text"] or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def make_synthetic_text(seed, letters=5, symbols=0, words=40):
    """Generate random words of length ``letters``; the first ``symbols`` words end in a symbol."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghijklmnop", k=letters)) for _ in range(words)
    )
    return " ".join(
        f"{word[:-1]}#" if i < symbols else word for i, word in enumerate(random_words)
    )


def test_metrics_match_reference_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a\x01 ", "b ", "1 ", "a\n", "\n", "<é> ", "\r\n", " ", "🙂\t"]
    rows = [
        document(
            n, "".join(rng.choices(parts[: rng.randint(1, 11)], k=rng.randrange(60)))
        )
        for n in range(400)
    ]
    rows += [*make_edge_case_documents(), document(999, "same " * 50_000)]
    docs = frame(spark, rows).selectExpr(
        "*", "1 AS `group`", "2 AS lines", "3 AS n_words", "4 AS limits"
    )
    evaluated = rows_of(evaluate_quality(docs))
    assert all(
        row["kept"] == (not row["base_failed"] and not row["outliers"])
        for row in evaluated
    )
    expected = [counts_by_hand(row) for row in rows]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in evaluated], expected
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality, "START_BITS", 62)
    rows = [
        document(n, f"{make_synthetic_text(n)} {make_synthetic_text(n, words=n % 9)}")
        for n in range(30)
    ]
    actual = compute_text_metrics(frame(spark, rows)).select(
        "document.doc_id", *quality.BASE_COUNTS, "base_failed"
    )
    assert_same_rows(actual, [counts_by_hand(row) for row in rows])


def test_outliers_are_detected_with_per_group_limits(spark):
    groups = [
        ("web", "en", 5, 0, 300),
        ("code", "en", 5, 20, 25),
        (None, None, 12, 0, 25),
        ("web", "de", 12, 0, 25),
    ]
    baseline = [
        document(0, make_synthetic_text(seed, letters, symbols), source, lang)
        for source, lang, letters, symbols, count in groups
        for seed in range(count)
    ]
    long_words = make_synthetic_text(-1, letters=12)
    symbols = make_synthetic_text(-1, symbols=20)
    repeated_lines = make_synthetic_text(-1) + "\nmenu" * 4
    accepted = [
        document(1, symbols, "code"),
        document(2, long_words, "web", "de"),
        document(3, long_words, None, None),
        document(4, long_words, "a rare source takes the limits of its language", "de"),
        document(
            5,
            make_synthetic_text(-1),
            "web",
            "a rare language takes those of the corpus",
        ),
        document(6, make_synthetic_text(-1, symbols=1)),
    ]
    rejected = [
        document(1, symbols),
        document(12, long_words),
        document(13, make_synthetic_text(-1), "web", "de"),
        document(14, long_words, "web", "xx"),
        document(15, make_synthetic_text(-1).upper()),
        document(16, repeated_lines),
        document(17, make_synthetic_text(-1, words=9)),
    ]
    docs = frame(spark, baseline + accepted + rejected)
    assert collect_sorted(
        evaluate_quality(docs, least_group_size=20).where("NOT kept"),
        "doc_id",
        "outliers",
    ) == [
        (1, ["symbols"]),
        *((doc_id, ["word_length"]) for doc_id in (12, 13, 14)),
        (15, ["capitals"]),
        (16, ["repeated_lines"]),
        (17, []),
    ]
    assert_same_rows(
        drop_low_quality(docs, least_group_size=20),
        add_passthrough_columns(baseline + accepted),
    )


def test_merged_sketches_match_full_dataset_quartiles_within_error_bound(spark):
    symbols = [random.Random(n).randrange(200) for n in range(401)]
    rows = [
        document(n, make_synthetic_text(n, symbols=count, words=200))
        for n, count in enumerate(symbols)
    ]
    full_sketch, head_sketch, tail_sketch = (
        sketch_signals(compute_text_metrics(frame(spark, part)))
        for part in (rows, rows[:50], rows[50:])
    )
    [limits] = collect_sorted(
        adaptive_limits(head_sketch.union(tail_sketch), fence=1), "limits"
    )
    assert [limits] == collect_sorted(adaptive_limits(full_sketch, fence=1), "limits")
    q1, q3 = (
        sorted(symbols)[math.ceil(quantile * 401) - 1] / 200
        for quantile in (0.25, 0.75)
    )
    [upper_limit] = (limit["high"] for limit in limits if limit["signal"] == "symbols")
    assert upper_limit == pytest.approx(
        q3 + (q3 - q1), abs=quality.RELATIVE_ERROR * (2 * q3 + q1)
    )


def test_incremental_evaluation_with_stored_sketches_matches_full_recompute(
    spark, tmp_path
):
    corpus = frame(spark, [document(n, make_synthetic_text(n)) for n in range(150)])
    new_batch = frame(
        spark,
        [
            document(200 + n, make_synthetic_text(n, symbols=20 if n else 0))
            for n in range(10)
        ],
    )
    stored_sketches = store(
        sketch_signals(compute_text_metrics(corpus)), f"{tmp_path}/sketches"
    )
    evaluated = evaluate_quality(new_batch, earlier=stored_sketches)
    assert_same_rows(
        evaluated, evaluate_quality(corpus.union(new_batch)).where("doc_id >= 200")
    )
    assert collect_sorted(evaluated.where("kept"), "doc_id") == [200]


@pytest.mark.parametrize(
    "texts", [[], [None, "too short"]], ids=["no rows", "no row to learn from"]
)
def test_no_valid_rows_to_compute_limits(spark, texts):
    evaluated = evaluate_quality(frame(spark, [document(1, text) for text in texts]))
    assert collect_sorted(evaluated, "kept", "outliers") == [(False, [])] * len(texts)


def test_texts_are_split_once_in_the_jvm_and_never_shuffled(spark, sample_dir):
    plan = physical_plan(
        compute_text_metrics(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert (
        not re.search("Exchange|Python|Arrow|Pandas", plan)
        and plan.count("sequence(") == 1
    )
