import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelflens.llm import lm_scoring
from shelflens.llm.corpus import resolve_tokenizer_path
from shelflens.llm.lattice import PieceTrie
from shelflens.llm.lm_scoring import read_vocabulary, score_documents
from shelflens.llm.queries import SUBWORD_PIECES
from tests.llm.samples import (
    ascii_lower,
    document,
    frame,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(resolve_tokenizer_path(SUBWORD_PIECES))


def is_every_third_doc():
    return F.pmod("doc_id", F.lit(3)) == 0


def iter_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(word[len(piece) :], pieces)
            )


@pytest.mark.parametrize(
    "in_step", [1, 3, 100], ids=["all in step", "the longest alone", "all alone"]
)
def test_lattice_matches_brute_force_segmentation(monkeypatch, in_step):
    monkeypatch.setattr("shelflens.llm.lattice.WORDS_PER_ARRAY_STEP", in_step)
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b"bbbb"]
    probs = np.array([0.3, 0.2, 0.2, 0.15, 0.1, 0.05])
    words = [b"a", b"abab", b"bbbbbabaab", b"ba"]
    word_counts = np.array([1, 2, 3, 4])
    marginals, expected = [], np.zeros(len(pieces))
    for word, count in zip(words, word_counts):
        paths = list(iter_segmentations(word, pieces))
        marginals.append(sum(probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(expected, path, count * probs[path].prod() / marginals[-1])
    lattice = PieceTrie(pieces).lattice(pa.array(words))
    assert lattice.log_marginals(np.log(probs)) == pytest.approx(np.log(marginals))
    assert lattice.expected_counts(np.log(probs), word_counts) == pytest.approx(
        expected
    )


def test_unmatched_long_piece_does_not_increase_lattice_size():
    lattice = PieceTrie([b"a", b"b", b"ab", b"b" * 100]).lattice(
        pa.array([b"ab" * 500, b""])
    )
    assert len(lattice.leaving) == len(lattice.arriving) <= 3
    assert lattice.log_marginals(np.log([0.5, 0.2, 0.2, 0.1])) == pytest.approx(
        [500 * math.log(0.5 * 0.2 + 0.2), 0]
    )


def test_log_marginal_is_accurate_for_million_byte_word():
    lattice = PieceTrie([b"a", b"b", b"ab"]).lattice(pa.array([b"ab" * 500_000]))
    assert lattice.log_marginals(np.log([0.5, 0.2, 0.3])) == pytest.approx(
        [500_000 * math.log(0.4)], rel=1e-9
    )


def test_frequent_long_word_is_broadcast_instead_of_joined(
    spark, vocabulary, monkeypatch
):
    joined_words = []

    def spy_add_up_common(*args, original=lm_scoring._add_up_common):
        partial_scores = original(*args)
        joined_words.extend(
            collect_sorted(partial_scores.selectExpr("explode(rare) AS word"), "word")
        )
        return partial_scores

    monkeypatch.setattr(lm_scoring, "_add_up_common", spy_add_up_common)
    rows = [document(n, f"{'=' * 80} {'=' * 80} {n:040}") for n in range(100)]
    scores = score_documents(
        frame(spark, rows), vocabulary, F.lit(False), common_words=10
    )
    assert (
        collect_sorted(scores, "n_known") == [4] * 100
        and len(joined_words) == len(set(joined_words)) == 100
    )


@pytest.mark.parametrize("common_words", [200, 10**6])
def test_scores_match_reference_on_edge_cases(spark, vocabulary, common_words):
    rows = [
        *make_edge_case_documents(),
        *(document(n, generate_text(n, n)) for n in range(60)),
    ]
    log_probs = dict(zip(vocabulary.pieces, np.log(vocabulary.probabilities)))

    @cache
    def log_marginal(word_bytes):
        forward = [0.0]
        for end in range(1, len(word_bytes) + 1):
            terms = [
                forward[i] + log_probs.get(word_bytes[i:end], -math.inf)
                for i in range(max(end - 50, 0), end)
            ]
            forward.append(np.logaddexp.reduce(terms))
        return forward[-1]

    doc_tokens = [[*words_of(ascii_lower(row["text"])), None] for row in rows]
    held_out_mask = [
        row["doc_id"] is not None and row["doc_id"] % 3 == 0 for row in rows
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(doc_tokens, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    expected = [
        {
            "doc_id": row["doc_id"],
            "held_out": is_held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            "score": (
                sum(log_marginal(f" {word}".encode()) for word in tokens[:-1])
                + log_probs[b""]
            )
            / math.log(10),
        }
        for row, tokens, is_held_out in zip(rows, doc_tokens, held_out_mask)
    ]
    assert_same_rows(
        score_documents(
            frame(spark, rows), vocabulary, is_every_third_doc(), 0, common_words
        ),
        expected,
    )


def test_refitting_improves_held_out_scores_without_leakage(spark, vocabulary):
    rows = [document(n, generate_text(80, n)) for n in range(90)]

    def score_first_doc(rows, refits):
        scores = score_documents(
            frame(spark, rows), vocabulary, is_every_third_doc(), refits
        )
        return scores.where("doc_id = 0").first()["score"]

    refit_score = score_first_doc(rows, 1)
    assert score_first_doc(rows, 0) < refit_score < score_first_doc(rows, 2) < 0
    assert score_first_doc(
        [*rows, document(300, rows[0]["text"] * 50)], 1
    ) == pytest.approx(refit_score)


def test_no_training_rows(spark, vocabulary):
    scores = score_documents(
        frame(spark, [document(3, None)]), vocabulary, is_every_third_doc()
    )
    expected = (1, 0, 0, 0, pytest.approx(math.log10(vocabulary.probabilities[0])))
    assert collect_sorted(
        scores, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ) == [expected]


def test_empty_table(spark, vocabulary):
    assert (
        score_documents(frame(spark, []), vocabulary, is_every_third_doc()).count() == 0
    )
