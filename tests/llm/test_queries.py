"""Test the predefined queries with production settings against pure-Python references on a small synthetic corpus."""

import math
import zlib
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelflens.llm import queries
from shelflens.llm.corpus import resolve_tokenizer_path
from shelflens.llm.lm_scoring import PRIOR_COUNT, read_vocabulary
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    find_connected_components,
    document,
    generate_text,
    sha256,
    words_of,
)
from tests.llm.test_bpe import encoders
from tests.llm.test_quality import counts_by_hand
from tests.llm.test_simhash import brute_force_near_pairs, fingerprint
from tests.support import assert_same_rows, collect_sorted

TEXTS = [
    None,
    "",
    *(generate_text(20 + n, n) for n in range(30)),
    generate_text(900, "long"),
    generate_text(900, "long") + " more",
]
ROWS = [document(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(TEXTS)]
ANGLES = [0.0, 0.2, 0.5, 1.5, 1.5, 3.0]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    vectors = [[math.cos(angle), math.sin(angle)] for angle in ANGLES]
    pq.write_table(
        pa.Table.from_pylist(ROWS[::-1], DOCUMENT_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"vec_id": range(len(ANGLES)), "embedding": vectors}),
        data_dir / "embeddings.parquet",
    )
    return str(data_dir)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_embedding_groups(spark, corpus):
    edges = [
        (a, b)
        for a, b in combinations(range(len(ANGLES)), 2)
        if math.cos(ANGLES[a] - ANGLES[b]) >= 0.9
    ]
    roots = enumerate(find_connected_components(len(ANGLES), edges))
    expected = [
        (vec_id, sum(vec_id in edge for edge in edges), root, vec_id == root)
        for vec_id, root in roots
    ]
    actual = queries.embedding_near_dedup(spark, corpus)
    assert (
        collect_sorted(actual, "vec_id", "n_links", "component_id", "kept") == expected
    )


def test_simhash_groups(spark, corpus):
    fingerprints = list(map(fingerprint, TEXTS))
    roots = find_connected_components(
        len(fingerprints), brute_force_near_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in enumerate(roots)
    ]
    assert (
        collect_sorted(
            queries.simhash_near_dedup(spark, corpus),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_mix_targets(spark, corpus):
    sizes = Counter()
    weights = {"a": 5, "b": 2, "c": 1}
    for row in ROWS:
        sizes[row["source"]] += len(words_of(row["text"]))
    capped = set()
    for _ in weights:
        per_weight = (1.5 * sizes.total() - sum(2 * sizes[name] for name in capped)) / (
            8 - sum(map(weights.get, capped))
        )
        capped |= {
            source
            for source, weight in weights.items()
            if weight * per_weight > 2 * sizes[source]
        }
    usage = (
        queries.curriculum_mix(spark, corpus)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    for source, size, target, sampled in collect_sorted(usage, *usage.columns):
        assert (size, target) == pytest.approx(
            (sizes[source], min(weights[source] * per_weight, 2 * sizes[source]))
        )
        assert (
            abs(sampled - target)
            <= max(
                len(words_of(row["text"])) for row in ROWS if row["source"] == source
            )
            / 2
        )


def test_bpe_digests(spark, corpus):
    encoded = [
        (doc_id, encoders()[1](text or ""), text or "")
        for doc_id, text in enumerate(TEXTS)
    ]
    expected = [
        (doc_id, len(ids), sha256(packed(ids)), sha256(text))
        for doc_id, ids, text in encoded
    ]
    actual = queries.bpe_round_trip(spark, corpus)
    assert (
        collect_sorted(actual, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_token_shard_checksums(spark, corpus):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.BPE_TOKENIZER)))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in TEXTS
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(packed(ids)))
        for doc_id, ids in enumerate(encoded)
    ]
    actual = queries.token_shard_round_trip(spark, corpus)
    assert (
        collect_sorted(actual, "doc_id", "start", "n_tokens", "ids_crc32") == expected
    )


def test_language_model_scores_after_one_refit(spark, corpus):
    prior = dict(zip(*read_vocabulary(resolve_tokenizer_path(queries.SUBWORD_PIECES))))

    def marginal(word_bytes, model):
        forward = [1.0]
        for end in range(1, len(word_bytes) + 1):
            forward.append(
                sum(
                    forward[start] * model.get(word_bytes[start:end], 0)
                    for start in range(end)
                )
            )
        return forward[-1]

    doc_words = [
        [f" {word}".encode() for word in words_of(ascii_lower(text))] for text in TEXTS
    ]
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(TEXTS))
    ]
    piece_counts = Counter({piece: PRIOR_COUNT * prob for piece, prob in prior.items()})
    piece_counts[b""] += held_out_mask.count(False)
    for word, count in Counter(
        word
        for words, is_held_out in zip(doc_words, held_out_mask)
        if not is_held_out
        for word in words
    ).items():
        for start, end in combinations(range(len(word) + 1), 2):
            if (piece := word[start:end]) in prior:
                joint_prob = (
                    marginal(word[:start], prior)
                    * prior[piece]
                    * marginal(word[end:], prior)
                )
                piece_counts[piece] += count * joint_prob / marginal(word, prior)
    total = piece_counts.total()
    fitted = {piece: count / total for piece, count in piece_counts.items()}
    scores = (
        sum(math.log10(marginal(word, fitted)) for word in words)
        + math.log10(fitted[b""])
        for words in doc_words
    )
    expected = [
        {"doc_id": doc_id, "held_out": held_out_mask[doc_id], "score": score}
        for doc_id, score in enumerate(scores)
    ]
    assert any(held_out_mask)
    assert_same_rows(
        queries.lattice_lm_scores(spark, corpus).select(*expected[0]), expected
    )


def test_quality_counts(spark, corpus):
    expected = list(map(counts_by_hand, ROWS))
    assert_same_rows(
        queries.quality_rules(spark, corpus).select(*expected[0]), expected
    )
