from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelflens.llm.corpus import resolve_tokenizer_path
from shelflens.llm.grammar import compress, grammar_from_bytes
from shelflens.llm.queries import BPE_TOKENIZER
from shelflens.llm.token_shards import (
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from tests.llm.samples import document, frame, make_edge_case_documents, generate_text
from tests.support import rows_of

PHRASE_STRATEGY = st.lists(
    st.sampled_from([0, 1, 2, 3, 70_000]), min_size=1, max_size=4
)
REPEATED_PHRASES_STRATEGY = st.lists(
    st.tuples(PHRASE_STRATEGY, st.integers(1, 40)), max_size=40
)


@settings(max_examples=200, deadline=None)
@given(
    runs=REPEATED_PHRASES_STRATEGY,
    cuts=st.tuples(st.floats(0, 1), st.floats(0, 1)),
    min_uses=st.integers(2, 5),
)
def test_grammar_round_trips_any_token_range(runs, cuts, min_uses):
    ids = [token for phrase, repeats in runs for token in phrase * repeats]
    grammar = grammar_from_bytes(compress(np.array(ids, np.int32), min_uses).to_bytes())
    start, stop = sorted(round(fraction * len(ids)) for fraction in cuts)
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_compress_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = compress(np.array([1, 2, 3, 1, 2, 3, 0, 2, 3]), min_uses=2)
    assert grammar.rules.tolist() == [[2, 3], [1, 4]]
    assert grammar.lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [5, 5, 0, 4]


def test_repeated_passage_is_stored_once():
    rng = np.random.default_rng(1)
    ids = np.concatenate(
        [np.tile(rng.integers(50_000, size=1000), 100), rng.integers(50_000, size=1000)]
    )
    grammar = compress(ids)
    assert len(grammar.to_bytes()) < 10_000
    assert all(
        (grammar.expand(pos, pos + 9) == ids[pos : pos + 9]).all()
        for pos in range(0, len(ids) - 9, 331)
    )


@pytest.mark.parametrize("name", [BPE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_cases_round_trip_in_doc_id_order(spark, tmp_path, name):
    rows = [
        *make_edge_case_documents(),
        *(
            document(7 * n % 100, generate_text(n, n) + ".\n\n It's")
            for n in range(100)
        ),
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode(row["text"] or "", add_special_tokens=False) for row in rows
    )
    expected = [
        (row["doc_id"], (*encoding.ids, 0)) for row, encoding in zip(rows, encodings)
    ]

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_shards(
        frame(session, rows),
        str(tmp_path),
        resolve_tokenizer_path(name),
        tokens_per_shard=5000,
    )
    stored = rows_of(read_token_shards(spark, str(tmp_path)).orderBy("start"))
    stream = []
    for row in stored:
        row["ids"] = tuple(np.frombuffer(row["ids"], "<u4").tolist())
        assert (row["start"], row["n_tokens"]) == (len(stream), len(row["ids"]))
        stream += row["ids"]
    assert Counter((row["doc_id"], row["ids"]) for row in stored) == Counter(expected)
    assert stored == sorted(
        stored, key=lambda row: (row["doc_id"] is not None, row["doc_id"])
    )
    assert len(list((tmp_path / "shards").iterdir())) > 1

    for start, stop in [(4990, 12_345), (len(stream) - 9000, len(stream) + 5), (7, 7)]:
        parts = rows_of(
            read_token_range(spark, str(tmp_path), start, stop).orderBy("start")
        )
        assert [token for part in parts for token in part["ids"]] == stream[start:stop]


def test_empty_table(spark, tmp_path):
    write_token_shards(
        frame(spark, []), str(tmp_path), resolve_tokenizer_path(BPE_TOKENIZER)
    )
    assert read_token_shards(spark, str(tmp_path)).count() == 0
