import struct
import time
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflens.llm import bpe
from shelflens.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from shelflens.llm.corpus import resolve_tokenizer_path
from shelflens.llm.queries import BPE_RANKS, encode_and_decode
from tests.llm.samples import (
    document,
    frame,
    make_edge_case_documents,
    generate_text,
    sha256,
)
from tests.support import assert_same_rows, columns, collect_sorted

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0 　 '.,-_[1aaesé日🙂࢏١",
    "'s",
    "'ll",
    "the",
    "   ",
    "00",
]
TEXT_STRATEGY = st.text() | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30
).map("".join)


@cache
def encoders(name=BPE_RANKS):
    ranks = bpe.read_ranks(resolve_tokenizer_path(name))
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.BpeEncoder(ranks).encode, reference.encode_ordinary


@pytest.mark.parametrize("name", [BPE_RANKS, "byte_bpe_multi_50k.tiktoken"])
@settings(max_examples=500, deadline=None)
@given(text=TEXT_STRATEGY)
def test_backtracking_encoder_matches_tiktoken(name, text):
    encode, reference_encode = encoders(name)
    assert encode(text) == reference_encode(text)


@settings(max_examples=500, deadline=None)
@given(batches=st.lists(st.lists(TEXT_STRATEGY, min_size=1, max_size=4), max_size=3))
def test_chunked_encoding_matches_full_text_encoding_with_small_cache(batches):
    _, reference_encode = encoders()

    def encode_chunks(chunks):
        return pa.array(
            [
                np.int32(reference_encode(chunk)).tobytes()
                for chunk in chunks.to_pylist()
            ],
            pa.binary(),
        )

    encoder = ChunkEncoder(encode_chunks, remembered_bytes=200)
    for texts in batches:
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            reference_encode(text) for text in texts
        ]


@pytest.mark.parametrize("unit", ["a", "-", "ab", " ", "日本"])
def test_encodes_long_piece_in_linear_time(unit):
    encode, reference_encode = encoders()
    assert encode(unit * 3001) == reference_encode(unit * 3001)
    start_time = time.process_time()
    encode(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_edge_case_documents_round_trip(spark):
    rows, (_, encode) = [
        *make_edge_case_documents(),
        *(document(n, generate_text(n, n)) for n in range(50)),
    ], encoders()
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := encode(row["text"] or "")),
            "ids_sha256": sha256(struct.pack(f"<{len(ids)}I", *ids)),
            "decoded_sha256": sha256(row["text"] or ""),
            "ids": ids,
        }
        for row in rows
    ]
    assert_same_rows(encode_and_decode(frame(spark, rows)), expected)


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = columns(spark, n=range(6), ids=[[0, 2], [], None, [0, None], [1], [-1, 3]])
    decoded_df = ids_df.withColumn(
        "bytes", bpe.decode(spark, "ids", {b"a": 0, b"\xff": 2})
    )
    assert [data for _, data in collect_sorted(decoded_df, "n", "bytes")] == [
        b"a\xff",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_table(spark):
    assert encode_and_decode(frame(spark, [])).count() == 0
