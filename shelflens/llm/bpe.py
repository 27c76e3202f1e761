"""Byte-level BPE in linear time, without replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that BPE
would encode the pair's bytes as the same two tokens. The encoder takes the longest Aho-Corasick match at each position,
tries shorter tokens while the candidate is incompatible with the previous token, and backtracks from dead ends.
Each position is marked as a dead end at most once, so the running time is linear in the text length.
"""

import base64
import math
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shelflens.functions.text import ColumnOrName
from shelflens.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_binary_array,
    cache_per_worker,
    slice_batches,
)
from shelflens.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from shelflens.llm.corpus import doc_id, valid_text

PAIR_CACHE_SIZE = 1 << 17
TEXT_BYTES_PER_CALL = 1 << 20
ENCODED_SCHEMA = "doc_id long, ids array<int>"


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a rank file in which each line holds a Base64-encoded token and its rank, which is also the token id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class BpeEncoder:
    """BPE encoder for a token-to-rank vocabulary. Bytes are represented internally as Latin-1 characters."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")
        self._ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        reachable = self._recover_merges()
        self._lengths = {token_id: len(token) for token, token_id in reachable.items()}
        self._shorter: dict[int, int | None] = {}
        self._automaton = ahocorasick.Automaton()
        for token, token_id in reachable.items():
            self._automaton.add_word(token, (len(token) - 1, token_id))
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), None
            )
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids. Each pre-token is encoded separately, and there are no special tokens."""
        ids = []
        for piece in self._split(text):
            latin1_piece = piece.encode().decode("latin-1")
            ids += (
                [self._ids[latin1_piece]]
                if latin1_piece in self._ids
                else self._backtrack(latin1_piece)
            )
        return ids

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize. ``regex`` is faster, but unlike ``tokenizers`` it knows the newest Unicode letters."""
        if text.isascii() or text.isprintable():
            return self._pattern.findall(text)
        return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]

    def _backtrack(self, piece: str) -> list[int]:
        lengths = self._lengths
        longest_prefix = self._shorter
        is_compatible = self._compatible
        size = len(piece)
        longest_match = {
            end - span: token_id
            for end, (span, token_id) in self._automaton.iter(piece)
        }
        tokens = []
        dead_ends = set()
        pos = 0
        candidate = longest_match[0]
        while pos < size:
            if candidate is None:
                dead_ends.add(pos)
                pos -= lengths[tokens[-1]]
                candidate = longest_prefix[tokens.pop()]
            elif (
                pos + lengths[candidate] in dead_ends
                or tokens
                and not is_compatible(tokens[-1], candidate)
            ):
                candidate = longest_prefix[candidate]
            else:
                tokens.append(candidate)
                pos += lengths[candidate]
                candidate = longest_match.get(pos)
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check compatibility by undoing both tokens' merges in reverse, looking for an earlier cross-boundary merge.

        When two merges have the same rank, the leftmost is applied first.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _recover_merges(self) -> dict[str, int]:
        """Reconstruct the merge pair of each token, and return the tokens reachable through merges."""
        reachable = {
            token: token_id for token, token_id in self._ids.items() if len(token) == 1
        }
        for token in sorted(self._ids, key=self._ids.get):
            for split_pos in range(1, len(token)):
                pair = reachable.get(token[:split_pos]), reachable.get(
                    token[split_pos:]
                )
                if None not in pair and self._stay_apart(*pair):
                    reachable[token] = self._merged[pair] = self._ids[token]
                    self._parts[self._ids[token]] = pair
                    break
        return reachable


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text. There is no shuffle, so order is preserved.

    Null or empty text yields an empty array. Rows with a null ``doc_id`` and duplicate rows are encoded normally.
    Empty input produces empty output, and extra columns are ignored.
    """
    encoder = cache_per_worker(docs.sparkSession, _build_batch_encoder, ranks)
    return docs.select(doc_id(), valid_text()).mapInArrow(
        partial(_encode_batches, encoder), ENCODED_SCHEMA
    )


def decode(spark: SparkSession, ids: ColumnOrName, ranks: dict[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. The result is null if the array is null or has a null or unknown id."""
    decode_table = cache_per_worker(spark, _build_decode_table, ranks)

    def decode_arrays(id_arrays: pa.Array) -> pa.Array:
        return _decode_ids(decode_table(), id_arrays)

    return F.arrow_udf(decode_arrays, BinaryType())(ids)


def round_trip_documents(
    docs: DataFrame, ranks: dict[bytes, int], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Like `encode_documents`, but also return the ids ``packed`` as little-endian int32 and ``decoded`` to bytes.

    Encoding and decoding share one Python worker, whereas a separate `decode` call would need two per task.
    ``passthrough_columns`` are returned unchanged, before the other columns.
    """
    encoder, decode_table = (
        cache_per_worker(docs.sparkSession, factory, ranks)
        for factory in (_build_batch_encoder, _build_decode_table)
    )

    def encode_and_decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _encode_batches(encoder, batches):
            ids = batch["ids"]
            packed = to_binary_array(
                ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            )
            yield batch.append_column("packed", packed).append_column(
                "decoded", _decode_ids(decode_table(), ids)
            )

    texts = docs.select(*passthrough_columns, doc_id(), valid_text())
    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        encode_and_decode,
        f"{passthrough_ddl}, ids array<int>, packed binary, decoded binary",
    )


def _encode_batches(
    encoder: Callable[[], ChunkEncoder], batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=TEXT_BYTES_PER_CALL):
        ids, offsets = encoder().encode(batch["text"])
        yield batch.drop_columns("text").append_column(
            "ids", pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        )


def _decode_ids(decode_table: pa.Array, id_arrays: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy())
    token_ids = id_arrays.flatten()
    in_range = pc.and_(
        pc.greater_equal(token_ids, 0), pc.less(token_ids, len(decode_table))
    )
    token_bytes = decode_table.take(pc.if_else(in_range, token_ids, None))
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, token_bytes, mask=id_arrays.is_null()),
        b"",
    )


def _build_batch_encoder(ranks: dict[bytes, int]) -> ChunkEncoder:
    encoder = BpeEncoder(ranks)

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        encoded = map(encoder.encode, chunks.to_numpy(zero_copy_only=False))
        return pa.array([array("i", ids).tobytes() for ids in encoded], pa.binary())

    return ChunkEncoder(encode_chunks)


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())
