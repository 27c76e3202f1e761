"""Word-level encoding cache for tokenizers that pre-tokenize with `SPLIT_PATTERN`.

Each batch of texts is split into chunks at positions guaranteed to be match boundaries of that pattern. A chunk
therefore encodes the same in isolation as in context, and most chunks are cache hits.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflens.llm.batches import to_binary_array, flatten_bytes

# The pre-tokenization pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"
CHUNK_CACHE_BYTES = 1 << 25
TEXT_BYTES_PER_CALL = 1 << 22
TOKEN_ID_DTYPE = np.dtype(np.int32)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


IS_SPACE = _build_byte_mask(string.whitespace.encode())
IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
MAY_END_UNICODE_SPACE = _build_byte_mask(UNICODE_SPACE_BYTES)


def find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split between texts, at whitespace after non-whitespace, and at bytes below ``A`` after an ASCII letter."""
    candidates = np.flatnonzero(data < ord("A"))
    prev_bytes = data[candidates - 1]
    after_space = IS_SPACE[prev_bytes]
    non_ascii_indices = np.flatnonzero(prev_bytes >= 0x80)
    after_space[non_ascii_indices] = MAY_END_UNICODE_SPACE[
        data.take(candidates[non_ascii_indices] - 2, mode="wrap")
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        IS_LETTER[prev_bytes] | IS_SPACE[data[candidates]] & ~after_space
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Encodes texts using a function that maps chunks to packed token ids, with an LRU cache of encoded chunks."""

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], pa.Array],
        remembered_bytes: int = CHUNK_CACHE_BYTES,
    ) -> None:
        self._encode_chunks = encode_chunks
        self._remembered_bytes = remembered_bytes
        self._chunks = self._packed = pa.array([], pa.binary())
        self._idle_for = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text into them."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = find_chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(chunks.dictionary)
            .cast(pa.large_binary())
            .take(chunks.indices)
        )
        self._forget()
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._chunks, chunks)
        hit_indices = pc.indices_nonzero(input_indices.is_valid()).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = hit_indices
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        self._packed = pa.concat_arrays(
            [self._packed, self._encode_chunks(misses.cast(pa.string()))]
        )
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._idle_for = np.pad(self._idle_for + 1, (0, len(misses)))
        self._idle_for[hit_indices] = 0
        return self._packed.take(cache_indices)

    def _forget(self) -> None:
        while (
            self._chunks.nbytes + self._packed.nbytes > self._remembered_bytes
            and len(self._chunks)
        ):
            recent_indices = np.argsort(self._idle_for, kind="stable")[
                : 3 * len(self._chunks) // 4
            ]
            self._chunks, self._packed = self._chunks.take(
                recent_indices
            ), self._packed.take(recent_indices)
            self._idle_for = self._idle_for[recent_indices]
