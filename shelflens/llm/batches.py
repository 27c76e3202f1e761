"""Utilities for processing Arrow batches within a task using bounded memory."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

Batches = Iterable[pa.RecordBatch]
Built = TypeVar("Built")

BYTES_PER_SLICE = 1 << 21
BYTES_PER_ROW = 256


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that lazily evaluates ``factory(*args)`` once per worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def slice_batches(
    batches: Batches, column: str = "text", size: int = BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of ``column``, which must be non-null."""
    _release_memory()
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(byte_lengths(batch[column]) + BYTES_PER_ROW)
        for start, stop in pairwise(find_run_offsets(cumulative_bytes // size)):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def _release_memory() -> None:
    """Free memory left by the previous operator. Workers are reused, so peak usage would otherwise accumulate.

    Arrow's default allocator retains much of the freed memory, so switch to the system allocator.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def rebatch_by_key(
    batches: Batches, key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer ``key`` into blocks of about ``target_rows`` rows, never splitting a key."""
    pending: list[pa.RecordBatch] = []
    for batch_slice in (
        batch.slice(start, target_rows)
        for batch in batches
        for start in range(0, len(batch), target_rows)
    ):
        pending.append(batch_slice)
        if sum(map(len, pending)) >= target_rows:
            block = pa.concat_batches(pending)
            keys = block[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            pending = [block.slice(last_group_start)]
            if last_group_start:
                yield block.slice(0, last_group_start)
    if pending:
        yield pa.concat_batches(pending)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all strings, and the string offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the slices of ``data`` between consecutive ``offsets`` as a binary array, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = values.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the lengths of consecutive runs, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


class Words(NamedTuple):
    """The words of several texts as a flat array, with the offsets of each text in ``bounds``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def where(self, mask: np.ndarray) -> "Words":
        """Return the same texts with only the words selected by ``mask``."""
        return (
            self
            if mask.all()
            else Words(self.values.filter(mask), lengths_to_offsets(mask)[self.bounds])
        )

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.bounds, self.values), " "
        )


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = Words(parts.values, parts.offsets.to_numpy().astype(np.int64))
    return words.where(byte_lengths(words.values) > 0)


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, as defined by `split_words`, without materializing them."""
    data, offsets = flatten_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    prev_in_word = np.r_[False, in_word]
    prev_in_word[offsets] = False
    return np.diff(
        np.searchsorted(np.flatnonzero(in_word & ~prev_in_word[:-1]), offsets)
    )
