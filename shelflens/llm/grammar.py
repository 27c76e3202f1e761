"""Re-Pair grammar compression of a sequence of ids, with random-access decoding."""

import struct
from typing import NamedTuple

import numpy as np

from shelflens.llm.batches import lengths_to_offsets, find_run_offsets

MIN_RULE_USES = 4
SYMBOLS_PER_INDEX_ENTRY = 256
SYMBOL_BITS = 21
POSITION_BITS = 63 - 2 * SYMBOL_BITS
MAX_IDS = 1 << POSITION_BITS
SECTION_HEADER_FORMAT = "<QB"
REPLACED = -1


class Grammar(NamedTuple):
    """A compressed sequence. Symbols below ``terminals`` are ids; symbol ``terminals + n`` refers to rule ``n``.

    ``rules`` holds each rule's two symbols and ``lengths`` the number of ids that it expands to. ``marks`` is a sparse
    index holding the uncompressed offset of every `SYMBOLS_PER_INDEX_ENTRY`-th symbol of ``sequence``.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        start_entry = np.searchsorted(self.marks, start, "right") - 1
        stop_entry = np.searchsorted(self.marks, stop)
        symbols = self.sequence[
            start_entry * SYMBOLS_PER_INDEX_ENTRY : stop_entry * SYMBOLS_PER_INDEX_ENTRY
        ]
        lengths = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths[symbols])[:-1] + (
            self.marks[start_entry] - start
        )
        ids = np.empty(stop - start, np.int32)
        while len(symbols):
            overlaps = (offsets < len(ids)) & (offsets + lengths[symbols] > 0)
            is_terminal = symbols < self.terminals
            terminal_idx = np.flatnonzero(overlaps & is_terminal)
            rule_idx = np.flatnonzero(overlaps & ~is_terminal)
            ids[offsets[terminal_idx]] = symbols[terminal_idx]
            (left, right), offsets = (
                self.rules.take(symbols[rule_idx] - self.terminals, axis=0).T,
                offsets[rule_idx],
            )
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + lengths[left]])
        return ids

    def to_bytes(self) -> bytes:
        """Serialize each field as its count, bit width and bit-packed values, least significant bit first."""
        return b"".join(_pack(np.ravel(field)) for field in self)


def grammar_from_bytes(data: bytes) -> Grammar:
    """Deserialize a grammar written by `Grammar.to_bytes`."""
    fields, remaining = [], memoryview(data)
    for _ in Grammar._fields:
        values, remaining = _unpack(remaining)
        fields.append(values)
    return Grammar(int(fields[0][0]), fields[1].reshape(-1, 2), *fields[2:])


def compress(ids: np.ndarray, min_uses: int = MIN_RULE_USES) -> Grammar:
    """Repeatedly replace frequent symbol pairs with new symbols until no new rule would be used ``min_uses`` times.

    Each pass replaces many distinct pairs at once: every occurrence that is more frequent than both pairs it overlaps.
    Replacement never increases a pair's frequency, so each pass scans only the positions that were frequent before.
    """
    num_terminals = int(ids.max(initial=0)) + 1
    if len(ids) > MAX_IDS or num_terminals + len(ids) // min_uses > 1 << SYMBOL_BITS:
        raise ValueError(
            "The sequence is too long, or its ids too large, for one grammar."
        )
    symbols = ids.astype(np.int32)
    lengths = np.ones(num_terminals, np.int64)
    rules = [np.empty((0, 2), np.int64)]
    left = np.arange(len(ids))[:-1]
    right = left + 1
    while len(left) >= min_uses:
        keys = symbols[left].astype(np.int64) << SYMBOL_BITS | symbols[right]
        pairs, pair_idx, counts = _count_distinct(keys)
        selected = _find_local_maxima(
            (counts << POSITION_BITS | np.arange(len(pairs)))[pair_idx],
            right[:-1] == left[1:],
        )
        use_counts = np.bincount(pair_idx[selected], minlength=len(pairs))
        is_rule = use_counts >= min_uses
        selected = selected[is_rule[pair_idx[selected]]]

        symbols[left[selected]] = (len(lengths) - 1 + np.cumsum(is_rule))[
            pair_idx[selected]
        ]
        symbols[right[selected]] = REPLACED
        rules.append(np.column_stack(np.divmod(pairs[is_rule], 1 << SYMBOL_BITS)))
        lengths = np.append(lengths, lengths[rules[-1]].sum(axis=1))

        stale_idx = np.flatnonzero(symbols[left] == REPLACED)
        left[stale_idx] = left[stale_idx - 1]
        is_candidate = (counts >= min_uses)[pair_idx] & is_rule.any()
        is_candidate[selected] = False
        left = left.compress(is_candidate)
        right = right.compress(is_candidate)
    sequence = symbols.compress(symbols != REPLACED)
    sparse_index = lengths_to_offsets(lengths[sequence])[::SYMBOLS_PER_INDEX_ENTRY]
    return Grammar(
        num_terminals,
        np.concatenate(rules),
        lengths[num_terminals:],
        sparse_index,
        sequence,
    )


def _count_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `numpy.unique` with inverse and counts. Sorting keys packed with their index is much faster than argsort."""
    sorted_keys = np.sort(keys << POSITION_BITS | np.arange(len(keys)))
    run_offsets = find_run_offsets(sorted_keys >> POSITION_BITS)
    counts = np.diff(run_offsets)
    inverse = np.empty(len(keys), np.int64)
    inverse[sorted_keys & (MAX_IDS - 1)] = np.repeat(np.arange(len(counts)), counts)
    return sorted_keys[run_offsets[:-1]] >> POSITION_BITS, inverse, counts


def _find_local_maxima(priority: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return the indices that outrank their overlapping neighbours. In a run of one symbol, select every second one."""
    is_maximum = np.ones(len(priority), bool)
    is_maximum[:-1] = ~(overlaps_next & (priority[1:] > priority[:-1]))
    is_maximum[1:] &= ~(overlaps_next & (priority[1:] < priority[:-1]))
    repeats = np.flatnonzero(overlaps_next & (priority[1:] == priority[:-1])) + 1
    run_offsets = find_run_offsets(repeats - np.arange(len(repeats)))
    first_repeat = np.repeat(repeats[run_offsets[:-1]], np.diff(run_offsets))
    is_maximum[repeats[(repeats - first_repeat) % 2 == 0]] = False
    return np.flatnonzero(is_maximum)


def _pack(values: np.ndarray) -> bytes:
    width = max(1, int(values.max(initial=0)).bit_length())
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)[:, :width]
    return (
        struct.pack(SECTION_HEADER_FORMAT, len(values), width)
        + np.packbits(bits, bitorder="little").tobytes()
    )


def _unpack(data: memoryview) -> tuple[np.ndarray, memoryview]:
    count, width = struct.unpack_from(SECTION_HEADER_FORMAT, data)
    body = data[struct.calcsize(SECTION_HEADER_FORMAT) :]
    num_bytes = (count * width + 7) // 8
    unaligned_words = np.ndarray(
        num_bytes, "<i8", bytes(body[:num_bytes]) + bytes(8), strides=1
    )
    bit_offsets = np.arange(count) * width
    return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
        (1 << width) - 1
    ), body[num_bytes:]
