"""A hierarchical index over 64-bit patterns in Gray code order, for Hamming distance search.

Neighbours in Gray code order share most of their leading bits. Each node stores the bits common to all its children,
so comparing two nodes gives a lower bound on the Hamming distance of every pair of patterns in their subtrees.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
PAIRS_PER_STEP = 1 << 15
ALL_BITS = ~np.uint64(0)


class Level(NamedTuple):
    """The nodes of one index level. All descendants of a node match its ``pattern`` on the bits set in its ``mask``."""

    mask: np.ndarray
    pattern: np.ndarray

    def parents(self, fan_out: int = FAN_OUT) -> "Level":
        """Build the parent level, with one node holding the common bits of every ``fan_out`` consecutive nodes."""
        group_starts = np.arange(0, len(self.mask), fan_out)
        common_ones = np.bitwise_and.reduceat(self.mask & self.pattern, group_starts)
        common_zeros = np.bitwise_and.reduceat(self.mask & ~self.pattern, group_starts)
        return Level(common_ones | common_zeros, common_ones)


def leaves(fingerprints: np.ndarray) -> Level:
    """Build the leaf level, with one node per fingerprint and all mask bits set."""
    return Level(np.full(len(fingerprints), ALL_BITS), fingerprints.view(np.uint64))


def find_near_pairs(
    left: Level, right: Level, max_distance: int, equal_bits: int = 0
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``left`` and ``right`` indices of node pairs within ``max_distance`` bits that match on ``equal_bits``.

    Both hierarchies are traversed together. Each step adds the differences in the bits that become known on both
    sides, and prunes a pair of subtrees once it exceeds the limit. Pairs are yielded in batches of bounded size. For a
    self-join (``left is right``), each pair is yielded once, and each node is also paired with itself.
    """
    levels = [(left, right)]
    while max(len(side.mask) for side in levels[-1]) > 1:
        levels.append(tuple(side.parents() for side in levels[-1]))
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)

    def descend(height, left_idx, right_idx, counted_bits, distances):
        left_level, right_level = levels[height]
        is_valid = (
            (left_idx < len(left_level.mask))
            & (right_idx < len(right_level.mask))
            & ((left_idx <= right_idx) | (left is not right))
        )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        known_bits = left_level.mask[left_idx] & right_level.mask[right_idx]
        diff_bits = (
            (left_level.pattern[left_idx] ^ right_level.pattern[right_idx])
            & known_bits
            & ~counted_bits[is_valid]
        )
        distances = distances[is_valid] + np.bitwise_count(diff_bits)
        candidates = np.flatnonzero(
            (distances <= max_distance) & (diff_bits & np.uint64(equal_bits) == 0)
        )
        if height == 0:
            yield left_idx[candidates], right_idx[candidates]
            return
        for start in range(0, len(candidates), PAIRS_PER_STEP):
            batch = candidates[start : start + PAIRS_PER_STEP]
            yield from descend(
                height - 1,
                (FAN_OUT * left_idx[batch, None] + left_child).ravel(),
                (FAN_OUT * right_idx[batch, None] + right_child).ravel(),
                known_bits[batch].repeat(FAN_OUT**2),
                distances[batch].repeat(FAN_OUT**2),
            )

    root = np.zeros(1, np.int64)
    return descend(
        len(levels) - 1, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8)
    )
