"""Subword segmentation lattices and the forward-backward algorithm over them, in log space."""

from collections.abc import Sequence
from math import exp, log1p
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from shelflens.llm.batches import enumerate_runs, flatten_bytes

NO_PIECE = -1
END_OF_WORD = 256
ALPHABET = 257
# Below this many words, a vectorized step is slower than a scalar loop over their edges.
WORDS_PER_ARRAY_STEP = 32
NODES_PER_CHUNK = 1 << 16


class Lattice(NamedTuple):
    """Segmentation lattices for a batch of words, with one node before each byte and one at the end of each word.

    ``leaving[n - 1, node]`` is the id of the ``n``-byte piece that starts at a node, and ``arriving`` holds the one
    that ends there. ``starts`` and ``lengths`` give each word's first node and its length in bytes.
    """

    leaving: np.ndarray
    arriving: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log probability of each word, marginalized over all its segmentations."""
        return self._path_sums(log_probabilities, self.arriving, self.starts, 1)[
            self.starts + self.lengths
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability and word count."""
        ends = self.starts + self.lengths
        forward = self._path_sums(log_probabilities, self.arriving, self.starts, 1)
        backward = self._path_sums(log_probabilities, self.leaving, ends, -1)
        forward += np.repeat(np.log(word_counts) - forward[ends], self.lengths + 1)
        counts = np.zeros(len(log_probabilities))
        for piece_length, piece_ids in enumerate(self.leaving, 1):
            nodes = np.flatnonzero(piece_ids != NO_PIECE)
            edge_log_counts = (
                forward[nodes]
                + log_probabilities[piece_ids[nodes]]
                + backward[nodes + piece_length]
            )
            counts += np.bincount(
                piece_ids[nodes], np.exp(edge_log_counts), len(counts)
            )
        return counts

    def _path_sums(
        self, scores: np.ndarray, edges: np.ndarray, origins: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return, for each node, the log of the total probability of all paths from its word's origin.

        The recursion is vectorized across words until only the few longest remain, which finish in a scalar loop.
        """
        log_sums = np.zeros(edges.shape[1])
        scores = np.append(scores, -np.inf)
        nodes, lengths, step = origins, self.lengths, 0
        while np.count_nonzero(unfinished := lengths > step) >= WORDS_PER_ARRAY_STEP:
            nodes = nodes[unfinished] + direction
            lengths = lengths[unfinished]
            step = step + 1
            piece_lengths = np.arange(1, min(step, len(edges)) + 1)
            path_scores = (
                log_sums[nodes - direction * piece_lengths[:, None]]
                + scores[edges[: len(piece_lengths)].take(nodes, axis=1)]
            )
            max_scores = path_scores.max(axis=0)
            log_sums[nodes] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        word_indices, offsets = enumerate_runs(lengths[unfinished] - step)
        remaining = nodes[unfinished][word_indices] + direction * (offsets + 1)
        log_sums[remaining], sums_view = -np.inf, memoryview(log_sums)
        for chunk in np.split(
            remaining, range(NODES_PER_CHUNK, len(remaining), NODES_PER_CHUNK)
        ):
            node_indices, layers = np.nonzero(edges[:, chunk].T != NO_PIECE)
            targets = chunk[node_indices]
            sources = targets - direction * (layers + 1)
            weights = scores[edges[layers, targets]]
            for target, source, weight in zip(
                targets.tolist(), sources.tolist(), weights.tolist()
            ):
                acc = sums_view[target]
                score = sums_view[source] + weight
                sums_view[target] = (
                    acc + log1p(exp(score - acc))
                    if acc > score
                    else score + log1p(exp(acc - score))
                )
        return log_sums


class PieceTrie:
    """A trie that finds all occurrences of all pieces in a batch of words. The pieces must include every single byte."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        transitions, piece_by_state = {}, {}
        for piece_id, piece in enumerate(pieces):
            state = 0
            for byte in piece:
                state = transitions.setdefault(
                    state * ALPHABET + byte, len(transitions) + 1
                )
            piece_by_state[state] = piece_id
        self._branches = pd.Index(list(transitions))
        self._piece_at = np.array(
            [
                piece_by_state.get(state, NO_PIECE)
                for state in range(len(transitions) + 1)
            ],
            np.int32,
        )

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice by traversing the trie from every byte offset of every word at once.

        Its depth is limited to the longest traversal, which keeps it small for long words in scripts without spaces.
        """
        data, offsets = flatten_bytes(words)
        symbols = np.insert(data.astype(np.int16), offsets[1:], END_OF_WORD)
        nodes = np.arange(len(symbols))
        states = np.zeros(len(symbols), np.int64)
        layers = []
        while len(nodes):
            states = (
                self._branches.get_indexer(
                    states * ALPHABET + symbols[nodes + len(layers)]
                )
                + 1
            )
            active = np.flatnonzero(states)
            nodes, states = nodes[active], states[active]
            layers.append((nodes, self._piece_at[states]))
        outgoing, incoming = np.full((2, len(layers), len(symbols)), NO_PIECE, np.int32)
        for depth, (nodes, piece_ids) in enumerate(layers):
            outgoing[depth, nodes] = incoming[depth, nodes + depth + 1] = piece_ids
        return Lattice(
            outgoing, incoming, offsets[:-1] + np.arange(len(words)), np.diff(offsets)
        )
