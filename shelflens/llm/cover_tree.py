"""A cover tree for exact maximum inner product search over integer vectors, restricted to a score range.

Each indexed vector is augmented with one component so that its norm equals the maximum norm; for queries that component
is zero. On the resulting sphere a score depends only on an angle, so a node's centre and covering radius give upper and
lower bounds on all scores in its subtree.

A node at level ``i`` covers its points within ``BASE ** i``. Its children's centres include its own, lie more than
``BASE ** (i - 1)`` apart, and cover its points within that distance. Clusters too small to be worth pruning are stored
directly on their parent as leaves.
"""

import io
import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelflens.llm.batches import lengths_to_offsets, enumerate_runs, find_run_offsets

BASE = 1.3
LEAF_SIZE = 128
CENTRES_PER_STEP = 256
LEAVES_PER_PRODUCT = 1024
# Smaller angles are within rounding error, so bounds are widened by this tolerance and smaller balls are not split.
MIN_ANGLE = 1e-6
# Squared vector norms must be below this limit so that every score fits in 64 bits.
SCORE_LIMIT = 1 << 62
NO_SCORE = -np.iinfo(np.int64).max


class QueryBatch(NamedTuple):
    """Integer query vectors with their labels and inclusive ``low`` and ``high`` score bounds."""

    vectors: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray


class CoverTree(NamedTuple):
    """Nodes in level order. Each has a contiguous range of leaf points, sorted by id, and a range of child nodes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    least_labels: np.ndarray
    greatest_labels: np.ndarray
    leaf_bounds: np.ndarray
    child_bounds: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()


def load_tree(data: bytes) -> CoverTree:
    """Deserialize a tree written by `CoverTree.to_bytes`."""
    return CoverTree(**np.load(io.BytesIO(data)))


def build_tree(
    ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
) -> CoverTree:
    """Index one or more vectors. Nodes over ``leaf_size`` points are split; a child needs ``leaf_size / 8`` points."""
    points = project_to_sphere(vectors)
    id_order = np.argsort(ids)
    queue = [(id_order[0], id_order)]
    nodes = []
    leaves = []
    for centre, members in queue:
        radius = np.linalg.norm(points[members] - points[centre], axis=1).max()
        assignments, children = np.full(len(members), centre), []
        if len(members) > leaf_size and radius > MIN_ANGLE:
            assignments = _assign_to_net_centres(
                points, members, centre, BASE ** (math.ceil(math.log(radius, BASE)) - 1)
            )
            candidates, sizes = np.unique(assignments, return_counts=True)
            children = candidates[(8 * sizes >= leaf_size) & (sizes < len(members))]
            queue += [(child, members[assignments == child]) for child in children]
        leaves.append(members[~np.isin(assignments, children)])
        nodes.append(
            (
                centre,
                radius,
                labels[members].min(),
                labels[members].max(),
                len(children),
            )
        )
    order = np.concatenate(leaves)
    centres, radii, min_labels, max_labels, child_counts = map(np.array, zip(*nodes))
    offsets = lengths_to_offsets(
        np.array([len(group) for group in leaves])
    ), 1 + lengths_to_offsets(child_counts)
    centres = np.argsort(order)[centres]
    return CoverTree(
        ids[order],
        labels[order],
        vectors[order],
        centres,
        radii,
        min_labels,
        max_labels,
        *offsets,
    )


def project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    """Append a component that gives all vectors the same norm, then scale them to unit length."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    max_squared_norm = max(squared_norms.max(), 1.0)
    return np.column_stack(
        [vectors, np.sqrt(max_squared_norm - squared_norms)]
    ) / math.sqrt(max_squared_norm)


class TopKSearch:
    """Track each query's top ``k`` points across all visited trees, with either the same label or a different one.

    Points are ranked by descending score, then ascending id. Results from one tree tighten pruning in the next.
    """

    def __init__(self, queries: QueryBatch, k: int, same_label: bool) -> None:
        self.queries = queries
        self.same_label = same_label
        self.scores, self.ids = np.full((2, len(queries.labels), k), NO_SCORE)

    def visit(self, tree: CoverTree) -> None:
        """Search a tree best-first by upper bound, pruning nodes outside the score range or below the k-th best score.

        Queries advance in lockstep so that those at the same node share one matrix product. Each step expands twice
        as many nodes as the previous one.
        """
        traversal = _TreeTraversal(tree, self)
        frontier = [traversal.promising(np.arange(len(self.scores)), np.array([0]))]
        expand_limit = 1
        while True:
            query, node, upper = map(np.concatenate, zip(*frontier))
            active = np.flatnonzero(upper >= self.scores[query, -1])
            if not len(active):
                return
            active = active[np.lexsort((-upper[active], query[active]))]
            is_selected = (
                enumerate_runs(np.diff(find_run_offsets(query[active])))[1]
                < expand_limit
            )
            selected = active[is_selected][np.argsort(node[active[is_selected]])]
            deferred = active[~is_selected]
            frontier = [(query[deferred], node[deferred], upper[deferred])]
            expand_limit = min(2 * expand_limit, len(tree.radii))
            for start, stop in pairwise(find_run_offsets(node[selected])):
                frontier.append(
                    traversal.open(query[selected[start:stop]], node[selected[start]])
                )

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point id and score of every match, best first within each query."""
        query_indices, ranks = np.nonzero(self.scores != NO_SCORE)
        return (
            query_indices,
            self.ids[query_indices, ranks],
            self.scores[query_indices, ranks],
        )


def _assign_to_net_centres(
    points: np.ndarray, members: np.ndarray, first_centre: int, radius: float
) -> np.ndarray:
    """Return each member's nearest centre. Centres are over ``radius`` apart and cover all members within it."""
    member_points = points[members]
    min_cosine = 1 - radius * radius / 2
    assignments = np.full(len(members), first_centre)
    best_cosines = member_points @ points[first_centre]
    while len(
        uncovered := np.flatnonzero(best_cosines < min_cosine)[:CENTRES_PER_STEP]
    ):
        new_centres = uncovered[
            ~np.tril(
                member_points[uncovered] @ member_points[uncovered].T >= min_cosine, -1
            ).any(axis=1)
        ]
        cosines = member_points @ member_points[new_centres].T
        max_cosines = cosines.max(axis=1)
        assignments = np.where(
            max_cosines > best_cosines,
            members[new_centres[cosines.argmax(axis=1)]],
            assignments,
        )
        best_cosines = np.maximum(best_cosines, max_cosines)
    return assignments


class _TreeTraversal:
    """The traversal of a single tree, which updates the search's ``scores`` and ``ids`` in place."""

    def __init__(self, tree: CoverTree, search: TopKSearch) -> None:
        queries = search.queries
        self.scores = search.scores
        self.ids = search.ids
        self._tree = tree
        self._queries = queries
        self._same_label = search.same_label
        dim = min(tree.vectors.shape[1], queries.vectors.shape[1])
        max_norm = max(np.linalg.norm(tree.vectors, axis=1).max(), 1.0)
        self._top_scores = max_norm * np.linalg.norm(queries.vectors[:, :dim], axis=1)
        # Doubles multiply much faster than integers, and are exact as long as every sum fits in 53 bits.
        dtype = float if self._top_scores.max() < 2.0**52 else np.int64
        self._asking, self._points = (
            side.vectors[:, :dim].astype(dtype) for side in (queries, tree)
        )

    def open(
        self, query_indices: np.ndarray, node: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score a node's leaves for the given queries and return the children that survive pruning."""
        leaf_start, leaf_stop = self._tree.leaf_bounds[node : node + 2]
        for start in range(leaf_start, leaf_stop, LEAVES_PER_PRODUCT):
            self.verify(
                query_indices, slice(start, min(start + LEAVES_PER_PRODUCT, leaf_stop))
            )
        return self.promising(
            query_indices, np.arange(*self._tree.child_bounds[node : node + 2])
        )

    def promising(
        self, query_indices: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, node and upper bound for each query-node pair that may contain a match."""
        tree = self._tree
        max_scores = self._top_scores[query_indices, None]
        label, low, high = (column[query_indices, None] for column in self._queries[1:])
        cosines = (
            self._asking[query_indices]
            @ self._points[tree.centres[nodes]].T
            / np.maximum(max_scores, 1)
        )
        angles = np.arccos(cosines.clip(-1, 1))
        angular_radii = 2 * np.arcsin(np.minimum(tree.radii[nodes] / 2, 1)) + MIN_ANGLE
        upper = max_scores * (np.cos(np.maximum(angles - angular_radii, 0)) + MIN_ANGLE)
        lower = max_scores * (
            np.cos(np.minimum(angles + angular_radii, np.pi)) - MIN_ANGLE
        )
        min_label = tree.least_labels[nodes]
        max_label = tree.greatest_labels[nodes]
        label_mask = (
            (min_label <= label) & (label <= max_label)
            if self._same_label
            else (min_label != label) | (max_label != label)
        )
        rows, columns = np.nonzero(label_mask & (upper >= low) & (lower <= high))
        return query_indices[rows], nodes[columns], upper[rows, columns]

    def verify(self, query_indices: np.ndarray, leaves: slice) -> None:
        """Compute exact scores for the leaves and merge the eligible ones into each query's top k."""
        label, low, high = (column[query_indices, None] for column in self._queries[1:])
        scores = (self._asking[query_indices] @ self._points[leaves].T).astype(np.int64)
        eligible = (scores >= np.maximum(low, self.scores[query_indices, -1:])) & (
            scores <= high
        )
        eligible &= (self._tree.labels[leaves] == label) == self._same_label
        has_match = eligible.any(axis=1)
        query_indices, scores = query_indices[has_match], np.where(
            eligible[has_match], scores[has_match], NO_SCORE
        )
        rows = np.arange(len(query_indices))
        k = self.scores.shape[1]
        best_scores = [self.scores[query_indices]]
        best_ids = [self.ids[query_indices]]
        for _ in range(k):
            columns = scores.argmax(axis=1)
            best_scores.append(scores[rows, columns])
            best_ids.append(self._tree.ids[leaves][columns])
            scores[rows, columns] = NO_SCORE
        scores = np.column_stack(best_scores)
        ids = np.column_stack(best_ids)
        top_k = rows[:, None], np.lexsort((ids, -scores))[:, :k]
        self.scores[query_indices], self.ids[query_indices] = scores[top_k], ids[top_k]
