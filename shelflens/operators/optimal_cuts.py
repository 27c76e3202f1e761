"""One-dimensional k-means solver that runs inside a task, on a small summary pre-aggregated by Spark."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

# If within-cell error is below this share of the squared error, no other centres improve on ours by more than 3.3%.
HIDDEN_ERROR_SHARE = 2.5e-4
# Maximum shift in cluster means, in standard deviations, allowed from a cell that straddles a cluster boundary.
BORDER_PULL = 0.005
CELLS_SPLIT_PER_PASS = 1024


def find_optimal_splits(
    means: np.ndarray, weights: np.ndarray, max_k: int
) -> Iterator[list[int]]:
    """Yield the cluster start indices that minimize squared error, for k = 1 to ``max_k``.

    Clusters of sorted values are contiguous ranges, so dynamic programming finds the optimum. The optimal start of the
    last cluster never decreases as points are added, so divide and conquer takes O(n log n) per k (Grønlund et al.,
    "Fast Exact k-Means, k-Medians and Bregman Divergence Clustering in 1D", 2017).
    """
    size = len(means)
    x = means - np.average(means, weights=weights)
    w, wx, wxx = (
        np.concatenate(([0.0], np.cumsum(term)))
        for term in (weights, weights * x, weights * x * x)
    )
    errors = np.concatenate(([0.0], np.full(size, np.inf)))
    backtrack_tables = []
    for k in range(1, max_k + 1):
        prev_errors = errors
        errors = np.full(size + 1, np.inf)
        last_start = np.zeros(size + 1, dtype=int)
        spans = np.array([[k], [size], [k - 1], [size - 1]])
        while spans.size:
            end_min, end_max, start_min, start_max = spans
            end = (end_min + end_max) // 2
            n_candidates = np.minimum(start_max, end - 1) - start_min + 1
            span_idx = np.repeat(np.arange(len(end)), n_candidates)
            offsets = np.cumsum(n_candidates) - n_candidates
            i = np.arange(len(span_idx)) + (start_min - offsets)[span_idx]
            j = end[span_idx]
            error = (
                prev_errors[i] + wxx[j] - wxx[i] - (wx[j] - wx[i]) ** 2 / (w[j] - w[i])
            )
            errors[end] = np.minimum.reduceat(error, offsets)
            start = last_start[end] = np.minimum.reduceat(
                np.where(error > errors[j], size, i), offsets
            )
            spans = np.hstack(
                [
                    [end_min, end - 1, start_min, start],
                    [end + 1, end_max, start, start_max],
                ]
            )
            spans = spans[:, spans[0] <= spans[1]]
        backtrack_tables.append(last_start)
        starts = [size]
        for table in reversed(backtrack_tables):
            starts.insert(0, table[starts[0]])
        yield starts[:-1]


def fit_cells(
    cells: pd.DataFrame, ks: Sequence[int]
) -> tuple[list[list[float]], list[int]]:
    """Return the optimal centres for each feasible k, and the ids of cells to split to meet the error tolerances.

    A cell summarizes a contiguous range of values by its ``low``, ``high``, ``mean``, ``weight`` and ``distinct`` count.
    """
    cells = cells.sort_values("low")
    low, high, weights = (
        cells[name].to_numpy(dtype=float) for name in ("low", "high", "weight")
    )
    # Distributed floating-point sums vary slightly between runs, so round each mean to a millionth of its cell's width.
    relative_means = np.divide(
        cells["mean"].to_numpy() - low,
        high - low,
        out=np.zeros(len(cells)),
        where=high > low,
    )
    means = low + (high - low) * relative_means.clip(0, 1).round(6)
    feasible_ks = [k for k in ks if k <= cells["distinct"].sum() and k < weights.sum()]
    if not feasible_ks:
        return [], []
    error_bounds = weights * (high - low) ** 2 / 4
    std = np.sqrt(np.cov(means, aweights=weights, bias=True))
    too_coarse = len(cells) < max(feasible_ks)
    boundary_cells = set()
    solutions = []
    for starts in find_optimal_splits(
        means, weights, min(max(feasible_ks), len(cells))
    ):
        if len(starts) not in feasible_ks:
            continue
        lengths = np.diff([*starts, len(cells)])
        cluster_weights = np.add.reduceat(weights, starts)
        weighted_offsets = weights * (means - np.repeat(means[starts], lengths))
        centres = (
            means[starts] + np.add.reduceat(weighted_offsets, starts) / cluster_weights
        )
        solutions.append(centres.tolist())
        too_coarse |= error_bounds.sum() > HIDDEN_ERROR_SHARE * (
            weights @ (means - np.repeat(centres, lengths)) ** 2
        )
        midpoints = (centres[:-1] + centres[1:]) / 2
        boundary_idx = np.searchsorted(low, midpoints, side="right") - 1
        centre_shift = (
            weights[boundary_idx]
            * np.diff(centres)
            / np.minimum(cluster_weights[:-1], cluster_weights[1:])
        )
        boundary_cells.update(
            boundary_idx[
                (high[boundary_idx] > midpoints) & (centre_shift > BORDER_PULL * std)
            ]
        )
    coarsest_cells = (
        np.argsort(-error_bounds, kind="stable")[:CELLS_SPLIT_PER_PASS]
        if too_coarse
        else []
    )
    return solutions, [
        int(cells["cell"].iat[i])
        for i in boundary_cells.union(coarsest_cells)
        if low[i] < high[i]
    ]
