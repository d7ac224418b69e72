"""k-d tree with bounding-box pruning for nearest-neighbour search.

The same structure partitions rows into cells across the cluster and prunes comparisons within
each cell (Friedman, Bentley and Finkel, 1977).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from forecourt.kernels.arrays import interleave, midpoint, spans, start_offsets

# Distances are compared to nine decimal places, so the search radius is padded slightly.
DISTANCE_SCALE = 1e9
LEAF_SIZE = 24
# Batch queries so their candidate pairs fit in memory even if nothing is pruned.
QUERIES_PER_STEP, MAX_PAIRS_HELD = 512, 1 << 23
PAIRS_PER_BATCH = 2048


class KDTree(NamedTuple):
    """A k-d tree stored as per-node arrays. A node's children are ``left`` and ``left + 1``."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def width(self) -> int:
        return self.low.shape[1]

    def grafted(self, subtrees: Iterable[tuple[int, list, list, list]]) -> KDTree:
        """Replace leaves with (leaf, axis, cut, left) subtrees and reset all bounding boxes."""
        axis = self.axis.tolist()
        cut = self.cut.tolist()
        left = self.left.tolist()
        for leaf, subtree_axis, subtree_cut, subtree_left in subtrees:
            subtree_left = [
                child + len(left) - 1 if child >= 0 else child for child in subtree_left
            ]
            for tree_field, subtree_field in zip(
                (axis, cut, left), (subtree_axis, subtree_cut, subtree_left)
            ):
                tree_field[leaf] = subtree_field[0]
                tree_field += subtree_field[1:]
        return KDTree(
            *map(np.array, (axis, cut, left)), *np.zeros((2, len(left), self.width))
        )

    def around(self, leaf_mask: np.ndarray) -> KDTree:
        """Refit bounding boxes to the selected leaves. The distance to an empty box is infinite."""
        low = np.where(leaf_mask[:, None], self.low, np.inf)
        high = np.where(leaf_mask[:, None], self.high, -np.inf)
        for node in np.flatnonzero(self.left >= 0)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return self._replace(low=low, high=high)


def _find_varying_features(vectors: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the feature indices where any vector differs from ``reference``, or [0] if none."""
    differs = (vectors != reference).any(axis=0)
    return np.flatnonzero(differs) if differs.any() else np.arange(1)


def build_kd_tree(
    points: np.ndarray, leaf_size: int
) -> tuple[KDTree, np.ndarray, np.ndarray]:
    """Build a k-d tree by splitting each node at the midpoint of its widest dimension.

    Splitting stops when a node has at most ``leaf_size`` points or all its points are identical.
    Returns the tree, the point indices in tree order and each node's (start, size) in that order.
    """
    # Track only non-constant features, each stored contiguously in tree order.
    varying = _find_varying_features(points, points[0])
    order = np.arange(len(points))
    columns = np.ascontiguousarray(points[:, varying].T)
    start = np.array([0])
    size = np.array([len(points)])
    point_idx, levels, n_nodes = order.copy(), [], 0
    while len(size):
        low = np.minimum.reduceat(columns, start_offsets(size), axis=1).T
        high = np.maximum.reduceat(columns, start_offsets(size), axis=1).T
        nodes = np.arange(len(size))
        axis = (high - low).argmax(axis=1)
        threshold = midpoint(low[nodes, axis], high[nodes, axis])
        split_mask = (size > leaf_size) & (threshold < high[nodes, axis])
        n_nodes += len(size)
        left = np.where(split_mask, n_nodes + 2 * (np.cumsum(split_mask) - 1), -1)
        levels.append(
            (varying[axis], threshold, left, low, high, np.column_stack([start, size]))
        )

        active_idx = spans(start_offsets(size)[split_mask], size[split_mask])
        start, size = start[split_mask], size[split_mask]
        values = columns.take(
            active_idx + np.repeat(axis[split_mask] * len(point_idx), size)
        )
        child = np.arange(
            0, 2 * len(size), 2, np.min_scalar_type(2 * len(size))
        ).repeat(size)
        child += values > threshold[split_mask].repeat(size)
        active_idx = active_idx.take(np.argsort(child, kind="stable"))
        point_idx = point_idx.take(active_idx)
        columns = columns.take(active_idx, axis=1)
        order[spans(start, size)] = point_idx
        size = np.bincount(child, minlength=2 * len(size))
        start = interleave(start, start + size[::2])
    *nodes, low, high, node_ranges = map(np.concatenate, zip(*levels))
    bounds = np.tile(points[0], (2, n_nodes, 1))
    bounds[:, :, varying] = low, high
    return KDTree(*nodes, *bounds), order, node_ranges


def length(offsets: np.ndarray, metric: str) -> np.ndarray:
    """Compute each row's L1 or L2 norm. The result never depends on other rows in the batch."""
    if metric == "manhattan":
        return np.einsum("ij->i", np.abs(offsets))
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _apply_in_batches(
    func: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Apply ``func`` to index pairs in batches small enough to fit in the CPU cache."""
    result = np.empty(len(left_idx))
    for batch_start in range(0, len(left_idx), PAIRS_PER_BATCH):
        batch = slice(batch_start, batch_start + PAIRS_PER_BATCH)
        result[batch] = func(left_idx[batch], right_idx[batch])
    return result


def _distances_to_boxes(
    boxes: KDTree,
    queries: np.ndarray,
    query_idx: np.ndarray,
    node: np.ndarray,
    metric: str,
) -> np.ndarray:
    """Compute the distance from query to bounding box for each (query, node) pair."""

    def compute_batch_distances(
        batch_query_idx: np.ndarray, batch_node_idx: np.ndarray
    ) -> np.ndarray:
        query_points = queries.take(batch_query_idx, axis=0)
        clipped = np.maximum(query_points, boxes.low.take(batch_node_idx, axis=0))
        np.minimum(clipped, boxes.high.take(batch_node_idx, axis=0), out=clipped)
        return length(np.subtract(clipped, query_points, out=clipped), metric)

    return _apply_in_batches(compute_batch_distances, query_idx, node)


def _pad_radius(radius: np.ndarray) -> np.ndarray:
    return radius * (1 + 1e-12) + 2 / DISTANCE_SCALE


def closest_leaf(boxes: KDTree, queries: np.ndarray, metric: str) -> np.ndarray:
    """Find a leaf for each query by greedily descending to the nearer child."""
    node_idx = np.zeros(len(queries), dtype=np.int64)
    query_idx = np.flatnonzero(boxes.left[node_idx] >= 0)
    while len(query_idx):
        left = boxes.left[node_idx[query_idx]]
        distances = [
            _distances_to_boxes(boxes, queries, query_idx, left + side, metric)
            for side in (0, 1)
        ]
        node_idx[query_idx] = left + (distances[1] < distances[0])
        query_idx = query_idx[boxes.left[node_idx[query_idx]] >= 0]
    return node_idx


def _find_start_nodes(
    boxes: KDTree, queries: np.ndarray, reach: np.ndarray
) -> np.ndarray:
    """Find each query's start node by descending while the split axis alone prunes one child."""
    node_idx = np.zeros(len(queries), dtype=np.int64)
    query_idx = np.flatnonzero(boxes.left[node_idx] >= 0)
    while len(query_idx):
        left = boxes.left[node_idx[query_idx]]
        axis = boxes.axis[node_idx[query_idx]]
        value = queries[query_idx, axis]
        prune_left = value - boxes.high[left, axis] > reach[query_idx]
        can_descend = prune_left | (
            boxes.low[left + 1, axis] - value > reach[query_idx]
        )
        query_idx = query_idx[can_descend]
        child = (left + prune_left)[can_descend]
        node_idx[query_idx] = child
        query_idx = query_idx[boxes.left[child] >= 0]
    return node_idx


def find_leaves_within_radius(
    boxes: KDTree, queries: np.ndarray, radius: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (query, leaf) index pairs whose bounding box is within the query's radius."""
    query_idx = np.arange(len(queries))
    padded_radius = _pad_radius(radius)
    node_idx = _find_start_nodes(boxes, queries, padded_radius)
    results = [(query_idx[:0], node_idx[:0])]
    while len(query_idx):
        in_range = np.flatnonzero(
            _distances_to_boxes(boxes, queries, query_idx, node_idx, metric)
            <= padded_radius.take(query_idx)
        )
        left = boxes.left.take(node_idx.take(in_range))
        leaf_pairs = in_range.compress(left < 0)
        internal = np.flatnonzero(left >= 0)
        results.append((query_idx.take(leaf_pairs), node_idx.take(leaf_pairs)))
        query_idx = query_idx.take(in_range.take(internal))
        left = left.take(internal)
        query_idx = interleave(query_idx, query_idx)
        node_idx = interleave(left, left + 1)
    return tuple(map(np.concatenate, zip(*results)))


def _select_top_k(
    query_idx: np.ndarray, point: np.ndarray, distance: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of the top ``k`` pairs per query, by rounded distance then point index."""
    _, distance_rank = np.unique(
        np.rint(distance * DISTANCE_SCALE), return_inverse=True
    )
    order = np.argsort(
        (query_idx * len(query_idx) + distance_rank) * (point.max(initial=0) + 1)
        + point
    )
    counts = np.bincount(query_idx)
    return order[spans(start_offsets(counts), np.minimum(counts, k))]


def find_k_nearest(
    points: np.ndarray,
    queries: np.ndarray,
    radius: np.ndarray,
    k: int,
    metric: str,
    folds: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ``k`` nearest neighbours within each query's radius.

    Returns (query index, point index, distance) arrays sorted by query, rounded distance and point
    index. If ``folds`` is given as (point folds, query folds), same-fold pairs are excluded.
    """
    # Small leaves are only worth the build cost when there are many queries.
    leaf_size = max(LEAF_SIZE, len(points) // len(queries))
    # Constant features cannot prune pairs, so use full vectors only for the final candidates.
    full_points, full_queries = points, queries
    varying = np.union1d(
        _find_varying_features(points, points[0]),
        _find_varying_features(queries, points[0]),
    )
    points, queries = points.take(varying, axis=1), queries.take(varying, axis=1)
    tree, order, node_ranges = build_kd_tree(points, leaf_size)
    start, size = node_ranges.T
    sorted_points = points[order]
    sorted_folds = folds and folds[0][order]

    def compute_batch_distances(
        query_idx: np.ndarray, sorted_idx: np.ndarray
    ) -> np.ndarray:
        offsets = queries.take(query_idx, axis=0)
        return length(
            np.subtract(offsets, sorted_points.take(sorted_idx, axis=0), out=offsets),
            metric,
        )

    def compute_masked_distances(
        query_idx: np.ndarray, sorted_idx: np.ndarray
    ) -> np.ndarray:
        result = _apply_in_batches(compute_batch_distances, query_idx, sorted_idx)
        if folds is not None:
            result[
                np.flatnonzero(
                    sorted_folds.take(sorted_idx) == folds[1].take(query_idx)
                )
            ] = np.nan
        return result

    # Derive an initial search radius from a window of points around each query's closest leaf.
    results = []
    window_size = min(len(points), leaf_size + 2 * k)
    query_leaf = closest_leaf(tree, queries, metric)
    window_start = np.clip(
        start[query_leaf] + (size[query_leaf] - window_size) // 2,
        0,
        len(points) - window_size,
    )
    batch_size = min(QUERIES_PER_STEP, MAX_PAIRS_HELD // len(points) + 1)
    # Group queries by leaf so that the leaf's points stay in the CPU cache.
    query_order = np.argsort(window_start, kind="stable")
    for batch_start in range(0, len(queries), batch_size):
        batch = query_order[batch_start : batch_start + batch_size]
        search_radius = radius[batch]
        if window_size >= k:
            window_idx = (window_start[batch, None] + np.arange(window_size)).ravel()
            window_distances = compute_masked_distances(
                np.repeat(batch, window_size), window_idx
            ).reshape(-1, window_size)
            search_radius = np.fmin(
                search_radius, np.sort(window_distances, axis=1)[:, k - 1]
            )
        local_idx, leaf_idx = find_leaves_within_radius(
            tree, queries[batch], search_radius, metric
        )
        local_idx, sorted_idx = np.repeat(local_idx, size[leaf_idx]), spans(
            start[leaf_idx], size[leaf_idx]
        )
        in_range = np.flatnonzero(
            compute_masked_distances(batch.take(local_idx), sorted_idx)
            <= _pad_radius(search_radius).take(local_idx)
        )
        local_idx = local_idx[in_range]
        point_idx = order[sorted_idx[in_range]]
        offsets = full_queries.take(batch[local_idx], axis=0) - full_points.take(
            point_idx, axis=0
        )
        top_k = _select_top_k(
            local_idx, point_idx, distance := length(offsets, metric), k
        )
        results.append((batch[local_idx[top_k]], point_idx[top_k], distance[top_k]))
    query_idx, point_idx, distance = map(np.concatenate, zip(*results))
    result_order = np.argsort(query_idx, kind="stable")
    return query_idx[result_order], point_idx[result_order], distance[result_order]
