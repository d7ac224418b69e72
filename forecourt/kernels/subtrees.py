"""Grow the lower levels of a regression tree, from one bounded cell of points to its leaves."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from forecourt.kernels.arrays import descend, interleave, midpoint, spans, start_offsets
from forecourt.kernels.chance import FeatureSampler, derive_child_seeds
from forecourt.kernels.histograms import (
    RankedFeatures,
    choose_quantization_bits,
    adjacent_bit_diffs,
)

# A sort key packs (segment, value rank, position). The last two fields use this many bits each.
FIELD_BITS = 18
MAX_POINTS = 1 << FIELD_BITS
# Trees for a small cell are grown in batches sized to sort about this many values per level.
VALUES_PER_LEVEL = 120_000
MAX_THRESHOLDS = 4_096
# A tally packs a row count into this many low bits and a weight above them, so one sum adds both.
ROW_BITS = FIELD_BITS + 1
ROW_MASK = (1 << ROW_BITS) - 1


class TreeParams(NamedTuple):
    """Hyperparameters that control when a node can split and how many features it samples."""

    max_depth: int
    min_split: int
    min_leaf: int
    n_drawn: int
    bootstrap: bool
    max_thresholds: int = MAX_THRESHOLDS


class Subtrees(NamedTuple):
    """Node arrays for ``n_trees`` trees, with the root nodes stored first."""

    n_trees: int
    tree: np.ndarray
    depth: np.ndarray
    n_rows: np.ndarray
    value: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray

    def total(self, points: np.ndarray, n_trees: int, params: TreeParams) -> np.ndarray:
        """Sum the predictions of the first ``n_trees`` trees, pruned to the stricter ``params``."""
        can_split = (self.depth < params.max_depth) & (self.n_rows >= params.min_split)
        leaves = descend(
            self.axis, self.cut, np.where(can_split, self.left, -1), points, n_trees
        )
        return self.value[leaves].reshape(n_trees, -1).sum(axis=0)


def least_restrictive_params(param_sets: Sequence[TreeParams]) -> TreeParams:
    """Return parameters whose trees can be pruned to match any of ``param_sets``."""
    return param_sets[0]._replace(
        max_depth=max(params.max_depth for params in param_sets),
        min_split=min(params.min_split for params in param_sets),
    )


class CellData:
    """A cell's features and labels, along with their dense ranks."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.features = np.ascontiguousarray(features)
        self.labels = np.ascontiguousarray(labels)
        self.width = features.shape[1]
        # Pad each row of ranks to whole 64-bit words so that rows can be compared word by word.
        ranks = RankedFeatures.of(np.column_stack([self.features, self.labels])).ranks
        self.most_gaps = max(feature_ranks.max() for feature_ranks in ranks[:-1])
        rank_type = (
            np.uint16 if max(self.most_gaps, ranks[-1].max()) < 1 << 16 else np.uint32
        )
        self.ranks = np.zeros((len(labels), (self.width + 4) // 4 * 4), dtype=rank_type)
        self.ranks[:, : len(ranks)] = ranks.T

    def varying(
        self, ranks: np.ndarray, start: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return a (features, nodes) mask of where both feature and label are non-constant."""
        words = ranks.view(np.uint64)
        diffs = np.empty_like(words)
        np.bitwise_xor(words[1:], words[:-1], out=diffs[1:])
        diffs[start] = 0
        node_diffs = (
            np.bitwise_or.reduceat(diffs, start).take(nodes, axis=0).view(ranks.dtype)
        )
        varies = np.ascontiguousarray((node_diffs != 0).T)
        return varies[: self.width] & varies[self.width]


class _Level(NamedTuple):
    """One tree level's points ordered by node, with each node's ``start`` offset and ``size``."""

    members: np.ndarray
    ranks: np.ndarray
    tally: np.ndarray
    residuals: np.ndarray
    start: np.ndarray
    size: np.ndarray


class _Splits(NamedTuple):
    """One level's splits. ``places`` holds each split node's point positions, left child first."""

    node: np.ndarray
    feature: np.ndarray
    gain: np.ndarray
    n_left: np.ndarray
    places: np.ndarray


def _sort_by_feature(
    level: _Level, node: np.ndarray, feature: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Order point positions by value within each (node, feature) segment, using a single sort.

    Returns the positions and their packed (segment, value rank) keys.
    """
    segment_size = level.size[node]
    row_length = level.ranks.shape[1]
    shift = level.start[node] - start_offsets(segment_size)
    buffer = np.arange(segment_size.sum())
    keys = np.repeat((np.arange(len(node)) << 2 * FIELD_BITS) + shift, segment_size)
    keys += buffer
    buffer *= row_length
    buffer += np.repeat(shift * row_length + feature, segment_size)
    keys |= np.left_shift(
        level.ranks.ravel().take(buffer), FIELD_BITS, dtype=np.int64, out=buffer
    )
    keys.sort()
    positions = np.bitwise_and(keys, MAX_POINTS - 1, out=buffer)
    keys >>= FIELD_BITS
    return positions, keys


def _threshold_mask(
    cell: CellData,
    points: np.ndarray,
    feature: np.ndarray,
    segment: np.ndarray,
    max_thresholds: int,
) -> np.ndarray:
    """Flag values followed by a threshold, given one point per distinct value in each segment."""
    sizes = np.bincount(segment)
    is_candidate = np.ones(len(segment), bool)
    starts = start_offsets(sizes)
    for i in np.flatnonzero(sizes > max_thresholds + 1):
        start, end = starts[i], starts[i] + sizes[i]
        bit_diffs = adjacent_bit_diffs(cell.features[points[start:end], feature[i]])
        is_candidate[start : end - 1] = bit_diffs > choose_quantization_bits(
            bit_diffs, max_thresholds
        )
    return is_candidate


def _find_best_splits(
    cell: CellData,
    level: _Level,
    node: np.ndarray,
    feature: np.ndarray,
    params: TreeParams,
) -> _Splits:
    """Find each node's best valid split among the given (node, feature) pairs."""
    positions, keys = _sort_by_feature(level, node, feature)
    segment_start = start_offsets(level.size[node])

    # A split can follow the last occurrence of each value, if both children get enough rows.
    idx = np.flatnonzero(keys[1:] != keys[:-1])
    if min(cell.most_gaps, level.size.max()) > params.max_thresholds:
        idx = np.append(idx, len(keys) - 1)
        points = level.members[positions[idx]]
        point_segments = keys[idx] >> FIELD_BITS
        idx = idx[
            _threshold_mask(
                cell, points, feature, point_segments, params.max_thresholds
            )
        ]
    segment = keys.take(idx) >> FIELD_BITS
    if level.tally.min() == (row_tally := level.tally.max()):
        # With uniform weights, the cumulative tally can be computed from the position alone.
        cumulative = (idx + 1) * row_tally
        bounds = np.append(segment_start, len(positions)) * row_tally
    else:
        cumulative = np.cumsum(level.tally.take(positions), out=keys)
        bounds = np.concatenate(
            [[0], cumulative.take(segment_start + level.size[node] - 1)]
        )
        cumulative = cumulative.take(idx)
    left = cumulative - bounds.take(segment)
    right = bounds[1:].take(segment) - cumulative
    valid = np.flatnonzero(
        np.minimum(left & ROW_MASK, right & ROW_MASK) >= params.min_leaf
    )
    idx = idx.take(valid)
    segment = segment.take(valid)

    # Residuals sum to zero within each segment, so the cumulative sum never needs resetting.
    left = left.take(valid) >> ROW_BITS
    right = right.take(valid) >> ROW_BITS
    gain = np.square(np.cumsum(level.residuals.take(positions)).take(idx)) * (
        1 / left + 1 / right
    )

    # Compare gains in single precision so that ties go to the first split instead of being
    # decided by rounding error.
    candidate_node = node.take(segment)
    gain32 = gain.astype(np.float32)
    max_gain = np.zeros(len(level.size), np.float32)
    np.maximum.at(max_gain, candidate_node, gain32)
    best = np.flatnonzero(gain32 == max_gain.take(candidate_node))
    best = best[
        candidate_node[best] != np.concatenate([[-1], candidate_node[best]])[:-1]
    ]
    split_nodes = candidate_node[best]
    starts = segment_start[segment[best]]
    ordered = positions.take(spans(starts, level.size[split_nodes]))
    return _Splits(
        split_nodes, feature[segment[best]], gain[best], idx[best] + 1 - starts, ordered
    )


def trees_per_batch(n_points: int, params: TreeParams) -> int:
    return max(VALUES_PER_LEVEL // (n_points * params.n_drawn), 1)


def grow_subtrees(
    cell: CellData,
    weights: np.ndarray,
    seeds: np.ndarray,
    depth: int,
    params: TreeParams,
    features: FeatureSampler,
) -> Subtrees:
    """Grow a batch of squared-error subtrees level by level, starting at ``depth``.

    Each subtree has one row of ``weights`` for the cell's points and one seed for its root node.
    """
    samples = np.nonzero(weights)[1]
    tally = weights[weights > 0] << ROW_BITS | 1
    size = np.count_nonzero(weights, axis=1)
    tree = np.arange(len(weights))
    levels = []
    n_nodes = 0
    while len(size):
        start = start_offsets(size)
        weight = (tally >> ROW_BITS).astype(float)
        label = cell.labels.take(samples)
        value = np.add.reduceat(weight * label, start) / np.add.reduceat(weight, start)
        axis = np.zeros(len(size), dtype=int)
        left = np.full(len(size), -1)
        threshold = np.zeros(len(size))
        gain = np.zeros(len(size))
        levels.append(
            (tree, np.full(len(size), depth), size, value, axis, threshold, left, gain)
        )
        n_nodes, depth = n_nodes + len(size), depth + 1

        ranks = cell.ranks.take(samples, axis=0)
        splittable = np.flatnonzero(size >= max(params.min_split, 2 * params.min_leaf))
        varying = cell.varying(ranks, start, splittable)
        is_candidate = varying & features.eligible(
            seeds[splittable], varying, params.n_drawn
        )
        node, feature = np.nonzero(is_candidate.T)
        if depth > params.max_depth or not len(node):
            break
        residuals = weight * (label - np.repeat(value, size))
        level = _Level(samples, ranks, tally, residuals, start, size)
        split, best_feature, best_gain, n_left, positions = _find_best_splits(
            cell, level, splittable[node], feature, params
        )
        samples = samples.take(positions)
        tally = tally.take(positions)
        right = start_offsets(size[split]) + n_left
        threshold[split] = midpoint(
            *cell.features[samples[[right - 1, right]], best_feature]
        )
        axis[split], gain[split], left[split] = (
            best_feature,
            best_gain,
            n_nodes + 2 * np.arange(len(split)),
        )
        size = interleave(n_left, size[split] - n_left)
        tree = np.repeat(tree[split], 2)
        seeds = derive_child_seeds(seeds[split])
    return Subtrees(len(weights), *map(np.concatenate, zip(*levels)))
