"""Candidate thresholds and mergeable histograms for finding the best split of a large node.

Every gap between a node's distinct feature values is a candidate threshold. If there are too many,
the values are quantized by masking just enough low bits to meet the limit. The mask depends only on
the node's set of values, so merged histograms give exactly the thresholds that a single task would
evaluate, however the rows are partitioned. Each child recomputes its mask, so resolution lost at
one node can be recovered further down.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.kernels.arrays import midpoint

# Aggregation function for each bin field. `blur` is the quantization mask of ignored value bits.
# The label fields hold the min and max over the node's rows that were aggregated with the bin's.
BIN_AGGREGATORS = {
    "low": np.minimum,
    "high": np.maximum,
    "n_rows": np.add,
    "weight": np.add,
    "excess": np.add,
    "least_label": np.minimum,
    "most_label": np.maximum,
}
BIN_DTYPE = np.dtype(
    [("axis", "i8"), ("blur", "u8"), *((name, "f8") for name in BIN_AGGREGATORS)]
)
# Use a dense node-by-value count table if it needs at most this many slots per input row.
SLOTS_PER_ROW = 4


def adjacent_bit_diffs(values: np.ndarray) -> np.ndarray:
    """Return the bitwise XOR of each adjacent pair of sorted values."""
    bits = (values + 0.0).view(np.uint64)
    return bits[1:] ^ bits[:-1]


def choose_quantization_bits(bit_diffs: np.ndarray, max_thresholds: int) -> int:
    """Return the smallest low-bit mask that leaves at most ``max_thresholds`` thresholds."""
    if len(bit_diffs) <= max_thresholds:
        return 0
    return (
        1
        << int(
            np.partition(bit_diffs, -max_thresholds - 1)[-max_thresholds - 1]
        ).bit_length()
    ) - 1


def _dense_rank(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct values and row ranks, hashing first to avoid sorting duplicates."""
    encoded = pa.array(np.ascontiguousarray(column)).dictionary_encode()
    values, rank = np.unique_inverse(encoded.dictionary.to_numpy())
    return values, rank.astype(np.min_scalar_type(len(values))).take(
        encoded.indices.to_numpy()
    )


class RankedFeatures(NamedTuple):
    """Sorted distinct ``values`` per feature, and dense ``ranks`` of shape (features, rows)."""

    values: tuple[np.ndarray, ...]
    ranks: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> RankedFeatures:
        values, ranks = zip(*map(_dense_rank, vectors.T))
        return cls(values, np.stack(ranks))


def build_histograms(
    values: np.ndarray,
    ranks: np.ndarray,
    groups: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Build one bin per distinct value in each group of rows. Return the bins and their group ids.

    ``groups`` must be ascending. ``residuals`` are the weighted differences between each row's
    label and the node's approximate mean.
    """
    slot = groups * len(values) + ranks
    if (groups[-1] + 1) * len(values) <= SLOTS_PER_ROW * len(slot):
        occupied = indices = np.flatnonzero(n_rows := np.bincount(slot))
    else:
        occupied, slot, n_rows = np.unique(
            slot, return_inverse=True, return_counts=True
        )
        indices = slice(None)
    bins, (groups, rank) = np.zeros(len(occupied), BIN_DTYPE), np.divmod(
        occupied, len(values)
    )
    bins["low"] = bins["high"] = values[rank]
    bins["n_rows"] = n_rows[indices]
    bins["weight"], bins["excess"] = (
        np.bincount(slot, x)[indices] for x in (weights, residuals)
    )
    return bins, groups


def merge_histograms(
    bins: np.ndarray, groups: np.ndarray, max_thresholds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's bins into one sorted histogram. Return the bins and their group ids."""
    order = np.lexsort([bins["low"], groups])
    bins, groups = bins.take(order), groups[order]
    bit_diffs = adjacent_bit_diffs(bins["low"])
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    sizes = np.diff(starts, append=len(groups))
    masks = np.maximum.reduceat(bins["blur"], starts)
    for i in np.flatnonzero(sizes > max_thresholds + 1):
        group_diffs = bit_diffs[starts[i] : starts[i] + sizes[i] - 1]
        masks[i] = max(
            int(masks[i]), choose_quantization_bits(group_diffs, max_thresholds)
        )
    bins["blur"] = masks.repeat(sizes)
    is_first = np.append(True, bit_diffs > bins["blur"][1:])
    is_first[starts] = True
    merged = bins.compress(is_first)
    bin_starts = np.flatnonzero(is_first)
    for name, aggregator in BIN_AGGREGATORS.items():
        merged[name] = aggregator.reduceat(bins[name], bin_starts)
    return merged, groups[bin_starts]


class Split(NamedTuple):
    """A node's best split, with child row counts and mean residuals. ``axis`` is -1 for a leaf."""

    excess: float
    axis: int = -1
    cut: float = 0.0
    gain: float = 0.0
    left_rows: int = 0
    right_rows: int = 0
    left_excess: float = 0.0
    right_excess: float = 0.0


def find_best_split(
    bins: np.ndarray, features: np.ndarray, min_split: int, min_leaf: int
) -> Split:
    """Find the best split on ``features`` from a node's merged histograms. Ties go to the first."""
    node_bins = bins[bins["axis"] == features[0]]
    n_rows = node_bins["n_rows"].sum()
    weight = node_bins["weight"].sum()
    best = Split(mean := node_bins["excess"].sum() / weight)
    if (
        n_rows < min_split
        or node_bins["least_label"].min() == node_bins["most_label"].max()
    ):
        return best
    for feature in features:
        hist = bins[bins["axis"] == feature]
        n_left = np.cumsum(hist["n_rows"][:-1])
        left_weight = np.cumsum(hist["weight"][:-1])
        left_sum = np.cumsum(hist["excess"][:-1]) - mean * left_weight
        gain = np.square(left_sum) * (1 / left_weight + 1 / (weight - left_weight))
        if not len(
            valid := np.flatnonzero(np.minimum(n_left, n_rows - n_left) >= min_leaf)
        ):
            continue
        i = valid[gain[valid].astype(np.float32).argmax()]
        if best.axis < 0 or np.float32(gain[i]) > np.float32(best.gain):
            threshold = float(midpoint(hist["high"][i], hist["low"][i + 1]))
            sizes = int(n_left[i]), int(n_rows - n_left[i])
            means = mean + left_sum[i] / left_weight[i], mean - left_sum[i] / (
                weight - left_weight[i]
            )
            best = Split(mean, int(feature), threshold, gain[i], *sizes, *means)
    return best
