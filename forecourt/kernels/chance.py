"""Deterministic random forest sampling, hashed from the seed, the tree and the row or node.

Samples do not depend on where or in what order nodes are split, so any task can reproduce them.
"""

from __future__ import annotations

import math

import numpy as np

N_FEATURE_PERMUTATIONS = 4_096
# Poisson(1) CDF for a row's sample count (0, 1, 2, ...), scaled to the uint32 range.
_POISSON_THRESHOLDS = np.cumsum(
    [2**32 / math.e / math.factorial(n) for n in range(12)]
).astype(np.uint32)


def splitmix64(states: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator (Steele, Lea and Flood, 2014)."""
    mixed = states + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def derive_root_seeds(seed: int, first_tree: int, n_trees: int) -> np.ndarray:
    tree_ids = np.arange(first_tree, first_tree + n_trees, dtype=np.uint64)
    return splitmix64(splitmix64(np.array([seed % 2**64], np.uint64)) + tree_ids)


def derive_child_seeds(parent_seeds: np.ndarray) -> np.ndarray:
    """Return interleaved seeds for each node's left and right children."""
    return splitmix64(np.column_stack([parent_seeds, ~parent_seeds]).ravel())


def bootstrap_weights(root_seeds: np.ndarray, row_keys: np.ndarray) -> np.ndarray:
    """Return Poisson(1) bootstrap counts of shape (n_trees, n_rows) (Oza and Russell, 2001)."""
    uniform = (splitmix64(root_seeds[:, None] ^ row_keys) >> 32).astype(np.uint32)
    counts = np.zeros(uniform.shape, np.uint8)
    for threshold in _POISSON_THRESHOLDS:
        counts += (uniform > threshold).view(np.uint8)
    return counts.astype(np.int64)


class FeatureSampler:
    """Sample features from a pool of precomputed permutations, indexed by node seed."""

    def __init__(self, seed: int, width: int):
        ranks = np.tile(
            np.arange(width, dtype=np.int16)[:, None], N_FEATURE_PERMUTATIONS
        )
        self.width = width
        self.turns = np.random.default_rng(seed).permuted(ranks, axis=0)

    def eligible(
        self, node_seeds: np.ndarray, varying_mask: np.ndarray, n_sampled: int
    ) -> np.ndarray:
        """Return a mask of candidate split features with shape (n_features, n_nodes).

        Each node takes the first ``n_sampled`` features in its permutation. If all of them are
        constant, it continues up to and including the first non-constant feature.
        """
        if n_sampled == self.width:
            return np.ones_like(varying_mask)
        ranks = self.turns.take(
            (node_seeds % N_FEATURE_PERMUTATIONS).view(np.int64), axis=1
        )
        first_varying_rank = (ranks + ~varying_mask * np.int16(self.width)).min(axis=0)
        return ranks <= np.maximum(first_varying_rank, n_sampled - 1)
