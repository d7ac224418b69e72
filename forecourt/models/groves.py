"""Plan the trees needed for a fit or hyperparameter search and group them into per-task batches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from forecourt.kernels.chance import bootstrap_weights, derive_root_seeds
from forecourt.kernels.subtrees import TreeParams, least_restrictive_params


class ForestSlice(NamedTuple):
    """The ``n_trees`` trees that one batch contributes to a candidate forest of ``size`` trees."""

    candidate: int
    size: int
    n_trees: int
    rules: TreeParams


class TreeBatch(NamedTuple):
    """Consecutive trees with the same held-out fold, and the candidate forests that use them.

    Trees in a batch share only the shuffle of their input rows. Each tree samples rows and features
    independently, so batching never affects the resulting forest.
    """

    held_out: int
    first_tree: int
    members: Sequence[ForestSlice]

    @property
    def n_trees(self) -> int:
        return max(member.n_trees for member in self.members)

    @property
    def rules(self) -> TreeParams:
        return least_restrictive_params([member.rules for member in self.members])

    def roots(self, seed: int) -> np.ndarray:
        return derive_root_seeds(seed, self.first_tree, self.n_trees)

    def weights(self, root_seeds: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return each tree's sample weights for the packed rows, with shape (n_trees, n_rows)."""
        train_mask = (rows["fold"] != self.held_out).astype(np.int64)
        if self.rules.bootstrap:
            return bootstrap_weights(root_seeds, rows["draw"]) * train_mask
        return np.tile(train_mask, (len(root_seeds), 1))


def plan_tree_batches(
    forests: Sequence[tuple[int, TreeParams]], folds: Sequence[int], grove_trees: int
) -> list[TreeBatch]:
    """Plan batches so each tree is built once and reused by all compatible (size, params) forests.

    A smaller forest is a prefix of a larger one, and a tree with a lower maximum depth or a higher
    minimum split size is a pruned copy of a less constrained one. A search therefore builds far
    fewer trees than it scores. The most expensive batches come first to avoid straggler tasks.
    """
    forest_groups: dict[tuple, list[ForestSlice]] = {}
    for candidate_id, (size, params) in enumerate(forests):
        group_key = params.n_drawn, not params.bootstrap, -params.min_leaf
        forest_groups.setdefault(group_key, []).append(
            ForestSlice(candidate_id, size, 0, params)
        )
    batches = []
    for _, group in sorted(forest_groups.items(), reverse=True):
        for first_tree in range(0, max(member.size for member in group), grove_trees):
            members = [
                member._replace(n_trees=min(member.size - first_tree, grove_trees))
                for member in group
                if member.size > first_tree
            ]
            batches += [TreeBatch(fold, first_tree, members) for fold in folds]
    return batches
