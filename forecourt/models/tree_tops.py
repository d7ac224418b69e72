"""Build the upper levels of regression trees from histograms over all rows.

As in PLANET (Panda, Herbach, Basu and Bayardo, 2009), nodes too large for one task are split by
distributed passes, many nodes at a time. Only histograms are shuffled, not rows. A cell is a node
that fits in one task or cannot be split. Cells are emitted in bounded batches, and a branch is
freed along with its cells, so the full upper tree is never held in memory or sent to executors.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.kernels.arrays import (
    join_records,
    spans,
    start_offsets,
    to_binary_array,
    unpack_binary_column,
)
from forecourt.kernels.chance import FeatureSampler, derive_child_seeds
from forecourt.kernels.histograms import (
    BIN_DTYPE,
    RankedFeatures,
    Split,
    find_best_split,
    build_histograms,
    merge_histograms,
)
from forecourt.kernels.subtrees import TreeParams
from forecourt.models.groves import TreeBatch
from forecourt.models.ranked_blocks import read_ranked_blocks, checkpoint_ranked_blocks
from forecourt.operators.blocks import RESULTS_SCHEMA, Blocks, tree_merge_results

# Node and row limits per split pass or cell batch. Larger tables use their row count as the limit.
NODES_PER_WAVE = 32_768
ROWS_PER_CELL_BATCH = 32_000_000
# A task flushes its buffered histograms once they exceed this many bins.
MAX_BINS_HELD = 750_000
# Tables spanning more cells than this need enough passes to justify checkpointing feature ranks.
RANKING_THRESHOLD_CELLS = 4
SPLITS_SCHEMA = """node bigint, excess double, axis bigint, cut double, gain double,
    left_rows bigint, right_rows bigint, left_excess double, right_excess double"""


@dataclass(eq=False, slots=True)
class _Node:
    """A tree node that references only its parent, so finished branches are garbage collected."""

    grove: int
    draw: int
    n_rows: int
    value: float
    depth: int = 0
    parent: _Node | None = None
    side: int = 0
    axis: int = 0
    cut: float = 0.0
    is_leaf: bool = False


class RoutingTable(NamedTuple):
    """Node arrays encoding the paths from roots to target nodes. Roots are stored first."""

    parent: np.ndarray
    left: np.ndarray
    is_target: np.ndarray
    draw: np.ndarray
    grove: np.ndarray
    n_rows: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    is_leaf: np.ndarray

    @classmethod
    def to(cls, targets: Sequence[_Node]) -> RoutingTable:
        placeholder = _Node(0, 0, 0, 0.0)
        roots = {}
        children_by_parent = {}
        for node in targets:
            while node.parent:
                siblings = children_by_parent.setdefault(
                    node.parent, [placeholder, placeholder]
                )
                siblings[node.side], node = node, node.parent
            roots[node] = None
        nodes, parent, left = list(roots), [-1] * len(roots), []
        for i, node in enumerate(nodes):
            children = children_by_parent.get(node, ())
            left.append(len(nodes) if children else -1)
            nodes += children
            parent += [i] * len(children)
        is_target = list(map(set(targets).__contains__, nodes))
        seeds = np.array([node.draw for node in nodes], np.uint64)
        other_fields = (
            [getattr(node, name) for node in nodes] for name in cls._fields[4:]
        )
        return cls(*map(np.array, (parent, left, is_target, seeds, *other_fields)))

    @property
    def n_roots(self) -> int:
        return int((self.parent < 0).sum())

    def deal(
        self, root: int, ranked: RankedFeatures, chosen: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route the rows selected by the ``chosen`` mask from ``root`` to its target nodes.

        Return the indices of rows that reach a target and each row's target, sorted by target.
        """
        queue = deque([(root, np.flatnonzero(chosen))])
        rows_by_target = {}
        while queue:
            node, indices = queue.popleft()
            if self.is_target[node]:
                rows_by_target[node] = indices
            elif len(indices) and (left := self.left[node]) >= 0:
                values = ranked.values[self.axis[node]]
                ranks = ranked.ranks[self.axis[node]]
                goes_left = ranks.take(indices) < int(
                    values.searchsorted(self.cut[node], "right")
                )
                queue.append((left, indices.compress(goes_left)))
                queue.append((left + 1, indices.compress(~goes_left)))
        sizes = np.array([len(indices) for indices in rows_by_target.values()], np.intp)
        target_ids = np.array(list(rows_by_target), np.intp).repeat(sizes)
        return np.concatenate([target_ids[:0], *rows_by_target.values()]), target_ids

    def final_value(self, cell: int, params: TreeParams) -> float | None:
        """Return the cell's constant prediction if the tree ends at or above it, else None."""
        value = self.value[cell] if self.is_leaf[cell] else None
        node = cell
        while (node := self.parent[node]) >= 0:
            if (
                self.depth[node] >= params.max_depth
                or self.n_rows[node] < params.min_split
            ):
                value = self.value[node]
        return value


class _SplitPass(NamedTuple):
    """A distributed pass that finds the best split for every target node."""

    routes: RoutingTable
    groves: Sequence[TreeBatch]
    features: FeatureSampler
    max_thresholds: int

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate histograms per partition so shuffle size does not grow with row count."""
        buffer, n_bins = {}, 0
        for part, root, bins, run in self._block_histograms(batches):
            if (previous := buffer.get((part, root))) is not None:
                n_bins -= len(previous[0])
                combined = map(join_records, zip(previous, (bins, run)))
                bins, run = merge_histograms(*combined, self.max_thresholds)
            buffer[part, root], n_bins = (bins, run), n_bins + len(bins)
            if n_bins > MAX_BINS_HELD:
                yield from (
                    self._packed(part, *hist) for (part, _), hist in buffer.items()
                )
                buffer, n_bins = {}, 0
        yield from (self._packed(part, *hist) for (part, _), hist in buffer.items())

    def _packed(self, part: int, bins: np.ndarray, run: np.ndarray) -> pa.RecordBatch:
        nodes, sizes = np.unique_counts(run // self.features.width)
        packed = to_binary_array(bins.take(np.argsort(run, kind="stable")), sizes)
        return pa.record_batch(
            {"key": nodes, "part": np.full(len(nodes), part), "result": packed}
        )

    def _block_histograms(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield histograms per block and tree, reusing each block's feature ranks across trees."""
        for part, ranked, row_metadata in read_ranked_blocks(
            batches, self.features.width
        ):
            for root in range(self.routes.n_roots):
                tree_batch = self.groves[self.routes.grove[root]]
                (weights,) = tree_batch.weights(self.routes.draw[[root]], row_metadata)
                indices, target_ids = self.routes.deal(root, ranked, weights > 0)
                if len(indices):
                    subset = ranked._replace(ranks=ranked.ranks.take(indices, axis=1))
                    sample = (
                        subset,
                        row_metadata["label"][indices],
                        weights[indices].astype(float),
                    )
                    yield part, root, *self._summarise(
                        *sample, target_ids, tree_batch.rules.n_drawn
                    )

    def _summarise(
        self,
        ranked: RankedFeatures,
        labels: np.ndarray,
        weights: np.ndarray,
        target_ids: np.ndarray,
        n_drawn: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return histogram bins and their run IDs, with one run per node and feature.

        A block's varying features are a subset of the node's, so none the node needs is skipped.
        """
        starts = np.flatnonzero(np.diff(target_ids, prepend=-1))
        nodes = target_ids[starts]
        sizes = np.diff(starts, append=len(target_ids))
        reducers = np.minimum, np.maximum
        min_rank, max_rank = (
            ufunc.reduceat(ranked.ranks, starts, axis=1) for ufunc in reducers
        )
        eligible = self.features.eligible(
            self.routes.draw[nodes], min_rank < max_rank, n_drawn
        )
        min_label, max_label = (ufunc.reduceat(labels, starts) for ufunc in reducers)
        node_idx = np.arange(len(nodes)).repeat(sizes)
        histograms = []
        weighted_residuals = weights * (labels - self.routes.value[target_ids])
        for axis in np.flatnonzero(eligible.any(axis=1)):
            values = ranked.values[axis]
            ranks = ranked.ranks[axis]
            node_mask = eligible[axis]
            idx = (
                slice(None)
                if node_mask.all()
                else spans(starts[node_mask], sizes[node_mask])
            )
            bins, run = build_histograms(
                values, ranks[idx], node_idx[idx], weights[idx], weighted_residuals[idx]
            )
            bins["axis"], bins["least_label"], bins["most_label"] = (
                axis,
                min_label[run],
                max_label[run],
            )
            needs_rebinning = len(values) > self.max_thresholds + 1
            histograms.append(
                merge_histograms(bins, run, self.max_thresholds)
                if needs_rebinning
                else (bins, run)
            )
        bins, run = map(join_records, zip(*histograms))
        return bins, nodes[run] * self.features.width + bins["axis"]

    def merge(self, histograms: pa.ChunkedArray) -> np.ndarray:
        bins = unpack_binary_column(histograms, BIN_DTYPE)
        return merge_histograms(bins, bins["axis"], self.max_thresholds)[0]

    def choose(self, partials: pa.Table) -> pa.Table:
        node = partials["key"][0].as_py()
        bins = self.merge(partials.sort_by("part")["result"])
        params = self.groves[self.routes.grove[node]].rules
        varying = np.bincount(bins["axis"], minlength=self.features.width)[:, None] > 1
        eligible = self.features.eligible(
            self.routes.draw[[node]], varying, params.n_drawn
        )
        split = find_best_split(
            bins, np.flatnonzero(eligible), params.min_split, params.min_leaf
        )
        return pa.Table.from_pylist([{"node": node, **split._asdict()}])

    def run(self, blocks: Blocks) -> dict[int, Split]:
        """Return the best split for each target node."""
        partials_df = blocks.table.mapInArrow(self.histograms, RESULTS_SCHEMA)
        by_node = tree_merge_results(partials_df, blocks.n_parts, self.merge).groupBy(
            "key"
        )
        splits_df = by_node.applyInArrow(
            lambda group: self.choose(group), SPLITS_SCHEMA
        )
        return {node: Split(*split) for node, *split in splits_df.collect()}


class UpperTreeBuilder:
    """Builds upper tree levels. A tree batch whose root exceeds a cell must hold a single tree."""

    def __init__(
        self,
        blocks: Blocks,
        tree_batches: Sequence[TreeBatch],
        cell_rows: int,
        seed: int,
    ):
        if blocks.n_rows > RANKING_THRESHOLD_CELLS * cell_rows:
            blocks = checkpoint_ranked_blocks(blocks)
        self.blocks = blocks
        self.groves = tree_batches
        self.cell_rows = cell_rows
        self.seed = seed
        self.features = FeatureSampler(seed, blocks.width)
        # Cumulative reduction in squared error, indexed by tree batch and feature.
        self.gains = np.zeros((len(tree_batches), blocks.width))

    def waves(self) -> Iterator[RoutingTable]:
        """Yield a routing table per cell batch. Splitting depth-first keeps few nodes pending."""
        max_rows = max(ROWS_PER_CELL_BATCH, self.blocks.n_rows)
        pending = [
            self._root(batch_idx) for batch_idx in reversed(range(len(self.groves)))
        ]
        cells, rows_in_cells = [], 0
        while pending:
            nodes_to_split, rows_to_split = [], 0
            while (
                pending
                and len(nodes_to_split) < NODES_PER_WAVE
                and rows_to_split < max_rows
            ):
                node = pending.pop()
                if node.n_rows > self.cell_rows and not node.is_leaf:
                    nodes_to_split.append(node)
                    rows_to_split += node.n_rows
                    continue
                if len(cells) == NODES_PER_WAVE or rows_in_cells >= max_rows:
                    yield RoutingTable.to(cells)
                    cells, rows_in_cells = [], 0
                cells.append(node)
                rows_in_cells += node.n_rows
            pending += self._children(nodes_to_split) if nodes_to_split else ()
        yield RoutingTable.to(cells)

    def _root(self, batch_idx: int) -> _Node:
        """Create a root with an upper-bound row count and a placeholder value, pending a pass."""
        tree_batch = self.groves[batch_idx]
        blocks = self.blocks
        n_rows = blocks.n_rows - blocks.fold_sizes.get(tree_batch.held_out, 0)
        return _Node(
            batch_idx,
            int(tree_batch.roots(self.seed)[0]),
            n_rows,
            blocks.label_range[0],
        )

    def _children(self, nodes: Sequence[_Node]) -> Iterator[_Node]:
        routes = RoutingTable.to(nodes)
        max_thresholds = self.groves[0].rules.max_thresholds
        results = _SplitPass(routes, self.groves, self.features, max_thresholds).run(
            self.blocks
        )
        splits = {
            (routes.grove[i], int(routes.draw[i])): split
            for i, split in results.items()
        }
        for node in nodes:
            split, params = splits[node.grove, node.draw], self.groves[node.grove].rules
            baseline, node.value = node.value, node.value + split.excess
            node.is_leaf = split.axis < 0 or node.depth >= params.max_depth
            if node.is_leaf:
                yield node
                continue
            node.axis, node.cut = split.axis, split.cut
            node.n_rows = split.left_rows + split.right_rows
            self.gains[node.grove, split.axis] += split.gain
            seeds = derive_child_seeds(np.array([node.draw], np.uint64)).tolist()
            depth = node.depth + 1
            sides = (split.left_rows, split.left_excess), (
                split.right_rows,
                split.right_excess,
            )
            for side, (n_rows, mean_residual) in enumerate(sides):
                child = _Node(
                    node.grove,
                    seeds[side],
                    n_rows,
                    baseline + mean_residual,
                    depth,
                    node,
                    side,
                )
                child.is_leaf = depth >= params.max_depth
                yield child
