"""Finishing trees: the rows of a wave of cells travel, packed, to one task per cell."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.kernels.arrays import (
    start_offsets,
    to_binary_array,
    unpack_binary_column,
)
from forecourt.kernels.chance import FeatureSampler, splitmix64
from forecourt.kernels.histograms import RankedFeatures
from forecourt.kernels.subtrees import (
    CellData,
    Subtrees,
    grow_subtrees,
    trees_per_batch,
)
from forecourt.models.groves import TreeBatch
from forecourt.models.shares import CONTRIBUTIONS_SCHEMA, pack_contributions
from forecourt.models.tree_tops import RoutingTable
from forecourt.operators.blocks import Blocks, read_blocks, row_dtype
from forecourt.runtime import local_table

# A row holds the node arrays of a few subtrees of one cell. `number` is a cut, or a leaf's value.
SUBTREES_SCHEMA = (
    "cell bigint, first_tree bigint, n_trees bigint, "
    "axis binary, left binary, number binary, gains array<double>"
)


def pack_nodes(
    axis: Sequence[int], left: Sequence[int], number: Sequence[float]
) -> dict:
    arrays = (
        np.asarray(axis, np.int16),
        np.asarray(left, np.int32),
        np.asarray(number, np.float64),
    )
    return {
        name: array.tobytes() for name, array in zip(("axis", "left", "number"), arrays)
    }


def _argsort_by_hash(rows: np.ndarray) -> np.ndarray:
    """An order that does not depend on how rows arrived. Labels settle it only if keys repeat."""
    draws = rows["draw"].copy()
    order = np.argsort(draws)
    if not np.diff(draws[order]).all():
        order = np.lexsort([rows["label"], draws])
    return rows.take(order)


class CellBatch(NamedTuple):
    """Cells whose subtrees grow in one job."""

    routes: RoutingTable
    groves: Sequence[TreeBatch]
    features: FeatureSampler
    cell_rows: int
    seed: int

    def subtrees(self, blocks: Blocks) -> DataFrame:
        """The subtrees of all cells, each of which is named by its place in the routes."""
        routes = self.routes
        leaves = [
            (
                cell,
                self._grove(cell).first_tree,
                1,
                *pack_nodes([0], [-1], [value]).values(),
                [],
            )
            for cell, value in enumerate(routes.value)
            if routes.is_leaf[cell]
        ]
        grown = self._in_every_cell(blocks, self._pack_subtrees, SUBTREES_SCHEMA)
        return (
            grown.union(local_table(grown.sparkSession, leaves, SUBTREES_SCHEMA))
            if leaves
            else grown
        )

    def shares(self, blocks: Blocks) -> DataFrame:
        """What the subtrees predict for held-out rows. They are scored where they grow."""
        return self._in_every_cell(blocks, self._predict_held_out, CONTRIBUTIONS_SCHEMA)

    @property
    def candidates(self) -> set[int]:
        """The forests that have a tree in this wave."""
        groves = map(self._grove, range(self.routes.n_roots))
        return {member.candidate for grove in groves for member in grove.members}

    def _grove(self, node: int) -> TreeBatch:
        return self.groves[self.routes.grove[node]]

    def _tasks_per_node(self) -> np.ndarray:
        """A leaf may be of any size, so its held-out rows are dealt to several tasks."""
        return -(-self.routes.n_rows // self.cell_rows) * self.routes.is_target

    def _in_every_cell(
        self, blocks: Blocks, finish: Callable[[int, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        n_tasks = self._tasks_per_node()
        packing = row_dtype(blocks.width)
        cell_of = np.arange(len(n_tasks)).repeat(n_tasks)

        def run(parcels: pa.Table) -> pa.Table:
            rows = _argsort_by_hash(unpack_binary_column(parcels["rows"], packing))
            return finish(int(cell_of[parcels["task"][0].as_py()]), rows)

        parcels = blocks.table.mapInArrow(self._parcels, "task int, rows binary")
        by_task = parcels.repartitionById(len(cell_of), "task").groupBy("task")
        return by_task.applyInArrow(run, schema)

    def _parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut each block into one parcel per task, of the rows that the task has a use for."""
        routes = self.routes
        n_tasks = self._tasks_per_node()
        first_task = start_offsets(n_tasks)
        for _, rows in read_blocks(batches, self.features.width):
            spread = (splitmix64(rows["point"].astype(np.uint64)) >> 1).astype(np.int64)
            ranked = RankedFeatures.of(rows["features"])
            for root in range(routes.n_roots):
                grove = self._grove(root)
                is_held_out = rows["fold"] == grove.held_out
                is_needed = np.ones(len(rows), bool)
                if not routes.is_target[root]:
                    is_needed = is_held_out | (
                        grove.weights(routes.draw[[root]], rows)[0] > 0
                    )
                members, cells = routes.deal(root, ranked, is_needed)
                useful = is_held_out[members] | ~routes.is_leaf[cells]
                members, cells = members[useful], cells[useful]
                task = first_task[cells] + spread[members] % n_tasks[cells]
                tasks, sizes = np.unique_counts(task)
                parcels = to_binary_array(
                    rows.take(members[np.argsort(task, kind="stable")]), sizes
                )
                yield pa.record_batch({"task": tasks.astype(np.int32), "rows": parcels})

    def _grow(self, cell: int, rows: np.ndarray) -> Iterator[tuple[int, Subtrees]]:
        """The cell's subtrees in batches, each with the number of its first within the grove."""
        grove = self._grove(cell)
        depth = self.routes.depth[cell]
        known = rows.compress(rows["fold"] != grove.held_out)
        roots = grove.roots(self.seed)
        prepared = CellData(known["features"], known["label"])
        together = 1
        if not depth:
            together = trees_per_batch(len(known), grove.rules)
        for first in range(0, grove.n_trees, together):
            own = roots[first : first + together]
            weights = grove.weights(own, known)
            # The resample of a very small table can come out empty.
            weights[~weights.any(axis=1)] = 1
            draws = self.routes.draw[[cell]] if depth else own
            yield first, grow_subtrees(
                prepared, weights, draws, depth, grove.rules, self.features
            )

    def _pack_subtrees(self, cell: int, rows: np.ndarray) -> pa.Table:
        packed, width = [], self.features.width
        for first, trees in self._grow(cell, rows):
            number = np.where(trees.left < 0, trees.value, trees.cut)
            slots = trees.tree * width + trees.axis
            batch = {
                "cell": cell,
                "first_tree": self._grove(cell).first_tree + first,
                "n_trees": trees.n_trees,
                **pack_nodes(trees.axis, trees.left, number),
                "gains": np.bincount(slots, trees.gain, trees.n_trees * width),
            }
            packed.append(batch)
        return pa.Table.from_pylist(packed)

    def _predict_held_out(self, cell: int, rows: np.ndarray) -> pa.Table:
        grove = self._grove(cell)
        unseen = rows.compress(rows["fold"] == grove.held_out)
        vectors = np.ascontiguousarray(unseen["features"])
        totals = np.zeros((len(grove.members), len(unseen)))
        is_needed = len(unseen) and not self.routes.is_leaf[cell]
        for first, trees in self._grow(cell, rows) if is_needed else ():
            for total, member in zip(totals, grove.members):
                if (n_used := min(trees.n_trees, member.n_trees - first)) > 0:
                    total += trees.total(vectors, n_used, member.rules)
        shares = {}
        for total, member in zip(totals, grove.members):
            if (final := self.routes.final_value(cell, member.rules)) is not None:
                total[:] = final * member.n_trees
            shares[member.candidate] = total / member.size
        return pack_contributions(unseen, grove.held_out, shares)
