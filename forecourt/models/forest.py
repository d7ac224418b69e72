"""Distributed random forest regression with no fixed limit on tree depth or size.

MLlib's forest is limited to depth 30, has no minimum node size for a split, and collects every node
on the driver even though full-depth trees grow with the data. Here, large nodes are split using
distributed histograms, and rows are then shuffled to cells (nodes small enough for a single task).
Both the upper trees and the per-cell subtrees are stored as DataFrames. Distributed and local
splits follow the same rules, so the forest is independent of cell size and cluster configuration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.draws import DEFAULT_SEED
from forecourt.functions.numeric import clamp
from forecourt.kernels.arrays import descend, to_list_array, to_matrix, unpack
from forecourt.kernels.subtrees import MAX_POINTS, MAX_THRESHOLDS, TreeParams
from forecourt.models.base import (
    CrossValidationResult,
    RegressionModel,
    Regressor,
    Settings,
    make_param,
)
from forecourt.models.groves import plan_tree_batches
from forecourt.models.shares import compute_fold_errors
from forecourt.models.tree_cells import CellBatch, pack_nodes
from forecourt.models.tree_tops import UpperTreeBuilder
from forecourt.operators.blocks import NO_FOLD, Blocks
from forecourt.operators.cells import cogroup_by_cell, add_probe_ids, map_vector_batches
from forecourt.runtime import (
    local_table,
    materialize,
    parallelism,
    repartition_small_scan,
)
from forecourt.sources.store import Artifact

UNLIMITED_DEPTH = 1 << 30
MIN_CELL_SIZE = 64
# Minimum cell count, even for a single tree, unless the cells would be too small to justify a task.
FEWEST_CELLS, WORTHWHILE_ROWS = 3, 4_096
GROVES_PER_CORE, MAX_GROVE_TREES = 2, 50
NO_CELL = -1
# One row of routing trees per cell batch. `number` is a split threshold, or a cell ID at a leaf.
TOP_TREES_SCHEMA = "n_trees bigint, axis binary, left binary, number binary"


def _traverse_trees(
    n_trees: int, axis: bytes, left: bytes, node_values: bytes, vectors: np.ndarray
) -> np.ndarray:
    """Return each vector's leaf value in each packed tree, with shape (n_trees, n_vectors)."""
    axis = unpack(axis, np.int16)
    left = unpack(left, np.int32)
    node_values = unpack(node_values)
    leaves = descend(axis, node_values, left.astype(np.int64), vectors, n_trees)
    return node_values[leaves].reshape(n_trees, -1)


def _route_to_cells(routes: tuple, vectors: np.ndarray) -> pa.Array:
    cell_ids = _traverse_trees(*routes, vectors).T.astype(np.int64)
    return to_list_array(
        cell_ids[cell_ids != NO_CELL], (cell_ids != NO_CELL).sum(axis=1)
    )


def _sum_leaf_values(probes: pa.Table, subtrees: pa.Table) -> pa.Table:
    """Sum each probe row's leaf values across one cell's subtrees into ``total``."""
    vectors = to_matrix(probes["_vector"])
    total = np.zeros(probes.num_rows)
    sorted_subtrees = subtrees.sort_by("first_tree").select(
        ["n_trees", "axis", "left", "number"]
    )
    for packed in zip(*sorted_subtrees.columns):
        for leaf_values in _traverse_trees(
            *(field.as_py() for field in packed), vectors
        ):
            total += leaf_values
    return probes.select(["_probe"]).append_column("total", [total])


def _sum_partial_totals(totals_df: DataFrame) -> DataFrame:
    """Sum totals per probe in sorted order, so identical rows get identical predictions."""
    sum_expr = (
        "aggregate(sort_array(collect_list(total)), 0D, (a, b) -> a + b) AS total"
    )
    return totals_df.groupBy("_probe").agg(F.expr(sum_expr))


class ForestModel(RegressionModel):
    kind = "random forest model"

    def __init__(self, tops: DataFrame, subtrees: DataFrame, shape: Settings):
        super().__init__()
        self.tops = tops
        self.subtrees = subtrees
        self.shape = shape

    def _wave_totals(self, rows: DataFrame, routes: Row) -> DataFrame:
        route_fn = partial(_route_to_cells, tuple(routes))
        vectors = F.col("_vector")
        cell_ids = map_vector_batches(
            route_fn, vectors, self.shape["width"], "array<bigint>"
        )
        probes_df = rows.select("_probe", vectors, F.explode(cell_ids).alias("cell"))
        schema = StructType.fromDDL("_probe bigint, total double")
        return cogroup_by_cell(probes_df, self.subtrees, _sum_leaf_values, schema)

    def _predict(self, rows: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Add predictions, fetching and sending routes one cell batch at a time to bound memory."""
        n_trees, totals_df = self.shape["n_trees"], None
        rows = add_probe_ids(rows.withColumn("_vector", features))
        for routes in self.tops.toLocalIterator():
            batch_df = self._wave_totals(rows, routes)
            totals_df = (
                batch_df
                if totals_df is None
                else materialize(_sum_partial_totals(totals_df.union(batch_df)))
            )
        mean = clamp(F.col("total") / n_trees, *self.shape["label_range"]).alias(
            output_col
        )
        predictions_df = (
            _sum_partial_totals(totals_df) if n_trees > 1 else totals_df
        ).select("_probe", mean)
        return rows.join(predictions_df.hint("merge"), "_probe").drop(
            "_probe", "_vector"
        )

    def importances(self) -> np.ndarray:
        """Return each feature's normalised squared-error reduction, averaged over the trees."""
        n_features = self.shape["width"]
        gains = np.array(self.shape["top_gains"])
        if len(set(self.shape["label_range"])) == 1:
            return np.zeros(n_features)
        subtree_gains = (
            self.subtrees.select(
                "first_tree", F.posexplode("gains").alias("place", "gain")
            )
            .groupBy((F.col("first_tree") * n_features + F.col("place")).alias("slot"))
            .agg(F.sum("gain").alias("gain"))
            .toArrow()
        )
        gains.flat[subtree_gains["slot"].to_numpy()] += subtree_gains["gain"].to_numpy()
        gains = gains[gains.sum(axis=1) > 0]
        return (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )

    def feature_importance(
        self, feature_names: Sequence[str], top_n: int = 15
    ) -> DataFrame:
        """Return the ``top_n`` most important features; ties go to the higher feature index."""
        if len(feature_names) != self.shape["width"]:
            raise ValueError(
                f"Got {len(feature_names)} names for {self.shape['width']} features"
            )
        importances = self.importances()
        top_indices = np.argsort(importances, kind="stable")[::-1][:top_n]
        rows = [
            (feature_names[i], rank, importances[i])
            for rank, i in enumerate(top_indices, start=1)
        ]
        schema = "feature string, position int, importance double"
        return local_table(self.subtrees.sparkSession, rows, schema)

    def _contents(self) -> tuple[dict[str, Any], dict[str, DataFrame]]:
        return {"shape": self.shape}, {"tops": self.tops, "subtrees": self.subtrees}

    @classmethod
    def _restore(cls, artifact: Artifact) -> ForestModel:
        return cls(
            artifact.table("tops"), artifact.table("subtrees"), artifact.state["shape"]
        )


class ForestRegressor(Regressor):
    """Random forest that averages squared-error regression trees. All features are treated as numeric.

    Bootstrapping uses Poisson sample weights. Node size limits apply to unweighted row counts.
    """

    n_estimators = make_param("n_estimators", "number of trees")
    max_depth = make_param(
        "max_depth", "greatest depth of a leaf, or None for no limit"
    )
    min_samples_split = make_param(
        "min_samples_split", "fewest rows in a node that is split"
    )
    min_samples_leaf = make_param("min_samples_leaf", "fewest rows in a leaf")
    max_features = make_param(
        "max_features", "features per split: 'sqrt', 'log2', 'all' or a count"
    )
    bootstrap = make_param("bootstrap", "whether each tree sees a resample of the rows")
    seed = make_param("seed", "seed for drawing rows and features")
    max_thresholds = make_param(
        "max_thresholds", "most thresholds tried per node and feature"
    )
    cell_points = make_param("cell_points", "most training rows that one task splits")

    model_defaults = {
        "n_estimators": 300,
        "max_depth": 50,
        "min_samples_split": 5,
        "min_samples_leaf": 1,
        "max_features": "all",
        "bootstrap": False,
    }
    fixed_defaults = {"seed": DEFAULT_SEED, "max_thresholds": MAX_THRESHOLDS}
    work_defaults = {"cell_points": 131_072}

    def _forest(self, n_features: int) -> tuple[int, TreeParams]:
        """Return the tree count and parameters. Without sampling, trees are identical, so one suffices."""
        feature_counts = {
            "sqrt": math.isqrt(n_features),
            "log2": n_features.bit_length() - 1,
            "all": n_features,
        }
        max_features = min(
            max(int(feature_counts.get(self["max_features"], self["max_features"])), 1),
            n_features,
        )
        max_depth = UNLIMITED_DEPTH if self["max_depth"] is None else self["max_depth"]
        min_samples = self["min_samples_split"], self["min_samples_leaf"]
        if min(*min_samples, self["n_estimators"]) < 1:
            raise ValueError(
                "The number of trees and the size limits must be at least 1"
            )
        # Guarantees that the candidate thresholds include a valid split whenever the node has one.
        if self["max_thresholds"] < 4 * self["min_samples_leaf"]:
            raise ValueError(
                "max_thresholds must be at least four times min_samples_leaf"
            )
        n_trees = (
            self["n_estimators"]
            if self["bootstrap"] or max_features < n_features
            else 1
        )
        return n_trees, TreeParams(
            max_depth,
            *min_samples,
            max_features,
            bool(self["bootstrap"]),
            self["max_thresholds"],
        )

    def _grower(
        self,
        blocks: Blocks,
        forests: Sequence[tuple[int, TreeParams]],
        folds: Sequence[int],
    ) -> UpperTreeBuilder:
        if not MIN_CELL_SIZE <= self["cell_points"] <= MAX_POINTS:
            raise ValueError(
                f"cell_points must be from {MIN_CELL_SIZE} to {MAX_POINTS}"
            )
        tree_batches = plan_tree_batches(forests, folds, grove_trees=1)
        target_cell_rows = max(
            len(tree_batches) * blocks.n_rows // FEWEST_CELLS, WORTHWHILE_ROWS
        )
        max_cell_rows = min(self["cell_points"], target_cell_rows)
        if blocks.n_rows <= max_cell_rows:
            n_tasks = GROVES_PER_CORE * parallelism(blocks.table.sparkSession)
            trees_per_batch = min(
                math.ceil(len(tree_batches) / n_tasks), MAX_GROVE_TREES
            )
            tree_batches = plan_tree_batches(forests, folds, trees_per_batch)
        return UpperTreeBuilder(blocks, tree_batches, max_cell_rows, self["seed"])

    @staticmethod
    def _waves(builder: UpperTreeBuilder) -> Iterator[CellBatch]:
        shared_args = builder.groves, builder.features, builder.cell_rows, builder.seed
        return (CellBatch(routes, *shared_args) for routes in builder.waves())

    def _grow(self, blocks: Blocks) -> ForestModel:
        n_trees, params = self._forest(blocks.width)
        builder = self._grower(blocks, [(n_trees, params)], [NO_FOLD])
        upper_tree_dfs = []
        subtree_dfs = []
        cell_offset = 0
        for cell_batch in self._waves(builder):
            routes = cell_batch.routes
            cell_ids = np.where(
                routes.is_target, np.arange(len(routes.left)) + cell_offset, NO_CELL
            )
            node_values = np.where(routes.left < 0, cell_ids, routes.cut)
            routes_row = (
                routes.n_roots,
                *pack_nodes(routes.axis, routes.left, node_values).values(),
            )
            upper_tree_dfs.append(
                materialize(
                    local_table(
                        blocks.table.sparkSession, [routes_row], TOP_TREES_SCHEMA
                    )
                )
            )
            subtree_df = cell_batch.subtrees(blocks).withColumn(
                "cell", F.col("cell") + cell_offset
            )
            subtree_dfs.append(materialize(subtree_df))
            cell_offset += len(cell_ids)
        upper_tree_gains = np.zeros((n_trees, blocks.width))
        upper_tree_gains[[tree_batch.first_tree for tree_batch in builder.groves]] = (
            builder.gains
        )
        metadata = {
            "width": blocks.width,
            "n_trees": n_trees,
            "label_range": list(blocks.label_range),
            "top_gains": upper_tree_gains.tolist(),
        }
        return ForestModel(
            reduce(DataFrame.union, upper_tree_dfs),
            reduce(DataFrame.union, subtree_dfs),
            metadata,
        )

    def _train(self, train_df: DataFrame) -> ForestModel:
        return self._grow(Blocks.of(train_df.withColumn("fold", F.lit(0))))

    def _cross_validate(
        self, train_df: DataFrame, candidates: Sequence[Settings]
    ) -> CrossValidationResult:
        """Train all candidates and folds together, scoring trees in the tasks that build them."""
        if any(set(candidate) - set(self.model_defaults) for candidate in candidates):
            return super()._cross_validate(train_df, candidates)
        blocks = Blocks.of(repartition_small_scan(train_df))
        if len(blocks.fold_sizes) < 2:
            return super()._cross_validate(train_df, candidates)

        def refit(settings: Settings) -> RegressionModel:
            regressor = self.with_settings(settings)
            return regressor._finish(regressor._grow(blocks))

        forests = [
            self.with_settings(candidate)._forest(blocks.width)
            for candidate in candidates
        ]
        cell_batches = self._waves(
            self._grower(blocks, forests, list(blocks.fold_sizes))
        )
        errors = compute_fold_errors(
            (batch.shares(blocks), batch.candidates) for batch in cell_batches
        )
        return CrossValidationResult(errors, refit)
