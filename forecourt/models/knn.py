"""K-nearest-neighbour regression. The model stores its training rows as a partitioned table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numeric import clamp
from forecourt.models.base import (
    CrossValidationResult,
    FoldError,
    RegressionModel,
    Regressor,
    Settings,
    make_param,
)
from forecourt.operators.encoding import apply_feature_weights
from forecourt.operators.neighbors import NeighborIndex
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.store import Artifact

WEIGHTINGS = ("uniform", "distance")

# Hyperparameter combination: (metric, n_neighbors, weights).
Candidate = tuple[str, int, str]


def neighbor_prediction(weights: str) -> Column:
    """Return the mean label of a row's ``neighbors``, or null if it has none.

    'distance' weights each neighbour by 1 / distance. If any are at distance 0, only those are used.
    """

    def weighted_mean_sql(weight_expr: str) -> str:
        sum_sql = "aggregate(neighbors, 0D, (total, n) -> total + {})".format
        return (
            f"try_divide({sum_sql(f'n.label * {weight_expr}')}, {sum_sql(weight_expr)})"
        )

    exact_match_mean = weighted_mean_sql("double(n.distance = 0)")
    weighted_mean = weighted_mean_sql("1 / n.distance")
    distance_weighted_expr = f"if(array_contains(neighbors.distance, 0D), {exact_match_mean}, {weighted_mean})"
    labels = F.col("neighbors.label")
    unclamped = F.expr(
        distance_weighted_expr if weights == "distance" else weighted_mean_sql("1D")
    )
    return clamp(unclamped, F.array_min(labels), F.array_max(labels))


def _squared_errors(candidates: Sequence[Candidate], found: pa.Table) -> pa.Table:
    """Compute the row count (``n``) and sum of squared errors (``squares``) per candidate and fold.

    ``found`` holds deduplicated points and their neighbours; the totals cover the original rows.
    Predictions match ``neighbor_prediction``, using cumulative sums to evaluate every k at once.
    """
    neighbors = found["neighbors"].combine_chunks()
    max_k = max(k for _, k, _ in candidates)
    valid_mask = np.arange(max_k) < neighbors.value_lengths().to_numpy()[:, None]
    distances = np.full(valid_mask.shape, np.inf)
    labels = np.zeros(valid_mask.shape)
    distances[valid_mask], labels[valid_mask] = map(
        neighbors.flatten().field, ("distance", "label")
    )

    def running_mean(weight: np.ndarray) -> np.ndarray:
        return np.cumsum(weight * labels, axis=1) / np.cumsum(weight, axis=1)

    with np.errstate(divide="ignore", invalid="ignore"):
        exact_match_mean = running_mean(distances == 0)
        predictions = {
            "uniform": running_mean(valid_mask),
            "distance": np.where(
                np.isnan(exact_match_mean),
                running_mean(1 / distances),
                exact_match_mean,
            ),
        }
    points = {
        name: found[name].to_numpy()
        for name in found.column_names
        if name != "neighbors"
    }
    (folds, fold_indices), sums = np.unique_inverse(points["fold"]), []
    for candidate_id, (metric, k, weights) in enumerate(candidates):
        n_rows = points["n_rows"] * (points["metric"] == metric)
        sse = n_rows * (
            np.square(points["label"] - predictions[weights][:, k - 1])
            + points["variance"]
        )
        fold_sums = (
            np.bincount(fold_indices, values).astype(float) for values in (n_rows, sse)
        )
        sums.append([np.full(len(folds), candidate_id), folds, *fold_sums])
    return pa.table(
        list(map(np.concatenate, zip(*sums))), ["candidate", "fold", "n", "squares"]
    )


def _aggregate_duplicates(train_df: DataFrame) -> DataFrame:
    """Aggregate to one row per fold and feature vector, with ``n_rows`` and the mean ``label``.

    Identical vectors get the same prediction, so their MSE can be derived from the label mean and
    ``variance``. Partial aggregation combines any number of duplicates before the shuffle.
    """
    return train_df.groupBy("features", "fold").agg(
        F.count("*").alias("n_rows"),
        F.avg("label").alias("label"),
        F.var_pop("label").alias("variance"),
    )


def _compute_fold_errors(
    index: NeighborIndex, points_df: DataFrame, candidates: Sequence[Candidate]
) -> list[FoldError]:
    """Compute each candidate's out-of-fold errors on the deduplicated ``points_df``."""
    metrics = sorted({metric for metric, *_ in candidates})
    schema = "candidate bigint, fold int, n double, squares double"
    errors_df = (
        index.summarise_out_of_fold(
            points_df, metrics, partial(_squared_errors, candidates), schema
        )
        .groupBy("candidate", "fold")
        .agg(F.expr("bigint(sum(n))"), F.expr("nanvl(sum(squares) / sum(n), NULL)"))
    )
    return [FoldError(*row) for row in errors_df.collect()]


class KnnModel(RegressionModel):
    kind = "nearest-neighbour model"

    def __init__(
        self, index: NeighborIndex, settings: Settings, scales: Mapping[int, float]
    ):
        super().__init__()
        self.index = index
        self.settings = settings
        self.scales = scales

    def with_neighbors(
        self, rows: DataFrame, features: Column | str = "features"
    ) -> DataFrame:
        """Add a ``neighbors`` column with the nearest neighbours used to predict each row."""
        vectors = apply_feature_weights(features, self.scales)
        k = self.settings["n_neighbors"]
        metric = self.settings["metric"]
        return self.index.search(rows, k, metric, vectors)

    def _predict(self, rows: DataFrame, features: Column, output_col: str) -> DataFrame:
        prediction = neighbor_prediction(self.settings["weights"])
        return (
            self.with_neighbors(rows, features)
            .withColumn(output_col, prediction)
            .drop("neighbors")
        )

    def _contents(self) -> tuple[dict[str, Any], dict[str, DataFrame]]:
        index = self.index
        state = {
            "scales": list(self.scales.items()),
            "max_k": index.max_k,
            "fold": index.fold,
        }
        partitioned_df = index.points.repartition("cell").sortWithinPartitions("cell")
        return state, {"points": partitioned_df, "cells": index.cells_table()}

    @classmethod
    def _restore(cls, artifact: Artifact) -> KnnModel:
        state = artifact.state
        points_df = artifact.table("points")
        cells_df = artifact.table("cells")
        index = NeighborIndex.restore(
            points_df, cells_df, state["max_k"], state["fold"]
        )
        return cls(index, state["record"]["settings"], dict(state["scales"]))


class KnnRegressor(Regressor):
    """Predicts the mean label of the exact k nearest neighbours; ties go to the lower key."""

    metric = make_param("metric", "'euclidean' or 'manhattan'")
    n_neighbors = make_param("n_neighbors", "how many neighbours to average")
    weights = make_param(
        "weights", "'uniform', or 'distance' for weights of 1 / distance"
    )
    feature_weights = make_param(
        "feature_weights", "factors for single features, by index"
    )

    model_defaults = {"metric": "manhattan", "n_neighbors": 4, "weights": "distance"}
    fixed_defaults = {"feature_weights": {}}

    def _scales(self) -> dict[int, float]:
        """Return feature weights keyed by integer index; saved metadata has string keys."""
        return {int(index): factor for index, factor in self["feature_weights"].items()}

    def _weighted(self, train_df: DataFrame) -> DataFrame:
        return train_df.withColumn(
            "features", apply_feature_weights("features", self._scales())
        )

    def _settings(self) -> Settings:
        if self["weights"] not in WEIGHTINGS:
            raise ValueError(f"weights must be one of {WEIGHTINGS}")
        return {name: self[name] for name in self.model_defaults}

    def _model(self, index: NeighborIndex) -> KnnModel:
        return KnnModel(index, self._settings(), self._scales())

    def _train(self, train_df: DataFrame) -> KnnModel:
        return self._model(
            NeighborIndex.build(self._weighted(train_df), self["n_neighbors"])
        )

    def _cross_validate(
        self, train_df: DataFrame, candidates: Sequence[Settings]
    ) -> CrossValidationResult:
        """Run one search for all metrics, folds and candidates; each uses its first k neighbours."""
        regressors = [self.with_settings(candidate) for candidate in candidates]
        if any(
            regressor["feature_weights"] != self["feature_weights"]
            for regressor in regressors
        ):
            return super()._cross_validate(train_df, candidates)
        weighted_df = self._weighted(train_df)
        max_k = max(regressor["n_neighbors"] for regressor in regressors)
        settings = [tuple(regressor._settings().values()) for regressor in regressors]
        build_index = partial(NeighborIndex.build, weighted_df, max_k, fold="fold")
        deduplicate = partial(materialize, _aggregate_duplicates(weighted_df))
        index, points_df = run_concurrently(
            train_df.sparkSession, [build_index, deduplicate]
        )

        def refit(settings: Settings) -> RegressionModel:
            regressor = self.with_settings(settings)
            return regressor._finish(regressor._model(index))

        return CrossValidationResult(
            _compute_fold_errors(index, points_df, settings), refit
        )
