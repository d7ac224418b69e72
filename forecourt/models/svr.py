"""Support-vector regression using Newton's method, with each step's sums aggregated on Spark.

The driver holds only weight vectors and a few square matrices of the same dimension. That dimension
depends on the number of features or landmarks, never on the number of rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from functools import cache, partial
from itertools import product
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.draws import DEFAULT_SEED
from forecourt.kernels.tube import (
    CONVERGED,
    FAILED,
    KernelBasis,
    NewtonSolver,
    choose_landmarks,
    needs_landmarks,
)
from forecourt.models.base import (
    CrossValidationResult,
    FitError,
    FoldError,
    RegressionModel,
    Regressor,
    Settings,
    make_param,
)
from forecourt.models.shared_passes import (
    FitGroup,
    optimize_fits,
    compute_validation_errors,
)
from forecourt.operators.blocks import NO_FOLD, Blocks
from forecourt.operators.cells import map_vector_batches
from forecourt.operators.sampling import sample_vectors
from forecourt.runtime import run_concurrently, repartition_small_scan
from forecourt.sources.store import Artifact

KERNELS = ("rbf", "poly", "linear")
GAMMA_MODES = ("auto", "scale")
BLOCK_ROWS = 1_024
SAMPLES_PER_LANDMARK = 5

log = logging.getLogger(__name__)


def resolve_gamma(gamma: str | float, n_features: int, variance: float | None) -> float:
    """Return a numeric gamma: 'auto' is 1 / n_features; 'scale' also divides by ``variance``."""
    if gamma == "auto":
        return 1 / n_features
    if gamma == "scale":
        return 1 / (n_features * variance) if variance else 1.0
    return float(gamma)


def cell_variance(rows: DataFrame, features: str = "features") -> float | None:
    """Return the population variance over all elements of the feature matrix."""
    return (
        rows.select(F.explode(features).alias("cell")).agg(F.var_pop("cell")).first()[0]
    )


class _KernelParams(NamedTuple):
    """The parameters that determine a fit's kernel basis."""

    kernel: str
    gamma: str | float | None
    n_landmarks: int
    seed: int


def _fit_bases(
    kernel_params: Sequence[_KernelParams],
    df: DataFrame,
    blocks: Blocks,
    held_out_fold: int,
) -> dict[_KernelParams, KernelBasis]:
    """Fit a basis for each distinct kernel configuration, excluding the held-out fold."""
    train_df = df.filter(F.col("fold") != held_out_fold).drop("fold")
    n_features = blocks.width
    n_train = blocks.n_rows - blocks.fold_sizes.get(held_out_fold, 0)
    get_variance = cache(partial(cell_variance, train_df))
    get_sample = cache(partial(sample_vectors, train_df))

    def fit_basis(
        kernel: str, gamma_setting: str | float | None, n_landmarks: int, seed: int
    ) -> KernelBasis:
        if kernel == "linear":
            return KernelBasis(kernel, 0.0, n_features)
        gamma = resolve_gamma(
            gamma_setting,
            n_features,
            get_variance() if gamma_setting == "scale" else None,
        )
        if not needs_landmarks(kernel, n_features):
            return KernelBasis(kernel, gamma, n_features)
        vectors = get_sample(n_train, SAMPLES_PER_LANDMARK * n_landmarks, seed)
        vectors = vectors[np.lexsort(vectors.T)]
        landmarks = choose_landmarks(vectors, kernel, gamma, n_landmarks, seed)
        return KernelBasis(kernel, gamma, n_features, landmarks)

    return {params: fit_basis(*params) for params in dict.fromkeys(kernel_params)}


def _predict_batch(
    basis: KernelBasis, weights: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    predictions = np.empty(len(vectors))
    for indices, local_basis, local_weights in basis.slabs(vectors, weights):
        for chunk in np.array_split(indices, len(indices) // BLOCK_ROWS + 1):
            predictions[chunk] = local_basis.predict(vectors[chunk], local_weights)
    return predictions


class SupportVectorModel(RegressionModel):
    kind = "support-vector model"

    def __init__(self, basis: KernelBasis, weights: np.ndarray):
        super().__init__()
        self.basis, self.weights = basis, weights

    @property
    def coefficients(self) -> list[float]:
        """One weight per basis function (one per feature for the linear kernel)."""
        return self.weights[:-1].tolist()

    @property
    def intercept(self) -> float:
        return float(self.weights[-1])

    def objective(self, rows: DataFrame, label_col: str = "label") -> float:
        """Compute the objective: half the squared norm plus C times the epsilon-insensitive loss."""
        settings = self.record.settings
        residual = F.col(label_col) - F.col(self.getPredictionCol())
        row_loss = F.greatest(F.abs(residual) - settings["epsilon"], F.lit(0.0))
        (loss,) = self.transform(rows).agg(F.sum(row_loss)).first()
        return float(
            self.weights @ self.basis.penalty() @ self.weights / 2
            + settings["C"] * loss
        )

    def _predict(self, rows: DataFrame, features: Column, output_col: str) -> DataFrame:
        basis, weights = self.basis, self.weights
        if basis.kernel == "linear":
            terms = (features[i] * weight for i, weight in enumerate(self.coefficients))
            return rows.withColumn(output_col, sum(terms, F.lit(self.intercept)))
        predict = partial(_predict_batch, basis, weights)
        return rows.withColumn(
            output_col, map_vector_batches(predict, features, basis.width, "double")
        )

    def _contents(self) -> tuple[dict[str, Any], dict[str, DataFrame]]:
        basis = self.basis._asdict()
        if self.basis.landmarks is not None:
            basis["landmarks"] = self.basis.landmarks.tolist()
        return {"basis": basis, "weights": self.weights.tolist()}, {}

    @classmethod
    def _restore(cls, artifact: Artifact) -> SupportVectorModel:
        basis = KernelBasis(**artifact.state["basis"])
        if basis.landmarks is not None:
            basis = basis._replace(
                landmarks=np.reshape(basis.landmarks, (-1, basis.width))
            )
        return cls(basis, np.array(artifact.state["weights"]))


class SupportVectorRegressor(Regressor):
    """Epsilon-insensitive regression with an unregularised intercept, fitted on all rows.

    The linear and cubic kernels are represented exactly; RBF is approximated using landmarks.
    """

    C = make_param("C", "cost of an error outside the tube")
    epsilon = make_param(
        "epsilon", "half the width of the tube in which errors are free"
    )
    gamma = make_param("gamma", "kernel coefficient: a number, 'auto' or 'scale'")
    kernel = make_param("kernel", "'rbf', 'poly' (cubic) or 'linear'")
    n_landmarks = make_param(
        "n_landmarks", "most training points that span an approximated kernel"
    )
    tolerance = make_param(
        "tolerance", "share of the objective that may be left unoptimised"
    )
    max_steps = make_param(
        "max_steps", "most Newton steps, each of two passes over the rows"
    )
    seed = make_param("seed", "seed for choosing landmarks")

    model_defaults = {"C": 100, "epsilon": 0.01, "gamma": "auto", "kernel": "rbf"}
    fixed_defaults = {
        "n_landmarks": 768,
        "tolerance": None,
        "max_steps": 100,
        "seed": DEFAULT_SEED,
    }

    def _kernel(self) -> _KernelParams:
        if self["kernel"] not in KERNELS:
            raise ValueError(f"kernel must be one of {KERNELS}")
        return _KernelParams(*(self[name] for name in _KernelParams._fields))

    def _start(self) -> NewtonSolver:
        tolerance = self["tolerance"] or (1e-3 if self["kernel"] == "linear" else 2e-2)
        return NewtonSolver(self["C"], self["epsilon"], tolerance, self["max_steps"])

    def _train(self, train_df: DataFrame) -> SupportVectorModel:
        kernel_params = self._kernel()
        train_df = train_df.withColumn("fold", F.lit(0))
        blocks = Blocks.of(repartition_small_scan(train_df))
        basis = _fit_bases([kernel_params], train_df, blocks, NO_FOLD)[kernel_params]
        (final_state,) = optimize_fits(
            blocks, [FitGroup(basis, NO_FOLD, [0])], [self._start()]
        )
        if final_state.phase == FAILED:
            raise FitError("The support-vector fit has no finite solution")
        model = SupportVectorModel(basis, final_state.weights)
        model.record = replace(model.record, converged=final_state.phase == CONVERGED)
        if not model.record.converged:
            log.warning(
                "The support-vector fit has not converged in %d steps",
                self["max_steps"],
            )
        return model

    def _cross_validate(
        self, train_df: DataFrame, candidates: Sequence[Settings]
    ) -> CrossValidationResult:
        """Fit all candidates and folds together using shared passes over the data."""
        blocks = Blocks.of(train_df)
        if len(fold_sizes := blocks.fold_sizes) < 2:
            return super()._cross_validate(train_df, candidates)
        regressors = [self.with_settings(candidate) for candidate in candidates]
        kernel_params = [regressor._kernel() for regressor in regressors]
        basis_jobs = [
            partial(_fit_bases, kernel_params, train_df, blocks, fold)
            for fold in fold_sizes
        ]
        bases = dict(
            zip(fold_sizes, run_concurrently(train_df.sparkSession, basis_jobs))
        )

        fits = list(product(range(len(candidates)), fold_sizes))
        fits_by_basis = {}
        for fit_id, (candidate_id, fold) in enumerate(fits):
            fits_by_basis.setdefault((kernel_params[candidate_id], fold), []).append(
                fit_id
            )
        groups = [
            FitGroup(bases[fold][params], fold, fit_ids)
            for (params, fold), fit_ids in fits_by_basis.items()
        ]
        # Groups are assigned to replicas round-robin, so keep similar costs adjacent to balance load.
        groups.sort(key=lambda group: KERNELS.index(group.basis.kernel))
        final_states = optimize_fits(
            blocks,
            groups,
            [regressors[candidate_id]._start() for candidate_id, _ in fits],
        )
        sse_by_fit = compute_validation_errors(blocks, groups, final_states)

        def compute_fold_error(fit_id: int, candidate_id: int, fold: int) -> FoldError:
            mse = sse_by_fit.get(fit_id, math.nan) / fold_sizes[fold]
            return FoldError(
                candidate_id,
                fold,
                fold_sizes[fold],
                mse if math.isfinite(mse) else None,
            )

        errors = [
            compute_fold_error(fit_id, *fit_key) for fit_id, fit_key in enumerate(fits)
        ]
        return CrossValidationResult(errors, partial(self._refit, train_df))
