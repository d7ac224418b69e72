"""Hyperparameter tuning with cross-validation."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame

from forecourt.functions.draws import DEFAULT_SEED
from forecourt.models.base import FoldError, RegressionModel, Regressor, Settings
from forecourt.operators.sampling import N_FOLDS, kfold_assign, sample_n
from forecourt.runtime import local_table

SearchSpace = Mapping[str, Sequence[Any]]

TUNE_SIZE, FIT_SIZE = 1_500, 10_000


def build_param_grid(space: SearchSpace) -> list[Settings]:
    """Return all parameter combinations, with the last parameter varying fastest."""
    return [dict(zip(space, values)) for values in product(*space.values())]


def sample_param_grid(
    space: SearchSpace, n: int, seed: int = DEFAULT_SEED
) -> list[Settings]:
    """Sample ``n`` parameter combinations without replacement, or all if there are fewer."""
    combinations = build_param_grid(space)
    return random.Random(seed).sample(combinations, min(n, len(combinations)))


@dataclass(frozen=True)
class SearchResult:
    """Each candidate's mean fold MSE (None if a fit failed) and the refitted best model."""

    candidates: Sequence[Settings]
    scores: Sequence[float | None]
    best: int
    model: RegressionModel
    n_tune: int
    n_fit: int


def _mean_cv_error(errors: Sequence[FoldError], candidate: int) -> float | None:
    mses = [error.mse for error in errors if error.candidate == candidate]
    return fmean(mses) if mses and None not in mses else None


def cross_validate(
    regressor: Regressor, df: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return each fold's MSE, along with the unweighted mean across folds and its square root."""
    errors, _ = regressor.cross_validate(
        kfold_assign(df, regressor["keyCol"], n_folds), [{}]
    )
    score = _mean_cv_error(errors, 0)
    rows = [
        (*error[1:], score, None if score is None else math.sqrt(score))
        for error in errors
    ]
    schema = "fold int, n bigint, mse double, cv_mse double, cv_rmse double"
    return local_table(df.sparkSession, sorted(rows), schema)


def search(
    regressor: Regressor,
    candidates: Sequence[Settings],
    df: DataFrame,
    refit_rows: DataFrame | None = None,
    n_folds: int = N_FOLDS,
    tie_decimals: int | None = None,
) -> SearchResult:
    """Cross-validate candidates on ``df`` and refit the best on ``refit_rows`` (default ``df``).

    Scores are compared after rounding to ``tie_decimals``, if set. Ties go to the first candidate.
    """
    folds_df = kfold_assign(df, regressor["keyCol"], n_folds)
    errors, refit = regressor.cross_validate(folds_df, candidates)
    scores = [_mean_cv_error(errors, i) for i in range(len(candidates))]
    ranking_scores = [math.inf if score is None else score for score in scores]
    if tie_decimals is not None:
        ranking_scores = [round(score, tie_decimals) for score in ranking_scores]
    best = ranking_scores.index(min(ranking_scores))

    n_tune = n_fit = sum(error.n for error in errors if error.candidate == best)
    if refit_rows is None:
        model = refit(candidates[best])
    else:
        model = regressor.with_settings(candidates[best]).fit(refit_rows)
        n_fit = refit_rows.count()
    sizes = {"n_candidates": len(candidates), "n_tune": n_tune, "n_fit": n_fit}
    model.record = replace(model.record, cv_mse=scores[best], **sizes)
    return SearchResult(candidates, scores, best, model, n_tune, n_fit)


def tune_then_refit(
    regressor: Regressor,
    candidates: Sequence[Settings],
    df: DataFrame,
    tune_size: int = TUNE_SIZE,
    fit_size: int | None = FIT_SIZE,
    n_folds: int = N_FOLDS,
) -> SearchResult:
    """Sample ``fit_size`` rows (all if None), tune on a subset, then refit on the full sample."""
    key, n_rows = regressor["keyCol"], df.count()
    fit_df = df if fit_size is None else sample_n(df, key, fit_size, n_rows=n_rows)
    tune_df = sample_n(fit_df, key, tune_size, n_rows=min(n_rows, fit_size or n_rows))
    result = search(regressor, candidates, tune_df, refit_rows=fit_df, n_folds=n_folds)
    note = (
        f"{len(candidates)} settings searched on {result.n_tune:,} rows; "
        f"winner fitted on {result.n_fit:,} of {n_rows:,} rows"
    )
    result.model.record = replace(result.model.record, sampling_note=note)
    return result
