"""Hyperparameter search spaces and tuning for the three price models."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame

from forecourt.models import ForestRegressor, KnnRegressor, SupportVectorRegressor
from forecourt.models.base import RegressionModel, Regressor, Settings
from forecourt.models.tuning import (
    SearchResult,
    build_param_grid,
    sample_param_grid,
    search,
    tune_then_refit,
)
from forecourt.operators.features import DesignMatrix
from forecourt.operators.metrics import regression_metrics
from forecourt.plans.settings import DEFAULT_SETTINGS, TrainingSettings
from forecourt.prices import FOREST, KNN, SVM
from forecourt.runtime import local_table

# The search space of each model. Candidates are numbered in the order of these lists.
KNN_SPACE = {
    "metric": ("euclidean", "manhattan"),
    "n_neighbors": (3, 4, 5, 7, 9, 11, 15, 20),
    "weights": ("uniform", "distance"),
}
KERNEL_SPACE = {
    "C": (0.1, 1, 10, 100),
    "epsilon": (0.01, 0.1, 0.5),
    "gamma": ("scale", "auto"),
    "kernel": ("rbf", "poly"),
}
LINEAR_SPACE = KERNEL_SPACE | {"gamma": (None,), "kernel": ("linear",)}
FOREST_SPACE = {
    "n_estimators": (50, 100, 200, 300),
    "max_depth": (None, 10, 20, 30, 50),
    "min_samples_split": (2, 5, 10),
    "min_samples_leaf": (1, 2, 4),
    "max_features": ("sqrt", "log2", "all"),
    "bootstrap": (True, False),
}
KNN_TIE_DECIMALS = 12


class TuningMode(StrEnum):
    """Hyperparameter search scope: the full search spaces, a reduced grid, or no tuning."""

    FULL = "full"
    QUICK = "quick"
    NONE = "none"


QUICK_SPACES = {
    KNN: {"n_neighbors": (4, 7), "weights": ("uniform", "distance")},
    SVM: {"C": (10, 100), "epsilon": (0.01, 0.1)},
    FOREST: {"n_estimators": (10,), "min_samples_split": (5, 10), "bootstrap": (True,)},
}


def get_param_candidates(
    model_name: str,
    tuning: TuningMode = TuningMode.FULL,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> list[Settings]:
    if tuning == TuningMode.QUICK:
        return build_param_grid(QUICK_SPACES[model_name])
    if model_name == FOREST:
        return sample_param_grid(FOREST_SPACE, settings.forest_draws)
    return (
        build_param_grid(KNN_SPACE)
        if model_name == KNN
        else build_param_grid(KERNEL_SPACE) + build_param_grid(LINEAR_SPACE)
    )


def build_price_regressor(
    model_name: str, design: DesignMatrix, settings: TrainingSettings = DEFAULT_SETTINGS
) -> Regressor:
    """Build an untuned regressor for the given model name."""
    key = design.encoder.spec.key
    weights = {design.encoder.code_index: settings.country_weight}
    if model_name == KNN:
        return KnnRegressor(keyCol=key, feature_weights=weights)
    return {SVM: SupportVectorRegressor, FOREST: ForestRegressor}[model_name](
        keyCol=key
    )


def tune(
    model_name: str,
    design: DesignMatrix,
    tuning: TuningMode = TuningMode.FULL,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> SearchResult:
    """Tune the model's hyperparameters on the training set and refit the best candidate."""
    regressor = build_price_regressor(model_name, design, settings)
    candidates = get_param_candidates(model_name, tuning, settings)
    train_df = design.train.select(design.encoder.spec.key, "features", "label")
    if model_name == SVM:
        sample_sizes = settings.svm_tune_size, settings.svm_fit_size
        return tune_then_refit(
            regressor, candidates, train_df, *sample_sizes, settings.folds
        )
    tie_decimals = KNN_TIE_DECIMALS if model_name == KNN else None
    return search(
        regressor,
        candidates,
        train_df,
        n_folds=settings.folds,
        tie_decimals=tie_decimals,
    )


def fit_model(
    model_name: str,
    design: DesignMatrix,
    tuning: TuningMode = TuningMode.NONE,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> RegressionModel:
    if tuning == TuningMode.NONE:
        return build_price_regressor(model_name, design, settings).fit(design.train)
    return tune(model_name, design, tuning, settings).model


def holdout_predictions(
    model: RegressionModel, design: DesignMatrix, *extra_columns: str
) -> DataFrame:
    """Return the key, ``extra_columns``, ``actual`` and ``predicted`` for every test row."""
    test_df = design.test.selectExpr(
        design.encoder.spec.key, *extra_columns, "label AS actual", "features"
    )
    return model.transform(test_df).drop("features")


def search_report(
    result: SearchResult, params_schema: str, design: DesignMatrix, metric: str
) -> DataFrame:
    """Return each candidate's parameters and CV score, plus the test ``metric`` for the best one."""
    test_score = regression_metrics(
        holdout_predictions(result.model, design), by=()
    ).first()[metric]
    rows = [
        (
            i + 1,
            *params.values(),
            score,
            i == result.best,
            test_score if i == result.best else None,
        )
        for i, (params, score) in enumerate(zip(result.candidates, result.scores))
    ]
    scores_schema = f"cv_mse double, is_best boolean, test_{metric} double"
    schema = f"candidate int, {params_schema}, {scores_schema}"
    return local_table(design.rows.sparkSession, rows, schema)
