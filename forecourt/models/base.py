"""Base classes for regressors: parameters, column names, cross-validation and persistence."""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, ClassVar, NamedTuple, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.names import as_column
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.store import (
    Artifact,
    PipelinePersistenceMixin,
    load_artifact,
    save_artifact,
)

Settings = Mapping[str, Any]


def make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


def feature_array(df: DataFrame, name: str) -> Column:
    """Convert a column of MLlib vectors or numeric arrays to ``array<double>``."""
    if isinstance(df.schema[name].dataType, VectorUDT):
        return vector_to_array(as_column(name))
    return as_column(name).cast("array<double>")


class FoldError(NamedTuple):
    """A candidate's mean squared error on a fold of ``n`` rows. ``mse`` is None if it could not be fit."""

    candidate: int
    fold: int
    n: int
    mse: float | None


class CrossValidationResult(NamedTuple):
    """Per-fold errors for all candidates, and a ``refit`` function that reuses the prepared data."""

    errors: list[FoldError]
    refit: Callable[[Settings], RegressionModel]


class FitError(ArithmeticError):
    """Raised when a model cannot be fit with the given settings. Tuning scores the candidate as None."""


@dataclass(frozen=True)
class TrainingMetadata:
    """Training provenance and evaluation metrics, saved and loaded with the model.

    ``settings`` holds the tunable hyperparameters. Together with ``fixed_settings`` it covers every
    parameter that affects predictions, so the two reproduce the model from the same training data.
    """

    settings: Settings = field(default_factory=dict)
    fixed_settings: Settings = field(default_factory=dict)
    converged: bool = True
    encoder_version: str | None = None

    cv_mse: float | None = None
    n_candidates: int | None = None
    n_tune: int | None = None
    n_fit: int | None = None
    sampling_note: str | None = None

    trained_at: str | None = None
    train_seconds: float | None = None
    n_test: int | None = None
    test_metrics: Mapping[str, float | None] = field(default_factory=dict)


class RegressionModel(
    Model, HasFeaturesCol, HasPredictionCol, PipelinePersistenceMixin
):
    """A trained regressor. ``transform`` keeps all rows and columns and adds the prediction column."""

    kind: ClassVar[str]

    def __init__(self):
        super().__init__()
        self.record = TrainingMetadata()

    @abstractmethod
    def _predict(
        self, df: DataFrame, features: Column, prediction_col: str
    ) -> DataFrame: ...

    @abstractmethod
    def _contents(self) -> tuple[dict[str, Any], dict[str, DataFrame]]:
        """Return the JSON state and the tables needed to persist the model."""

    @classmethod
    @abstractmethod
    def _restore(cls, artifact: Artifact) -> Self: ...

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = feature_array(dataset, self.getFeaturesCol())
        prediction_col = self.getPredictionCol()
        return self._predict(dataset.drop(prediction_col), features, prediction_col)

    def save(self, path: str) -> None:
        state, tables = self._contents()
        columns = {
            "featuresCol": self.getFeaturesCol(),
            "predictionCol": self.getPredictionCol(),
        }
        state = {"record": asdict(self.record), "columns": columns, **state}
        save_artifact(SparkSession.active(), path, self.kind, state, tables)

    @classmethod
    def load(cls, path: str) -> Self:
        artifact = load_artifact(SparkSession.active(), path, cls.kind)
        model = cls._restore(artifact)._set(**artifact.state["columns"])
        model.record = TrainingMetadata(**artifact.state["record"])
        return model


class Regressor(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Base regression estimator. Every ``Param`` can be passed as a constructor keyword argument."""

    keyCol = make_param(
        "keyCol", "column that identifies a row; it breaks ties and seeds draws"
    )

    # Defaults for tunable hyperparameters, fixed parameters that affect predictions, and execution
    # parameters that only control how the work is partitioned.
    model_defaults: ClassVar[Settings]
    fixed_defaults: ClassVar[Settings]
    work_defaults: ClassVar[Settings] = {}

    def __init__(self, **settings: Any):
        super().__init__()
        self._setDefault(keyCol="row_id", predictionCol="predicted")
        self._setDefault(
            **self.model_defaults, **self.fixed_defaults, **self.work_defaults
        )
        self._set(**settings)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def with_settings(self, settings: Settings) -> Self:
        return self.copy()._set(**settings)

    def transform(self, df: DataFrame) -> DataFrame:
        raise RuntimeError("The model is not trained; use the result of fit()")

    def save(self, path: str) -> None:
        raise RuntimeError("The model is not trained; save the result of fit()")

    def cross_validate(
        self, df: DataFrame, candidates: Sequence[Settings]
    ) -> CrossValidationResult:
        """Cross-validate every candidate, holding out each value of the ``fold`` column in turn."""
        examples = self._examples(df, F.col("fold").cast("int"))
        return self._cross_validate(examples, candidates)

    def _examples(self, df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        return df.select(
            as_column(self["keyCol"]).alias("key"),
            as_column(self.getLabelCol()).cast("double").alias("label"),
            feature_array(df, self.getFeaturesCol()).alias("features"),
            *extra_cols,
        )

    def _fit(self, dataset: DataFrame) -> RegressionModel:
        return self._finish(self._train(self._examples(dataset)))

    def _finish(self, model: RegressionModel) -> RegressionModel:
        settings = {name: self[name] for name in self.model_defaults}
        fixed_settings = json.loads(
            json.dumps({name: self[name] for name in self.fixed_defaults})
        )
        model.record = replace(
            model.record, settings=settings, fixed_settings=fixed_settings
        )
        return model._set(
            featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol()
        )

    @abstractmethod
    def _train(self, examples: DataFrame) -> RegressionModel:
        """Fit a model on a DataFrame with ``key``, ``label`` and ``features`` columns."""

    def _cross_validate(
        self, examples: DataFrame, candidates: Sequence[Settings]
    ) -> CrossValidationResult:
        """Run one distributed fit per candidate and fold. Override to share work between fits."""
        examples = materialize(examples)
        fold_sizes = dict(examples.groupBy("fold").count().collect())

        def evaluate_fold(candidate_index: int, fold: int) -> FoldError:
            if len(fold_sizes) == 1:
                return FoldError(candidate_index, fold, fold_sizes[fold], None)
            is_held_out = F.col("fold") == fold
            regressor = self.with_settings(candidates[candidate_index])
            try:
                model = regressor._train(examples.filter(~is_held_out).drop("fold"))
            except FitError:
                return FoldError(candidate_index, fold, fold_sizes[fold], None)
            predictions = model._predict(
                examples.filter(is_held_out), F.col("features"), "predicted"
            )
            (mse,) = predictions.selectExpr("avg(pow(label - predicted, 2))").first()
            return FoldError(candidate_index, fold, fold_sizes[fold], mse)

        tasks = [
            partial(evaluate_fold, i, fold)
            for i in range(len(candidates))
            for fold in fold_sizes
        ]
        errors = run_concurrently(examples.sparkSession, tasks)
        return CrossValidationResult(errors, partial(self._refit, examples))

    def _refit(self, examples: DataFrame, settings: Settings) -> RegressionModel:
        regressor = self.with_settings(settings)
        return regressor._finish(regressor._train(examples.drop("fold")))
