"""The training job: encode, tune, evaluate on a shared holdout, then save and register the models."""

from __future__ import annotations

import json
import logging
import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.base import RegressionModel
from forecourt.operators import registry
from forecourt.operators.features import DesignMatrix, fit_features
from forecourt.operators.metrics import METRICS, regression_metrics, residuals
from forecourt.plans.analysis import points_by_region
from forecourt.plans.ingest import load_prices
from forecourt.plans.model_folder import SHORT_NAMES, ModelFolder, to_run_records
from forecourt.plans.overview import write_overview
from forecourt.plans.searches import TuningMode, fit_model, holdout_predictions
from forecourt.plans.settings import DEFAULT_SETTINGS, TrainingSettings
from forecourt.prices import FOREST, MODEL_NAMES
from forecourt.runtime import run_concurrently, local_table
from forecourt.sources.registry_json import read_entries, to_documents
from forecourt.sources.store import write_table

SELECTIONS = {"all": MODEL_NAMES} | {
    short_name: (name,) for name, short_name in SHORT_NAMES.items()
}
# Metrics used to compare models, in the order they appear in the ``wins`` column.
COMPARISON_METRICS = ("mae", "rmse", "r2", "mape")

Models = Mapping[str, RegressionModel]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The trained models, the updated registry entries, and other registries' documents if any."""

    models: Models
    n_train: int
    entries: DataFrame
    documents: DataFrame | None

    @property
    def details(self) -> DataFrame:
        """Return each trained model's registry entry, search size and the metrics it is best on."""

        def build_row(name: str) -> tuple:
            record = self.models[name].record
            sizes = (
                record.n_test,
                record.n_candidates,
                record.n_tune,
                record.n_fit or self.n_train,
            )
            cv_rmse = None if record.cv_mse is None else math.sqrt(record.cv_mse)
            return name, self.n_train, *sizes, json.dumps(record.settings), cv_rmse

        schema = """model string, n_train bigint, n_test bigint, n_candidates int, n_tune bigint,
            n_fit bigint, best_params string, cv_rmse double"""
        training_stats = local_table(
            self.entries.sparkSession, map(build_row, self.models), schema
        )
        best_by_model = registry.best_per_metric(self.entries).groupBy("model")
        best_metrics = best_by_model.agg(F.collect_list("metric").alias("won"))
        wins = F.filter(
            F.lit(list(COMPARISON_METRICS)),
            lambda metric: F.array_contains("won", metric),
        )
        registry_columns = *METRICS, "train_seconds", wins.alias("wins"), "is_best"
        joined = training_stats.join(self.entries.drop("best_params"), "model").join(
            best_metrics, "model", "left"
        )
        return joined.select(
            "model", "model_order", *training_stats.columns[1:], *registry_columns
        )

    @property
    def summary(self) -> DataFrame:
        return self.details.drop("n_candidates", "n_tune", "n_fit", "wins")


def fit_models(
    design: DesignMatrix,
    model_names: Sequence[str],
    tuning: TuningMode = TuningMode.NONE,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> Models:
    """Fit the named models. Searches run sequentially so that their durations are comparable."""

    def fit(name: str) -> RegressionModel:
        start_time = time.perf_counter()
        model = fit_model(name, design, tuning, settings)
        train_seconds = time.perf_counter() - start_time
        log.info(
            "Trained %s in %.1f s with %s", name, train_seconds, model.record.settings
        )
        model.record = replace(model.record, train_seconds=train_seconds)
        return model

    if tuning == TuningMode.NONE:
        fit_tasks = [partial(fit, name) for name in model_names]
        return dict(
            zip(model_names, run_concurrently(design.rows.sparkSession, fit_tasks))
        )
    return {name: fit(name) for name in model_names}


def evaluate_and_save(
    models: Models, design: DesignMatrix, folder: ModelFolder
) -> None:
    """Write the models' test predictions, then save the design and each model with its metrics."""
    trained_at = datetime.now(UTC).isoformat()

    def evaluate(name: str, model: RegressionModel) -> DataFrame:
        path = folder.path("reports", f"{SHORT_NAMES[name]}_predictions")
        predictions = residuals(holdout_predictions(model, design, "region"))
        saved_predictions = write_table(
            predictions.withColumn("model", F.lit(name)), path
        )
        if name == FOREST:
            importances = model.feature_importance(design.encoder.feature_names)
            write_table(importances, folder.path("reports", "feature_importance"))
        n_test, *metric_values = regression_metrics(saved_predictions, by=()).first()
        test_results = {
            "n_test": n_test,
            "test_metrics": dict(zip(METRICS, metric_values)),
        }
        model.record = replace(model.record, trained_at=trained_at, **test_results)
        return saved_predictions

    def write_actual_vs_predicted(predictions: DataFrame) -> None:
        write_table(
            points_by_region(predictions), folder.path("reports", "actual_vs_predicted")
        )

    eval_tasks = [partial(evaluate, *item) for item in models.items()]
    version, *prediction_dfs = run_concurrently(
        folder.spark, [partial(folder.save_design, design), *eval_tasks]
    )
    save_tasks = [partial(folder.save_model, *item, version) for item in models.items()]
    run_concurrently(
        folder.spark,
        [
            *save_tasks,
            partial(write_actual_vs_predicted, reduce(DataFrame.union, prediction_dfs)),
        ],
    )


def train_models(
    spark: SparkSession,
    source: str,
    output: str,
    selection: str = "all",
    tuning: TuningMode = TuningMode.FULL,
    other_registries: DataFrame | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> TrainingResult:
    """Train the selected models on the table or CSV files at ``source`` and save to ``output``.

    Their entries are upserted into the folder's registry, and into each of the documents in
    ``other_registries``. Models that were not selected are left unchanged.
    """
    if selection not in SELECTIONS:
        raise ValueError(
            f"Unknown selection {selection!r}; choose one of {', '.join(SELECTIONS)}"
        )
    folder = ModelFolder(spark, output)
    spec = settings.spec
    reports = load_prices(spark, source, folder.path("upload"), spec)
    design = fit_features(reports, spec, settings.test_share, checkpoint=True)
    models = fit_models(design, SELECTIONS[selection], TuningMode(tuning), settings)

    def save_and_register() -> TrainingResult:
        evaluate_and_save(models, design, folder)
        feature_names = design.encoder.feature_names
        documents = None
        entries = folder.register(models, feature_names)
        if other_registries is not None:
            existing_entries = registry.from_document_entries(
                read_entries(other_registries)
            )
            merged = registry.registry_upsert(
                existing_entries, to_run_records(spark, models, other_registries)
            )
            documents = to_documents(merged, F.lit(feature_names))
            documents = write_table(documents, folder.path("registries"))
        return TrainingResult(models, design.encoder.n_train, entries, documents)

    overview_task = partial(write_overview, reports, folder.path("overview"), spec)
    result, _ = run_concurrently(spark, [save_and_register, overview_task])
    return result


def train_if_missing(
    spark: SparkSession, source: str, output: str, tuning: TuningMode
) -> ModelFolder:
    """Return the model folder, first training all models if any artifact is missing or incomplete."""
    folder = ModelFolder(spark, output)
    if not folder.has_all_artifacts():
        train_models(spark, source, output, tuning=tuning)
    return folder
