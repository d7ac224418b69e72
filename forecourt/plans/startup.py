"""Startup readiness check for a scoring service."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from forecourt.operators.features import FeatureSpec
from forecourt.plans.model_folder import ModelFolder, SavedModel
from forecourt.plans.overview import build_dataset_overview, overview_is_written
from forecourt.plans.searches import TuningMode
from forecourt.plans.settings import DEFAULT_SETTINGS, TrainingSettings
from forecourt.plans.training import train_models

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReadinessResult:
    """Actions taken by the readiness check, with the loaded ``models`` or the ``error`` on failure."""

    trained: bool
    overview_written: bool
    models: dict[str, SavedModel] | None = None
    error: Exception | None = None

    @property
    def ready(self) -> bool:
        return self.models is not None


def _restore_overview(
    spark: SparkSession, source: str, overview_path: str, spec: FeatureSpec
) -> bool:
    """Rebuild a missing overview. The models can serve without one, so a failure is only logged."""
    if overview_is_written(spark, overview_path):
        return False
    try:
        build_dataset_overview(spark, source, overview_path, spec)
    except Exception:
        log.exception("The dataset overview could not be rebuilt")
        return False
    return True


def ensure_models_ready(
    spark: SparkSession,
    source: str,
    output: str,
    force: bool = False,
    tuning: TuningMode = TuningMode.FULL,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> ReadinessResult:
    """Reuse the saved encoder and models if all are complete, and otherwise train them all.

    Registry entries and overview tables missing after an interrupted run are rebuilt without retraining.
    """
    folder = ModelFolder(spark, output)
    trained = False
    try:
        if force or not folder.has_all_artifacts():
            train_models(spark, source, output, tuning=tuning, settings=settings)
            trained = True
        models = folder.load_models()
        if not trained:
            folder.restore_registry(models)
    except Exception as error:
        log.exception("The models are not ready")
        return ReadinessResult(trained, trained, error=error)
    overview_path = folder.path("overview")
    overview_written = trained or _restore_overview(
        spark, source, overview_path, settings.spec
    )
    return ReadinessResult(trained, overview_written, models)
