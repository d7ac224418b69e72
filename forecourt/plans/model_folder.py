"""Model artifacts written by the training job and read by scoring and error analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models import ForestModel, KnnModel, SupportVectorModel
from forecourt.models.base import RegressionModel
from forecourt.operators import registry
from forecourt.operators.features import DesignMatrix, FittedEncoder
from forecourt.operators.metrics import METRICS
from forecourt.prices import FOREST, KNN, MODEL_NAMES, SVM
from forecourt.runtime import run_concurrently, local_table, materialize
from forecourt.sources import store
from forecourt.sources.registry_json import read_documents, read_entries, to_documents

# Each model's short name (used for selection and as its subfolder name) and class.
SHORT_NAMES = {KNN: "knn", SVM: "svm", FOREST: "rf"}
MODEL_CLASSES = {KNN: KnnModel, SVM: SupportVectorModel, FOREST: ForestModel}
REGISTRY_FILE = "comparison.json"
OWN_REGISTRY = 0


class SavedModel(NamedTuple):
    """A model paired with its training encoder, so it stays valid when others are retrained."""

    encoder: FittedEncoder
    model: RegressionModel

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``unseen_country`` to validated raw rows."""
        return self.model.transform(self.encoder.transform(df).drop("encoded")).drop(
            "features"
        )


def score_all_models(
    models: Mapping[str, RegressionModel | SavedModel], df: DataFrame
) -> DataFrame:
    """Score ``df`` with each model and union the results.

    Adds ``model`` and ``predicted``, and renames ``label`` to ``actual``.
    """

    def score(name: str) -> DataFrame:
        return models[name].transform(df).withColumn("model", F.lit(name))

    predictions = run_concurrently(
        df.sparkSession, [partial(score, name) for name in models]
    )
    return reduce(DataFrame.unionByName, predictions).withColumnRenamed(
        "label", "actual"
    )


def to_run_records(
    spark: SparkSession,
    models: Mapping[str, RegressionModel],
    registries: DataFrame | None = None,
) -> DataFrame:
    """Convert training metadata to one run record per model and ``registry_id``.

    ``registries`` defaults to the model folder's single registry.
    """

    def build_run_struct(run_id: int, name: str) -> Column:
        record = models[name].record
        metrics = (
            F.lit(record.test_metrics.get(m)).cast("double").alias(m) for m in METRICS
        )
        params = {
            key: None if value is None else str(value)
            for key, value in record.settings.items()
        }
        param_structs = (
            F.struct(F.lit(key).alias("name"), F.lit(value).alias("value"))
            for key, value in params.items()
        )
        trained_at = record.trained_at and datetime.fromisoformat(record.trained_at)
        return F.struct(
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.lit(name).alias("model"),
            F.struct(*metrics).alias("metrics"),
            F.array(*param_structs).alias("best_params"),
            F.lit(record.train_seconds).cast("double").alias("train_seconds"),
            F.lit(trained_at).cast("timestamp").alias("trained_at"),
            F.lit(record.sampling_note).cast("string").alias("subsample_info"),
        )

    if registries is None:
        registries = local_table(spark, [(OWN_REGISTRY,)], "registry_id bigint")
    run_structs = F.array(*(build_run_struct(*item) for item in enumerate(models)))
    return registries.select("registry_id", F.inline(run_structs))


@dataclass(frozen=True)
class ModelFolder:
    spark: SparkSession
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def model_path(self, name: str) -> str:
        return self.path("models", SHORT_NAMES[name])

    def has_all_artifacts(self) -> bool:
        """Return whether the encoder and all models have been fully written."""
        paths = [self.path("encoder"), *map(self.model_path, MODEL_NAMES)]
        return all(store.is_written(self.spark, path) for path in paths)

    def save_design(self, design: DesignMatrix) -> str:
        """Save the encoder, holdout set and quarantined rows, and return the encoder version."""
        tasks = [
            partial(self.save_encoder, design.encoder),
            partial(self.save_holdout, design),
            partial(store.write_table, design.unusable, self.path("quarantine")),
        ]
        return run_concurrently(self.spark, tasks)[0]

    def save_encoder(self, encoder: FittedEncoder) -> str:
        return encoder.save(self.path("encoder"))

    def load_encoder(self, version: str | None = None) -> FittedEncoder:
        return FittedEncoder.load(self.path("encoder"), version)

    def save_holdout(self, design: DesignMatrix) -> None:
        """Save the test set, raw and encoded, so every model is evaluated on the same rows."""
        test_df = design.test.drop("split", "encoded", "unseen_country")
        holdout_df = test_df.withColumn(
            "feature_names", F.lit(design.encoder.feature_names)
        )
        store.write_table(holdout_df, self.path("holdout"))

    def load_holdout(self) -> DataFrame:
        return store.read_table(self.spark, self.path("holdout"))

    def save_model(
        self, name: str, model: RegressionModel, encoder_version: str
    ) -> None:
        model.record = replace(model.record, encoder_version=encoder_version)
        model.save(self.model_path(name))

    def load_models(self, names: Sequence[str] = MODEL_NAMES) -> dict[str, SavedModel]:
        """Load the named models with their encoders. Raises an error if any is missing."""
        tasks = [
            partial(MODEL_CLASSES[name].load, self.model_path(name)) for name in names
        ]
        models = run_concurrently(self.spark, tasks)
        versions = {model.record.encoder_version for model in models}
        encoders = {version: self.load_encoder(version) for version in versions}
        return {
            n: SavedModel(encoders[m.record.encoder_version], m)
            for n, m in zip(names, models)
        }

    def load_registry(self) -> DataFrame:
        """Load the registry entries. The result is empty if the file is missing or malformed."""
        version_dir = store.current_version(
            self.spark, self.path("registry")
        ) or self.path("registry")
        document = read_documents(self.spark, f"{version_dir}/{REGISTRY_FILE}")
        return read_entries(document.withColumn("registry_id", F.lit(OWN_REGISTRY)))

    def save_registry(self, entries: DataFrame, feature_names: Sequence[str]) -> None:
        """Write the comparison tables first, then the registry JSON that downstream jobs read."""
        comparisons = {
            "comparison": registry.comparison_table(entries).drop("registry_id"),
            "best_per_metric": registry.best_per_metric(entries).drop("registry_id"),
        }
        documents = to_documents(entries, F.lit(list(feature_names)))
        write_tables = partial(store.write_tables, comparisons, self.path("reports"))
        (document,), _ = run_concurrently(self.spark, [documents.collect, write_tables])
        with store.new_version(self.spark, self.path("registry")) as version_dir:
            store.write_text(
                self.spark, f"{version_dir}/{REGISTRY_FILE}", document.content
            )

    def register(
        self, models: Mapping[str, RegressionModel], feature_names: Sequence[str]
    ) -> DataFrame:
        """Upsert the models' training records into the registry and return all its entries."""
        existing = registry.from_document_entries(self.load_registry())
        entries = materialize(
            registry.registry_upsert(existing, to_run_records(self.spark, models))
        )
        self.save_registry(entries, feature_names)
        return entries

    def restore_registry(self, saved_models: Mapping[str, SavedModel]) -> None:
        """Register evaluated models whose training job stopped before updating the registry."""
        registered = dict(self.load_registry().select("model", "trained_at").collect())
        unregistered = {
            name: model
            for name, (_, model) in saved_models.items()
            if model.record.trained_at
            and not (
                registered.get(name)
                and model.record.trained_at.startswith(registered[name])
            )
        }
        if unregistered:
            self.register(
                unregistered,
                saved_models[next(iter(unregistered))].encoder.feature_names,
            )
