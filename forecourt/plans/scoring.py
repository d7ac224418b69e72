"""Score what-if scenarios and new reports with saved models. Invalid rows never fail a job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numeric import at_least_zero, round_half_even
from forecourt.operators import registry
from forecourt.operators.features import FittedEncoder
from forecourt.operators.lookup import Lookup
from forecourt.operators.metrics import add_accuracy_scores, add_confidence_band
from forecourt.operators.profiling import group_means
from forecourt.operators.validation import (
    problems,
    require_columns,
    validate_rows,
    select_required,
)
from forecourt.plans.ingest import load_prices
from forecourt.plans.model_folder import ModelFolder, SavedModel, to_run_records
from forecourt.plans.searches import TuningMode
from forecourt.plans.training import train_if_missing
from forecourt.prices import (
    INPUT_TYPES,
    KEY,
    KNN,
    PRICE,
    SCENARIO_TYPES,
    scenario_checks,
)
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.store import write_table

RESULT_COLUMNS = (
    "scenario_id",
    "model",
    "error",
    "predicted",
    "unseen_country",
    "period",
    "region_mean",
    "global_mean",
    "r2",
    "accuracy_r2",
    "accuracy_mape",
    "confidence",
)


def validate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Cast and deduplicate scenarios, then add the ``problems`` and ``valid`` columns."""
    deduplicated = select_required(scenarios, SCENARIO_TYPES).distinct()
    validated = deduplicated.withColumn("problems", problems(scenario_checks()))
    return validated.withColumn("valid", F.col("problems") == "")


def _predict_prices(saved_model: SavedModel, rows: DataFrame) -> DataFrame:
    """Predict user-facing prices, clipped at zero. Evaluation uses unclipped predictions."""
    return saved_model.transform(rows).withColumn(
        "predicted", at_least_zero("predicted")
    )


@dataclass(frozen=True)
class Baselines:
    """Historical regional and global mean prices."""

    region_means: Lookup
    global_mean: float | None

    @classmethod
    def of(cls, history: DataFrame) -> Baselines:
        means, global_mean = group_means(history, "region", PRICE)
        region_means = means.selectExpr("region", "mean AS region_mean")
        return cls(Lookup.of(region_means, ["region"]), global_mean)

    def attach(self, rows: DataFrame) -> DataFrame:
        global_mean = F.lit(self.global_mean).cast("double")
        return self.region_means.join(rows, "left").withColumn(
            "global_mean", global_mean
        )


@dataclass(frozen=True)
class ScenarioScorer:
    """Models, test metrics and baselines for scoring scenarios, loaded once."""

    models: Mapping[str, SavedModel]
    test_metrics: Lookup
    baselines: Baselines

    @classmethod
    def load(
        cls, spark: SparkSession, model_folder: str, history: DataFrame
    ) -> ScenarioScorer:
        """Load the scorer, reading test metrics from the saved models so the two always match."""
        load_tasks = [
            ModelFolder(spark, model_folder).load_models,
            partial(Baselines.of, history),
        ]
        models, baselines = run_concurrently(spark, load_tasks)
        runs = to_run_records(
            spark, {name: saved_model.model for name, saved_model in models.items()}
        )
        test_metrics = registry.from_runs(runs).select("model", "r2", "mape")
        return cls(models, Lookup(test_metrics, ["model"], is_small=True), baselines)

    def answer(self, scenarios: DataFrame) -> DataFrame:
        """Score each scenario with its requested model. Invalid scenarios only get an ``error``."""
        validated = materialize(validate_scenarios(scenarios))
        scoring_tasks = [
            partial(
                _predict_prices,
                saved_model,
                validated.filter(F.col("valid") & (F.col("model") == name)),
            )
            for name, saved_model in self.models.items()
        ]
        predictions = reduce(
            DataFrame.unionByName,
            run_concurrently(validated.sparkSession, scoring_tasks),
        )
        enriched = self.test_metrics.join(self.baselines.attach(predictions), "left")
        period = F.format_string("%02d/%04d", "month", "year")
        results = add_confidence_band(add_accuracy_scores(enriched)).withColumn(
            "period", period
        )
        errors = validated.filter("NOT valid").selectExpr(
            "scenario_id", "model", "problems AS error"
        )
        return results.unionByName(errors, allowMissingColumns=True).select(
            *RESULT_COLUMNS
        )


def load_scorer(
    spark: SparkSession,
    source: str,
    model_folder: str,
    tuning: TuningMode = TuningMode.NONE,
) -> ScenarioScorer:
    """Load the scorer, first training on the price history at ``source`` if a model is missing."""
    train_if_missing(spark, source, model_folder, tuning)
    return ScenarioScorer.load(spark, model_folder, load_prices(spark, source))


def score_scenarios(
    scenarios: DataFrame,
    source: str,
    model_folder: str,
    output: str,
    tuning: TuningMode = TuningMode.NONE,
) -> DataFrame:
    """Write one result per scenario to ``output`` and return the table as read back."""
    require_columns(scenarios, SCENARIO_TYPES)
    scorer = load_scorer(scenarios.sparkSession, source, model_folder, tuning)
    return write_table(scorer.answer(scenarios), output)


def compare_to_baselines(
    scenarios: DataFrame, saved_model: SavedModel, baselines: Baselines
) -> DataFrame:
    """Return three rows per valid scenario: predicted price, regional mean and global mean."""
    predictions = _predict_prices(
        saved_model, validate_scenarios(scenarios).filter("valid")
    )
    price_columns = ["prediction", "region_mean", "global_mean"]
    wide_df = baselines.attach(predictions.withColumnRenamed("predicted", "prediction"))
    # Round regional means to their published precision (four decimals) before rounding for display.
    published_mean = F.when(F.col("kind") == "region_mean", round_half_even("price", 4))
    display_price = round_half_even(published_mean.otherwise(F.col("price")), 3)
    return wide_df.unpivot("scenario_id", price_columns, "kind", "price").withColumn(
        "shown_price", display_price
    )


def encode_new_reports(
    reports: DataFrame, encoder: FittedEncoder, quarantine_path: str
) -> DataFrame:
    """Encode unlabelled reports with a fitted encoder, writing invalid rows to ``quarantine_path``."""
    valid_df, invalid_df = validate_rows(
        reports, encoder.spec.checks(reports, for_training=False)
    )
    encoded = encoder.transform(valid_df)
    write_table(invalid_df, quarantine_path)
    return encoded


def score_new_reports(
    reports: DataFrame, model_folder: str, output: str, model_name: str = KNN
) -> DataFrame:
    """Write a predicted price or a validation error for every unlabelled report."""
    saved_model = ModelFolder(reports.sparkSession, model_folder).load_models(
        [model_name]
    )[model_name]
    spec = saved_model.encoder.spec
    valid_df, invalid_df = validate_rows(
        reports, spec.checks(reports, for_training=False)
    )
    predictions = _predict_prices(
        saved_model, valid_df.select(KEY, *spec.time_columns(reports), *INPUT_TYPES)
    )
    errors = invalid_df.selectExpr(KEY, "problems AS error")
    results = predictions.unionByName(errors, allowMissingColumns=True)
    return write_table(
        results.select(KEY, "error", "predicted", "unseen_country"), output
    )
