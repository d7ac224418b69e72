"""Error analysis of the saved models on the saved holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import diagnostics
from forecourt.operators.metrics import best_model_name, rank_models
from forecourt.plans.model_folder import ModelFolder, score_all_models
from forecourt.prices import FOREST, KEY, KNN, LEVELS, MODEL_NAMES, SVM
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.store import write_table, write_tables

COLUMN_PREFIXES = {KNN: "knn", SVM: "svm", FOREST: "forest"}


def _metric_column_names(metric: str) -> dict[str, str]:
    return {name: f"{prefix}_{metric}" for name, prefix in COLUMN_PREFIXES.items()}


def rmse_by_region(predictions: DataFrame) -> DataFrame:
    return diagnostics.segment_rmse(predictions, "region", _metric_column_names("rmse"))


def mae_by_level(predictions: DataFrame) -> DataFrame:
    return diagnostics.segment_mae(predictions, LEVELS, _metric_column_names("mae"))


def points_by_region(predictions: DataFrame) -> DataFrame:
    return diagnostics.actual_vs_predicted(
        predictions.select(KEY, "model", "region", "actual", "predicted")
    )


def analyse_errors(spark: SparkSession, model_dir: str, output_dir: str) -> DataFrame:
    """Write the analysis tables to ``output_dir`` and return the errors per model and segment.

    Raises an error if the holdout set or any of the three models is missing.
    """
    folder = ModelFolder(spark, model_dir)
    holdout_df, models = run_concurrently(
        spark, [folder.load_holdout, folder.load_models]
    )
    raw_df = holdout_df.drop("features", "feature_names")
    predictions = write_table(
        score_all_models(models, raw_df), f"{output_dir}/predictions"
    )

    segments = materialize(diagnostics.segment_errors(predictions, ["region", *LEVELS]))
    overall = segments.filter("dimension = 'overall'")
    ranking = rank_models(overall, MODEL_NAMES)
    best_model = best_model_name(overall, MODEL_NAMES)

    def write_comparisons() -> DataFrame:
        errors = segments.select("model", "dimension", "segment", "n", "rmse", "mae")
        tables = {
            "segment_errors": errors.join(
                ranking.select("model", "recommended"), "model"
            ),
            "ranking": ranking,
            "rmse_by_region": rmse_by_region(predictions),
            "mae_by_level": mae_by_level(predictions),
        }
        return write_tables(tables, output_dir)["segment_errors"]

    def write_residual_histogram() -> None:
        write_table(
            diagnostics.residual_histogram(predictions, best_model),
            f"{output_dir}/residual_histogram",
        )

    def write_qq_tables() -> None:
        points = write_table(
            diagnostics.qq_points(predictions, best_model, KEY),
            f"{output_dir}/qq_points",
        )
        write_table(diagnostics.qq_fit(points), f"{output_dir}/qq_fit")

    def write_worst_predictions() -> None:
        worst_df = diagnostics.worst_predictions(
            predictions, best_model, raw_df.drop("label"), KEY
        )
        write_table(worst_df, f"{output_dir}/worst_predictions")

    def write_actual_vs_predicted() -> None:
        write_table(points_by_region(predictions), f"{output_dir}/actual_vs_predicted")

    return run_concurrently(
        spark,
        [
            write_comparisons,
            write_residual_histogram,
            write_qq_tables,
            write_worst_predictions,
            write_actual_vs_predicted,
        ],
    )[0]
