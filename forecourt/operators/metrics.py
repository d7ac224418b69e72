"""Regression metrics for DataFrames with ``actual`` and ``predicted`` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.categories import level_rank
from forecourt.functions.numeric import is_finite, round_half_even
from forecourt.operators.ordering import add_summary_positions

METRICS = ("mae", "mse", "rmse", "r2", "mape")
# Lower bound on the MAPE denominator, to avoid division by zero when the actual value is zero.
MIN_DENOMINATOR = 2.0**-52
# A model is assigned the first band whose threshold its r2 strictly exceeds.
CONFIDENCE_THRESHOLDS = {"high": 0.85, "medium": 0.70}


def filter_valid_predictions(predictions_df: DataFrame, key: str) -> DataFrame:
    """Keep rows with finite actual and predicted values, deduplicated by key and model.

    Supports streaming DataFrames.
    """
    valid_df = predictions_df.filter(is_finite("actual") & is_finite("predicted"))
    return valid_df.select(key, "model", "actual", "predicted").dropDuplicates(
        [key, "model"]
    )


def residuals(predictions_df: DataFrame) -> DataFrame:
    """Add ``residual`` (positive for underpredictions) and its absolute value, ``abs_error``."""
    residual = F.col("actual") - F.col("predicted")
    return predictions_df.withColumns(
        {"residual": residual, "abs_error": F.abs(residual)}
    )


def regression_metrics(
    predictions_df: DataFrame,
    by: Sequence[Column | str] = ("model",),
    also: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``n`` and all ``METRICS`` per group in one aggregation. Supports streaming input.

    For a constant target, r2 is 1 for a perfect fit and 0 otherwise. It is null for groups with
    fewer than two rows. ``also`` maps column names to extra SQL aggregates for the same pass.
    """
    mse = "avg(residual * residual)"
    r2 = f"""CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(actual) = max(actual) THEN double({mse} = 0)
        ELSE 1 - try_divide({mse}, var_pop(actual))
    END"""
    aggs = {
        "n": "count(*)",
        "mae": "avg(abs_error)",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "r2": r2,
        "mape": f"100 * avg(abs_error / greatest(abs(actual), {MIN_DENOMINATOR!r}D))",
        **(also or {}),
    }
    return (
        residuals(predictions_df)
        .groupBy(*by)
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in aggs.items()))
    )


def _tie_break_order(preferred: Sequence[str]) -> list[Column]:
    return [level_rank("model", preferred).asc_nulls_last(), F.col("model")]


def best_model_name(metrics_df: DataFrame, preferred: Sequence[str]) -> str | None:
    """Return the model with the lowest unrounded RMSE. Break ties by ``preferred``, then name."""
    best = (
        metrics_df.orderBy("rmse", *_tie_break_order(preferred)).select("model").first()
    )
    return best and best.model


def rank_models(
    metrics_df: DataFrame, preferred: Sequence[str], decimals: int = 4
) -> DataFrame:
    """Rank models by rounded RMSE and flag the best one as ``recommended``."""
    rounded_df = metrics_df.withColumns(
        {name: round_half_even(name, decimals) for name in METRICS}
    )
    ranked_df = add_summary_positions(
        rounded_df.select("model", *METRICS), ["rmse", *_tie_break_order(preferred)]
    )
    return ranked_df.withColumn("recommended", F.col("position") == 1)


def add_accuracy_scores(metrics_df: DataFrame) -> DataFrame:
    """Add r2 and MAPE as percentage scores where higher is better. Neither is clamped."""
    percentages = {
        "accuracy_r2": F.col("r2") * 100,
        "accuracy_mape": 100 - F.col("mape"),
    }
    return metrics_df.withColumns(
        {name: round_half_even(pct, 2) for name, pct in percentages.items()}
    )


def add_confidence_band(metrics_df: DataFrame) -> DataFrame:
    """Add ``confidence``: 'high', 'medium' or 'low' based on r2, or 'unknown' if r2 is null."""
    band = F.when(F.isnull("r2"), "unknown")
    for name, threshold in CONFIDENCE_THRESHOLDS.items():
        band = band.when(F.col("r2") > threshold, name)
    return metrics_df.withColumn("confidence", band.otherwise("low"))
