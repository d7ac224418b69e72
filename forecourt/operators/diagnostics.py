"""Model error analysis for error tables and diagnostic charts.

``scored_df`` inputs must have a key, ``model``, and finite ``actual`` and ``predicted`` columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.categories import category
from forecourt.functions.normal import normal_quantile
from forecourt.functions.numeric import at_least_zero, round_half_even
from forecourt.operators.lookup import Lookup
from forecourt.operators.metrics import regression_metrics, residuals
from forecourt.operators.ordering import (
    approximate_quantiles,
    add_row_numbers,
    add_summary_positions,
)
from forecourt.operators.profiling import correlation, histogram
from forecourt.operators.validation import Levels, unpivot_levels

RESIDUAL_BINS = 45
# Filliben's (1975) plotting positions are (i - OFFSET) / (n + STRETCH), except at the endpoints.
FILLIBEN_OFFSET, FILLIBEN_STRETCH = 0.3175, 0.365


def join_predictions(
    predictions_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Deduplicate predictions by key and model, then join them to their source rows."""
    deduped_df = predictions_df.select(
        key, "model", "actual", "predicted"
    ).dropDuplicates([key, "model"])
    return deduped_df.join(source_df, key)


def actual_vs_predicted(scored_df: DataFrame) -> DataFrame:
    """Add each model's r2 and the identity line's endpoints, per model and across all models."""
    bounds = {
        "model_low": "min(least(actual, predicted))",
        "model_high": "max(greatest(actual, predicted))",
    }
    metrics_df = regression_metrics(scored_df, also=bounds)
    model_lookup = Lookup.of(metrics_df.select("model", *bounds, "r2"), ["model"])
    low, high = model_lookup.table.agg(F.min("model_low"), F.max("model_high")).first()
    return model_lookup.join(scored_df).select(
        *scored_df.columns,
        *bounds,
        F.lit(low).cast("double").alias("shared_low"),
        F.lit(high).cast("double").alias("shared_high"),
        "r2",
    )


def _pivot_by_model(
    scored_df: DataFrame, by: Sequence[str], models: Mapping[str, str], metric: Column
):
    filtered_df = scored_df.filter(F.col("model").isin(*models))
    return (
        filtered_df.groupBy(*by)
        .pivot("model", list(models))
        .agg(metric)
        .toDF(*by, *models.values())
    )


def segment_rmse(
    scored_df: DataFrame, group_col: str, models: Mapping[str, str]
) -> DataFrame:
    """Return RMSE per non-null group, with one column for each ``{model: column name}``."""
    rmse = F.sqrt(F.avg(F.col("residual") ** 2))
    return _pivot_by_model(
        residuals(scored_df.dropna(subset=group_col)), [group_col], models, rmse
    )


def segment_mae(
    scored_df: DataFrame, levels: Levels, models: Mapping[str, str]
) -> DataFrame:
    """Return MAE per declared level present, with one column for each ``{model: column name}``."""
    long_df = unpivot_levels(residuals(scored_df), levels, ["model", "abs_error"])
    declared_df = long_df.dropna(subset="position").withColumnRenamed(
        "column_name", "dimension"
    )
    return _pivot_by_model(
        declared_df, ["dimension", "level", "position"], models, F.avg("abs_error")
    )


def segment_errors(scored_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return all metrics per model, ``dimension`` and ``segment``, plus an 'overall' dimension."""
    segments_df = scored_df.withColumns(
        {"overall": F.lit("all"), **{d: category(d) for d in dimensions}}
    )
    id_cols = ["model", "actual", "predicted"]
    long_df = segments_df.unpivot(
        id_cols, ["overall", *dimensions], "dimension", "segment"
    )
    return regression_metrics(long_df, ["model", "dimension", "segment"])


def worst_segments(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Return a single model's metrics per group, ranked by descending RMSE."""
    metrics_df = regression_metrics(scored_df, [category(group_col).alias(group_col)])
    return add_summary_positions(
        metrics_df, [round_half_even("rmse", 9).desc(), group_col]
    )


def _model_residuals(scored_df: DataFrame, model: str | None) -> DataFrame:
    return residuals(scored_df.filter(F.col("model") == F.lit(model)))


def residual_histogram(
    scored_df: DataFrame, model: str | None, bins: int = RESIDUAL_BINS
) -> DataFrame:
    counts_df = histogram(_model_residuals(scored_df, model), "residual", bins)
    return counts_df.select(
        "bin", F.lit(model).cast("string").alias("model"), *counts_df.columns[1:]
    )


def qq_points(scored_df: DataFrame, model: str | None, key: str) -> DataFrame:
    """Rank all of a model's residuals and pair each with its theoretical normal quantile."""
    residuals_df = _model_residuals(scored_df, model).select("model", key, "residual")
    ranked_df = add_row_numbers(residuals_df, ["residual", key], by=["model"])
    i, n = F.col("position"), F.col("total")

    def plotting_position(rank: Column) -> Column:
        last = F.pow(0.5, 1 / n)
        interior = (rank - FILLIBEN_OFFSET) / (n + FILLIBEN_STRETCH)
        return F.when(rank == n, last).when(rank == 1, 1 - last).otherwise(interior)

    # Mirroring the lower half makes the quantiles exactly symmetric, and exactly 0 at the median.
    abs_quantile = F.abs(normal_quantile("_lower"))
    return ranked_df.withColumn(
        "_lower", plotting_position(F.least(i, n + 1 - i))
    ).select(
        "position",
        "model",
        key,
        "residual",
        plotting_position(i).alias("probability"),
        (F.signum(2 * i - n - 1) * abs_quantile).alias("normal_quantile"),
    )


def qq_fit(points_df: DataFrame) -> DataFrame:
    """Fit a least-squares line to each model's ``qq_points`` and compute their correlation."""
    return points_df.groupBy("model").agg(
        F.count("*").alias("n"),
        at_least_zero(F.regr_slope("residual", "normal_quantile")).alias("slope"),
        F.regr_intercept("residual", "normal_quantile").alias("intercept"),
        correlation("residual", "normal_quantile").alias("r"),
    )


def approximate_qq_points(scored_df: DataFrame) -> DataFrame:
    """Return each model's 99 approximate residual percentiles and matching normal quantiles."""
    percentiles = approximate_quantiles(
        "residual", [pct / 100 for pct in range(1, 100)]
    )
    return (
        residuals(scored_df)
        .groupBy("model")
        .agg(F.count("*").alias("n"), percentiles.alias("percentiles"))
        .select("model", "n", F.posexplode("percentiles").alias("place", "residual"))
        .withColumns({"pct": F.col("place") + 1, "share": (F.col("place") + 1) / 100})
        .select(
            "model",
            "pct",
            "n",
            normal_quantile("share").alias("normal_quantile"),
            "residual",
        )
    )


def worst_predictions(
    scored_df: DataFrame, model: str | None, source_df: DataFrame, key: str, k: int = 5
) -> DataFrame:
    """Return a model's ``k`` largest errors to three decimals, left-joined to ``source_df``."""
    order = [F.desc("abs_error"), key]
    numeric_cols = ["actual", "predicted", "abs_error"]
    errors_df = _model_residuals(scored_df, model).select("model", key, *numeric_cols)
    top_k_df = add_summary_positions(errors_df.orderBy(*order).limit(k), order)
    details_df = source_df.filter(
        F.col(key).isin([row[key] for row in top_k_df.collect()])
    )
    return top_k_df.join(details_df, key, "left").select(
        "position",
        "model",
        key,
        *source_df.drop(key).columns,
        *(round_half_even(name, 3).alias(name) for name in numeric_cols),
    )
