"""Model registries as a table with one entry per ``registry_id`` and ``model``.

Each entry tracks when its model was first registered (``placed``) and last updated (``written``).
Merging takes the minimum ``placed`` and the maximum ``written``, so it is idempotent and
independent of the order in which runs are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import utc_seconds_text
from forecourt.functions.numeric import finite, round_half_even
from forecourt.functions.strict_json import deduplicate_keys
from forecourt.operators.metrics import (
    METRICS,
    add_accuracy_scores,
    add_confidence_band,
)

# Decimal places for stored runs and for the comparison table, respectively.
STORED_DECIMALS = {
    "mae": 5,
    "mse": 5,
    "rmse": 5,
    "r2": 5,
    "mape": 5,
    "train_seconds": 2,
}
SHOWN_DECIMALS = {"mae": 4, "rmse": 4, "r2": 4, "mape": 2}
# Metrics used to rank models: 1 if lower is better, -1 if higher is better.
METRIC_DIRECTIONS = {"mae": 1, "rmse": 1, "mape": 1, "train_seconds": 1, "r2": -1}

ENTRY_KEY = ("registry_id", "model")
ENTRY_VALUES = (
    "run_id",
    *STORED_DECIMALS,
    "trained_at",
    "subsample_info",
    "best_params",
)
SUMMARY_COLUMNS = (
    *ENTRY_KEY,
    "model_order",
    "run_id",
    *METRICS,
    "train_seconds",
    "is_best",
)
MIN_TIMESTAMP_MICROS = -(2**63)


def _version_key(micros: Column, tiebreaker: str) -> Column:
    return F.struct(
        micros.alias("micros"), F.col(tiebreaker).cast("bigint").alias("number")
    )


def from_document_entries(entries: DataFrame) -> DataFrame:
    """Prepare entries read from documents for merging, versioned as older than any run."""
    version = _version_key(F.lit(MIN_TIMESTAMP_MICROS), "model_order")
    new_columns = {
        "placed": version,
        "written": version,
        "run_id": F.lit(None).cast("bigint"),
    }
    return entries.withColumns(new_columns).select(
        *ENTRY_KEY, "placed", "written", *ENTRY_VALUES
    )


def from_runs(runs: DataFrame, *passthrough: str) -> DataFrame:
    """Convert completed training runs to entries for merging. Supports streaming input."""
    version = _version_key(F.unix_micros("trained_at"), "run_id")
    metrics = {name: F.col("metrics")[name] for name in METRICS}
    metrics["train_seconds"] = F.col("train_seconds")
    named_params = F.filter("best_params", lambda param: param["name"].isNotNull())
    new_columns = {
        **{
            name: finite(round_half_even(metrics[name], n))
            for name, n in STORED_DECIMALS.items()
        },
        "placed": version,
        "written": version,
        "trained_at": utc_seconds_text("trained_at"),
        "best_params": deduplicate_keys(named_params),
    }
    return runs.withColumns(new_columns).select(
        *ENTRY_KEY, "placed", "written", *ENTRY_VALUES, *passthrough
    )


def merge(entries: DataFrame, *others: DataFrame) -> DataFrame:
    """Deduplicate to the latest entry per model, and add ``model_order`` and ``is_best``.

    Models keep the order in which they were first registered. Runs are partially aggregated before
    the shuffle, so a registry may have any number of them.
    """
    combined_df = entries.drop("model_order", "is_best")
    for other in others:
        combined_df = combined_df.unionByName(other.drop("model_order", "is_best"))
    value_columns = combined_df.drop(*ENTRY_KEY, "placed").columns
    latest_df = combined_df.groupBy(*ENTRY_KEY).agg(
        F.min("placed").alias("placed"),
        F.max_by(F.struct(*value_columns), "written").alias("latest"),
    )
    registry_window = Window.partitionBy("registry_id")
    best_name = F.min_by("model", _ranking_key(F.col("rmse"), "placed")).over(
        registry_window
    )
    return latest_df.select(
        *ENTRY_KEY,
        F.row_number().over(registry_window.orderBy("placed")).alias("model_order"),
        "placed",
        "latest.*",
    ).withColumn("is_best", best_name.eqNullSafe(F.col("model")))


def registry_upsert(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Upsert runs into the registry, keeping each model's latest by training time and run ID."""
    return merge(entries, from_runs(runs))


def _ranking_key(value: Column, tiebreaker: str = "model_order") -> Column:
    """Build a ``min_by`` sort key that skips nulls and breaks ties by the earlier entry."""
    return F.when(value.isNotNull(), F.struct(value, tiebreaker))


def best_params(entries: DataFrame) -> DataFrame:
    """Explode ``best_params`` into one row per entry and hyperparameter.

    Uses ``inline_outer`` because ``inline`` would add a filter that parses the input twice.
    """
    params_df = entries.select(
        *ENTRY_KEY, F.inline_outer("best_params").alias("param", "value")
    )
    return params_df.dropna(subset="param")


def best_model(entries: DataFrame) -> DataFrame:
    """Return each registry's model count and lowest-RMSE model (null if none has an RMSE)."""
    sort_key = _ranking_key(F.col("rmse"))
    return entries.groupBy("registry_id").agg(
        F.count("model_order").cast("int").alias("n_models"),
        F.min_by("model", sort_key).alias("model"),
        F.min_by("rmse", sort_key).alias("rmse"),
    )


def best_per_metric(entries: DataFrame) -> DataFrame:
    """Return the best ``model`` and ``value`` per registry and metric, omitting all-null metrics."""
    best_exprs = (
        F.min_by(
            F.struct(F.lit(name).alias("metric"), "model", F.col(name).alias("value")),
            _ranking_key(F.col(name) * direction),
        )
        for name, direction in METRIC_DIRECTIONS.items()
    )
    registries = entries.groupBy("registry_id").agg(
        F.array(*best_exprs).alias("winners")
    )
    return registries.select("registry_id", F.inline(F.array_compact("winners")))


def comparison_table(entries: DataFrame) -> DataFrame:
    """Return rounded metrics, accuracy percentages and a confidence band for each entry."""
    return add_confidence_band(add_accuracy_scores(entries)).select(
        *ENTRY_KEY,
        "model_order",
        *(
            round_half_even(name, decimals).alias(name)
            for name, decimals in SHOWN_DECIMALS.items()
        ),
        "train_seconds",
        "accuracy_r2",
        "accuracy_mape",
        "confidence",
    )
