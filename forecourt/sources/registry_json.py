"""Parse and serialise model registry documents, held as ``registry_id`` and JSON ``content``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import strict_json as json
from forecourt.functions.dates import utc_seconds_text
from forecourt.runtime import local_table
from forecourt.sources.store import exists

# Document schema: top-level fields, per-model entry fields and the JSON key for each metric.
HEADER_FIELDS = ("best_model", "feature_names")
DOCUMENT_FIELDS = ("generated_at", "models", *HEADER_FIELDS)
ENTRY_FIELDS = (
    "metrics",
    "best_params",
    "train_seconds",
    "trained_at",
    "subsample_info",
)
METRIC_KEYS = {"mae": "MAE", "mse": "MSE", "rmse": "RMSE", "r2": "R2", "mape": "MAPE"}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per JSON file under ``path``, keyed by file path.

    Return an empty DataFrame if ``path`` does not exist.
    """
    if not exists(spark, path):
        return local_table(spark, [], "registry_id string, content string")
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr("_metadata.file_path AS registry_id", "value AS content")


def _setting_as_string(member: Column) -> Column:
    """Normalise a hyperparameter value to a string so that typed and string JSON values match."""
    literal = json.as_literal(member["value"])
    normalized = F.when(literal.isin("true", "false"), F.initcap(literal)).otherwise(
        literal
    )
    string_value = F.coalesce(json.as_text(member["value"]), normalized)
    return F.struct(member["name"].alias("name"), string_value.alias("value"))


def read_with_headers(documents_df: DataFrame) -> DataFrame:
    """Return one row per entry, with its document's ``best_model`` and ``feature_names``.

    A document that is malformed or has no entries yields one row with null entry fields. A field
    that is missing or has the wrong JSON type is null and does not affect the rest of its entry.
    """
    root = F.col("top")
    entry = F.col("entry")
    metrics = F.col("metrics")
    return (
        documents_df.withColumn(
            "top",
            json.extract_fields(json.parse_json(F.col("content")), DOCUMENT_FIELDS),
        )
        .select(
            "registry_id",
            json.as_text(
                json.extract_fields(root["best_model"], ["name"])["name"]
            ).alias("best_model"),
            F.transform(json.parse_array(root["feature_names"]), json.as_text).alias(
                "feature_names"
            ),
            json.members(root["models"]).alias("members"),
        )
        .select(
            "registry_id",
            *HEADER_FIELDS,
            F.posexplode_outer("members").alias("place", "member"),
        )
        .withColumn("entry", json.extract_fields(F.col("member.value"), ENTRY_FIELDS))
        .withColumn(
            "metrics", json.extract_fields(entry["metrics"], list(METRIC_KEYS.values()))
        )
        .select(
            "registry_id",
            *HEADER_FIELDS,
            F.col("member.name").alias("model"),
            (F.col("place") + 1).alias("model_order"),
            *(
                json.as_number(metrics[key]).alias(name)
                for name, key in METRIC_KEYS.items()
            ),
            json.as_number(entry["train_seconds"]).alias("train_seconds"),
            json.as_text(entry["trained_at"]).alias("trained_at"),
            json.as_text(entry["subsample_info"]).alias("subsample_info"),
            F.transform(json.members(entry["best_params"]), _setting_as_string).alias(
                "best_params"
            ),
        )
    )


def read_entries(documents_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per registry and model.

    If ``keep_empty`` is set, an empty registry yields one row with null entry fields.
    """
    entries_df = read_with_headers(documents_df).drop(*HEADER_FIELDS)
    return (
        entries_df
        if keep_empty
        else entries_df.filter(F.col("model_order").isNotNull())
    )


def to_documents(entries_df: DataFrame, feature_names: Column) -> DataFrame:
    """Serialise ranked entries into one JSON document per registry.

    ``feature_names`` may be an aggregate expression.
    """
    metrics = F.struct(*(F.col(name).alias(key) for name, key in METRIC_KEYS.items()))
    best_params = F.map_from_entries("best_params")
    entry = F.struct(
        metrics.alias("metrics"), best_params.alias("best_params"), *ENTRY_FIELDS[2:]
    )
    best_model = F.expr("named_struct('name', model, 'by', 'RMSE', 'RMSE', rmse)")
    registries_df = entries_df.groupBy("registry_id").agg(
        F.collect_list(F.struct("model_order", "model", entry.alias("entry"))).alias(
            "listed"
        ),
        F.max(F.when(F.col("is_best"), best_model)).alias("best_model"),
        F.coalesce(feature_names, F.array())
        .cast("array<string>")
        .alias("feature_names"),
    )
    sorted_entries = F.array_sort(
        "listed", lambda a, b: a["model_order"] - b["model_order"]
    )
    document = F.struct(
        utc_seconds_text(F.current_timestamp()).alias("generated_at"),
        F.map_from_arrays(sorted_entries["model"], sorted_entries["entry"]).alias(
            "models"
        ),
        *HEADER_FIELDS,
    )
    content = F.to_json(document, {"ignoreNullFields": "false", "pretty": "true"})
    return registries_df.select("registry_id", content.alias("content"))
