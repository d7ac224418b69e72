"""Schema validation, row-level data quality checks and related filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from forecourt.functions.categories import level_rank
from forecourt.functions.names import as_column, quoted
from forecourt.operators.lookup import Lookup

Checks = Mapping[str, Column]
Levels = Mapping[str, Sequence[str]]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"Missing required columns: {', '.join(self.missing)}")


class ValidationResult(NamedTuple):
    """Rows that passed all checks, and failed rows with a ``problems`` column."""

    passed: DataFrame
    failed: DataFrame


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = set(columns) - set(df.columns)
    if missing:
        raise MissingColumnsError(missing)


def select_required(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Select the required columns and cast them to ``dtypes``. Failed casts become null."""
    require_columns(df, dtypes)
    return df.select(
        *(as_column(name).try_cast(dtypes[name]).alias(name) for name in dtypes)
    )


def numeric_column_names(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def select_numeric_columns(df: DataFrame) -> DataFrame:
    return df.select(*map(quoted, numeric_column_names(df)))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that are null or NaN in any of the columns."""
    return df.dropna(subset=list(map(quoted, columns)))


def segment_filter(df: DataFrame, column: str, value: Any) -> DataFrame:
    return df.filter(as_column(column) == value)


def problems(checks: Checks) -> Column:
    """Return the comma-separated names of failed (false or null) checks; empty if all pass."""
    failed_checks = (
        F.when(condition, None).otherwise(name) for name, condition in checks.items()
    )
    return F.concat_ws(",", *failed_checks)


def validate_rows(df: DataFrame, checks: Checks) -> ValidationResult:
    """Split rows into passed and failed. The filter for passing rows allows predicate pushdown."""
    is_valid = F.lit(True)
    for condition in checks.values():
        is_valid &= condition
    failed_df = df.filter(~is_valid.eqNullSafe(True)).withColumn(
        "problems", problems(checks)
    )
    return ValidationResult(df.filter(is_valid), failed_df)


def unpivot_levels(
    df: DataFrame, levels: Levels, id_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``column_name``, ``level`` and declared ``position``."""
    level_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            as_column(name).alias("level"),
            (level_rank(name, declared_levels) + 1).alias("position"),
        )
        for name, declared_levels in levels.items()
    )
    return df.select(*id_columns, F.inline(F.array(*level_structs)))


def count_invalid_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Count occurrences of each value, including null, not in its column's declared levels."""
    return (
        unpivot_levels(df, levels)
        .filter(F.col("position").isNull())
        .groupBy("column_name", F.col("level").alias("value"))
        .agg(F.count("*").alias("n"))
    )


def present_levels(df: DataFrame, levels: Levels, by: Sequence[str] = ()) -> DataFrame:
    """Return the declared levels present in each non-null group, with their declared position."""
    return unpivot_levels(df, levels, by).dropna(subset=[*by, "position"]).distinct()


def flag_unseen(df: DataFrame, history_df: DataFrame, column: str) -> DataFrame:
    """Add ``unseen_<column>``: true where the value is null or not found in ``history_df``."""
    flag_column = f"unseen_{column}"
    seen_df = history_df.select(column).distinct().withColumn(flag_column, F.lit(False))
    return Lookup.of(seen_df, [column]).join(df, "left").fillna({flag_column: True})
