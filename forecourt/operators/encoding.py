"""Feature encoders that are fitted on one DataFrame and applied to others without refitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.categories import category, level_rank
from forecourt.functions.dates import parse_date
from forecourt.functions.names import as_column, quoted
from forecourt.functions.numeric import finite
from forecourt.operators.lookup import Lookup, collect_if_small
from forecourt.operators.ordering import add_row_numbers
from forecourt.operators.validation import (
    Levels,
    ValidationResult,
    count_invalid_levels,
    require_columns,
    validate_rows,
)

CALENDAR = ("year", "month")
FEATURE_NAMES = "feature_names"
MAX_ONE_HOT_VALUES = 2_000
MAX_VALUES_NAMED_IN_ERROR = 20


def has_calendar_columns(df: DataFrame) -> bool:
    return set(CALENDAR) <= set(df.columns)


def add_date_parts(
    df: DataFrame, date_col: str = "date", date_format: str | None = None
) -> DataFrame:
    """Derive ``year`` and ``month`` from the date column, unless both already exist."""
    if has_calendar_columns(df):
        return df
    require_columns(df, [date_col])
    parsed_date = parse_date(date_col, date_format)
    return df.withColumns({"year": F.year(parsed_date), "month": F.month(parsed_date)})


def ordinal_encode(
    df: DataFrame, levels: Levels, strict: bool = False
) -> ValidationResult:
    """Encode declared levels as zero-based ranks, returning rows with unknown levels separately.

    If ``strict`` is set, raise ``ValueError`` on unknown levels instead.
    """
    if strict:
        invalid_df = count_invalid_levels(df, levels).orderBy(
            F.desc("n"), "column_name", "value"
        )
        examples = [
            f"{name}={value!r}"
            for name, value, _ in invalid_df.take(MAX_VALUES_NAMED_IN_ERROR)
        ]
        if examples:
            raise ValueError(
                f"Unknown levels, most frequent first: {', '.join(examples)}"
            )
    valid_df, invalid_df = validate_rows(
        df, {name: as_column(name).isin(*levels[name]) for name in levels}
    )
    ranks = {
        name: level_rank(name, column_levels) for name, column_levels in levels.items()
    }
    return ValidationResult(valid_df.withColumns(ranks), invalid_df)


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder. The first sorted category and unseen categories encode as all zeros."""

    column: str
    vocabulary: Sequence[str]

    @classmethod
    def of(cls, column: str, categories: Sequence[str]) -> OneHot:
        if len(categories) > MAX_ONE_HOT_VALUES:
            raise ValueError(
                f"{column} has over {MAX_ONE_HOT_VALUES} values; use label codes"
            )
        return cls(column, sorted(categories))

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> OneHot:
        category_rows = (
            df.select(category(column)).distinct().take(MAX_ONE_HOT_VALUES + 1)
        )
        return cls.of(column, [value for (value,) in category_rows])

    @property
    def names(self) -> list[str]:
        return [f"{self.column}_{value}" for value in self.vocabulary[1:]]

    def flags(self) -> list[Column]:
        category_col = category(self.column)
        return [(category_col == value).cast("int") for value in self.vocabulary[1:]]

    def hot_feature(self) -> Column:
        """Return the name of the active indicator, or null if all are zero."""
        category_col = category(self.column)
        return F.when(
            category_col.isin(*self.vocabulary[1:]),
            F.concat(F.lit(f"{self.column}_"), category_col),
        )


@dataclass(frozen=True)
class LabelCodes:
    """Label encoder that assigns zero-based codes in Unicode code point order.

    The mapping is stored as a lookup table to support high-cardinality columns.
    """

    column: str
    codes: Lookup
    size: int

    @classmethod
    def of(
        cls, spark: SparkSession, column: str, categories: Sequence[str]
    ) -> LabelCodes:
        vocabulary = pa.array(sorted(categories), pa.string())
        mapping = pa.table(
            {
                "_category": vocabulary,
                "_code": np.arange(len(vocabulary), dtype=np.int32),
            }
        )
        return cls(
            column, Lookup.from_arrow(spark, mapping, ["_category"]), len(vocabulary)
        )

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> LabelCodes:
        categories_df = df.select(category(column).alias("_category")).distinct()
        if (collected := collect_if_small(categories_df)) is not None:
            return cls.of(df.sparkSession, column, collected["_category"].to_pylist())
        ranked_df = add_row_numbers(categories_df, ["_category"])
        mapping_df = ranked_df.selectExpr("_category", "int(position - 1) AS _code")
        return cls(
            column,
            Lookup(mapping_df, ["_category"], is_small=False),
            mapping_df.count(),
        )

    @property
    def fallback(self) -> int:
        """The median code, used for unseen categories."""
        return max(self.size - 1, 0) // 2

    def apply(self, df: DataFrame, code_col: str, unseen_col: str) -> DataFrame:
        """Add the label code as ``code_col`` and an unseen-category flag as ``unseen_col``."""
        joined_df = self.codes.join(
            df.withColumn("_category", category(self.column)), "left"
        )
        output_cols = {
            code_col: F.coalesce("_code", F.lit(self.fallback)),
            unseen_col: F.isnull("_code"),
        }
        return joined_df.withColumns(output_cols).drop("_category", "_code")


@dataclass(frozen=True)
class TargetMeans:
    """Mean target encoder that falls back to the global mean for unseen categories."""

    column: str
    means: Lookup
    overall: float

    @classmethod
    def fit(cls, df: DataFrame, column: str, label_col: str) -> TargetMeans:
        grouped = df.groupBy(category(column).alias("_category"))
        totals_df = grouped.agg(
            F.sum(label_col).alias("_sum"), F.count(label_col).alias("_n")
        )
        lookup = Lookup.of(totals_df, ["_category"])
        return cls(
            column, lookup, lookup.table.agg(F.sum("_sum") / F.sum("_n")).first()[0]
        )

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        joined_df = self.means.join(
            df.withColumn("_category", category(self.column)), "left"
        )
        target_mean = F.coalesce(F.try_divide("_sum", "_n"), F.lit(self.overall))
        return joined_df.withColumn(output_col, target_mean).drop(
            "_category", "_sum", "_n"
        )


class ScalingParams(NamedTuple):
    """Mean and population standard deviation for scaling. Constant columns use a deviation of 1."""

    mean: float | None
    deviation: float | None

    @staticmethod
    def aggregate(column: str) -> Column:
        """Build an aggregate that computes ``mean`` and ``deviation`` over finite values."""
        finite_sql = f"if(abs({quoted(column)}) < double('Infinity'), double({quoted(column)}), NULL)"
        return F.expr(
            f"""if(
            min({finite_sql}) = max({finite_sql}),
            named_struct('mean', min({finite_sql}), 'deviation', 1D),
            named_struct('mean', avg({finite_sql}), 'deviation', stddev_pop({finite_sql})))"""
        )

    def apply(self, column: Column | str) -> Column:
        return (finite(column) - F.lit(self.mean).cast("double")) / F.lit(
            self.deviation
        )


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalingParams]:
    stats = df.agg(*map(ScalingParams.aggregate, columns)).first()
    return {name: ScalingParams(*fields) for name, fields in zip(columns, stats)}


def assemble_features(
    features: Mapping[str, Column], output_col: str = "features"
) -> Column:
    """Assemble features in order into an ``array<double>``, storing their names in its metadata."""
    vector = F.array(*features.values()).cast("array<double>")
    return vector.alias(output_col, metadata={FEATURE_NAMES: list(features)})


def feature_names(df: DataFrame, column: str = "features") -> list[str]:
    """Return the feature names that ``assemble_features`` stored in the column metadata."""
    return list(df.schema[column].metadata[FEATURE_NAMES])


def replace_feature(vector: Column | str, index: int, value: Column) -> Column:
    """Return the vector with the element at zero-based ``index`` replaced by ``value``."""
    vector = as_column(vector)
    tail = F.slice(vector, index + 2, F.size(vector))
    return F.concat(F.slice(vector, 1, index), F.array(value), tail)


def apply_feature_weights(vector: Column | str, weights: Mapping[int, float]) -> Column:
    """Multiply the features at the given indices by weights to scale their effect on distances."""
    weighted = vector = as_column(vector)
    for index, weight in weights.items():
        weighted = replace_feature(weighted, index, vector[index] * float(weight))
    return weighted
