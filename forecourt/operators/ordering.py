"""Exact ranks and quantiles for groups of any size.

A window partitioned by group, like Spark's exact ``percentile``, processes each group in a single
task. This module range-partitions and sorts the rows instead, then applies per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.names import as_column, quoted
from forecourt.functions.numeric import is_finite
from forecourt.operators.lookup import Lookup, collect_if_small
from forecourt.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Approximate quantiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort, then add the partition ID ``_slice`` and a per-partition consecutive ID ``_place``."""
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(id_cols))


def _with_partition_offsets(stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert ``_size`` per partition and group to an ``_earlier`` offset and a group ``total``."""
    window = Window.partitionBy(*by)
    offset = F.sum("_size").over(window.orderBy("_slice")) - F.col("_size")
    offset_cols = {"_earlier": offset, "total": F.sum("_size").over(window)}
    return stats_df.withColumns(offset_cols).drop("_size")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's one-based ``position`` within its group and the group's ``total`` row count.

    The ``by`` columns must not be null.
    """
    sorted_df = _range_partition_and_sort(df, [*by, *order_by])
    keys = ["_slice", *by]
    stats_df = sorted_df.groupBy(*keys).agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    return (
        Lookup.of(_with_partition_offsets(stats_df, by), keys)
        .join(sorted_df)
        .withColumn("position", F.expr("_earlier + _place - _first + 1"))
        .drop("_slice", "_place", "_first", "_earlier")
    )


def add_summary_positions(
    summary_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Insert a one-based ``position`` after the first column. Optimised for small DataFrames."""
    if (collected := collect_if_small(summary_df.orderBy(*order_by))) is None:
        numbered_df = add_row_numbers(summary_df, order_by)
    else:
        positions = pa.array(range(1, collected.num_rows + 1), pa.int64())
        numbered_df = summary_df.sparkSession.createDataFrame(
            collected.append_column("position", positions)
        )
    first_col, *other_cols = map(quoted, summary_df.columns)
    return numbered_df.select(first_col, F.col("position").cast("int"), *other_cols)


def value_distribution(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return a frequency table with one row per non-null group and distinct finite ``value``.

    ``n`` is the value's count and ``below`` counts the group's rows with a smaller value. Each
    row also includes its group's ``total`` count and ``mean``.
    """
    counts_df = (
        df.dropna(subset=list(by))
        .filter(is_finite(column))
        .groupBy(*by, as_column(column).cast("double").alias("value"))
        .agg(F.count("*").alias("n"))
    )
    sorted_df = _range_partition_and_sort(counts_df, [*by, "value"])
    keys = ["_slice", *by]
    stats_df = sorted_df.groupBy(*keys).agg(
        F.expr("sum(n) AS _size"), F.expr("sum(n * value) AS _sum")
    )
    mean = F.sum("_sum").over(Window.partitionBy(*by)) / F.col("total")
    running_count = F.sum("n").over(Window.partitionBy(*keys).orderBy("value"))
    return (
        Lookup.of(_with_partition_offsets(stats_df, by).withColumn("mean", mean), keys)
        .join(sorted_df)
        .withColumn("below", F.col("_earlier") + running_count - F.col("n"))
        .drop("_slice", "_place", "_sum", "_earlier")
    )


def quantile_aggregates(probabilities: Mapping[str, float] = QUARTILES) -> list[Column]:
    """Build quantile aggregates over the output of ``value_distribution``.

    Each quantile is linearly interpolated at rank ``probability * (total - 1)``.
    """

    def build_quantile_expr(name: str, probability: float) -> Column:
        rank = f"{probability!r}D * (total - 1)"
        low, high = (
            f"max(if({round_fn}({rank}) BETWEEN below AND below + n - 1, value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(f"{low} + ({high} - {low}) * max({rank} - floor({rank}))").alias(
            name
        )

    return [
        build_quantile_expr(name, probability)
        for name, probability in probabilities.items()
    ]


def exact_quantiles(
    distribution_df: DataFrame,
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the named quantiles per group from the output of ``value_distribution``."""
    return distribution_df.groupBy(*by).agg(*quantile_aggregates(probabilities))


def approximate_quantiles(
    column: Column | str, probabilities: Sequence[float]
) -> Column:
    """Build an aggregate that estimates quantiles in one pass with bounded memory."""
    probability_array = F.expr(
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )
    return F.percentile_approx(
        as_column(column), probability_array, PERCENTILE_ACCURACY
    )
