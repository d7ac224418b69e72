"""Descriptive statistics for DataFrames. Null, NaN and infinite values are excluded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from forecourt.functions.categories import category
from forecourt.functions.dates import parse_date
from forecourt.functions.names import as_column, quoted
from forecourt.functions.numeric import bin_index, finite, is_finite, round_half_even
from forecourt.operators.lookup import Lookup
from forecourt.operators.ordering import (
    QUARTILES,
    approximate_quantiles,
    value_distribution,
    exact_quantiles,
    add_row_numbers,
    add_summary_positions,
    quantile_aggregates,
)
from forecourt.runtime import local_table, materialize

STATISTICS = ("n", "mean", "std", "min_value", *QUARTILES, "max_value")
HISTOGRAM_BINS = 40
WHISKER_IQR_FACTOR = 1.5
FENCE_TOLERANCE = 1e-9
TYPE_CATEGORIES = {
    IntegralType: "integer",
    FractionalType: "float",
    StringType: "text",
    (TimestampType, TimestampNTZType): "timestamp",
}


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    return df.orderBy(key).limit(n)


def dataset_snapshot(
    df: DataFrame, distinct_columns: Mapping[str, str], date: Column | str
) -> DataFrame:
    """Return a one-row summary of the table's size, date range and distinct counts.

    ``distinct_columns`` maps each output name to the column whose distinct values are counted.
    """
    parsed_date = parse_date(date)
    group_stats = df.groupBy(*distinct_columns.values()).agg(
        F.count("*").alias("_n"),
        F.min(parsed_date).alias("_first"),
        F.max(parsed_date).alias("_last"),
    )
    return group_stats.agg(
        F.zeroifnull(F.sum("_n")).alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
        ),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type category, and present and missing (null/NaN) counts."""

    def profile_field(position: int, field: StructField) -> Column:
        kinds = (
            kind
            for types, kind in TYPE_CATEGORIES.items()
            if isinstance(field.dataType, types)
        )
        kind = next(kinds, field.dataType.typeName())
        name = quoted(field.name)
        count_sql = (
            f"count(nanvl({name}, NULL))" if kind == "float" else f"count({name})"
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.expr(f"{position} AS position"),
            F.expr(f"'{kind}' AS kind"),
            F.expr(f"{count_sql} AS n_present"),
            F.expr(f"count(*) - {count_sql} AS n_missing"),
        )

    profiles = F.array(
        *(profile_field(*item) for item in enumerate(df.schema, start=1))
    )
    return df.agg(profiles.alias("entries")).select(F.inline("entries"))


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    categories_df = df.select(
        *id_columns, *(category(name).alias(name) for name in columns)
    )
    return categories_df.unpivot(
        list(id_columns), list(map(quoted, columns)), "column_name", "value"
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct categories with their ``position`` in code point order."""
    values_df = _unpivot_categories(df, columns, []).distinct()
    ranked_df = add_row_numbers(values_df, ["value"], by=["column_name"])
    return ranked_df.select("column_name", "value", F.col("position").cast("int"))


def describe_numeric(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per ``feature``.

    Exact quartiles require sorting the distinct values. Pass ``exact=False`` to approximate them.
    """
    values_df = (
        df.select(*(as_column(name).cast("double").alias(name) for name in columns))
        .unpivot([], list(map(quoted, columns)), "feature", "value")
        .filter(is_finite("value"))
    )
    if exact:
        values_df = value_distribution(values_df, "value", ["feature"])
        quartiles = quantile_aggregates()
        sum_of_squares = "if(min(value) = max(value), 0, sum(n * pow(value - mean, 2)))"
        std = f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS std"
        moments = ["sum(n) AS n", "first(mean) AS mean", std]
    else:
        quartiles = _approximate_quartiles("value")
        moments = ["count(*) AS n", "avg(value) AS mean", "stddev_samp(value) AS std"]
    min_max = ["min(value) AS min_value", "max(value) AS max_value"]
    stats_df = values_df.groupBy("feature").agg(
        *map(F.expr, moments + min_max), *quartiles
    )
    features_df = local_table(df.sparkSession, zip(columns), "feature string")
    return features_df.join(stats_df, "feature", "left").fillna({"n": 0})[
        ["feature", *STATISTICS]
    ]


def _approximate_quartiles(column: str) -> list[Column]:
    estimates = approximate_quantiles(column, list(QUARTILES.values()))
    return [estimates[i].alias(name) for i, name in enumerate(QUARTILES)]


def round_for_display(df: DataFrame, decimals: int = 3) -> DataFrame:
    """Round every double column to ``decimals`` places."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: round_half_even(name, decimals) for name in double_columns}
    )


def center_stats(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's count, mean and exact median."""
    return describe_numeric(df, [column]).select("n", "mean", "median")


def group_means(
    df: DataFrame, group: str, column: str
) -> tuple[DataFrame, float | None]:
    """Compute ``n`` and ``mean`` per non-null group, and the mean of all rows, in a single scan."""
    value = finite(column)
    aggregates = F.count(value).alias("n"), F.sum(value).alias("_sum")
    totals = materialize(df.groupBy(group).agg(*aggregates))
    overall_mean = totals.agg(F.try_divide(F.sum("_sum"), F.sum("n"))).first()[0]
    means = totals.dropna(subset=group).select(
        group, "n", F.try_divide("_sum", "n").alias("mean")
    )
    return means, overall_mean


def monthly_mean(df: DataFrame, date: Column | str, column: str) -> DataFrame:
    """Compute ``n`` and ``mean`` per month, keyed by ``month_end``. Supports streaming input."""
    return (
        df.filter(is_finite(column))
        .groupBy(F.last_day(parse_date(date)).alias("month_end"))
        .agg(F.count("*").alias("n"), F.avg(as_column(column)).alias("mean"))
        .filter(F.col("month_end").isNotNull())
    )


def histogram(df: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins over the column's range, including empty bins.

    Each bin includes its lower edge; the last also includes its upper edge. A constant column uses
    a range of width one. The result is empty if the column has no finite values.
    """
    spark = df.sparkSession
    bin_schema = "bin int, lower_edge double, upper_edge double"
    values_df = df.filter(is_finite(column)).select(
        as_column(column).cast("double").alias("value")
    )
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return local_table(spark, [], f"{bin_schema}, n bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_width = (high - low) / bins
    edges = [i * bin_width + low for i in range(bins)] + [high]
    binned = values_df.groupBy(bin_index("value", edges[1:-1]).alias("bin"))
    return (
        local_table(spark, zip(range(bins), edges, edges[1:]), bin_schema)
        .join(binned.agg(F.count("*").alias("n")), "bin", "left")
        .fillna({"n": 0})
    )


def _outlier_side(column: str, iqr_factor: float) -> Column:
    """Return 'low' or 'high' for a value outside the fences around ``q1`` and ``q3``, else null."""
    value = as_column(column)
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_factor * (q3 - q1)
    too_low = q1 - margin - value > FENCE_TOLERANCE
    too_high = value - q3 - margin > FENCE_TOLERANCE
    return F.when(too_low, "low").when(too_high, "high")


def _aggregate_box_stats(
    values_df: DataFrame, quartiles: DataFrame, group: str, iqr_factor: float
) -> DataFrame:
    is_inlier = _outlier_side("value", iqr_factor).isNull()
    inlier_value = F.when(is_inlier, F.col("value"))
    return (
        Lookup.of(quartiles, [group])
        .join(values_df)
        .groupBy(group, *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.least(F.min(inlier_value), "q1").alias("whisker_low"),
            F.greatest(F.max(inlier_value), "q3").alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
        .select(group, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers")
    )


def _rank_by_median(summary: DataFrame, group: str) -> DataFrame:
    return add_summary_positions(summary, [round_half_even("median", 9), group])


def group_median_order(df: DataFrame, group: str, column: str) -> DataFrame:
    """Rank the non-null groups by exact median in ascending order."""
    medians = exact_quantiles(
        value_distribution(df, column, [group]), [group], {"median": 0.5}
    )
    return _rank_by_median(medians, group)


def box_stats(
    df: DataFrame, group: str, column: str, iqr_factor: float = WHISKER_IQR_FACTOR
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per non-null group, ranked by median.

    Whiskers end at the most extreme values within ``iqr_factor`` interquartile ranges of the box.
    """
    values_df = value_distribution(df, column, [group])
    return _rank_by_median(
        _aggregate_box_stats(
            values_df, exact_quantiles(values_df, [group]), group, iqr_factor
        ),
        group,
    )


def approximate_box_stats(
    df: DataFrame, group: str, column: str, iqr_factor: float = WHISKER_IQR_FACTOR
) -> DataFrame:
    """Compute approximate quartiles per group and derive whiskers and outlier counts from them."""
    values_df = (
        df.dropna(subset=[group])
        .filter(is_finite(column))
        .select(
            group, as_column(column).cast("double").alias("value"), F.lit(1).alias("n")
        )
    )
    return _aggregate_box_stats(
        values_df,
        values_df.groupBy(group).agg(*_approximate_quartiles("value")),
        group,
        iqr_factor,
    )


def box_outliers(
    df: DataFrame,
    group: str,
    column: str,
    iqr_factor: float = WHISKER_IQR_FACTOR,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Return the rows outside their group's whiskers, with a ``side`` column.

    Pass precomputed ``quartiles`` to avoid recomputing them.
    """
    if quartiles is None:
        quartiles = exact_quantiles(value_distribution(df, column, [group]), [group])
    return (
        Lookup.of(quartiles.select(group, "q1", "q3"), [group])
        .join(df.filter(is_finite(column)))
        .select(
            *map(quoted, df.columns), _outlier_side(column, iqr_factor).alias("side")
        )
        .filter(F.col("side").isNotNull())
    )


def correlation(a: str, b: str) -> Column:
    """Return a Pearson's r aggregate over non-null pairs; null if either column is constant."""
    a, b = quoted(a), quoted(b)
    has_variance = "min(nvl2({1}, {0}, NULL)) < max(nvl2({1}, {0}, NULL))".format
    corr = f"try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b})) * sqrt(regr_syy({a}, {b})))"
    is_defined = f"{has_variance(a, b)} AND {has_variance(b, a)} AND abs({corr}) < 2"
    return F.expr(f"if({is_defined}, least(greatest({corr}, -1), 1), NULL)")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the strict lower triangle of the correlation matrix, using pairwise finite values."""
    pairs = [(pair_id, b, a) for pair_id, (a, b) in enumerate(combinations(columns, 2))]
    pair_schema = "column_a string, column_b string"
    if not pairs:
        return local_table(
            df.sparkSession, [], f"{pair_schema}, n bigint, correlation double"
        )
    stack_args = ", ".join(
        f"{pair_id}, {quoted(a)}, {quoted(b)}" for pair_id, a, b in pairs
    )
    correlations_df = (
        df.select(*(as_column(name).cast("double").alias(name) for name in columns))
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .filter(is_finite("a") & is_finite("b"))
        .groupBy("pair")
        .agg(F.count("*").alias("n"), correlation("a", "b").alias("correlation"))
    )
    pairs_df = local_table(df.sparkSession, pairs, f"pair int, {pair_schema}")
    return pairs_df.join(correlations_df, "pair", "left").fillna({"n": 0}).drop("pair")


def category_variance_share(
    df: DataFrame, category_columns: Sequence[str], column: str
) -> DataFrame:
    """Compute the share of ``column``'s variance explained by each category column (eta squared)."""
    group_stats = materialize(
        _unpivot_categories(df.filter(is_finite(column)), category_columns, [column])
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("size"),
            F.avg(column).alias("mean"),
            F.var_pop(column).alias("variance"),
            F.min(column).alias("low"),
            F.max(column).alias("high"),
        )
    )
    size = F.col("size")
    overall_mean = group_stats.agg(
        F.try_divide(F.sum(size * F.col("mean")), F.sum(size))
    ).first()[0]
    ss_between = F.sum(size * (F.col("mean") - F.lit(overall_mean)) ** 2)
    share = F.try_divide(ss_between, ss_between + F.sum(size * F.col("variance")))
    shares_df = group_stats.groupBy("column_name").agg(
        F.sum(size).alias("n"),
        F.count("*").alias("n_groups"),
        F.when(F.min("low") < F.max("high"), share).alias("variance_share"),
    )
    names_df = local_table(df.sparkSession, zip(category_columns), "column_name string")
    return names_df.join(shares_df, "column_name", "left").fillna(
        {"n": 0, "n_groups": 0}
    )
