"""Dataset overview report: size, statistics, price histogram, monthly trend and regional spread."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import profiling
from forecourt.operators.encoding import has_calendar_columns
from forecourt.operators.features import FeatureSpec
from forecourt.operators.validation import numeric_column_names, require_columns
from forecourt.plans.ingest import load_prices
from forecourt.prices import KEY, PRICE, PRICE_FEATURES
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.store import is_written, write_table

OVERVIEW_TABLES = (
    "snapshot",
    "describe",
    "histogram",
    "trend",
    "region",
    "outliers",
    "report",
)


def price_snapshot(reports: DataFrame, date: Column | str = "date") -> DataFrame:
    distinct_columns = {"n_countries": "country", "n_regions": "region"}
    return profiling.dataset_snapshot(reports, distinct_columns, date)


def price_trend(reports: DataFrame, date: Column | str = "date") -> DataFrame:
    """Compute the mean price per month. Supports streaming input."""
    return profiling.monthly_mean(reports, date, PRICE).withColumnRenamed(
        "mean", "mean_price"
    )


def _to_long_format(
    table: DataFrame, section: str, item: Column, statistics: Sequence[str]
) -> DataFrame:
    wide_df = table.select(
        F.lit(section).alias("section"),
        item.cast("string").alias("item"),
        *(F.expr(f"double({name}) AS {name}") for name in statistics),
    )
    return wide_df.unpivot(["section", "item"], list(statistics), "statistic", "value")


def write_overview(
    reports: DataFrame, output_dir: str, spec: FeatureSpec = PRICE_FEATURES
) -> DataFrame:
    """Write each section as a separate table and return their unrounded union in long format."""
    require_columns(reports, [*spec.time_columns(reports), "country", "region", PRICE])
    # The sections parse dates themselves, so pass the raw column unless it needs special handling.
    date = (
        spec.day(reports)
        if spec.date_format or has_calendar_columns(reports)
        else spec.date
    )

    def write_section(
        name: str, table: DataFrame, item: Column, *statistics: str
    ) -> DataFrame:
        return _to_long_format(
            write_table(table, f"{output_dir}/{name}"), name, item, statistics
        )

    def write_snapshot() -> DataFrame:
        count_columns = "n_rows", "n_countries", "n_regions"
        return write_section(
            "snapshot", price_snapshot(reports, date), F.lit("all"), *count_columns
        )

    def write_summary_stats() -> DataFrame:
        table = materialize(
            profiling.describe_numeric(reports, numeric_column_names(reports, [KEY]))
        )
        write_table(profiling.round_for_display(table), f"{output_dir}/describe")
        return _to_long_format(
            table, "describe", F.col("feature"), profiling.STATISTICS
        )

    def write_histogram() -> DataFrame:
        table = profiling.histogram(reports, PRICE)
        return write_section(
            "histogram", table, F.col("bin"), "lower_edge", "upper_edge", "n"
        )

    def write_trend() -> DataFrame:
        return write_section(
            "trend", price_trend(reports, date), F.col("month_end"), "mean_price"
        )

    def write_region_stats() -> DataFrame:
        box_stats = write_table(
            profiling.box_stats(reports, "region", PRICE), f"{output_dir}/region"
        )
        outliers = profiling.box_outliers(reports, "region", PRICE, quartiles=box_stats)
        write_table(outliers, f"{output_dir}/outliers")
        return _to_long_format(
            box_stats, "region", F.col("region"), box_stats.drop("region", "n").columns
        )

    sections = run_concurrently(
        reports.sparkSession,
        [
            write_snapshot,
            write_summary_stats,
            write_histogram,
            write_trend,
            write_region_stats,
        ],
    )
    return write_table(reduce(DataFrame.union, sections), f"{output_dir}/report")


def overview_is_written(spark: SparkSession, output_dir: str) -> bool:
    return all(is_written(spark, f"{output_dir}/{table}") for table in OVERVIEW_TABLES)


def build_dataset_overview(
    spark: SparkSession,
    source: str,
    output_dir: str,
    spec: FeatureSpec = PRICE_FEATURES,
) -> DataFrame:
    """Build the report in ``output_dir`` from the Parquet table or CSV files at ``source``."""
    return write_overview(
        load_prices(spark, source, f"{output_dir}/upload", spec), output_dir, spec
    )
