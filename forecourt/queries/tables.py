"""Readers for Parquet tables stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price history, with one row per report."""
    return table(spark, data_dir, "observations")
