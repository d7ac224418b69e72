"""Streaming aggregations that maintain small summary tables over all data received so far.

There is deliberately no watermark, so late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.metrics import regression_metrics, filter_valid_predictions
from forecourt.plans.overview import price_trend
from forecourt.prices import KEY, PREDICTION_TYPES, PRICE, REPORT_TYPES
from forecourt.sources.store import read_table, write_table
from forecourt.streaming.files import Inbox, start_stream


def _start_summary_stream(
    summary_df: DataFrame, source: Inbox, output_dir: str
) -> StreamingQuery:
    def overwrite_summary(batch_df: DataFrame, _batch_id: int) -> None:
        write_table(batch_df, f"{output_dir}/current")

    return start_stream(summary_df, source, output_dir, "complete", overwrite_summary)


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the trend or metrics table as of the last committed micro-batch."""
    return read_table(spark, f"{output_dir}/current")


def start_trend_stream(
    spark: SparkSession, source: Inbox, output_dir: str
) -> StreamingQuery:
    """Start a stream that maintains the monthly mean price. The state is one row per month."""
    reports_df = source.read(
        spark, {name: REPORT_TYPES[name] for name in ("date", PRICE)}
    )
    return _start_summary_stream(price_trend(reports_df), source, output_dir)


def start_metrics_stream(
    spark: SparkSession, source: Inbox, output_dir: str
) -> StreamingQuery:
    """Start a stream that updates each model's regression metrics as predictions are logged.

    The state retains every key seen, so duplicates are dropped however late they arrive.
    """
    predictions_df = filter_valid_predictions(source.read(spark, PREDICTION_TYPES), KEY)
    return _start_summary_stream(regression_metrics(predictions_df), source, output_dir)
