"""Streaming scoring of what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.plans.scoring import ScenarioScorer
from forecourt.prices import SCENARIO_TYPES
from forecourt.sources.store import current_versions, write_table
from forecourt.streaming.files import Inbox, batch_folder, start_stream


def start_scoring_stream(
    spark: SparkSession, source: Inbox, scorer: ScenarioScorer, output_dir: str
) -> StreamingQuery:
    """Start a stream that scores each scenario once, even with late or duplicate deliveries."""

    def score_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(scorer.answer(batch_df), batch_folder(output_dir, batch_id))

    deduplicated_df = source.read(spark, SCENARIO_TYPES).dropDuplicates(["scenario_id"])
    return start_stream(
        deduplicated_df, source, output_dir, "append", score_and_write_batch
    )


def read_scored_scenarios(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scored scenarios from all committed micro-batches."""
    batch_paths = current_versions(spark, batch_folder(output_dir))
    if not batch_paths:
        raise FileNotFoundError(f"No batch has been answered in {output_dir}")
    return spark.read.parquet(*batch_paths)
