"""SparkSession configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from forecourt.runtime import is_local, parallelism

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training reuses a few hundred small plans, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries retain state for every key, so store it on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by ``settings``.

    The library also works with any other SparkSession.
    """
    builder = SparkSession.builder.appName("forecourt").config(
        map={**DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Streaming uses one state store per shuffle partition; the default 200 overloads one machine.
    if (
        is_local(spark.sparkContext.master)
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS, parallelism(spark))
    return spark
