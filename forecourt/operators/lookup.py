"""Skew-resistant joins from a large DataFrame to a lookup table with one or a few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from forecourt.functions.names import quoted
from forecourt.runtime import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20
# Row limit for the quick collect. Each row must fit within an equal share of the byte limit.
PEEK_ROWS = 4_096
N_SALT_BUCKETS = 16


def _within_broadcast_limits(n_rows: int, n_bytes: int) -> bool:
    return n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate row size as 8 bytes per field plus the string length of each non-numeric field."""
    length_exprs = [
        f"nvl(octet_length(string({quoted(field.name)})), 0)"
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return F.expr(" + ".join([f"{8 * len(table.columns)}L", *length_exprs]))


def _try_quick_collect(table: DataFrame) -> pa.Table | None:
    """Collect the table in one job, or return None if it has too many rows or an oversized row.

    Oversized rows are nulled out on the executors, so their data never reaches the driver.
    """
    max_rows = min(PEEK_ROWS, MAX_BROADCAST_ROWS)
    within_size_limit = _estimate_row_bytes(table) <= MAX_BROADCAST_BYTES // PEEK_ROWS
    flagged_df = table.select(
        within_size_limit.alias("is_short"), F.struct("*").alias("row")
    )
    fields = (f"if(is_short, row.{quoted(name)}, NULL)" for name in table.columns)
    size_ok, *columns = (
        flagged_df.selectExpr("is_short", *fields).limit(max_rows + 1).toArrow().columns
    )
    if len(size_ok) > max_rows or not all(size_ok.to_pylist()):
        return None
    return pa.table(columns, table.columns).combine_chunks()


def _is_broadcastable(table: DataFrame) -> bool:
    sizes_df = table.select(_estimate_row_bytes(table).alias("size"))
    return _within_broadcast_limits(
        *sizes_df.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    )


def collect_if_small(table: DataFrame) -> pa.Table | None:
    """Collect the table to the driver if it is within the broadcast limits, else return None."""
    if (collected := _try_quick_collect(table)) is None and _is_broadcastable(table):
        return table.toArrow().combine_chunks()
    return collected


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that uses a broadcast join if small and a salted join otherwise.

    Both strategies avoid shuffling all rows of a hot key to a single task.
    """

    table: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, join_keys: Sequence[str]) -> Lookup:
        if (collected := _try_quick_collect(table)) is None:
            table = materialize(table)
            return cls(table, join_keys, _is_broadcastable(table))
        return cls(
            table.sparkSession.createDataFrame(collected, table.schema),
            join_keys,
            is_small=True,
        )

    @classmethod
    def from_arrow(
        cls, spark: SparkSession, table: pa.Table, join_keys: Sequence[str]
    ) -> Lookup:
        return cls(
            spark.createDataFrame(table),
            join_keys,
            _within_broadcast_limits(table.num_rows, table.nbytes),
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``rows``, adding its non-key columns."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(self.keys), how)
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALT_BUCKETS - 1)))
        )
        salted_df = rows.withColumn("_salt", F.spark_partition_id() % N_SALT_BUCKETS)
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")
