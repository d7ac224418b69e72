"""Group aggregations for skewed data, where one key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.runtime import materialize

# One salt value per bit of the bigint salt bitmask.
N_SALT_BUCKETS = 64


def with_row_id(rows: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row ID to distinguish duplicate rows, and checkpoint the result."""
    return materialize(rows.withColumn(id_col, F.monotonically_increasing_id()))


class SaltedGroups:
    """A skew-tolerant alternative to window aggregates: aggregate by key, then join back.

    A window sends each group to a single task. Here groups are partially aggregated before the
    shuffle, and the join is salted by a hash of ``salt_by``. The summary records which salts each
    group uses, so only large groups incur much replication. Adaptive query execution can split a
    salted partition further.

    The input is read twice and must be deterministic. Keys must not be null; wrap a nullable
    column in a struct to use it as a key.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], salt_by: str):
        self.keys = list(keys)
        self.rows = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(salt_by), N_SALT_BUCKETS).cast("int")
        )

    def summary(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per group.

        Callers may filter the result or add columns, but must keep ``_salts`` for ``attach``.
        """
        salt_bitmask = F.expr("bit_or(shiftleft(1L, _salt)) AS _salts")
        return self.rows.groupBy(*self.keys).agg(*aggregates, salt_bitmask)

    def attach(self, summary_df: DataFrame) -> DataFrame:
        """Join the summary's columns onto the input rows, dropping groups not in the summary."""
        used_salts = F.expr(
            f"filter(sequence(0, {N_SALT_BUCKETS - 1}), salt -> getbit(_salts, salt) = 1)"
        )
        replicated_df = summary_df.withColumn("_salt", F.explode(used_salts)).drop(
            "_salts"
        )
        return self.rows.join(replicated_df.hint("merge"), [*self.keys, "_salt"]).drop(
            "_salt"
        )

    def with_aggregates(self, *aggregates: Column) -> DataFrame:
        return self.attach(self.summary(*aggregates))


def with_exclusive_prefix_sums(
    rows: DataFrame,
    sum_cols: Mapping[str, str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals per group that exclude the current row.

    ``sum_cols`` maps each output column to the input column to sum. Rows are range-partitioned
    and each partition is summed independently. Only a partition's first group can start in an
    earlier partition, so the offsets have at most one row per partition and are broadcast.
    """
    partition_cols = {
        "_slice": F.spark_partition_id(),
        "_group": F.struct(F.lit(0), *by),
    }
    partitioned_df = materialize(
        rows.repartitionByRange(*by, *order_by).withColumns(partition_cols)
    )
    frame_bounds = Window.unboundedPreceding, -1
    offset_window = (
        Window.partitionBy("_group").orderBy("_slice").rowsBetween(*frame_bounds)
    )
    local_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(*frame_bounds)
    )

    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(*(F.sum(column).alias(name) for name, column in sum_cols.items()))
        .select(
            *partition_cols,
            *(F.sum(name).over(offset_window).alias(name) for name in sum_cols),
        )
        .dropna(how="all", subset=list(sum_cols))
    )
    prefix_sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(column).over(local_window))
        for name, column in sum_cols.items()
    }
    return (
        partitioned_df.join(F.broadcast(offsets_df), list(partition_cols), "left")
        .withColumns(prefix_sums)
        .drop(*partition_cols)
    )
