"""Pack training rows into binary blocks that can be read repeatedly without conversion."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.kernels.arrays import to_binary_array, to_matrix, view_binary_records
from forecourt.runtime import materialize

NO_FOLD = -1
# Spark sizes Arrow batches by record count. At the default of 10,000, this gives 16 MB blocks.
RECORD_BYTES = 1_600
PARTS_PER_MERGE = 32
BLOCKS_SCHEMA = """block binary, width bigint, lowest double, highest double,
    folds array<struct<fold bigint, n bigint>>"""
RESULTS_SCHEMA = "key bigint, part bigint, result binary"


def row_dtype(width: int) -> np.dtype:
    """Return the packed row dtype, where ``draw`` is the key hash and ``point`` a unique row ID."""
    scalar_fields = ("label", "f8"), ("fold", "i8"), ("draw", "u8"), ("point", "i8")
    return np.dtype([("features", "f8", (width,)), *scalar_fields])


def _to_record_batch(rows: np.ndarray) -> pa.RecordBatch:
    """Pack several rows per record, storing statistics for the whole batch in the first record."""
    starts = np.arange(0, len(rows), max(RECORD_BYTES // rows.itemsize, 1))
    folds = [{"fold": fold, "n": n} for fold, n in zip(*np.unique_counts(rows["fold"]))]
    label_bounds = {"lowest": rows["label"].min(), "highest": rows["label"].max()}
    width = rows["features"].shape[1]
    stats = pa.RecordBatch.from_pylist(
        [{"width": width, **label_bounds, "folds": folds}]
    )
    padded = stats.take(pa.array(np.zeros_like(starts), mask=starts > 0))
    return padded.add_column(
        0, "block", to_binary_array(rows, np.diff(starts, append=len(rows)))
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = None
    for batch in batches:
        vectors = to_matrix(batch["features"], width)
        rows = np.empty(len(vectors), row_dtype(width := vectors.shape[1]))
        rows["features"] = vectors
        for name in rows.dtype.names[1:]:
            rows[name] = batch[name].to_numpy(zero_copy_only=False)
        if not np.isfinite(rows["label"]).all():
            raise ValueError("Labels must be finite numbers")
        yield _to_record_batch(rows)


class Blocks(NamedTuple):
    """A checkpointed table of ``block`` and ``part`` (partition ID), with summary statistics."""

    table: DataFrame
    width: int
    n_parts: int
    fold_sizes: dict[int, int]
    label_range: tuple[float, float]

    @classmethod
    def of(cls, df: DataFrame) -> Blocks:
        """Pack rows of ``key``, ``label``, ``features`` and ``fold`` without shuffling them."""
        id_cols = {"draw": F.xxhash64("key"), "point": F.monotonically_increasing_id()}
        packed_df = (
            df.withColumns(id_cols).drop("key").mapInArrow(_pack_batches, BLOCKS_SCHEMA)
        )
        blocks_df = materialize(packed_df.withColumn("part", F.spark_partition_id()))
        aggs = (
            "sum(n)",
            "min(width)",
            "max(width)",
            "max(part)",
            "min(lowest)",
            "max(highest)",
        )
        by_fold = blocks_df.drop("block").select("*", F.inline("folds")).groupBy("fold")
        if not (fold_stats := sorted(by_fold.agg(*map(F.expr, aggs)).collect())):
            raise ValueError("There are no rows to train on")
        folds, sizes, min_widths, max_widths, parts, min_labels, max_labels = zip(
            *fold_stats
        )
        if min(min_widths) != max(max_widths):
            raise ValueError("Feature vectors must be equally long")
        stats = (
            max_widths[0],
            max(parts) + 1,
            dict(zip(folds, sizes)),
            (min(min_labels), max(max_labels)),
        )
        return cls(blocks_df.select("part", "block"), *stats)

    @property
    def n_rows(self) -> int:
        return sum(self.fold_sizes.values())


def read_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the partition ID and a zero-copy row view for each run of equal ``part`` in a batch."""
    for batch in batches:
        parts = batch["part"].to_numpy()
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        for start, end in pairwise([*starts, len(parts)]):
            yield int(parts[start]), view_binary_records(
                batch["block"][start:end], row_dtype(width)
            )


def order_by_partition(results: pa.Table) -> pa.ChunkedArray:
    """Order packed results by ascending ``part``, avoiding the copy that a sort would make."""
    packed = results["result"]
    order = np.argsort(results["part"].to_numpy(), kind="stable")
    return pa.chunked_array(
        [chunk for i in order for chunk in packed.slice(i, 1).chunks]
    )


def tree_merge_results(
    results_df: DataFrame,
    n_partitions: int,
    merge_fn: Callable[[pa.ChunkedArray], np.ndarray],
) -> DataFrame:
    """Merge packed ``result`` values until each ``key`` has at most ``PARTS_PER_MERGE`` parts.

    Tree aggregation bounds the number of partial results in each merge, regardless of the total.
    """

    def merge_group(group_key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
        key, part = (value.as_py() for value in group_key)
        merged = merge_fn(order_by_partition(partials))
        return pa.table({"key": [key], "part": [part], "result": [merged.tobytes()]})

    while n_partitions > PARTS_PER_MERGE:
        grouped = results_df.groupBy("key", F.floor(F.col("part") / PARTS_PER_MERGE))
        results_df = grouped.applyInArrow(merge_group, RESULTS_SCHEMA)
        n_partitions = math.ceil(n_partitions / PARTS_PER_MERGE)
    return results_df
