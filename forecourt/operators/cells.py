"""Route query rows (probes) to the partition (cell) of a distributed model that can score them."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.kernels.arrays import start_offsets, to_matrix
from forecourt.operators.lookup import Lookup
from forecourt.runtime import materialize, parallelism

MIN_LANE_PROBES = 2_000
MAX_LANE_PROBES = 100_000
SALT_BUCKETS_PER_TASK = 16
# An IN filter on cell IDs lets a small batch read only the cells it needs from a large saved model.
MAX_LISTED_CELLS = 1_000


def map_vector_batches(
    func: Callable[[np.ndarray], pa.Array | np.ndarray],
    vectors: Column,
    width: int,
    return_type: str,
) -> Column:
    """Apply ``func`` to a vector column, passing each Arrow batch as a matrix."""

    def on_batch(batch: pa.Array) -> pa.Array:
        result = func(to_matrix(batch, width))
        return result if isinstance(result, pa.Array) else pa.array(result)

    return F.arrow_udf(on_batch, return_type)(vectors)


def bounding_box_aggregates(width: int) -> list[Column]:
    """Return ``low`` and ``high`` aggregates for the bounding box of a group's ``features``."""
    return [
        F.expr(
            f"array({', '.join(f'{agg}(features[{i}])' for i in range(width))}) AS {name}"
        )
        for name, agg in {"low": "min", "high": "max"}.items()
    ]


def add_probe_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``_probe`` join key for results, checkpointed to stay stable across retries."""
    return materialize(rows.withColumn("_probe", F.monotonically_increasing_id()))


def _plan_salt_buckets(probe_counts: pa.Table, cores: int) -> tuple[pa.Table, int]:
    """Return each cell's salt bucket offset (``_first``) and count (``_lanes``), and a task count.

    Buckets are numbered by descending cell load, so round-robin assignment balances the tasks.
    """
    probe_counts = probe_counts.sort_by([("count", "descending")])
    counts = probe_counts["count"].to_numpy()
    bucket_size = np.clip(counts.sum() / cores, MIN_LANE_PROBES, MAX_LANE_PROBES)
    n_buckets = np.ceil(counts / bucket_size).astype(np.int64)
    # Equal-sized tasks finish together, so use a multiple of the core count to avoid idle cores.
    n_tasks = min(
        cores * math.ceil(n_buckets.sum() / (cores * SALT_BUCKETS_PER_TASK)),
        int(n_buckets.sum()),
    )
    return (
        pa.table(
            {
                "cell": probe_counts["cell"],
                "_first": start_offsets(n_buckets),
                "_lanes": n_buckets,
            }
        ),
        n_tasks,
    )


def cogroup_by_cell(
    probes_df: DataFrame,
    cells_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    probe_counts: pa.Table | None = None,
) -> DataFrame:
    """Cogroup by ``cell``, calling ``func`` with a batch of probes and all of that cell's data.

    The number and size of cells must be bounded, but the probes need not be. To handle skew, a hot
    cell's probes are salted across several buckets and its data is replicated to each bucket.
    Pass ``probe_counts``, the approximate ``count`` for every probed ``cell``, to skip counting.
    """
    spark = probes_df.sparkSession
    probe_counts = (
        probes_df.groupBy("cell").count().toArrow()
        if probe_counts is None
        else probe_counts
    )
    if not probe_counts.num_rows:
        return spark.range(0).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
    if probe_counts.num_rows <= MAX_LISTED_CELLS:
        cells_df = cells_df.where(
            f"cell IN ({', '.join(map(str, probe_counts['cell'].to_pylist()))})"
        )
    bucket_plan, n_tasks = _plan_salt_buckets(probe_counts, parallelism(spark))
    lookup = Lookup.from_arrow(spark, bucket_plan, ["cell"])

    def group_by_bucket(df: DataFrame, bucket_expr: str) -> GroupedData:
        salted_df = df.selectExpr("*", f"{bucket_expr} AS _lane").drop(
            "_first", "_lanes"
        )
        return salted_df.repartitionById(n_tasks, "_lane").groupBy("_lane")

    # An inner join would add a null check that computes every probe's cell a second time.
    probe_groups = group_by_bucket(
        lookup.join(probes_df, "left"), "int(_first + pmod(xxhash64(_probe), _lanes))"
    )
    all_buckets_expr = "explode(sequence(int(_first), int(_first + _lanes - 1)))"
    cell_groups = group_by_bucket(lookup.join(cells_df), all_buckets_expr)
    empty_result = to_arrow_schema(schema).empty_table()

    def process_bucket(probes: pa.Table, cell_data: pa.Table) -> pa.Table:
        return (
            func(probes.drop_columns("_lane"), cell_data)
            if probes.num_rows
            else empty_result
        )

    return probe_groups.cogroup(cell_groups).applyInArrow(process_bucket, schema)
