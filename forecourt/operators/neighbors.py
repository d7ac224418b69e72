"""Exact k-nearest-neighbour join that avoids a cross join.

Candidates are partitioned into cells of feature space. Each query first searches its closest
cell, where the distance to its k-th neighbour sets the search radius. Other cells are searched
only if their bounding box is within that radius, so most queries need just one cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.functions.names import as_column, quoted
from forecourt.kernels.arrays import descend, distinct_rows, to_list_array, to_matrix
from forecourt.kernels.boxes import (
    DISTANCE_SCALE,
    KDTree,
    closest_leaf,
    find_leaves_within_radius,
    find_k_nearest,
    build_kd_tree,
)
from forecourt.operators.cells import (
    bounding_box_aggregates,
    cogroup_by_cell,
    add_probe_ids,
    map_vector_batches,
)
from forecourt.operators.lookup import Lookup
from forecourt.operators.sampling import sample_vectors
from forecourt.runtime import materialize

METRICS = ("euclidean", "manhattan")
# Target ranges for cell size and cell count. Cells above MAX_CELL_POINTS are split again.
CELL_POINTS = (1_000, 32_000)
CELL_COUNT_RANGE = (16, 50_000)
MAX_CELL_POINTS = 1_000_000
SAMPLES_PER_CELL = 100
MAX_SAMPLED = 250_000
# Approximate search only probes other cells within this fraction of the search radius.
APPROXIMATE_RADIUS_FACTOR = 0.5


def _limit_duplicate_vectors(
    candidates: DataFrame, k: int, fold: str | None
) -> DataFrame:
    """Keep the first ``k`` rows per vector and fold, as later duplicates can never be neighbours.

    Spark also applies this limit before the shuffle, so heavily duplicated vectors cause no skew.
    """
    dedup_keys = ["_hash", "features", *([fold] if fold else [])]
    window = Window.partitionBy(*dedup_keys).orderBy(
        *candidates.drop(*dedup_keys).columns
    )
    return (
        candidates.withColumn("_hash", F.xxhash64("features"))
        .withColumn("_copy", F.row_number().over(window))
        .where(F.col("_copy") <= k)
        .drop("_hash", "_copy")
    )


def _with_cell(points: DataFrame, boxes: KDTree) -> DataFrame:
    assign_cell = partial(descend, boxes.axis, boxes.cut, boxes.left)
    return points.withColumn(
        "cell",
        map_vector_batches(assign_cell, F.col("features"), boxes.width, "bigint"),
    )


def _cell_size(n_points: int) -> float:
    target_size = np.clip(n_points / CELL_COUNT_RANGE[0], *CELL_POINTS)
    return min(max(target_size, n_points / CELL_COUNT_RANGE[1]), MAX_CELL_POINTS / 2)


def _sample_size(n_cells: float | np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(n_cells) * SAMPLES_PER_CELL, MAX_SAMPLED).astype(np.int64)


def _build_cells(sample: np.ndarray, n_cells: float) -> KDTree:
    """Build a k-d tree of about ``n_cells`` equal-sized cells, or fewer if the sample is small."""
    min_leaf_size = min(SAMPLES_PER_CELL // 4, len(sample) // 2)
    return build_kd_tree(sample, max(int(len(sample) / n_cells), min_leaf_size))[0]


def _split_oversized_cells(
    boxes: KDTree, points: DataFrame, sizes: np.ndarray, cell_size: float, seed: int
) -> KDTree:
    """Split each cell whose ``sizes`` entry is nonzero, in one task using a bounded sample."""

    def split_cell(sample: pa.Table) -> pa.Table:
        subtree = _build_cells(
            to_matrix(sample["features"]), sample["_size"][0].as_py() / cell_size
        )
        nodes = {name: [getattr(subtree, name)] for name in ("axis", "cut", "left")}
        return pa.table({"cell": sample["cell"][:1], **nodes})

    cells = np.flatnonzero(sizes)
    sampling_plan = {
        "cell": cells,
        "_size": sizes[cells],
        "_wanted": _sample_size(sizes[cells] / cell_size),
    }
    row_hash = F.xxhash64(F.lit(seed), *map(quoted, points.columns))
    subtrees_df = (
        Lookup.from_arrow(points.sparkSession, pa.table(sampling_plan), ["cell"])
        .join(points)
        .where(F.pmod(row_hash, "_size") < F.col("_wanted"))
        .select("cell", "_size", "features")
        .groupBy("cell")
        .applyInArrow(
            split_cell,
            "cell long, axis array<long>, cut array<double>, left array<long>",
        )
    )
    return boxes.grafted(sorted(subtrees_df.collect()))


class _CellSearch(NamedTuple):
    """Cogroup function that runs the nearest-neighbour search for the probes of one cell.

    A probe is a query with its ``_vector``, ``_metric``, ``_fold`` and current search ``_radius``.
    It is then routed to any other cells within ``reach`` times its radius.
    """

    boxes: KDTree | None
    carried: Sequence[str]
    k: int
    fold: str | None
    reach: float

    def __call__(self, probes: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by([(name, "ascending") for name in self.carried])
        return pa.concat_tables(
            self._answer(
                probes.filter(pc.equal(probes["_metric"], metric)), points, metric
            )
            for metric in probes["_metric"].unique().to_pylist()
        )

    def _answer(self, probes: pa.Table, points: pa.Table, metric: str) -> pa.Table:
        """Search once per distinct (vector, fold, radius) and reuse the result for duplicates."""
        fold = probes["_fold"].fill_null(0).to_numpy()
        radius = probes["_radius"].to_numpy()
        search_keys = np.column_stack([to_matrix(probes["_vector"]), fold, radius])
        unique_idx, inverse_idx = distinct_rows(search_keys)
        unique_probes = probes.select(["_vector", "_fold", "_radius"]).take(unique_idx)
        results = self._search(unique_probes, points, metric).take(inverse_idx)
        passthrough = probes.drop_columns(["cell", "_radius"])
        return pa.table(
            passthrough.columns + results.columns,
            passthrough.column_names + results.column_names,
        )

    def _search(self, probes: pa.Table, points: pa.Table, metric: str) -> pa.Table:
        vectors = to_matrix(probes["_vector"])
        radius = probes["_radius"].to_numpy().copy()
        folds = (
            (points[self.fold].to_numpy(), probes["_fold"].to_numpy())
            if self.fold
            else None
        )
        probe_idx, point_idx, distance = find_k_nearest(
            to_matrix(points["features"]), vectors, radius, self.k, metric, folds
        )
        n_found = np.bincount(probe_idx, minlength=len(vectors))
        has_k_neighbors = n_found == self.k
        radius[has_k_neighbors] = distance[np.cumsum(n_found)[has_k_neighbors] - 1]
        fields = {
            "rounded": np.rint(distance * DISTANCE_SCALE),
            **{
                name: points[name].combine_chunks().take(point_idx)
                for name in self.carried
            },
            "distance": distance,
        }
        neighbors = to_list_array(
            pa.StructArray.from_arrays([*fields.values()], [*fields]), n_found
        )
        remaining_cells = self._onward(
            vectors, radius, metric, here=points["cell"][0].as_py()
        )
        return pa.table(
            {"_radius": radius, "neighbors": neighbors, "_onward": remaining_cells}
        )

    def _onward(
        self, vectors: np.ndarray, radius: np.ndarray, metric: str, here: int
    ) -> pa.Array:
        """Return the other cells each probe must search, or nulls if ``boxes`` is None."""
        if self.boxes is None:
            return pa.nulls(len(vectors), pa.list_(pa.int64()))
        probe_idx, cell_ids = find_leaves_within_radius(
            self.boxes, vectors, self.reach * radius, metric
        )
        needs_search = (cell_ids != here) & np.isfinite(self.boxes.low[cell_ids, 0])
        probe_idx = probe_idx[needs_search]
        cell_ids = cell_ids[needs_search]
        return to_list_array(
            cell_ids[np.argsort(probe_idx)],
            np.bincount(probe_idx, minlength=len(vectors)),
        )


@dataclass(frozen=True)
class NeighborIndex:
    """Spatial index of candidates by cell. The driver holds only cell bounding boxes and sizes."""

    points: DataFrame
    boxes: KDTree
    sizes: np.ndarray
    max_k: int
    fold: str | None = None

    @classmethod
    def build(
        cls, candidates: DataFrame, max_k: int, fold: str | None = None
    ) -> NeighborIndex:
        """Index the ``features`` of ``candidates`` for searches of up to ``max_k`` neighbours.

        All other columns are returned with each neighbour and act as tie-breakers in column order.
        A ``fold`` column enables out-of-fold search. Partitioning depends only on the candidates,
        and the number of cells grows as needed to keep each cell small.
        """
        if not (n_points := candidates.count()):
            raise ValueError("There are no rows to find neighbours among")
        n_cells = n_points / (cell_size := _cell_size(n_points))
        boxes = _build_cells(
            sample_vectors(candidates, n_points, int(_sample_size(n_cells))), n_cells
        )
        pruned_df = _limit_duplicate_vectors(candidates, max_k, fold)
        materialized_df = points = materialize(_with_cell(pruned_df, boxes))
        for attempt in count():
            # Samples only choose the splits. Exact search needs bounding boxes over all points.
            aggs = F.count("*").alias("size"), *bounding_box_aggregates(boxes.width)
            cell_stats = points.groupBy("cell").agg(*aggs).toArrow()
            cell_ids = cell_stats["cell"].to_numpy()
            sizes = np.zeros(len(boxes.left), dtype=np.int64)
            sizes[cell_ids] = cell_stats["size"].to_numpy()
            boxes.low[cell_ids] = to_matrix(cell_stats["low"])
            boxes.high[cell_ids] = to_matrix(cell_stats["high"])
            needs_split = (sizes > MAX_CELL_POINTS) & (boxes.low < boxes.high).any(
                axis=1
            )
            if not needs_split.any():
                points = points if points is materialized_df else materialize(points)
                return cls(points, boxes.around(sizes > 0), sizes, max_k, fold)
            boxes = _split_oversized_cells(
                boxes, points, sizes * needs_split, cell_size, attempt
            )
            points = _with_cell(materialized_df, boxes)

    def search(
        self,
        queries: DataFrame,
        k: int,
        metric: str | Sequence[str],
        features: Column | str = "features",
        out_of_fold: bool = False,
        exact: bool = True,
    ) -> DataFrame:
        """Add ``neighbors``: an array of each query's nearest candidates with their ``distance``.

        Neighbours are ordered by distance rounded to nine decimals, then by their other columns.
        Multiple metrics are evaluated in the same pass, giving one row per query and ``metric``.
        With ``exact=False``, fewer cells are searched. Any candidate missed as a result is at
        least half as far away as the last neighbour returned.
        """
        cell_search = self._cell_search(
            k, out_of_fold, 1.0 if exact else APPROXIMATE_RADIUS_FACTOR
        )
        probes = add_probe_ids(self._probes(queries, features, metric, cell_search))
        first_pass_df = materialize(
            cogroup_by_cell(probes, self.points, cell_search, self._answered(probes))
        )
        resolved_df = first_pass_df.where("size(_onward) = 0").select(
            "_row", "neighbors"
        )
        return resolved_df.union(self._travel(first_pass_df, cell_search)).select(
            "_row.*", "neighbors"
        )

    def summarise_out_of_fold(
        self,
        own: DataFrame,
        metrics: Sequence[str],
        summarise: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run an out-of-fold search for the indexed vectors and return partial aggregates.

        ``own`` must hold vectors from this index, each at most once per fold. ``summarise``
        reduces any batch of ``search`` results to a few rows matching ``schema``. Most queries
        are resolved in their first cell, so their neighbours are aggregated without a shuffle.
        """
        cell_search = self._cell_search(self.max_k, True, 1.0)
        summary_schema = StructType.fromDDL(schema)
        probes = self._probes(own, "features", metrics, cell_search)
        probes = probes.withColumn("_row", F.col("_row").dropFields("features"))
        probes = probes.withColumn("_probe", F.xxhash64("_vector"))
        combined_schema = StructType(
            [*self._answered(probes), *summary_schema]
        ).toNullable()
        arrow_schema = to_arrow_schema(combined_schema)

        def summarise_results(found: pa.Table) -> pa.Table:
            query_rows = pa.Table.from_struct_array(found["_row"].combine_chunks())
            return summarise(query_rows.append_column("neighbors", found["neighbors"]))

        def search_and_summarise(cell_probes: pa.Table, points: pa.Table) -> pa.Table:
            results = cell_search(cell_probes, points)
            is_pending = (
                results["_onward"].combine_chunks().value_lengths().to_numpy() > 0
            )
            parts = results.filter(is_pending), summarise_results(
                results.filter(~is_pending)
            )
            return pa.concat_tables(parts, promote_options="default").cast(arrow_schema)

        def summarise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from summarise_results(pa.table(batch)).to_batches()

        cells = np.flatnonzero(self.sizes)
        probe_counts = pa.table(
            {"cell": cells, "count": self.sizes[cells] * len(metrics)}
        )
        first_pass_df = add_probe_ids(
            cogroup_by_cell(
                probes, self.points, search_and_summarise, combined_schema, probe_counts
            )
        )
        second_pass_df = self._travel(
            first_pass_df.drop(*summary_schema.names), cell_search
        )
        resolved_df = first_pass_df.where("_onward IS NULL").select(
            summary_schema.names
        )
        return resolved_df.union(
            second_pass_df.mapInArrow(summarise_batches, summary_schema)
        )

    @property
    def _carried(self) -> dict[str, str]:
        index_cols = "cell", "features", self.fold
        return {
            name: dtype for name, dtype in self.points.dtypes if name not in index_cols
        }

    def _cell_search(self, k: int, out_of_fold: bool, reach: float) -> _CellSearch:
        if not 1 <= k <= self.max_k:
            raise ValueError(f"This index finds 1 to {self.max_k} neighbours")
        if out_of_fold and not self.fold:
            raise ValueError("The index was built without folds")
        fold = self.fold if out_of_fold else None
        return _CellSearch(self.boxes, list(self._carried), k, fold, reach)

    def _probes(
        self,
        queries: DataFrame,
        features: Column | str,
        metric: str | Sequence[str],
        cell_search: _CellSearch,
    ) -> DataFrame:
        metrics = [metric] if isinstance(metric, str) else list(metric)
        if not set(metrics) <= set(METRICS):
            raise ValueError(f"A search needs one of {METRICS}")
        # Starting in a cell with too few points would leave the search radius unbounded.
        eligible_boxes = self.boxes.around(
            self.sizes >= min(2 * cell_search.k, self.sizes.max())
        )
        find_start_cell = partial(closest_leaf, eligible_boxes, metric=metrics[0])
        probes = (
            queries.select(
                F.struct("*").alias("_row"),
                as_column(features).alias("_vector"),
                F.expr(
                    f"int({quoted(cell_search.fold) if cell_search.fold else 'NULL'}) AS _fold"
                ),
                F.expr("double('Infinity') AS _radius"),
            )
            .withColumn(
                "cell",
                map_vector_batches(
                    find_start_cell, F.col("_vector"), eligible_boxes.width, "bigint"
                ),
            )
            .withColumn("_metric", F.explode(F.lit(metrics)))
        )
        row_with_metric = F.col("_row").withField("metric", F.col("_metric"))
        return (
            probes
            if isinstance(metric, str)
            else probes.withColumn("_row", row_with_metric)
        )

    def _answered(self, probes: DataFrame) -> StructType:
        """Return the output schema of a cell search over ``probes``."""
        payload_ddl = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self._carried.items()
        )
        neighbors_ddl = f"array<struct<rounded double, {payload_ddl}, distance double>>"
        result_fields = StructType.fromDDL(
            f"_radius double, neighbors {neighbors_ddl}, _onward array<bigint>"
        )
        return StructType([*probes.drop("cell", "_radius").schema, *result_fields])

    def _travel(self, first_pass_df: DataFrame, cell_search: _CellSearch) -> DataFrame:
        """Search each pending probe's remaining cells; return ``_row`` and merged ``neighbors``."""
        pending_df = first_pass_df.withColumnRenamed("neighbors", "_at_home")
        pending_df = pending_df.withColumn("cell", F.explode("_onward")).drop("_onward")
        merged_sql = "concat(first(_at_home), flatten(collect_list(neighbors)))"
        top_k = F.expr(
            f"slice(sort_array({merged_sql}), 1, {cell_search.k}) AS neighbors"
        )
        return (
            cogroup_by_cell(
                pending_df,
                self.points,
                cell_search._replace(boxes=None),
                self._answered(pending_df),
            )
            .groupBy("_probe")
            .agg(F.first("_row").alias("_row"), top_k)
            .drop("_probe")
        )

    def cells_table(self) -> DataFrame:
        """Export the k-d tree and cell sizes as a DataFrame that ``restore`` can load."""
        columns = self.boxes._asdict() | {"size": self.sizes}
        widths = np.full(len(self.sizes), self.boxes.width)
        columns |= {
            bound: to_list_array(columns[bound].ravel(), widths)
            for bound in ("low", "high")
        }
        table = pa.table({"node": np.arange(len(self.sizes)), **columns})
        return self.points.sparkSession.createDataFrame(table)

    @classmethod
    def restore(
        cls, points: DataFrame, cells: DataFrame, max_k: int, fold: str | None
    ) -> NeighborIndex:
        nodes = cells.toArrow().sort_by("node")
        axis, cut, left, sizes = (
            nodes[name].to_numpy() for name in ("axis", "cut", "left", "size")
        )
        boxes = KDTree(
            axis, cut, left, to_matrix(nodes["low"]), to_matrix(nodes["high"])
        )
        return cls(points, boxes, sizes, max_k, fold)


def neighbor_pairs(found: DataFrame, key: str, *leading_cols: str) -> DataFrame:
    """Explode a search result into one row per (query, neighbour) pair."""
    return found.select(
        "*", F.posexplode("neighbors").alias("place", "neighbor")
    ).select(
        *leading_cols,
        key,
        (F.col("place") + 1).alias("neighbor_rank"),
        F.col("neighbor")[key].alias("neighbor_id"),
        "neighbor.distance",
    )


def knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    k: int,
    metric: str,
    exact: bool = True,
) -> DataFrame:
    """Join each query to its ``k`` nearest candidates by ``features``. Break ties by lowest key."""
    index = NeighborIndex.build(candidates.select(key, "features"), k)
    results_df = index.search(queries.select(key, "features"), k, metric, exact=exact)
    return neighbor_pairs(results_df, key)
