from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pytest import approx

from forecourt.kernels import boxes
from forecourt.kernels.boxes import find_leaves_within_radius, find_k_nearest
from forecourt.models import KnnRegressor
from forecourt.models.base import Regressor
from forecourt.operators import cells, neighbors
from forecourt.operators.neighbors import (
    METRICS,
    NeighborIndex,
    knn_join,
    neighbor_pairs,
)
from forecourt.queries import neighbors as queries
from tests.comparing import run_sql, collect_sorted_tuples
from tests.examples import make_nonlinear_data, make_examples_df, collect_predictions


def brute_force_neighbors(
    points, query_vectors, k, metric, out_of_fold=False
) -> list[tuple]:
    """Return (query, rank, neighbor, distance) tuples from a brute-force k-NN search."""
    pairs = []
    for query, vector in enumerate(query_vectors):
        distances = np.linalg.norm(
            points - vector, 1 if metric == "manhattan" else 2, axis=1
        )
        ranked = np.argsort(distances.round(9), kind="stable")
        ranked = ranked[ranked % 3 != query % 3] if out_of_fold else ranked
        pairs += [
            (query, rank, n, approx(distances[n]))
            for rank, n in enumerate(ranked[:k], 1)
        ]
    return pairs


def make_edge_case_points(n: int, seed: int) -> np.ndarray:
    """Generate coarse-grid points to force distance ties. A third are duplicates, a few outliers."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 6, (n, 4)) * [10, 1, 0.1, 0.3]
    points[rng.random(n) < 1 / 3] = [20, 2, 0.2, 0.6]
    points[rng.random(n) < 0.01] *= -1000
    return points


@pytest.fixture
def tiny_cells(monkeypatch):
    """Force many cells, repeated splits and several salt buckets per cell on a few hundred rows."""
    monkeypatch.setattr(neighbors, "CELL_POINTS", (60, 60))
    monkeypatch.setattr(neighbors, "MAX_CELL_POINTS", 50)
    monkeypatch.setattr(neighbors, "MAX_SAMPLED", 400)
    monkeypatch.setattr(cells, "MIN_LANE_PROBES", 40)
    monkeypatch.setattr(cells, "MAX_LANE_PROBES", 40)


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(
    st.integers(1, 400),
    st.integers(1, 30),
    st.sampled_from(METRICS),
    st.integers(0, 999),
)
def test_find_k_nearest_matches_brute_force(n, k, metric, seed):
    points = make_edge_case_points(n, seed)
    vectors = make_edge_case_points(20, seed + 1)
    actual = find_k_nearest(points, vectors, np.full(20, np.inf), k, metric)
    expected = brute_force_neighbors(points, vectors, k, metric)
    assert list(zip(*actual)) == [(query, point, d) for query, _, point, d in expected]


@pytest.mark.parametrize("metric", METRICS)
def test_knn_join_is_exact_across_cells_and_salt_buckets(spark, tiny_cells, metric):
    points = make_edge_case_points(1500, 1)
    vectors = make_edge_case_points(300, 2) + [4, 0, 0.05, 0]
    pairs_df = knn_join(
        make_examples_df(spark, vectors),
        make_examples_df(spark, points),
        "row_id",
        7,
        metric,
    )
    assert collect_sorted_tuples(pairs_df) == brute_force_neighbors(
        points, vectors, 7, metric
    )


def test_out_of_fold_search_excludes_same_fold_neighbors(spark, tiny_cells):
    points = make_edge_case_points(600, 3)
    df = make_examples_df(spark, points).drop("label")
    index = NeighborIndex.build(df, 5, fold="fold")
    pairs_df = neighbor_pairs(
        index.search(df, 5, "manhattan", out_of_fold=True), "row_id"
    )
    assert collect_sorted_tuples(pairs_df) == brute_force_neighbors(
        points, points, 5, "manhattan", out_of_fold=True
    )
    assert index.sizes.max() <= 50
    assert (
        index.points.groupBy("features").count().agg(F.max("count")).first()[0] == 3 * 5
    )


def test_cells_visited_per_query_stay_bounded_as_data_grows(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_CELL_POINTS", 200)
    monkeypatch.setattr(neighbors, "MAX_SAMPLED", 3_000)
    rng = np.random.default_rng(5)
    cells_per_query = []
    for n in (2_000, 20_000):
        points = rng.random((n, 2))
        vectors = rng.random((300, 2))
        index = NeighborIndex.build(make_examples_df(spark, points), 4)
        *_, distances = find_k_nearest(
            points, vectors, np.full(300, np.inf), 4, "manhattan"
        )
        _, visited = find_leaves_within_radius(
            index.boxes, vectors, distances[3::4], "manhattan"
        )
        assert index.sizes.max() <= 200
        cells_per_query.append(len(visited) / 300)
    assert cells_per_query[1] < 1.25 * cells_per_query[0] < 2.5


def test_knn_join_with_fewer_than_k_candidates_or_empty_input(spark):
    two_row_df = make_examples_df(spark, [[0], [3]])
    empty_df = make_examples_df(spark, [])
    pairs_df = knn_join(
        two_row_df.where("row_id = 0"), two_row_df, "row_id", 4, "manhattan"
    )
    assert collect_sorted_tuples(pairs_df) == [(0, 1, 0, 0), (0, 2, 1, 3)]
    assert (
        collect_sorted_tuples(knn_join(empty_df, two_row_df, "row_id", 4, "manhattan"))
        == []
    )
    with pytest.raises(ValueError, match="no rows"):
        knn_join(two_row_df, empty_df, "row_id", 4, "manhattan")


@pytest.mark.parametrize(
    "weights, expected", [("uniform", [40, 40]), ("distance", [15, 52.5])]
)
def test_weighting_with_zero_distance_neighbors(spark, weights, expected):
    train_df = make_examples_df(spark, [[0], [0], [3], [50]], [10, 20, 90, 1000])
    model = KnnRegressor(n_neighbors=3, weights=weights).fit(train_df)
    assert collect_predictions(model, make_examples_df(spark, [[0], [2]])) == approx(
        expected
    )


def test_feature_weights_scale_distances_without_excluding_neighbors(spark):
    train_df = make_examples_df(spark, [[0, 0], [0, 50], [1, 0]])
    model = KnnRegressor(n_neighbors=2, feature_weights={0: 10}).fit(train_df)
    actual = model.with_neighbors(make_examples_df(spark, [[0, 0]])).first().neighbors
    assert [(neighbor.key, neighbor.distance) for neighbor in actual] == [
        (0, 0),
        (2, 10),
    ]


def test_regressor_works_in_ml_pipeline_and_preserves_columns(frame):
    timestamp = datetime(2026, 1, 1, tzinfo=UTC)
    schema = "id string, x int, y int, `odd.name` timestamp, tags map<string, int>"
    df = frame(
        [(f"k{n}", n, 2 * n, timestamp, [("a", None)]) for n in range(5)], schema
    )
    regressor = KnnRegressor(
        keyCol="id", featuresCol="v", labelCol="y", predictionCol="guess"
    )
    stages = [VectorAssembler(inputCols=["x"], outputCol="v"), regressor]
    scored = Pipeline(stages=stages).fit(df).transform(df).orderBy("id").collect()
    assert [row[:5] for row in scored] == [tuple(row) for row in df.collect()]
    assert [(row.v[0], row.guess) for row in scored] == [(n, 2 * n) for n in range(5)]


def test_shared_cross_validation_matches_separate_fits(spark):
    df = make_examples_df(spark, *make_nonlinear_data(90)).where("fold < 2")
    regressor = KnnRegressor()
    candidates = [{"n_neighbors": 40, "weights": "uniform"}, {"metric": "euclidean"}]
    shared_errors, _ = regressor.cross_validate(df, candidates)
    examples_df = regressor._examples(df, "fold")
    separate_errors, _ = Regressor._cross_validate(regressor, examples_df, candidates)
    assert np.array(sorted(shared_errors)) == approx(np.array(sorted(separate_errors)))


def test_cross_validation_is_exact_when_some_cells_have_no_queries(spark, tiny_cells):
    points = make_edge_case_points(600, 3)
    labels = np.random.default_rng(6).random(600)
    regressor = KnnRegressor(n_neighbors=5, weights="uniform")
    errors, _ = regressor.cross_validate(make_examples_df(spark, points, labels), [{}])
    neighbor_ids = [
        n
        for _, _, n, _ in brute_force_neighbors(
            points, points, 5, "manhattan", out_of_fold=True
        )
    ]
    residuals = labels - labels[neighbor_ids].reshape(-1, 5).mean(axis=1)
    assert sorted(errors) == [
        (0, n, 200, approx(np.mean(residuals[n::3] ** 2))) for n in range(3)
    ]


def test_approximate_knn_join_has_high_recall(spark, larger_data_dir):
    exact = run_sql(queries.NEIGHBOR_PAIRS_SQL, larger_data_dir).to_pandas()
    exact = exact[exact.metric == "manhattan"]
    radius = exact.groupby("row_id").distance.max()
    actual = queries.knn_join_approx(spark, larger_data_dir).toArrow().to_pandas()
    assert actual.groupby("row_id").neighbor_id.nunique().to_dict() == dict.fromkeys(
        radius.index, 4
    )
    assert (actual.distance <= actual.row_id.map(radius) + 1e-9).mean() >= 0.95
    matched = actual.merge(exact, on=["row_id", "neighbor_id"])
    assert matched.distance_x.to_numpy() == approx(matched.distance_y.to_numpy())


@pytest.mark.parametrize("metric", METRICS)
def test_small_radius_search_avoids_computing_distances_at_every_level(
    monkeypatch, metric
):
    points = np.random.default_rng(7).random((20_000, 2))
    distance_counts = []
    tree = boxes.build_kd_tree(points, 24)[0]
    vectors = points[:200]
    offsets = vectors[:, None].clip(tree.low, tree.high) - vectors[:, None]
    box_distances = np.linalg.norm(offsets, 1 if metric == "manhattan" else 2, axis=2)

    def length_spy(offsets, metric, original=boxes.length):
        distance_counts.append(len(offsets))
        return original(offsets, metric)

    monkeypatch.setattr(boxes, "length", length_spy)
    actual = find_leaves_within_radius(tree, vectors, np.full(200, 0.002), metric)
    assert sorted(zip(*actual)) == list(
        zip(*np.nonzero((box_distances <= 0.002) & (tree.left < 0)))
    )
    assert sum(distance_counts) < 8 * len(vectors)


@pytest.mark.parametrize("metric", METRICS)
def test_constant_features_are_compared_only_for_close_pairs(monkeypatch, metric):
    rng, counts_by_dim = np.random.default_rng(0), {}
    points, vectors = (
        np.insert(rng.random((n, 2)), [0] * 8, 3, axis=1) for n in (900, 50)
    )

    def length_spy(offsets, metric, original=boxes.length):
        counts_by_dim[offsets.shape[1]] = counts_by_dim.get(offsets.shape[1], 0) + len(
            offsets
        )
        return original(offsets, metric)

    monkeypatch.setattr(boxes, "length", length_spy)
    for first_feature in (3, 5):
        vectors[0, 0] = first_feature
        actual = find_k_nearest(points, vectors, np.full(50, np.inf), 4, metric)
        expected = brute_force_neighbors(points, vectors, 4, metric)
        assert list(zip(*actual)) == [
            (query, point, d) for query, _, point, d in expected
        ]
    assert counts_by_dim[10] < sum(counts_by_dim.values()) / 5


@pytest.mark.parametrize("n_cells, expected", [(3, 3), (128, 8), (170, 16), (257, 24)])
def test_task_count_is_balanced_across_cores(n_cells, expected):
    cell_counts = pa.table(
        {"cell": np.arange(n_cells), "count": np.full(n_cells, 1_000)}
    )
    assert cells._plan_salt_buckets(cell_counts, cores=8)[1] == expected
