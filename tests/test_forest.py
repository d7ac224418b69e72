from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from forecourt.kernels import chance
from forecourt.kernels.arrays import unpack
from forecourt.kernels.chance import (
    FeatureSampler,
    bootstrap_weights,
    derive_root_seeds,
)
from forecourt.kernels.histograms import RankedFeatures
from forecourt.kernels.subtrees import CellData, TreeParams, grow_subtrees
from forecourt.models import (
    ForestModel,
    ForestRegressor,
    ranked_blocks,
    shares,
    tree_tops,
)
from forecourt.models.groves import plan_tree_batches
from forecourt.models.tree_cells import _argsort_by_hash
from forecourt.operators import blocks
from tests.comparing import collect_sorted_tuples
from tests.examples import (
    make_nonlinear_data,
    make_examples_df,
    collect_predictions,
    r2,
)


def reference_tree_predictions(
    vectors, labels, queries, depth=99, min_split=2, min_leaf=1, gains=None
):
    """Predict with a tree built by exhaustive split search, accumulating feature gains in ``gains``."""
    splits = []
    for axis in range(vectors.shape[1]) if depth and len(labels) >= min_split else ():
        values = np.unique(vectors[:, axis])
        for threshold in (values[1:] + values[:-1]) / 2:
            child_labels = (
                labels[vectors[:, axis] <= threshold],
                labels[vectors[:, axis] > threshold],
            )
            if min(map(len, child_labels)) >= min_leaf:
                splits.append(
                    (
                        sum(len(child) * child.var() for child in child_labels),
                        axis,
                        threshold,
                    )
                )
    predicted = np.full(len(queries), labels.mean())
    if splits:
        error, axis, threshold = min(splits)
        if gains is not None:
            gains[axis] += len(labels) * labels.var() - error
        for compare in (np.less_equal, np.greater):
            train_mask = compare(vectors[:, axis], threshold)
            query_mask = compare(queries[:, axis], threshold)
            predicted[query_mask] = reference_tree_predictions(
                vectors[train_mask],
                labels[train_mask],
                queries[query_mask],
                depth - 1,
                min_split,
                min_leaf,
                gains,
            )
    return predicted


def make_low_cardinality_data(n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate low-cardinality data so histograms are exact. A third of the rows share one vector."""
    vectors, labels = make_nonlinear_data(n, seed)
    vectors[: n // 3], labels[: n // 3] = vectors[0], labels[0] + labels[: n // 3] / 100
    return (vectors * 4).round(), labels


def grow_unweighted(vectors, labels, n_trees: int, params: TreeParams):
    weights = np.ones((n_trees, len(labels)), int)
    sampler = FeatureSampler(0, vectors.shape[1])
    return grow_subtrees(
        CellData(vectors, labels),
        weights,
        derive_root_seeds(0, 0, n_trees),
        0,
        params,
        sampler,
    )


@pytest.mark.parametrize(
    "limits", [(99, 2, 1), (3, 2, 1), (99, 20, 1), (99, 2, 7), (0, 2, 1)]
)
def test_subtree_matches_reference_tree(limits):
    vectors, labels = make_low_cardinality_data(150)
    params = TreeParams(*limits, n_drawn=4, bootstrap=False)
    trees = grow_unweighted(vectors, labels, 2, params)
    expected = reference_tree_predictions(vectors, labels, vectors, *limits)
    assert trees.total(vectors, 2, params) / 2 == approx(expected)


def test_feature_sampling_skips_constant_features():
    vectors = np.column_stack([np.zeros((50, 9)), np.arange(50)])
    labels = np.arange(50.0)
    params = TreeParams(99, 2, 1, n_drawn=1, bootstrap=False)
    trees = grow_unweighted(vectors, labels, 5, params)
    assert trees.total(vectors, 5, params) / 5 == approx(labels)


@pytest.mark.parametrize(
    "depth, min_split, min_leaf", [(99, 60, 1), (1, 2, 1), (99, 2, 130)]
)
def test_distributed_tree_matches_reference_tree(spark, depth, min_split, min_leaf):
    (vectors, labels), (queries, _), gains = (
        make_low_cardinality_data(600),
        make_low_cardinality_data(200, seed=1),
        np.zeros(4),
    )
    model = ForestRegressor(
        max_depth=depth,
        min_samples_split=min_split,
        min_samples_leaf=min_leaf,
        cell_points=150,
    ).fit(make_examples_df(spark, vectors, labels))
    expected = reference_tree_predictions(
        vectors, labels, queries, depth, min_split, min_leaf, gains
    )
    assert model.subtrees.select("cell").distinct().count() > 1
    assert collect_predictions(model, make_examples_df(spark, queries)) == approx(
        expected
    )
    assert model.importances() == approx(gains / gains.sum())


def test_outlier_does_not_mask_other_split_thresholds(spark):
    values = np.append(np.arange(200.0), 1e15)
    df = make_examples_df(spark, values[:, None], values >= 70)
    model = ForestRegressor(min_samples_leaf=2, max_thresholds=32, cell_points=150).fit(
        df
    )
    assert collect_predictions(model, df) == approx((values >= 70).astype(float))


def test_tree_depth_can_exceed_thirty(spark):
    df = make_examples_df(spark, np.eye(45), np.arange(45) ** 2)
    model = ForestRegressor(max_depth=None, min_samples_split=2).fit(df)
    assert collect_predictions(model, df) == approx(np.arange(45) ** 2)


def test_random_forest_is_deterministic_and_outperforms_single_tree(spark):
    train_df, (vectors, labels) = make_examples_df(
        spark, *make_nonlinear_data(900)
    ), make_nonlinear_data(300, seed=1)
    test_df = make_examples_df(spark, [*vectors, *vectors[:7]])
    regressor = ForestRegressor(
        n_estimators=25, bootstrap=True, max_features=3, cell_points=600
    )
    model = regressor.fit(train_df)
    predicted = collect_predictions(model, test_df)
    assert predicted == approx(
        collect_predictions(regressor.fit(train_df.repartition(3)), test_df)
    )
    assert list(predicted[300:]) == list(predicted[:7])
    single_tree_predictions = collect_predictions(
        ForestRegressor().fit(train_df), test_df
    )
    assert r2(labels, predicted[:300]) > r2(labels, single_tree_predictions[:300]) > 0.9

    ranking = collect_sorted_tuples(
        model.feature_importance("abcd"), "position", "feature", "importance"
    )
    assert [feature for _, feature, _ in ranking] == ["a", "b", "c", "d"]
    assert (sum(importance for *_, importance in ranking), ranking[-1][-1]) == (
        approx(1),
        0,
    )
    with pytest.raises(ValueError, match="3 names for 4 features"):
        model.feature_importance("abc")


def test_forest_without_splits_has_zero_importances(spark):
    df = make_examples_df(
        spark, np.repeat([[0, 1], [1, 0]], [3, 7], axis=0), [0.1] * 10
    )
    model = ForestRegressor().fit(df)
    assert list(collect_predictions(model, df)) == [0.1] * 10
    assert collect_sorted_tuples(model.feature_importance("ab")) == [
        ("a", 2, 0),
        ("b", 1, 0),
    ]


def test_cross_validation_with_shared_trees_matches_separate_trees(spark):
    vectors, labels = make_low_cardinality_data(600)
    limits = [(1, 2, 1), (3, 2, 1), (99, 80, 1), (3, 2, 40)]
    param_names = "max_depth", "min_samples_split", "min_samples_leaf"
    errors, _ = ForestRegressor(cell_points=120).cross_validate(
        make_examples_df(spark, vectors, labels),
        [dict(zip(param_names, values)) for values in limits],
    )
    assert len(errors) == len(limits) * 3
    for candidate, fold, n, mse in errors:
        held_out = np.arange(600) % 3 == fold
        predicted = reference_tree_predictions(
            vectors[~held_out], labels[~held_out], vectors[held_out], *limits[candidate]
        )
        assert (n, mse) == (200, approx(np.mean((labels[held_out] - predicted) ** 2)))


def test_smaller_forests_are_prefixes_of_larger_ones(spark):
    params = TreeParams(10, 2, 1, 3, True)
    tree_batches = plan_tree_batches(
        [(120, params), (60, params._replace(max_depth=5))], [0], grove_trees=50
    )
    tree_counts = [
        [member.n_trees for member in batch.members] for batch in tree_batches
    ]
    assert tree_counts == [[50, 50], [50, 10], [20]]
    regressor = ForestRegressor(bootstrap=True)
    candidates = [{"n_estimators": 1}, {"n_estimators": 20}]
    errors, _ = regressor.cross_validate(
        make_examples_df(spark, *make_nonlinear_data(600)), candidates
    )
    tree_mse, forest_mse = (
        np.mean([e.mse for e in errors if e.candidate == n]) for n in (0, 1)
    )
    assert forest_mse < 0.7 * tree_mse < 0.3


def test_forest_across_cells_and_waves_matches_single_cell_forest(
    spark, monkeypatch, tmp_path
):
    train_df = make_examples_df(spark, *make_nonlinear_data(900))
    test_df = make_examples_df(spark, *make_nonlinear_data(200, seed=1))
    regressor = ForestRegressor(
        n_estimators=50,
        max_depth=2,
        bootstrap=True,
        max_features="sqrt",
        max_thresholds=40,
    )
    single_cell_model = regressor.fit(train_df)
    monkeypatch.setattr(tree_tops, "NODES_PER_WAVE", 90)
    monkeypatch.setattr(blocks, "PARTS_PER_MERGE", 2)
    regressor.with_settings({"cell_points": 300}).fit(train_df.repartition(3)).save(
        str(tmp_path)
    )
    multi_cell_model = ForestModel.load(str(tmp_path))

    assert collect_predictions(multi_cell_model, test_df) == approx(
        collect_predictions(single_cell_model, test_df)
    )
    assert multi_cell_model.importances() == approx(single_cell_model.importances())
    waves = multi_cell_model.tops.collect()
    root_thresholds = [
        threshold for wave in waves for threshold in unpack(wave.number)[: wave.n_trees]
    ]
    assert len(waves) > 1 and len(set(root_thresholds)) > 10


def test_cross_validation_error_matches_fitted_forest(spark):
    df = make_examples_df(spark, *make_nonlinear_data(450))
    settings = {"n_estimators": 3, "max_depth": 3}
    regressor = ForestRegressor(bootstrap=True, max_features=2, min_samples_leaf=9)
    multi_cell_regressor = regressor.with_settings({"cell_points": 150})
    errors, _ = multi_cell_regressor.cross_validate(df, [settings, {"n_estimators": 4}])
    model = regressor.with_settings(settings).fit(df.filter("fold > 0"))
    residuals = (
        collect_predictions(model, df.filter("fold = 0"))
        - make_nonlinear_data(450)[1][::3]
    )
    assert min(errors) == (0, 0, 150, approx(np.mean(residuals**2)))


def test_bootstrap_samples_each_row_once_on_average():
    weights = bootstrap_weights(
        derive_root_seeds(1, 0, 2), np.arange(50_000, dtype=np.uint64)
    )
    assert [weights.mean(), weights.var(), (weights == 0).mean()] == approx(
        [1, 1, 0.368], abs=0.02
    )
    assert abs(np.corrcoef(weights)[0, 1]) < 0.02


def test_rows_with_duplicate_features_are_resampled_independently(spark):
    df = make_examples_df(spark, np.zeros((40, 1)), np.arange(40))
    trees = ForestRegressor(n_estimators=8, bootstrap=True).fit(df).subtrees.collect()
    assert len({value for batch in trees for value in unpack(batch.number)}) == 8


def make_root_pass_and_block(n_rows: int, n_features: int):
    """Build a root split pass for one tree and a block labelled by thresholding the second feature."""
    rows = np.zeros(n_rows, blocks.row_dtype(n_features))
    rows["features"] = np.random.default_rng(0).integers(0, 50, (n_rows, n_features))
    rows["label"] = rows["features"][:, 1] > 20
    tree_batches = plan_tree_batches(
        [(1, TreeParams(99, 2, 1, n_features, False))], [blocks.NO_FOLD], 1
    )
    routes = tree_tops.RoutingTable.to([tree_tops._Node(0, 0, n_rows, 0.0)])
    split_pass = tree_tops._SplitPass(
        routes, tree_batches, FeatureSampler(0, n_features), 4_096
    )
    return split_pass, rows, pa.record_batch({"part": [0], "block": [rows.tobytes()]})


def test_histograms_do_not_allocate_a_bin_per_row():
    split_pass, rows, block = make_root_pass_and_block(40_000, 12)
    tracemalloc.start()
    histograms = pa.Table.from_batches(list(split_pass.histograms(iter([block]))))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    (split,) = split_pass.choose(histograms).to_pylist()
    assert (split["axis"], split["cut"], split["right_rows"]) == (
        1,
        20.5,
        rows["label"].sum(),
    )
    assert peak_bytes < 4 * rows.nbytes


def test_task_merges_histograms_across_blocks(monkeypatch):
    split_pass, rows, block = make_root_pass_and_block(2_000, 3)
    merged = pa.Table.from_batches(list(split_pass.histograms(iter([block] * 6))))
    monkeypatch.setattr(tree_tops, "MAX_BINS_HELD", 10)
    flushed = pa.Table.from_batches(list(split_pass.histograms(iter([block] * 6))))
    assert (merged.num_rows, flushed.num_rows) == (1, 6)
    (split,), (flushed_split,) = (
        split_pass.choose(merged).to_pylist(),
        split_pass.choose(flushed).to_pylist(),
    )
    assert split == approx(flushed_split)
    assert (split["cut"], split["right_rows"]) == (20.5, 6 * rows["label"].sum())


def test_ranking_sorts_only_distinct_values(monkeypatch):
    vectors = np.column_stack(
        [np.tile([2.5, -0.0, 0.0, -1], 900), np.arange(3_600) % 300]
    )
    sorted_sizes = []

    def unique_inverse_spy(values, original=np.unique_inverse):
        sorted_sizes.append(len(values))
        return original(values)

    monkeypatch.setattr(np, "unique_inverse", unique_inverse_spy)
    values, ranks = RankedFeatures.of(vectors)
    assert [list(uniques) for uniques in values] == [[-1, 0, 2.5], list(range(300))]
    assert np.array_equal(
        [uniques[rank] for uniques, rank in zip(values, ranks)], vectors.T
    )
    assert max(sorted_sizes) == 300


def test_held_out_predictions_are_packed_into_few_rows(spark):
    regressor = ForestRegressor()
    packed = blocks.Blocks.of(
        regressor._examples(make_examples_df(spark, *make_nonlinear_data(900)), "fold")
    )
    (wave,) = regressor._waves(
        regressor._grower(packed, [regressor._forest(4)], [0, 1, 2])
    )
    assert wave.shares(packed).count() == 3


def test_wave_rewrites_totals_only_for_affected_candidates(spark, monkeypatch):
    df = make_examples_df(spark, *make_nonlinear_data(300))
    regressor = ForestRegressor(bootstrap=True)
    sizes = [(2, 1), (1, 1), (1, 5)]
    candidates = [
        {"n_estimators": n, "min_samples_leaf": min_leaf} for n, min_leaf in sizes
    ]
    (single_wave_errors, _), written_candidates = (
        regressor.cross_validate(df, candidates),
        [],
    )

    def materialize_spy(totals_df, original=shares.materialize):
        totals_df = original(totals_df)
        written_candidates.append(
            {candidate for (candidate,) in totals_df.select("candidate").collect()}
        )
        return totals_df

    monkeypatch.setattr(shares, "materialize", materialize_spy)
    monkeypatch.setattr("forecourt.models.forest.MAX_GROVE_TREES", 1)
    monkeypatch.setattr(tree_tops, "NODES_PER_WAVE", 3)
    multi_wave_errors, _ = regressor.cross_validate(df, candidates)
    assert written_candidates == [{0, 1}, {0}, {2}]
    assert np.array(sorted(multi_wave_errors)) == approx(
        np.array(sorted(single_wave_errors)), rel=1e-12
    )


def test_large_table_passes_read_rank_encoded_blocks(spark):
    (vectors, labels), regressor = make_low_cardinality_data(6_000), ForestRegressor(
        cell_points=1_000
    )
    df = make_examples_df(spark, np.tile(vectors, 3), labels)
    packed = blocks.Blocks.of(regressor._examples(df, "fold"))
    encoded = regressor._grower(
        packed, [regressor._forest(12)], [0]
    ).blocks.table.toArrow()
    raw = packed.table.toArrow().combine_chunks()
    assert encoded["block"].nbytes < raw["block"].nbytes / 3

    def decode_blocks(batches):
        return [
            (
                part,
                [uniques[rank].tolist() for uniques, rank in zip(*ranked)],
                [*map(list, columns.values())],
            )
            for part, ranked, columns in ranked_blocks.read_ranked_blocks(batches, 12)
        ]

    for batch_size in (1, 7, 10_000):
        batches = encoded.combine_chunks().to_batches(batch_size)
        assert decode_blocks(batches) == decode_blocks(raw.to_batches())


def test_cell_data_sorts_only_distinct_values(monkeypatch):
    vectors = np.random.default_rng(0).integers(0, 9, (2_000, 3))
    sorted_sizes = []

    def unique_inverse_spy(values, original=np.unique_inverse):
        sorted_sizes.append(len(values))
        return original(values)

    monkeypatch.setattr(np, "unique_inverse", unique_inverse_spy)
    cell = CellData(vectors[:, :2] / 4, vectors[:, 2] - 3.0)
    assert np.array_equal(cell.ranks[:, :3], vectors) and max(sorted_sizes) == 9


@pytest.mark.parametrize("draws", [[7, 2**63, 3, 5], [7, 3, 7, 3]])
def test_cell_row_order_is_independent_of_input_order(draws):
    rows = np.zeros(4, blocks.row_dtype(1))
    rows["draw"], rows["label"] = draws, [4, 3, 2, 1]
    expected = sorted(zip(draws, rows["label"]))
    for input_rows in (rows, rows[::-1]):
        assert _argsort_by_hash(input_rows)[["draw", "label"]].tolist() == expected


def test_bootstrap_weights_match_inverse_poisson_cdf():
    root_seeds = derive_root_seeds(1, 0, 2)
    row_hashes = np.arange(50_000, dtype=np.uint64)
    expected = np.searchsorted(
        chance._POISSON_THRESHOLDS,
        chance.splitmix64(root_seeds[:, None] ^ row_hashes) >> 32,
    )
    assert np.array_equal(bootstrap_weights(root_seeds, row_hashes), expected)
