from __future__ import annotations

from statistics import fmean

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pytest import approx

from forecourt.models import (
    ForestModel,
    ForestRegressor,
    KnnModel,
    KnnRegressor,
    SupportVectorRegressor,
)
from forecourt.models.tuning import (
    build_param_grid,
    sample_param_grid,
    search,
    tune_then_refit,
)
from forecourt.plans.searches import FOREST_SPACE, get_param_candidates
from forecourt.prices import FOREST, KNN, SVM
from tests.comparing import physical_plan
from tests.examples import make_nonlinear_data, make_examples_df, collect_predictions


def test_param_grid_varies_last_param_fastest():
    assert [
        tuple(params.values()) for params in build_param_grid({"a": (1, 2), "b": "xy"})
    ] == [
        (1, "x"),
        (1, "y"),
        (2, "x"),
        (2, "y"),
    ]


def test_sampled_params_are_distinct_and_reproducible():
    candidates = sample_param_grid(FOREST_SPACE, 30)
    assert len({tuple(params.values()) for params in candidates}) == 30
    assert (
        candidates
        == sample_param_grid(FOREST_SPACE, 30)
        != sample_param_grid(FOREST_SPACE, 30, seed=1)
    )
    assert len(sample_param_grid({"a": (1, 2)}, 30)) == 2


def test_full_searches_have_expected_candidates():
    candidates = {name: get_param_candidates(name) for name in (KNN, SVM, FOREST)}
    assert [len(candidates[name]) for name in (KNN, SVM, FOREST)] == [32, 60, 30]
    assert candidates[SVM][1] == {
        "C": 0.1,
        "epsilon": 0.01,
        "gamma": "scale",
        "kernel": "poly",
    }
    assert candidates[SVM][48] == {
        "C": 0.1,
        "epsilon": 0.01,
        "gamma": None,
        "kernel": "linear",
    }


def test_search_refits_first_tied_candidate_on_all_rows(spark):
    vectors, labels = make_nonlinear_data(200)
    df = make_examples_df(spark, vectors, labels)
    result = search(
        ForestRegressor(min_samples_split=2),
        build_param_grid({"max_depth": (1, 90, 99)}),
        df,
    )
    assert (result.best, result.n_tune, result.n_fit) == (1, 200, 200)
    assert (
        result.scores[0]
        > result.scores[1]
        == result.scores[2]
        == result.model.record.cv_mse
    )
    assert collect_predictions(result.model, df) == approx(labels)


def test_search_falls_back_to_first_candidate_with_fewer_than_two_folds(spark):
    for regressor in (KnnRegressor(), SupportVectorRegressor(), ForestRegressor()):
        result = search(regressor, [{}, {}], make_examples_df(spark, [[1.0]], [3]))
        assert (result.best, result.scores, result.n_tune) == (0, [None, None], 1)


@pytest.mark.parametrize("fit_size, n_fit", [(300, 300), (None, 500)])
def test_tune_then_refit_records_both_sample_sizes(spark, fit_size, n_fit):
    df = make_examples_df(spark, *make_nonlinear_data(500))
    candidates = build_param_grid({"kernel": ("linear", "rbf")})
    result = tune_then_refit(
        SupportVectorRegressor(C=10), candidates, df, 100, fit_size
    )
    assert (result.best, result.n_tune, result.n_fit) == (1, 100, n_fit)
    assert (
        f"on 100 rows; winner fitted on {n_fit} of 500"
        in result.model.record.sampling_note
    )


@pytest.mark.parametrize(
    "regressor",
    [
        KnnRegressor(feature_weights={1: 3}),
        SupportVectorRegressor(C=1, n_landmarks=30),
        SupportVectorRegressor(kernel="poly"),
        ForestRegressor(n_estimators=5, max_features="sqrt", cell_points=110, seed=7),
    ],
    ids=["knn", "rbf", "poly", "forest"],
)
def test_predictions_match_after_reload_or_refit_from_saved_params(
    spark, tmp_path, regressor
):
    with pytest.raises(RuntimeError, match="not trained"):
        regressor.save(str(tmp_path))
    model = search(
        regressor, [{}], make_examples_df(spark, *make_nonlinear_data(120))
    ).model
    model.save(str(tmp_path))
    loaded_model = type(model).load(str(tmp_path))
    test_df = make_examples_df(spark, *make_nonlinear_data(50, seed=1))
    assert loaded_model.record == model.record and loaded_model.record.cv_mse > 0
    assert list(collect_predictions(loaded_model, test_df)) == list(
        collect_predictions(model, test_df)
    )
    rebuilt_regressor = type(regressor)(
        **loaded_model.record.settings, **loaded_model.record.fixed_settings
    )
    refit_model = rebuilt_regressor.fit(
        make_examples_df(spark, *make_nonlinear_data(120))
    )
    assert collect_predictions(refit_model, test_df) == approx(
        collect_predictions(model, test_df)
    )
    if not isinstance(model, KnnModel):
        with pytest.raises(TypeError, match="not a saved nearest-neighbour model"):
            KnnModel.load(str(tmp_path))


def test_small_batch_pushes_cell_filter_down_to_saved_model_scan(spark, tmp_path):
    df = make_examples_df(spark, *make_nonlinear_data(120))
    ForestRegressor(cell_points=110).fit(df).save(str(tmp_path))
    plan = physical_plan(
        ForestModel.load(str(tmp_path)).transform(df.filter("row_id = 0"))
    )
    assert "EqualTo(cell," in plan


def test_cross_validate_matches_spark_cross_validator(spark):
    df = make_examples_df(spark, *make_nonlinear_data(90)).filter("fold < 2")
    regressor = ForestRegressor()
    validator = CrossValidator(
        estimator=regressor,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(regressor.max_depth, [1, 2])
        .build(),
        evaluator=RegressionEvaluator(predictionCol="predicted", metricName="mse"),
        numFolds=2,
        foldCol="fold",
        parallelism=2,
    )
    fold_errors, _ = regressor.cross_validate(
        df, build_param_grid({"max_depth": [1, 2]})
    )
    mean_mses = [
        fmean(error.mse for error in fold_errors if error.candidate == n)
        for n in (0, 1)
    ]
    assert validator.fit(df).avgMetrics == approx(mean_mses)
