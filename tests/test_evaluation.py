from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest
from pytest import approx

from forecourt.operators import diagnostics, metrics
from tests.comparing import collect_sorted_tuples, within_rank_error


@pytest.fixture
def scored(frame):
    def build_predictions(**pairs_by_model):
        rows = [
            (row_id, model, actual, predicted)
            for model, pairs in pairs_by_model.items()
            for row_id, (actual, predicted) in enumerate(pairs)
        ]
        return frame(rows, "id bigint, model string, actual double, predicted double")

    return build_predictions


def test_regression_metrics_match_expected_values(scored):
    result = metrics.regression_metrics(
        scored(m=zip([1, 2, 3, 4], [1.5, 2, 2, 5]))
    ).first()
    assert result[1:] == approx((4, 0.625, 0.5625, 0.75, 0.55, 27.083333))


def test_r2_and_mape_of_degenerate_targets(scored):
    predictions_df = scored(
        perfect=[(0.1, 0.1)] * 3, wrong=[(5, 4), (5, 6)], single=[(0, 1)]
    )
    assert collect_sorted_tuples(
        metrics.regression_metrics(predictions_df), "model", "r2", "mape"
    ) == [
        ("perfect", 1, 0),
        ("single", None, 100 * 2.0**52),
        ("wrong", 0, approx(20)),
    ]


def test_ranking_uses_rounded_rmse_and_best_model_uses_unrounded_rmse(scored):
    metrics_df = metrics.regression_metrics(
        scored(a=[(0, 1)], b=[(0, 1)], z=[(0, 1.00001)])
    )
    ranking_df = metrics.rank_models(metrics_df, preferred=["z"])
    assert collect_sorted_tuples(ranking_df, "position", "model", "recommended") == [
        (1, "z", True),
        (2, "a", False),
        (3, "b", False),
    ]
    assert metrics.best_model_name(metrics_df, preferred=["z", "b"]) == "b"


def test_confidence_thresholds_are_exclusive_and_accuracy_is_not_clamped(frame):
    metrics_df = frame(
        [(0.86, 4.567), (0.85, 0), (0.7, 250), (None, None)], "r2 double, mape double"
    )
    assert collect_sorted_tuples(
        metrics.add_confidence_band(metrics.add_accuracy_scores(metrics_df)).drop(
            "r2", "mape"
        )
    ) == [
        (None, None, "unknown"),
        (70, -150, "low"),
        (85, 100, "medium"),
        (86, 95.43, "high"),
    ]


def test_qq_points_and_fitted_line(scored):
    points_df = diagnostics.qq_points(
        scored(m=[(r, 0) for r in (3, -1, 0, 1, -2)]), "m", "id"
    )
    quantiles = [
        quantile
        for _, quantile in collect_sorted_tuples(
            points_df, "position", "normal_quantile"
        )
    ]
    assert quantiles == approx([-1.128998, -0.485653, 0, 0.485653, 1.128998])
    assert quantiles == [-quantile for quantile in reversed(quantiles)]
    assert diagnostics.qq_fit(points_df).first()[1:] == approx(
        (5, 2.190109, 0.2, 0.989485)
    )


@pytest.mark.parametrize(
    "n, expected", [(1, (1, None, None, None)), (3, (3, approx(0), approx(0.1), None))]
)
def test_qq_fit_with_constant_residuals(scored, n, expected):
    points_df = diagnostics.qq_points(scored(m=[(0.1, 0)] * n), "m", "id")
    assert diagnostics.qq_fit(points_df).first()[1:] == expected


def test_diagnostics_return_no_rows_for_empty_input(scored, spark):
    empty_df = scored()
    best_model = metrics.best_model_name(metrics.regression_metrics(empty_df), ["a"])
    assert diagnostics.residual_histogram(empty_df, best_model).collect() == []
    assert (
        diagnostics.qq_fit(diagnostics.qq_points(empty_df, best_model, "id")).collect()
        == []
    )
    assert (
        diagnostics.worst_predictions(
            empty_df, best_model, spark.range(3), "id"
        ).collect()
        == []
    )
    assert diagnostics.actual_vs_predicted(empty_df).collect() == []


def test_approximate_percentiles_are_within_rank_error(scored):
    residuals = {"many": np.random.default_rng(2).standard_t(3, 20_000), "one": [4.0]}
    predictions_df = scored(
        **{model: [(r, 0) for r in values] for model, values in residuals.items()}
    )
    points = collect_sorted_tuples(diagnostics.approximate_qq_points(predictions_df))
    assert [point[:2] for point in points] == [
        (m, pct) for m in residuals for pct in range(1, 100)
    ]
    for model, pct, n, quantile, residual in points:
        assert (n, quantile) == (
            len(residuals[model]),
            approx(NormalDist().inv_cdf(pct / 100)),
        )
        assert within_rank_error(residual, residuals[model], pct / 100)
