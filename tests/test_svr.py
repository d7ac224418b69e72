from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from forecourt.kernels import tube
from forecourt.models import (
    SupportVectorModel,
    SupportVectorRegressor,
    shared_passes,
    svr,
)
from forecourt.models.base import FitError, Regressor
from forecourt.models.tuning import search
from forecourt.operators import blocks
from tests.examples import (
    make_nonlinear_data,
    make_examples_df,
    collect_predictions,
    r2,
)


def dual_lower_bound(
    gram: np.ndarray, labels: np.ndarray, c: float, epsilon: float
) -> float:
    """Return a lower bound on the SVR objective by maximising its dual with pairwise (SMO) steps."""
    alpha = np.zeros(len(labels))
    gradient = labels.astype(float)
    for _ in range(200_000):
        grad_up = np.where(
            alpha < c, gradient - np.where(alpha >= 0, epsilon, -epsilon), -np.inf
        )
        grad_down = np.where(
            alpha > -c, gradient - np.where(alpha > 0, epsilon, -epsilon), np.inf
        )
        i, j = grad_up.argmax(), grad_down.argmin()
        if grad_up[i] - grad_down[j] < 1e-4:
            break
        max_step = min(
            -alpha[i] if alpha[i] < 0 else c - alpha[i], alpha[j] + c * (alpha[j] <= 0)
        )
        step = min(
            (grad_up[i] - grad_down[j])
            / max(gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12),
            max_step,
        )
        alpha[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])
    return alpha @ labels - epsilon * np.abs(alpha).sum() - alpha @ gram @ alpha / 2


def test_linear_fit_minimises_slope_within_epsilon_tube(spark):
    df = make_examples_df(spark, [[-1], [1]], [98, 102])
    model = SupportVectorRegressor(kernel="linear", epsilon=0.5).fit(df)
    assert [*model.coefficients, model.intercept] == approx([1.5, 100], abs=0.01)


@pytest.mark.parametrize(
    "kernel, c, epsilon, slack",
    [
        ("linear", 10, 0.01, 0.005),
        ("linear", 0.01, 1, 0.005),
        ("rbf", 10, 0.1, 0.03),
        ("poly", 1, 0.1, 0.03),
    ],
)
def test_objective_is_close_to_dual_lower_bound(spark, kernel, c, epsilon, slack):
    vectors, labels = make_nonlinear_data(80)
    vectors[:25], labels[79] = vectors[0], 15
    dot_products = vectors @ vectors.T
    sq_distances = ((vectors[:, None] - vectors) ** 2).sum(axis=2)
    gram = {
        "linear": dot_products,
        "poly": (dot_products / 4) ** 3,
        "rbf": np.exp(-sq_distances / 4),
    }[kernel]
    df = make_examples_df(spark, vectors, labels)
    model = SupportVectorRegressor(kernel=kernel, C=c, epsilon=epsilon).fit(df)
    objective = model.objective(df)
    assert 1 <= objective / dual_lower_bound(gram, labels, c, epsilon) <= 1 + slack


@pytest.mark.parametrize("seed", range(12))
def test_linear_solver_converges_on_noisy_and_offset_labels(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(rng.integers(2, 60), 3)).round(seed % 3)
    noise = [0, 1e-3, 1, 30][seed % 4] * rng.standard_cauchy(len(vectors))
    labels = vectors @ [1, -2, 0] + noise + 1e3 * (seed % 2)
    basis = tube.KernelBasis("linear", 0, 3)
    design_matrix = basis.expand(vectors)
    penalty = basis.penalty()
    solver = tube.NewtonSolver(c=3, epsilon=0.01, tolerance=1e-3, steps_left=100)
    while solver.phase in tube.UNDER_WAY:
        solver = solver.advance(solver.sums(design_matrix, labels), penalty)
    weights = solver.weights
    converged = solver.phase == tube.CONVERGED
    loss = np.maximum(np.abs(labels - design_matrix @ weights) - 0.01, 0).sum()
    lower_bound = dual_lower_bound(vectors @ vectors.T, labels, 3, 0.01)
    assert (
        converged and weights @ penalty @ weights / 2 + 3 * loss <= 1.005 * lower_bound
    )


def test_monomial_expansion_reproduces_cubic_kernel():
    vectors, _ = make_nonlinear_data(10)
    monomials = tube.KernelBasis("poly", 0.3, 4).expand(vectors)[:, :-1]
    assert monomials @ monomials.T == approx((0.3 * vectors @ vectors.T) ** 3)


def test_landmark_selection_skips_duplicates():
    sample = np.repeat(10 * np.eye(5), [1000, 1, 1, 1, 1], axis=0)
    landmarks = tube.choose_landmarks(sample, "rbf", 1.0, most=50, seed=0)
    assert sorted(landmarks.argmax(axis=1)) == [0, 1, 2, 3, 4]


def test_fits_nonlinear_data_with_few_landmarks_and_merged_partial_sums(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "PARTS_PER_MERGE", 3)
    train_df = make_examples_df(spark, *make_nonlinear_data(3000)).repartition(10)
    model = SupportVectorRegressor(n_landmarks=80).fit(train_df)
    vectors, labels = make_nonlinear_data(300, seed=1)
    predicted = collect_predictions(
        model, make_examples_df(spark, [*vectors, *vectors[:7]])
    )
    assert len(model.basis.landmarks) == 80
    assert r2(labels, predicted[:300]) > 0.98
    assert list(predicted[300:]) == list(predicted[:7])


def test_fits_constant_label_or_single_row_and_rejects_empty_input(spark):
    for df in (
        make_examples_df(spark, [[1, 2]], [7]),
        make_examples_df(spark, make_nonlinear_data(20)[0], [7] * 20),
    ):
        model = SupportVectorRegressor(gamma="scale").fit(df)
        assert collect_predictions(model, df) == approx(7, abs=0.011)
    with pytest.raises(ValueError, match="no rows"):
        SupportVectorRegressor().fit(make_examples_df(spark, []))


def test_resolves_auto_scale_and_numeric_gamma(spark):
    variance = svr.cell_variance(make_examples_df(spark, [[0, 2], [4, 6]]))
    gammas = [svr.resolve_gamma(mode, 2, variance) for mode in ("auto", "scale", 3)]
    assert gammas == approx([0.5, 0.1, 3])
    assert svr.resolve_gamma("scale", 2, 0.0) == 1


def test_shared_passes_match_separate_fits_regardless_of_partitioning(spark):
    df = make_examples_df(spark, *make_nonlinear_data(120)).filter("fold < 2")
    regressor = SupportVectorRegressor(C=1)
    candidates = [{"gamma": "scale"}, {"kernel": "linear"}]
    examples = regressor._examples(df, "fold")
    separate_errors, _ = Regressor._cross_validate(regressor, examples, candidates)
    for n_partitions in (1, 2):
        shared_errors, _ = regressor.cross_validate(
            df.repartition(n_partitions), candidates
        )
        assert np.array(sorted(shared_errors)) == approx(
            np.array(sorted(separate_errors)), rel=1e-3
        )


def test_failed_fit_has_no_score_and_does_not_abort_search(spark):
    df = make_examples_df(spark, *make_nonlinear_data(60))
    overflow_params = {"kernel": "poly", "gamma": 1e200}
    result = search(SupportVectorRegressor(C=1), [overflow_params, {}], df.coalesce(1))
    assert (result.scores[0], result.best) == (
        None,
        1,
    ) and result.model.record.converged
    with pytest.raises(FitError):
        SupportVectorRegressor(**overflow_params).fit(df)


def test_fit_reaching_max_steps_is_recorded_as_not_converged(spark, tmp_path):
    SupportVectorRegressor(max_steps=1).fit(
        make_examples_df(spark, *make_nonlinear_data(60))
    ).save(str(tmp_path))
    assert not SupportVectorModel.load(str(tmp_path)).record.converged


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_large_partition_is_streamed_in_small_arrow_batches(
    spark, configure, large_types
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    configure("spark.sql.execution.arrow.useLargeVarTypes", large_types)
    columns = (
        "id AS key",
        "double(id) AS label",
        "array_repeat(1D, 12) AS features",
        "id % 2 fold",
    )
    packed_blocks = blocks.Blocks.of(
        spark.range(0, 10_000, numPartitions=1).selectExpr(*columns)
    )

    def measure_batches(batches, read_blocks=blocks.read_blocks):
        for batch in batches:
            label_sum = sum(
                block["label"].sum() for _, block in read_blocks([batch], 12)
            )
            yield pa.record_batch({"size": [batch.nbytes], "total": [label_sum]})

    batch_bytes, label_sums = zip(
        *packed_blocks.table.mapInArrow(
            measure_batches, "size bigint, total double"
        ).collect()
    )
    assert max(batch_bytes) < 170_000
    assert sum(label_sums) == sum(range(10_000))
    assert (packed_blocks.fold_sizes, packed_blocks.label_range) == (
        {0: 5_000, 1: 5_000},
        (0, 9_999),
    )


def compute_pass_sums(
    basis: tube.KernelBasis, solver: tube.NewtonSolver, block: np.ndarray
) -> np.ndarray:
    fit_group = shared_passes.FitGroup(basis, blocks.NO_FOLD, [0])
    return shared_passes._TrainingPass([fit_group], {0: solver}, 1, 1)._team_sums(
        fit_group, [block]
    )[0]


def test_training_pass_does_not_copy_block():
    block = np.zeros(60_000, blocks.row_dtype(14))
    block["features"], block["label"] = np.random.default_rng(0).random((60_000, 14)), 2
    basis = tube.KernelBasis("linear", 0, 14)
    solver = tube.NewtonSolver(1, 0.1, 1e-3, 9)
    tracemalloc.start()
    sums = compute_pass_sums(basis, solver, block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sums == approx(solver.sums(basis.expand(block["features"]), block["label"]))
    assert peak_bytes < block.nbytes / 2


def test_training_pass_skips_distant_landmarks_without_changing_sums(monkeypatch):
    block = np.zeros(12_000, blocks.row_dtype(2))
    rng = np.random.default_rng(0)
    block["features"] = rng.random((12_000, 2)) * [100, 1]
    block["label"] = np.sin(block["features"][:, 0])
    basis = tube.KernelBasis(
        "rbf", 1.0, 2, np.column_stack([np.arange(70.0), np.zeros(70)])
    )
    design_matrix = basis.expand(block["features"])
    penalty = basis.penalty()
    eval_counts = []

    def spy_kernel_values(kernel, arguments, evaluate=tube._kernel_values):
        eval_counts.append(arguments.size)
        return evaluate(kernel, arguments)

    monkeypatch.setattr(tube, "_kernel_values", spy_kernel_values)
    solver = tube.NewtonSolver(1, 0.1, 1e-3, 9)
    for phase in tube.UNDER_WAY:
        sums = compute_pass_sums(basis, solver, block)
        assert solver.phase == phase and sums == approx(
            solver.sums(design_matrix, block["label"]), abs=1e-7
        )
        solver = solver.advance(sums, penalty)
    assert sum(eval_counts) < design_matrix.size


def test_first_pass_does_not_copy_design_matrix():
    rng = np.random.default_rng(0)
    design_matrix = rng.random((5_000, 40))
    labels = rng.random(5_000)
    tracemalloc.start()
    sums = tube.NewtonSolver(1, 0.1, 1e-3, 9).sums(design_matrix, labels)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sums[41:] == approx(
        np.einsum("ij,ik->jk", design_matrix, design_matrix).ravel()
    )
    assert peak_bytes < design_matrix.nbytes / 10


def test_prediction_skips_distant_landmarks_and_is_batch_invariant(monkeypatch):
    rng, eval_counts = np.random.default_rng(0), []
    vectors = rng.random((600, 2)) * [130, 1] - [30, 0]
    weights = rng.normal(size=71)
    basis = tube.KernelBasis(
        "rbf", 1.0, 2, np.column_stack([np.arange(70.0), np.zeros(70)])
    )
    expected = basis.predict(vectors, weights)

    def spy_kernel_values(kernel, arguments, evaluate=tube._kernel_values):
        eval_counts.append(arguments.size)
        return evaluate(kernel, arguments)

    monkeypatch.setattr(tube, "_kernel_values", spy_kernel_values)
    predicted = svr._predict_batch(basis, weights, vectors)
    assert (
        predicted == approx(expected, rel=0, abs=1e-14)
        and sum(eval_counts) < 600 * 71 / 4
    )
    assert [
        svr._predict_batch(basis, weights, row[None])[0] for row in vectors
    ] == list(predicted)
