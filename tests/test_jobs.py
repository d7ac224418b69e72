from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest
from pytest import approx

from forecourt import cli
from forecourt.operators.encoding import add_date_parts
from forecourt.operators.validation import MissingColumnsError
from forecourt.plans.analysis import analyse_errors
from forecourt.plans.model_folder import ModelFolder
from forecourt.plans.scoring import load_scorer, score_scenarios
from forecourt.plans.searches import TuningMode
from forecourt.plans.startup import ensure_models_ready
from forecourt.plans.sweeps import what_if_sweep
from forecourt.plans.training import train_models
from forecourt.prices import FOREST, KNN, SVM
from forecourt.queries import features, profile, quality, serving
from forecourt.queries.tables import table
from forecourt.sources.store import COMPLETE_MARKER, read_table
from tests.comparing import assert_matches_sql, run_sql, collect_sorted_tuples

VERBATIM_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@pytest.fixture
def own_copy(trained, tmp_path) -> Path:
    return shutil.copytree(trained[0], tmp_path / "models")


def get_modification_times(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def read_latest_comparison(folder) -> dict:
    return json.loads(max(Path(folder).glob("registry/*/comparison.json")).read_text())


def test_training_rejects_invalid_inputs(spark, history, data_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown selection"):
        train_models(spark, history, str(tmp_path), "boosted")
    with pytest.raises(FileNotFoundError):
        train_models(spark, f"{tmp_path}/absent", str(tmp_path))
    with pytest.raises(MissingColumnsError, match="petrol_usd_liter"):
        train_models(spark, f"{data_dir}/new_observations.parquet", str(tmp_path))


def test_retraining_one_model_leaves_others_unchanged(
    spark, history, own_copy, tmp_path
):
    folder = ModelFolder(spark, str(own_copy))
    before = read_latest_comparison(own_copy)
    holdout_df = folder.load_holdout().drop("features")

    def collect_forest_predictions() -> list[tuple]:
        return collect_sorted_tuples(
            folder.load_models([FOREST])[FOREST].transform(holdout_df),
            "row_id",
            "predicted",
        )

    predictions = collect_forest_predictions()
    svm_mtimes = get_modification_times(own_copy / "models" / "svm")
    subset_df = spark.read.parquet(history).where("country > 'H'").drop("note")
    subset_df.write.csv(f"{tmp_path}/csv", **VERBATIM_CSV)
    job = train_models(spark, f"{tmp_path}/csv", folder.root, "knn", TuningMode.NONE)

    after = read_latest_comparison(own_copy)["models"]
    assert collect_sorted_tuples(job.summary, "model", "model_order") == [(KNN, 1)]
    assert [after[name] == before["models"][name] for name in after] == [
        False,
        True,
        True,
    ]
    assert (
        collect_forest_predictions(),
        get_modification_times(own_copy / "models" / "svm"),
    ) == (predictions, svm_mtimes)


def test_ensure_models_ready_rebuilds_only_when_outputs_are_incomplete(
    spark, history, own_copy
):
    def run_startup(**options) -> tuple[bool, bool, bool]:
        state = ensure_models_ready(
            spark, history, str(own_copy), tuning=TuningMode.NONE, **options
        )
        return state.trained, state.overview_written, state.ready

    def remove_complete_marker(output: str) -> None:
        next(own_copy.glob(f"{output}/*/{COMPLETE_MARKER}")).unlink()

    mtimes = get_modification_times(own_copy / "models")
    assert run_startup() == (False, False, True)
    remove_complete_marker("overview/trend")
    assert run_startup() == (False, True, True)
    assert get_modification_times(own_copy / "models") == mtimes
    remove_complete_marker("models/rf")
    assert run_startup() == (True, True, True)


def test_metrics_are_recovered_after_interrupted_registry_write(
    spark, history, own_copy
):
    before = read_latest_comparison(own_copy)
    mtimes = get_modification_times(own_copy / "models")
    next(own_copy.glob(f"registry/*/{COMPLETE_MARKER}")).unlink()
    metrics_df = load_scorer(spark, history, str(own_copy)).test_metrics.table
    assert dict(collect_sorted_tuples(metrics_df, "model", "r2")) == {
        name: entry["metrics"]["R2"] for name, entry in before["models"].items()
    }
    state = ensure_models_ready(spark, history, str(own_copy))
    assert (
        state.ready,
        state.trained,
        get_modification_times(own_copy / "models"),
    ) == (True, False, mtimes)
    assert ModelFolder(spark, str(own_copy)).load_registry().count() == 3
    assert read_latest_comparison(own_copy) | {"generated_at": None} == before | {
        "generated_at": None
    }


def test_training_accepts_year_and_month_instead_of_date(
    spark, history, data_dir, tmp_path
):
    add_date_parts(spark.read.parquet(history)).drop("date").write.parquet(
        f"{tmp_path}/monthly"
    )
    train_models(
        spark, f"{tmp_path}/monthly", f"{tmp_path}/models", "rf", TuningMode.NONE
    )
    trend_df = read_table(spark, f"{tmp_path}/models/overview/trend")
    assert_matches_sql(trend_df, profile.MONTHLY_MEAN_SQL, data_dir)


def test_sweeps_use_latest_report_per_country_as_baseline(
    spark, history, data_dir, trained, tmp_path
):
    mtimes = get_modification_times(Path(trained[0]))
    curves = (
        what_if_sweep(spark, history, trained[0], str(tmp_path)).toArrow().to_pandas()
    )
    latest_reports_sql = f"""{features.WITH_DESIGN}
        FROM observations SEMI JOIN design USING (row_id) WHERE country IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country ORDER BY date DESC, row_id DESC) = 1"""
    baselines = run_sql(latest_reports_sql, data_dir).to_pandas()
    points = curves.merge(baselines, on="country", validate="m:1")
    assert len(points) == len(curves) == len(baselines) * 3 * (261 + 1001)
    assert not curves.duplicated(["country", "model", "varied", "step_no"]).any()
    assert points.base_row_id.equals(points.row_id) and (points.predicted >= 0).all()
    for feature, start, steps_per_unit in [
        ("brent_crude_usd", 20, 2),
        ("tax_percentage", 0, 10),
    ]:
        curve = points[points.varied == feature]
        baseline_points = curve[curve.value == curve[feature]]
        assert curve.value.equals(start + curve.step_no / steps_per_unit)
        assert baseline_points.predicted.equals(baseline_points.base_predicted)
        assert (
            (curve.predicted != curve.base_predicted).groupby(curve.model).any().all()
        )
    assert len(baseline_points) and get_modification_times(Path(trained[0])) == mtimes


def test_ensure_ready_exit_code_reflects_model_readiness(spark, own_copy, tmp_path):
    arguments = ["ensure-ready", f"{tmp_path}/absent", str(own_copy)]
    assert cli.main(arguments) == 0
    assert cli.main([*arguments, "--force"]) == 1


def test_error_analysis_requires_all_models(spark, own_copy, tmp_path):
    next(own_copy.glob(f"models/svm/*/{COMPLETE_MARKER}")).unlink()
    with pytest.raises(FileNotFoundError, match="svm"):
        analyse_errors(spark, str(own_copy), f"{tmp_path}/out")


def test_scenarios_are_scored_with_requested_model(spark, history, data_dir, tmp_path):
    scenarios_df = table(spark, data_dir, "scenarios")
    results = score_scenarios(
        scenarios_df, history, f"{tmp_path}/models", f"{tmp_path}/out"
    ).collect()
    validation = (
        run_sql(quality.SCENARIO_VALIDATION_SQL, data_dir)
        .to_pandas()
        .set_index("scenario_id")
    )
    comparison = run_sql(serving.BASELINE_COMPARISON_SQL, data_dir).to_pandas()
    comparison = comparison.pivot(index="scenario_id", columns="kind", values="price")
    scenarios_by_id = {row.scenario_id: row for row in scenarios_df.collect()}
    entries = read_latest_comparison(tmp_path / "models")["models"]
    predictions_by_inputs = {}

    assert sorted(result.scenario_id for result in results) == sorted(scenarios_by_id)
    for result in results:
        scenario = scenarios_by_id[result.scenario_id]
        error = validation.problems[result.scenario_id]
        if error:
            assert result[1:] == (scenario.model, error, *[None] * 9)
            continue
        expected = comparison.loc[result.scenario_id]
        metrics = entries[result.model]["metrics"]
        means = [result.region_mean or float("nan"), result.global_mean]
        assert means == approx(
            [expected.region_mean, expected.global_mean], nan_ok=True
        )
        assert result.model != KNN or result.predicted == approx(expected.prediction)
        assert (
            0
            <= result.predicted
            == predictions_by_inputs.setdefault(scenario[1:10], result.predicted)
        )
        assert (result.error, result.period) == (
            None,
            f"{scenario.month:02d}/{scenario.year}",
        )
        assert result.r2 == metrics["R2"] and (result.confidence == "high") == (
            result.r2 > 0.85
        )
        assert result.accuracy_mape == approx(100 - metrics["MAPE"], abs=0.0051)


def test_cli_runs_jobs(spark, history, data_dir, trained, tmp_path, capsys):
    new_reports_path = f"{data_dir}/new_observations.parquet"
    runs_path = f"{data_dir}/training_runs.parquet"
    assert cli.main(["validate", history, f"{tmp_path}/a"]) == 0
    scoring_args = [
        "score-reports",
        new_reports_path,
        trained[0],
        f"{tmp_path}/b",
        "--using",
        SVM,
    ]
    assert cli.main(scoring_args) == 0
    assert cli.main(["write-registries", runs_path, f"{tmp_path}/c"]) == 0
    assert cli.main(["merge-runs", runs_path, f"{tmp_path}/c", f"{tmp_path}/d"]) == 0
    assert "unseen_country" in capsys.readouterr().out
    assert cli.main(["ingest", f"{tmp_path}/absent", f"{tmp_path}/e"]) == 1
