from __future__ import annotations

from math import inf, nan

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from pytest import approx

from forecourt.models import SupportVectorRegressor
from forecourt.operators import encoding
from forecourt.operators.features import (
    FeatureEncoder,
    FeatureSpec,
    FittedEncoder,
    fit_features,
)
from forecourt.operators.validation import (
    MissingColumnsError,
    flag_unseen,
    select_required,
)
from forecourt.sources.store import save_artifact, write_table
from tests.comparing import collect_sorted_tuples

SPEC = FeatureSpec(
    key="id",
    target="rent",
    date="listed",
    one_hot="kind",
    ordinals={"grade": ("C", "B", "A")},
    coded="town",
    measures=("area",),
)


@pytest.fixture
def flats(frame):
    towns = [" Öl, upper", "b", None, "A"]
    kinds = ["loft", "villa", None]
    rows = [
        (
            n,
            f"202{n % 3}-0{1 + n % 4}-01",
            kinds[n % 3],
            "ABC"[n % 3],
            towns[n % 4],
            20 + n,
            5 * n,
        )
        for n in range(60)
    ]
    rows.append((60, "junk", "loft", "a", "A", None, nan))
    rows.append((None, "2020-01-01", "loft", "A", "A", 1, 1))
    schema = "id int, listed string, kind string, grade string, town string, area int, rent double"
    return frame(rows, schema)


def test_year_and_month_are_preserved_only_if_both_exist(frame):
    df = frame([("2021-02-03", 1999, 7)], "date string, year int, month int")
    assert collect_sorted_tuples(encoding.add_date_parts(df), "year", "month") == [
        (1999, 7)
    ]
    assert collect_sorted_tuples(
        encoding.add_date_parts(df.drop("month")), "year", "month"
    ) == [(2021, 2)]
    with pytest.raises(MissingColumnsError, match="date"):
        encoding.add_date_parts(df.drop("date", "year"))


def test_one_hot_encodes_unseen_values_as_reference_category(frame):
    encoder = encoding.OneHot.fit(frame(zip("CABA"), "x string"), "x")
    encoded_df = frame(zip("ABZ"), "x string").select(
        "x", *encoder.flags(), encoder.hot_feature()
    )
    assert encoder.names == ["x_B", "x_C"]
    assert collect_sorted_tuples(encoded_df) == [
        ("A", 0, 0, None),
        ("B", 1, 0, "x_B"),
        ("Z", 0, 0, None),
    ]


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="label codes"):
        encoding.OneHot.fit(spark.range(encoding.MAX_ONE_HOT_VALUES + 1), "id")


@pytest.mark.parametrize("size", ["many_partitions", "no_broadcasts"])
def test_unseen_categories_get_the_median_code(frame, size, request):
    request.getfixturevalue(size)
    encoder = encoding.LabelCodes.fit(frame(zip("DCABA"), "x string"), "x")
    encoded_df = encoder.apply(
        frame(zip(["D", "Z", None]), "x string"), "code", "unseen"
    )
    assert collect_sorted_tuples(encoded_df) == [
        (None, 1, True),
        ("D", 3, False),
        ("Z", 1, True),
    ]


def test_null_is_always_flagged_as_unseen(frame):
    history_df = frame(zip(["a", None]), "x string")
    df = frame(zip(["a", "A", None]), "x string")
    assert collect_sorted_tuples(flag_unseen(df, history_df, "x")) == [
        (None, True),
        ("A", True),
        ("a", False),
    ]


def test_unknown_ordinal_levels_are_quarantined_or_raise_in_strict_mode(frame):
    df = frame(zip(["High", "low", None]), "x string")
    levels = {"x": ["Low", "Middle", "High"]}
    encoded_df, invalid_df = encoding.ordinal_encode(df, levels)
    assert (collect_sorted_tuples(encoded_df), collect_sorted_tuples(invalid_df)) == (
        [(2,)],
        [(None, "x"), ("low", "x")],
    )
    with pytest.raises(ValueError, match="x=None, x='low'"):
        encoding.ordinal_encode(df, levels, strict=True)


def test_scaling_uses_population_standard_deviation(frame):
    train_df = frame(
        [(x, 0.1, nan) for x in (1, 2, 3, 4, inf)],
        "x double, flat double, empty double",
    )
    scalers = encoding.fit_scaling(train_df, train_df.columns)
    df = frame([(1, 2.1, 1), (nan, 0.1, None)], train_df.schema)
    assert collect_sorted_tuples(
        df.select(*(scalers[name].apply(name) for name in df.columns))
    ) == [
        (None, 0, None),
        (approx(-1.341641), approx(2), None),
    ]


def test_weights_apply_to_first_and_last_features(frame):
    df = frame([([1, 2, 3],)], "v array<double>")
    assert collect_sorted_tuples(
        df.select(encoding.apply_feature_weights("v", {0: 10, 2: 0.5}))
    ) == [([10, 2, 1.5],)]


def test_missing_columns_are_reported_in_sorted_order(flats):
    with pytest.raises(MissingColumnsError, match="area, listed, rent$"):
        fit_features(flats.drop("rent", "area", "listed"), SPEC)
    with pytest.raises(MissingColumnsError, match="x, y$"):
        select_required(flats, {"y": "int", "area": "double", "x": "int"})


def test_fit_features_supports_custom_spec(flats):
    dataset = fit_features(flats, SPEC)
    expected_names = [
        "kind_nan",
        "kind_villa",
        "grade",
        "town",
        "area",
        "year",
        "month",
    ]
    assert (
        dataset.encoder.feature_names
        == encoding.feature_names(dataset.rows)
        == expected_names
    )
    assert dataset.rows.filter("id = 1").first().features[:4] == [0, 1, 1, 2]
    invalid_rows = collect_sorted_tuples(dataset.unusable, "id", "problems")
    assert invalid_rows == [(None, "id"), (60, "listed,grade,area,rent")]
    assert dataset.train.count() + dataset.test.count() == 60


def test_held_out_rows_do_not_leak_into_fitted_encoder(flats):
    dataset = fit_features(flats, SPEC)
    is_held_out = F.col("id").isin([row.id for row in dataset.test.collect()])
    overrides = {"area": 9999, "town": "!", "kind": "!"}
    modified_df = flats.withColumns(
        {
            name: F.when(is_held_out, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    assert collect_sorted_tuples(
        fit_features(modified_df, SPEC).train, "features"
    ) == collect_sorted_tuples(dataset.train, "features")


def test_reloaded_encoder_produces_same_features_without_broadcast(
    flats, tmp_path, request
):
    expected = collect_sorted_tuples(fit_features(flats, SPEC).rows, "id", "features")
    request.getfixturevalue("no_broadcasts")
    fit_features(flats, SPEC).encoder.save(str(tmp_path))
    loaded_encoder = FittedEncoder.load(str(tmp_path))
    assert not loaded_encoder.codes.codes.is_small
    assert (
        collect_sorted_tuples(
            loaded_encoder.transform(flats.filter("id < 60")), "id", "features"
        )
        == expected
    )


def test_encoder_requires_training_rows_and_fit_before_transform(flats):
    with pytest.raises(ValueError, match="No usable training row"):
        fit_features(flats.filter("id = 60"), SPEC)
    with pytest.raises(RuntimeError, match="not fitted"):
        FeatureEncoder(SPEC).transform(flats)


def test_load_rejects_non_encoder_artifacts(spark, flats, tmp_path):
    save_artifact(spark, f"{tmp_path}/model", "random forest model", {}, {})
    write_table(flats, f"{tmp_path}/table")
    for folder in ("model", "table"):
        with pytest.raises(TypeError, match="not a saved feature encoder"):
            FittedEncoder.load(f"{tmp_path}/{folder}")


def test_encoder_and_model_are_saved_as_one_ml_pipeline(flats, tmp_path):
    df = flats.filter("id < 60")
    regressor = SupportVectorRegressor(keyCol="id", labelCol="rent")
    pipeline = Pipeline(stages=[FeatureEncoder(SPEC), regressor])
    pipeline.fit(df, {regressor.kernel: "linear"}).save(f"{tmp_path}/pipeline")
    predictions_df = PipelineModel.load(f"{tmp_path}/pipeline").transform(
        df.drop("rent")
    )
    assert collect_sorted_tuples(predictions_df, "id", "predicted") == [
        (n, approx(5 * n, abs=0.02)) for n in range(60)
    ]
