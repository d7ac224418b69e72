"""KNN price model queries. The reference SQL uses brute-force search; the Spark queries do not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models import tuning
from forecourt.models.knn import neighbor_prediction
from forecourt.operators import neighbors
from forecourt.operators.diagnostics import worst_segments
from forecourt.operators.encoding import apply_feature_weights
from forecourt.plans import country_studies
from forecourt.plans.searches import (
    fit_model,
    build_price_regressor,
    search_report,
    tune,
)
from forecourt.prices import COUNTRY_WEIGHT, KEY, KNN
from forecourt.queries.errors import MEASURES
from forecourt.queries.features import (
    STANDARDISE_TEMPLATE,
    WITH_DESIGN,
    training_design,
)

N_NEIGHBORS = 4


def _load_weighted_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the test and training splits with the country feature weight applied."""
    design = training_design(spark, data_dir)
    weighted_features = apply_feature_weights(
        "features", {design.encoder.code_index: COUNTRY_WEIGHT}
    )
    columns = KEY, "label", weighted_features.alias("features")
    return design.test.select(*columns), design.train.select(*columns)


FEATURE_COLUMNS = (
    "x_income",
    "x_subsidy",
    "x_country",
    "x_crude",
    "x_tax",
    "x_year",
    "x_month",
)
COUNTRY_WEIGHT_TEMPLATE = "* REPLACE ({} * x_country AS x_country), x_country AS code, sign(flag) AS flag_size"
MANHATTAN_EXPR = "if(q.flag = c.flag, 0, q.flag_size + c.flag_size) + " + " + ".join(
    f"abs(q.{column} - c.{column})" for column in FEATURE_COLUMNS
)
EUCLIDEAN_EXPR = "sqrt(if(q.flag = c.flag, 0, q.flag_size + c.flag_size) + {})".format(
    " + ".join(
        f"(q.{column} - c.{column}) * (q.{column} - c.{column})"
        for column in FEATURE_COLUMNS
    )
)
NEAREST_NEIGHBORS_TEMPLATE = """(
    SELECT row_id, generate_subscripts(best, 1)::INT AS neighbor_rank, unnest(best, max_depth := 2)
    FROM (
        SELECT q.row_id, min({{
            rounded: round({distance}, 9), neighbor_id: c.row_id, distance: {distance},
            neighbor_label: c.label, neighbor_code: c.code
        }}, {k}) AS best
        FROM ({queries}) q JOIN points c ON c.split = 'train' {only}
        GROUP BY q.row_id
    )
)"""
TEST_POINTS = "FROM points WHERE split = 'test'"
TEST_NEIGHBORS = NEAREST_NEIGHBORS_TEMPLATE.format(
    distance=MANHATTAN_EXPR, k=4, queries=TEST_POINTS, only=""
)
WEIGHTED_MEAN_EXPR = """coalesce(
    avg(neighbor_label) FILTER (distance = 0), sum(neighbor_label / distance) / sum(1 / distance)
)"""
WITH_POINTS = f"{WITH_DESIGN}, points AS (SELECT {COUNTRY_WEIGHT_TEMPLATE.format(10)} FROM design)"
TEST_PREDICTIONS = f"""(
    SELECT row_id, region, label AS actual, {WEIGHTED_MEAN_EXPR} AS predicted,
        avg(neighbor_label) AS predicted_uniform, bool_or(neighbor_code != code) AS leaking
    FROM {TEST_NEIGHBORS} JOIN points USING (row_id) GROUP BY row_id, region, label
)"""

NEIGHBOR_PAIRS_SQL = f"""{WITH_POINTS}
SELECT 'manhattan' AS metric, row_id, neighbor_rank, neighbor_id, distance FROM {TEST_NEIGHBORS}
UNION ALL SELECT 'euclidean', row_id, neighbor_rank, neighbor_id, distance
FROM {NEAREST_NEIGHBORS_TEMPLATE.format(distance=EUCLIDEAN_EXPR, k=4, queries=TEST_POINTS, only="")}"""


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact four nearest training rows for each test row under both distance metrics."""
    test_df, train_df = _load_weighted_splits(spark, data_dir)
    index = neighbors.NeighborIndex.build(train_df.drop("label"), N_NEIGHBORS)
    neighbors_df = index.search(test_df.drop("label"), N_NEIGHBORS, neighbors.METRICS)
    return neighbors.neighbor_pairs(neighbors_df, KEY, "metric")


def knn_join_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours in the training set by probing fewer index cells."""
    test_df, train_df = _load_weighted_splits(spark, data_dir)
    return neighbors.knn_join(
        test_df, train_df, KEY, N_NEIGHBORS, "manhattan", exact=False
    )


NEIGHBOR_PREDICTIONS_SQL = f"""{WITH_POINTS}
SELECT row_id, actual, predicted, predicted_uniform FROM {TEST_PREDICTIONS}"""


def knn_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices from the four nearest neighbours with distance and uniform weights."""
    design = training_design(spark, data_dir)
    neighbors_df = fit_model(KNN, design).with_neighbors(
        design.test.select(KEY, "label", "features")
    )
    return neighbors_df.select(
        KEY,
        F.col("label").alias("actual"),
        neighbor_prediction("distance").alias("predicted"),
        neighbor_prediction("uniform").alias("predicted_uniform"),
    )


REGION_ERRORS_SQL = f"""{WITH_POINTS}
SELECT region, row_number() OVER (ORDER BY round(rmse, 9) DESC, region)::INT AS position,
    * EXCLUDE region
FROM (SELECT coalesce(region, 'nan') AS region, {MEASURES} FROM {TEST_PREDICTIONS} GROUP BY 1)"""


def knn_region_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KNN pipeline end to end and rank regions by descending test RMSE."""
    design = training_design(spark, data_dir)
    test_df = design.test.selectExpr("region", "label AS actual", "features")
    return worst_segments(fit_model(KNN, design).transform(test_df), "region")


OUT_OF_FOLD = {
    "queries": "FROM points WHERE split = 'train'",
    "only": "AND c.fold != q.fold",
}
FOLD_ERRORS_SQL = f"""{WITH_POINTS}
SELECT fold, count(*) AS n, avg(error ^ 2) AS mse, avg(mse) OVER () AS cv_mse,
    sqrt(cv_mse) AS cv_rmse
FROM (
    SELECT fold, label - {WEIGHTED_MEAN_EXPR} AS error
    FROM {NEAREST_NEIGHBORS_TEMPLATE.format(distance=MANHATTAN_EXPR, k=4, **OUT_OF_FOLD)} JOIN points USING (row_id)
    GROUP BY row_id, fold, label
) GROUP BY fold"""


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model error with five-fold cross-validation on the training set."""
    design = training_design(spark, data_dir)
    return tuning.cross_validate(build_price_regressor(KNN, design), design.train)


CANDIDATE_ERRORS = f"""
    SELECT candidate, fold,
        label - if(weights = 'uniform', avg(neighbor_label), {WEIGHTED_MEAN_EXPR}) AS error
    FROM found JOIN settings ON found.metric = settings.metric AND neighbor_rank <= n_neighbors
    JOIN points USING (row_id) GROUP BY candidate, weights, row_id, fold, label"""
GRID_SCORES_SQL = f"""{WITH_POINTS}, settings AS (
    SELECT (number + 1)::INT AS candidate, ['euclidean', 'manhattan'][number // 16 + 1] AS metric,
        [3, 4, 5, 7, 9, 11, 15, 20][number // 2 % 8 + 1] AS n_neighbors,
        ['uniform', 'distance'][number % 2 + 1] AS weights
    FROM range(32) AS numbers(number)
), validated AS (
    WITH found AS (
        SELECT 'euclidean' AS metric, *
        FROM {NEAREST_NEIGHBORS_TEMPLATE.format(distance=EUCLIDEAN_EXPR, k=20, **OUT_OF_FOLD)}
        UNION ALL SELECT 'manhattan', *
        FROM {NEAREST_NEIGHBORS_TEMPLATE.format(distance=MANHATTAN_EXPR, k=20, **OUT_OF_FOLD)}
    )
    SELECT candidate, avg(mse) AS cv_mse
    FROM (SELECT candidate, avg(error ^ 2) AS mse FROM ({CANDIDATE_ERRORS}) GROUP BY candidate, fold)
    GROUP BY candidate
), tested AS (
    WITH found AS (
        SELECT 'euclidean' AS metric, *
        FROM {NEAREST_NEIGHBORS_TEMPLATE.format(distance=EUCLIDEAN_EXPR, k=20, queries=TEST_POINTS, only="")}
        UNION ALL SELECT 'manhattan', *
        FROM {NEAREST_NEIGHBORS_TEMPLATE.format(distance=MANHATTAN_EXPR, k=20, queries=TEST_POINTS, only="")}
    )
    SELECT candidate, sqrt(avg(error ^ 2)) AS rmse FROM ({CANDIDATE_ERRORS}) GROUP BY candidate
)
SELECT settings.*, cv_mse, row_number() OVER (ORDER BY round(cv_mse, 12), candidate) = 1 AS is_best,
    if(is_best, rmse, NULL) AS test_rmse
FROM settings JOIN validated USING (candidate) JOIN tested USING (candidate)"""


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all 32 hyperparameter combinations and report test RMSE for the best one."""
    design = training_design(spark, data_dir)
    param_schema = "metric string, n_neighbors int, weights string"
    return search_report(tune(KNN, design), param_schema, design, "rmse")


STANDARDISED_POINTS = f"""
WITH known AS (FROM design WHERE split = 'train')
SELECT design.* REPLACE ({", ".join(f"{STANDARDISE_TEMPLATE.format(c, 'known')} AS {c}" for c in FEATURE_COLUMNS)}),
    x_country AS code, if(flag = 0, 0, 1 / sqrt(share * (1 - share))) AS flag_size
FROM design
JOIN (SELECT flag, count(*) / sum(count(*)) OVER () AS share FROM known GROUP BY flag)
    USING (flag)"""
TARGET_ENCODED_POINTS = """
SELECT design.* REPLACE (coalesce(mean, (SELECT avg(label) FROM train)) AS x_country),
    x_country AS code, sign(flag) AS flag_size
FROM design
LEFT JOIN (SELECT coalesce(country, 'nan') AS name, avg(label) AS mean FROM train GROUP BY name)
    ON name = coalesce(country, 'nan')"""
VARIANT_TEMPLATE = """(
    WITH points AS MATERIALIZED ({points})
    SELECT {variant}, count_if(leaking)::BIGINT AS n_leaking, {measures} FROM {predictions}
)"""
VARIANT_PARTS = {"measures": MEASURES, "predictions": TEST_PREDICTIONS}
ENCODING_VARIANTS = " UNION ALL ".join(
    VARIANT_TEMPLATE.format(
        points=points_sql, variant=f"'{name}' AS encoding", **VARIANT_PARTS
    )
    for name, points_sql in [
        ("boosted", f"SELECT {COUNTRY_WEIGHT_TEMPLATE.format(10)} FROM design"),
        ("standardised", STANDARDISED_POINTS),
        ("target", TARGET_ENCODED_POINTS),
    ]
)
ENCODING_ERRORS_SQL = (
    f"{WITH_DESIGN} SELECT encoding, n, mae, rmse, r2 FROM ({ENCODING_VARIANTS})"
)


def knn_encoding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics across three encodings of the country feature."""
    return country_studies.compare_encodings(training_design(spark, data_dir))


WEIGHT_VARIANTS = " UNION ALL ".join(
    VARIANT_TEMPLATE.format(
        points=f"SELECT {COUNTRY_WEIGHT_TEMPLATE.format(weight)} FROM design",
        variant=f"{weight} AS country_weight",
        **VARIANT_PARTS,
    )
    for weight in (1, 2, 5, 10)
)
WEIGHT_SWEEP_SQL = f"""{WITH_DESIGN}
SELECT country_weight, n, n_leaking, rmse FROM ({WEIGHT_VARIANTS})"""


def knn_country_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and count test rows with cross-country neighbours for each country weight."""
    return country_studies.sweep_country_weight(training_design(spark, data_dir))
