"""Price prediction queries for what-if scenarios and unlabelled reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import scoring, sweeps
from forecourt.plans.model_folder import ModelFolder, SavedModel
from forecourt.plans.searches import fit_model
from forecourt.prices import KNN
from forecourt.queries.features import (
    NEW_REPORTS_CTE,
    VALID_SCENARIOS_CTE,
    training_design,
)
from forecourt.queries.neighbors import (
    COUNTRY_WEIGHT_TEMPLATE,
    MANHATTAN_EXPR,
    NEAREST_NEIGHBORS_TEMPLATE,
    WEIGHTED_MEAN_EXPR,
    WITH_POINTS,
)
from forecourt.queries.profile import FINITE_PRICES
from forecourt.queries.quality import INPUT_CHECK_EXPRS
from forecourt.queries.tables import read_observations, table, table_path
from forecourt.runtime import scratch_folder


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each scenario with its requested model, adding confidence and baseline mean prices."""
    return scoring.score_scenarios(
        table(spark, data_dir, "scenarios"),
        table_path(data_dir, "observations"),
        scratch_folder(spark, "models"),
        scratch_folder(spark, "answers"),
    )


def what_if_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's price with all three models over a range of crude or tax values."""
    models_dir = scratch_folder(spark, "models")
    curves_dir = scratch_folder(spark, "curves")
    return sweeps.what_if_sweep(
        spark, table_path(data_dir, "observations"), models_dir, curves_dir
    )


TARGET_FEATURES_SQL = f"SELECT {COUNTRY_WEIGHT_TEMPLATE.format(10)} FROM asked"
PREDICTIONS_CTE = f"""priced AS (
    SELECT row_id, greatest({WEIGHTED_MEAN_EXPR}, 0) AS predicted
    FROM {NEAREST_NEIGHBORS_TEMPLATE.format(distance=MANHATTAN_EXPR, k=4, queries=TARGET_FEATURES_SQL, only="")} GROUP BY row_id
)"""
NEW_PRICES_SQL = f"""{WITH_POINTS}, {NEW_REPORTS_CTE}, asked AS (FROM new_reports), {PREDICTIONS_CTE}
SELECT row_id, error, predicted, unseen_country
FROM (SELECT row_id, nullif(concat_ws(',', {INPUT_CHECK_EXPRS}), '') AS error FROM new_observations)
LEFT JOIN new_reports USING (row_id) LEFT JOIN priced USING (row_id)"""


def score_new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoder and KNN model, then use them to predict prices for new reports."""
    design = training_design(spark, data_dir)
    model_folder = ModelFolder(spark, scratch_folder(spark, "models"))
    model_folder.save_model(
        KNN, fit_model(KNN, design), model_folder.save_encoder(design.encoder)
    )
    reports_df = table(spark, data_dir, "new_observations")
    return scoring.score_new_reports(
        reports_df, model_folder.root, scratch_folder(spark, "priced")
    )


BASELINE_COMPARISON_SQL = f"""{WITH_POINTS}, {VALID_SCENARIOS_CTE}, asked AS (FROM valid_scenarios),
{PREDICTIONS_CTE}
SELECT *, round(if(kind = 'region_mean', round(price, 4), price), 3) AS shown_price FROM (
    SELECT scenario_id, unnest(['prediction', 'region_mean', 'global_mean']) AS kind,
        unnest([predicted, mean, (SELECT avg(x) FROM {FINITE_PRICES})]) AS price
    FROM asked JOIN priced USING (row_id)
    LEFT JOIN (SELECT region, avg(x) AS mean FROM {FINITE_PRICES} GROUP BY region) USING (region)
)"""


def baseline_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid scenario's KNN prediction with the regional and global mean prices."""
    design = training_design(spark, data_dir)
    model = SavedModel(design.encoder, fit_model(KNN, design))
    baselines = scoring.Baselines.of(read_observations(spark, data_dir))
    return scoring.compare_to_baselines(
        table(spark, data_dir, "scenarios"), model, baselines
    )
