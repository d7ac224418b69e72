"""Compare every SQL-expressible query with DuckDB on regular and edge-case tables."""

from __future__ import annotations

from functools import partial

import pytest

from forecourt.queries import (
    features,
    neighbors,
    profile,
    quality,
    serving,
)
from forecourt.runtime import run_concurrently
from tests.comparing import assert_matches_sql, physical_plan
from tests.odd_tables import write_edge_case_tables

SQL_BY_QUERY = {
    quality.check_required_columns: quality.MISSING_COLUMNS_SQL,
    quality.select_required: quality.REQUIRED_COLUMNS_SQL,
    quality.validate_observations: quality.REPORT_VALIDATION_SQL,
    quality.validate_scenarios: quality.SCENARIO_VALIDATION_SQL,
    quality.invalid_levels: quality.INVALID_LEVELS_SQL,
    quality.present_levels: quality.PRESENT_LEVELS_SQL,
    quality.flag_unseen: quality.UNSEEN_FLAGS_SQL,
    quality.parse_date: quality.PARSED_DATES_SQL,
    quality.drop_missing: quality.DATED_PRICES_SQL,
    quality.numeric_columns: quality.NUMERIC_COLUMNS_SQL,
    quality.segment_filter: quality.MOST_SUBSIDISED_SQL,
    profile.preview: profile.FIRST_REPORTS_SQL,
    profile.dataset_snapshot: profile.SNAPSHOT_SQL,
    profile.column_profile: profile.COLUMN_PROFILE_SQL,
    profile.distinct_values: profile.DISTINCT_VALUES_SQL,
    profile.describe_numeric: profile.DESCRIPTION_SQL,
    profile.center_stats: profile.PRICE_CENTER_SQL,
    profile.group_mean: profile.REGION_MEANS_SQL,
    profile.group_median_order: profile.REGIONS_BY_MEDIAN_SQL,
    profile.box_stats: profile.REGION_BOXES_SQL,
    profile.box_outliers: profile.PRICE_OUTLIERS_SQL,
    profile.histogram: profile.PRICE_HISTOGRAM_SQL,
    profile.monthly_mean: profile.MONTHLY_MEAN_SQL,
    profile.correlation_matrix: profile.CORRELATIONS_SQL,
    profile.category_variance_share: profile.VARIANCE_SHARES_SQL,
    profile.dataset_overview: profile.OVERVIEW_SQL,
    features.date_parts: features.DATE_PARTS_SQL,
    features.one_hot: features.REGION_FLAGS_SQL,
    features.ordinal_encode: features.LEVEL_RANKS_SQL,
    features.label_encode: features.COUNTRY_CODES_SQL,
    features.standard_scale: features.STANDARD_SCORES_SQL,
    features.fit_features: features.DESIGN_MATRIX_SQL,
    features.assemble_features: features.FEATURE_VECTORS_SQL,
    features.feature_weight: features.FEATURE_STDDEVS_SQL,
    features.apply_features: features.ENCODED_NEW_REPORTS_SQL,
    features.train_test_split: features.HASH_SPLIT_SQL,
    features.train_test_split_exact: features.EXACT_SPLIT_SQL,
    features.sample_n: features.NESTED_SAMPLES_SQL,
    features.kfold_assign: features.FOLDS_SQL,
    features.split_summary: features.SPLIT_SUMMARY_SQL,
    features.holdout_store: features.HOLDOUT_SQL,
    features.encoder_store: features.ENCODED_SCENARIOS_SQL,
    features.ml_stage_store: features.NEW_REPORT_VECTORS_SQL,
    neighbors.knn_join: neighbors.NEIGHBOR_PAIRS_SQL,
    neighbors.knn_regress: neighbors.NEIGHBOR_PREDICTIONS_SQL,
    neighbors.knn_region_errors: neighbors.REGION_ERRORS_SQL,
    neighbors.cross_validate: neighbors.FOLD_ERRORS_SQL,
    neighbors.grid_search: neighbors.GRID_SCORES_SQL,
    neighbors.knn_encoding_comparison: neighbors.ENCODING_ERRORS_SQL,
    neighbors.knn_country_weight_sweep: neighbors.WEIGHT_SWEEP_SQL,
    serving.score_new_observations: serving.NEW_PRICES_SQL,
    serving.baseline_compare: serving.BASELINE_COMPARISON_SQL,
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def odd_dir(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir, data_dir)
    return str(output_dir)


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture plans of checkpointed or written DataFrames; the final plan shows only their scans."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def record_plan(df):
        plans.append(physical_plan(df))
        return df

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_plan(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_plan(df))))
    return plans


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, odd_dir, stored_plans, query):
    input_dirs = data_dir, odd_dir
    results = run_concurrently(
        spark, [partial(query, spark, input_dir) for input_dir in input_dirs]
    )
    for result_df, input_dir in zip(results, input_dirs):
        plan = "".join([physical_plan(result_df), *stored_plans])
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result_df, SQL_BY_QUERY[query], input_dir)
