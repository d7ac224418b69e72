"""Queries for train/test splitting and feature encoding of historical and new data."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import parse_date
from forecourt.models.tuning import FIT_SIZE, TUNE_SIZE
from forecourt.operators import encoding, features, sampling
from forecourt.operators.features import DesignMatrix, FeatureEncoder
from forecourt.operators.validation import validate_rows
from forecourt.plans.model_folder import ModelFolder
from forecourt.plans.scoring import encode_new_reports, validate_scenarios
from forecourt.prices import COUNTRY_WEIGHT, INPUT_TYPES, KEY, LEVELS, PRICE_FEATURES
from forecourt.queries.quality import (
    CHECKED_SCENARIOS,
    PARSED_DATE_EXPR,
    INCOME_RANK_EXPR,
    INPUT_CHECK_EXPRS,
    SUBSIDY_RANK_EXPR,
)
from forecourt.queries.tables import read_observations, table
from forecourt.runtime import scratch_folder
from forecourt.sources.store import write_table


def training_design(spark: SparkSession, data_dir: str) -> DesignMatrix:
    """Split and encode the valid reports into the design matrix used by all model queries."""
    return features.fit_features(
        read_observations(spark, data_dir), PRICE_FEATURES, checkpoint=True
    )


def price_design(spark: SparkSession, data_dir: str) -> DesignMatrix:
    """Build the design matrix without a checkpoint, for queries that read it only once after fitting."""
    return features.fit_features(read_observations(spark, data_dir), PRICE_FEATURES)


def _training_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df, _ = features.validate_and_split(
        read_observations(spark, data_dir), PRICE_FEATURES
    )
    return valid_df.filter(F.col("split") == sampling.TRAIN)


SPLIT_EXPR = "if(md5('42:split:' || row_id) < '33333333', 'test', 'train')"
FOLD_EXPR = "(('0x' || md5('42:fold:' || row_id)[1:8])::BIGINT % 5)::INT"
CALENDAR_EXPRS = (
    f"year({PARSED_DATE_EXPR})::INT AS year, month({PARSED_DATE_EXPR})::INT AS month"
)
STANDARDISE_TEMPLATE = """(
    if(isfinite({0}::DOUBLE), {0}, NULL) - (SELECT avg({0}) FROM {1} WHERE isfinite({0}::DOUBLE))
) / (SELECT if(min({0}) = max({0}), 1, stddev_pop({0})) FROM {1} WHERE isfinite({0}::DOUBLE))"""
ENCODED_ROWS_SQL = f"""
SELECT source.*, coalesce(regions.place, 0) AS flag,
    [(place = flag)::INT FOR place IN range(1, (SELECT count(*) FROM regions))] AS region_flags,
    countries.place IS NULL AS unseen_country,
    {INCOME_RANK_EXPR} AS x_income, {SUBSIDY_RANK_EXPR} AS x_subsidy,
    coalesce(countries.place, (SELECT max(place) // 2 FROM countries))::INT AS x_country,
    {STANDARDISE_TEMPLATE.format("brent_crude_usd", "train")} AS x_crude,
    {STANDARDISE_TEMPLATE.format("tax_percentage", "train")} AS x_tax,
    {STANDARDISE_TEMPLATE.format("year", "train")} AS x_year,
    {STANDARDISE_TEMPLATE.format("month", "train")} AS x_month
FROM source
LEFT JOIN regions ON regions.name = coalesce(region, 'nan')
LEFT JOIN countries ON countries.name = coalesce(country, 'nan')"""
WITH_DESIGN = f"""
WITH usable AS (
    SELECT *, {CALENDAR_EXPRS}, {SPLIT_EXPR} AS split, {FOLD_EXPR} AS fold, petrol_usd_liter AS label
    FROM observations WHERE concat({INPUT_CHECK_EXPRS}) = '' AND isfinite(petrol_usd_liter)
), train AS (FROM usable WHERE split = 'train'),
regions AS (
    SELECT coalesce(region, 'nan') AS name, row_number() OVER (ORDER BY name) - 1 AS place
    FROM train GROUP BY name
), countries AS (
    SELECT coalesce(country, 'nan') AS name, row_number() OVER (ORDER BY name) - 1 AS place
    FROM train GROUP BY name
), design AS MATERIALIZED (WITH source AS (FROM usable) {ENCODED_ROWS_SQL})"""
NEW_REPORTS_CTE = f"""new_reports AS MATERIALIZED (
    WITH source AS (SELECT *, {CALENDAR_EXPRS} FROM new_observations WHERE concat({INPUT_CHECK_EXPRS}) = '')
    {ENCODED_ROWS_SQL}
)"""
VALID_SCENARIOS_CTE = f"""valid_scenarios AS MATERIALIZED (
    WITH source AS (SELECT *, scenario_id AS row_id FROM ({CHECKED_SCENARIOS}) WHERE problems = '')
    {ENCODED_ROWS_SQL}
)"""
NAMED_FEATURE_EXPRS = """region_flags, x_income AS income_level, x_subsidy AS subsidy_level,
    x_country AS country, x_crude AS brent_crude_usd, x_tax AS tax_percentage,
    x_year AS year, x_month AS month"""
VECTOR_EXPR = """region_flags::DOUBLE[]
    || [x_income, x_subsidy, x_country, x_crude, x_tax, x_year, x_month]"""
WEIGHTED_VECTOR_EXPR = VECTOR_EXPR.replace("x_country", "10 * x_country")
FEATURE_NAMES_EXPR = """list_concat(
    (SELECT list('region_' || name ORDER BY place) FROM regions WHERE place > 0),
    ['income_level', 'subsidy_level', 'country'],
    ['brent_crude_usd', 'tax_percentage', 'year', 'month']
)"""

DATE_PARTS_SQL = f"""
SELECT 'observations' AS source, row_id AS record_id, {PARSED_DATE_EXPR} AS parsed_date, {CALENDAR_EXPRS}
FROM observations
UNION ALL SELECT DISTINCT 'scenarios', scenario_id, NULL::DATE, year, month FROM scenarios"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month of each report (parsed from its date) and scenario (as provided)."""
    reports = encoding.add_date_parts(read_observations(spark, data_dir)).select(
        F.lit("observations").alias("source"),
        F.col(KEY).alias("record_id"),
        parse_date("date").alias("parsed_date"),
        *encoding.CALENDAR,
    )
    scenarios = encoding.add_date_parts(table(spark, data_dir, "scenarios")).select(
        F.lit("scenarios").alias("source"),
        F.col("scenario_id").alias("record_id"),
        "year",
        "month",
    )
    return reports.unionByName(scenarios.distinct(), allowMissingColumns=True)


REGION_FLAGS_SQL = """
SELECT row_id, [(name = own)::INT FOR name IN kept] AS region_flags,
    if(list_contains(kept, own), 'region_' || own, NULL) AS hot_feature
FROM (
    SELECT row_id, coalesce(region, 'nan') AS own,
        (SELECT list_sort(list(DISTINCT coalesce(region, 'nan')))[2:] FROM observations)
            AS kept
    FROM new_observations
)"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode new reports' regions using a vocabulary fitted on historical data."""
    encoder = encoding.OneHot.fit(read_observations(spark, data_dir), "region")
    return table(spark, data_dir, "new_observations").select(
        KEY,
        F.array(*encoder.flags()).cast("array<int>").alias("region_flags"),
        encoder.hot_feature().alias("hot_feature"),
    )


LEVEL_RANKS_SQL = f"""
SELECT row_id, {INCOME_RANK_EXPR} AS income_code, {SUBSIDY_RANK_EXPR} AS subsidy_code
FROM observations WHERE income_code IS NOT NULL AND subsidy_code IS NOT NULL"""


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode income and subsidy levels, quarantining reports with unknown levels."""
    encoded, invalid_df = encoding.ordinal_encode(
        read_observations(spark, data_dir), LEVELS
    )
    write_table(invalid_df, scratch_folder(spark, "unknown-levels"))
    return encoded.select(KEY, *LEVELS).toDF(KEY, "income_code", "subsidy_code")


COUNTRY_CODES_SQL = """
WITH codes AS (
    SELECT coalesce(country, 'nan') AS name, row_number() OVER (ORDER BY name) - 1 AS code
    FROM observations GROUP BY name
)
SELECT row_id, coalesce(code, (SELECT max(code) // 2 FROM codes))::INT AS country_code,
    code IS NULL AS unseen
FROM new_observations LEFT JOIN codes ON name = coalesce(country, 'nan')"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode new reports' countries with historical codes; unseen ones get the median code."""
    encoder = encoding.LabelCodes.fit(read_observations(spark, data_dir), "country")
    encoded = encoder.apply(
        table(spark, data_dir, "new_observations"), "country_code", "unseen"
    )
    return encoded.select(KEY, "country_code", "unseen")


STANDARD_SCORES_SQL = f"""
WITH history AS (SELECT *, {CALENDAR_EXPRS} FROM observations)
SELECT row_id,
    {STANDARDISE_TEMPLATE.format("brent_crude_usd", "history")} AS crude_z,
    {STANDARDISE_TEMPLATE.format("tax_percentage", "history")} AS tax_z,
    {STANDARDISE_TEMPLATE.format("year", "history")} AS year_z,
    {STANDARDISE_TEMPLATE.format("month", "history")} AS month_z
FROM (SELECT *, {CALENDAR_EXPRS} FROM new_observations)"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise new reports' crude price, tax, year and month using historical statistics."""
    output_columns = dict(
        zip(PRICE_FEATURES.scaled, ["crude_z", "tax_z", "year_z", "month_z"])
    )
    history = encoding.add_date_parts(read_observations(spark, data_dir))
    scalers = encoding.fit_scaling(history, list(output_columns))
    z_scores = (
        scalers[name].apply(name).alias(output)
        for name, output in output_columns.items()
    )
    return encoding.add_date_parts(table(spark, data_dir, "new_observations")).select(
        KEY, *z_scores
    )


DESIGN_MATRIX_SQL = (
    f"{WITH_DESIGN} SELECT row_id, split, {NAMED_FEATURE_EXPRS}, label FROM design"
)


def fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design matrix for both splits, saving the encoder, holdout and invalid reports."""
    design = training_design(spark, data_dir)
    ModelFolder(spark, scratch_folder(spark, "features")).save_design(design)
    return design.rows.select(KEY, "split", "encoded.*", "label")


FEATURE_VECTORS_SQL = f"""{WITH_DESIGN}
SELECT row_id, {VECTOR_EXPR} AS features, {WEIGHTED_VECTOR_EXPR} AS weighted_features,
    len(region_flags)::INT + 7 AS n_features, len(region_flags)::INT + 2 AS country_index
FROM design"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid report's feature vector, with and without the country weight.

    The feature names are in the metadata of the ``features`` column.
    """
    design = price_design(spark, data_dir)
    country_index = design.encoder.code_index
    return design.rows.select(
        KEY,
        "features",
        encoding.apply_feature_weights(
            "features", {country_index: COUNTRY_WEIGHT}
        ).alias("weighted_features"),
        F.lit(len(design.encoder.feature_names)).alias("n_features"),
        F.lit(country_index).alias("country_index"),
    )


FEATURE_STDDEVS_SQL = f"""{WITH_DESIGN}
SELECT feature, stddev_pop(plain) AS spread, stddev_pop(weighted) AS weighted_spread
FROM (
    SELECT unnest({FEATURE_NAMES_EXPR}) AS feature, unnest({VECTOR_EXPR}) AS plain,
        unnest({WEIGHTED_VECTOR_EXPR}) AS weighted
    FROM design WHERE split = 'train'
) GROUP BY feature"""


def feature_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's training stddev (its influence on distances) before and after weighting."""
    design = price_design(spark, data_dir)
    weighted = encoding.apply_feature_weights(
        "features", {design.encoder.code_index: COUNTRY_WEIGHT}
    )
    zipped_features = F.arrays_zip(
        F.lit(design.encoder.feature_names), "features", weighted
    )
    return (
        design.train.select(
            F.inline(zipped_features).alias("feature", "plain", "weighted")
        )
        .groupBy("feature")
        .agg(F.stddev_pop("plain"), F.stddev_pop("weighted"))
        .toDF("feature", "spread", "weighted_spread")
    )


ENCODED_NEW_REPORTS_SQL = f"""{WITH_DESIGN}, {NEW_REPORTS_CTE}
SELECT row_id, {NAMED_FEATURE_EXPRS} FROM new_reports"""


def apply_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new, unlabelled reports with the encoder fitted on the training set."""
    reports = table(spark, data_dir, "new_observations")
    encoder = price_design(spark, data_dir).encoder
    encoded = encode_new_reports(reports, encoder, scratch_folder(spark, "quarantine"))
    return encoded.select(KEY, "encoded.*")


HASH_SPLIT_SQL = f"SELECT row_id, {SPLIT_EXPR} AS split FROM observations"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 20% of the reports to the test set, based only on a hash of each row id."""
    return sampling.train_test_split(
        read_observations(spark, data_dir).select(KEY), KEY
    )


EXACT_SPLIT_SQL = """
SELECT row_id, if(
    row_number() OVER (ORDER BY md5('42:split:' || row_id), row_id) <= (count(*) OVER () + 4) // 5,
    'test', 'train') AS split
FROM observations"""


def train_test_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of the reports, rounded up, to the test set."""
    return sampling.exact_train_test_split(
        read_observations(spark, data_dir).select(KEY), KEY
    )


NESTED_SAMPLES_SQL = f"""{WITH_DESIGN}
SELECT row_id, place <= 1500 AS in_tuning, label
FROM (
    SELECT *, row_number() OVER (ORDER BY md5('42:sample:' || row_id), row_id) AS place FROM train
)
WHERE place <= 10000"""


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SVM refit sample, flagging the subset used for tuning."""
    train_df = _training_reports(spark, data_dir).select(KEY, "label")
    fit_sample = sampling.sample_n(train_df, KEY, FIT_SIZE)
    tuning_sample = sampling.take_lowest_hashes(fit_sample.select(KEY), KEY, TUNE_SIZE)
    flagged = fit_sample.join(
        tuning_sample.withColumn("in_tuning", F.lit(True)), KEY, "left"
    )
    return flagged.fillna({"in_tuning": False}).select(KEY, "in_tuning", "label")


FOLDS_SQL = f"{WITH_DESIGN} SELECT row_id, fold FROM train"


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training report to a cross-validation fold. All searches use the same folds."""
    return sampling.kfold_assign(_training_reports(spark, data_dir).select(KEY), KEY)


SPLIT_SUMMARY_SQL = f"""{WITH_DESIGN}
SELECT split, count(*) AS n, (SELECT count(*) + 6 FROM regions)::INT AS n_features,
    min(label) AS min_label, max(label) AS max_label
FROM usable GROUP BY split"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, feature count and price range of the training and test sets."""
    return features.split_summary(price_design(spark, data_dir))


HOLDOUT_SQL = f"""{WITH_DESIGN}
SELECT row_id, date, {", ".join(INPUT_TYPES)}, {VECTOR_EXPR} AS features,
    {FEATURE_NAMES_EXPR} AS feature_names, label
FROM design WHERE split = 'test'"""


def holdout_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the holdout set and return it reloaded from storage."""
    folder = ModelFolder(spark, scratch_folder(spark, "holdout"))
    folder.save_holdout(price_design(spark, data_dir))
    columns = KEY, "date", *INPUT_TYPES, "features", "feature_names", "label"
    return folder.load_holdout().select(*columns)


ENCODED_SCENARIOS_SQL = f"""{WITH_DESIGN}, {VALID_SCENARIOS_CTE}
SELECT scenario_id, {VECTOR_EXPR} AS features, unseen_country FROM valid_scenarios"""


def encoder_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the encoder, then use it to encode the valid scenarios."""
    folder = ModelFolder(spark, scratch_folder(spark, "encoder"))
    folder.save_encoder(price_design(spark, data_dir).encoder)
    valid_df = validate_scenarios(table(spark, data_dir, "scenarios")).filter("valid")
    encoded = folder.load_encoder().transform(valid_df)
    return encoded.select("scenario_id", "features", "unseen_country")


NEW_REPORT_VECTORS_SQL = f"""{WITH_DESIGN}, {NEW_REPORTS_CTE}
SELECT row_id, {VECTOR_EXPR} AS features, unseen_country FROM new_reports"""


def ml_stage_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a fitted ``pyspark.ml`` pipeline, then use it to encode new reports."""
    pipeline_path = scratch_folder(spark, "stages")
    pipeline = Pipeline(stages=[FeatureEncoder(PRICE_FEATURES)])
    pipeline.fit(_training_reports(spark, data_dir)).save(pipeline_path)
    reports = table(spark, data_dir, "new_observations")
    valid_df, _ = validate_rows(
        reports, PRICE_FEATURES.checks(reports, for_training=False)
    )
    return (
        PipelineModel.load(pipeline_path)
        .transform(valid_df)
        .select(KEY, "features", "unseen_country")
    )
