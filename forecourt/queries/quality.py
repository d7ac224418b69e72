"""Data quality queries that validate files, reports and scenarios and list their errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import dates
from forecourt.operators import validation
from forecourt.plans import ingest, scoring
from forecourt.prices import KEY, LEVELS, PRICE, REPORT_TYPES
from forecourt.queries.tables import read_observations, table
from forecourt.runtime import scratch_folder
from forecourt.sources.csv_files import CsvFiles
from forecourt.sources.price_files import check_headers

PARSED_DATE_EXPR = """CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
    THEN try_cast(date AS DATE) END"""
INCOME_RANK_EXPR = "list_position(['Low', 'Middle', 'High'], income_level) - 1"
SUBSIDY_RANK_EXPR = (
    "list_position(['Low', 'Medium', 'High', 'Very High'], subsidy_level) - 1"
)
INPUT_CHECK_EXPRS = f"""
    if({PARSED_DATE_EXPR} IS NULL, 'date', NULL),
    if({INCOME_RANK_EXPR} IS NULL, 'income_level', NULL),
    if({SUBSIDY_RANK_EXPR} IS NULL, 'subsidy_level', NULL),
    if(isfinite(brent_crude_usd), NULL, 'brent_crude_usd'),
    if(isfinite(tax_percentage), NULL, 'tax_percentage')"""
CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
WITH_CSV_HEADERS = f"""
WITH records AS (
    SELECT *, CASE WHEN line != '' AND regexp_full_match(line, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*') THEN [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '({CSV_FIELD_PATTERN}),', 1)
    ] END AS fields
    FROM csv_lines
), headers AS (
    SELECT file_id, line_no AS header_no, coalesce(fields, []) AS names,
        list_has_all(names, ['year', 'month']) AS has_calendar,
        [
            name FOR name IN [
                'brent_crude_usd', 'country', 'date', 'income_level', 'petrol_usd_liter',
                'region', 'row_id', 'subsidy_level', 'tax_percentage'
            ] IF NOT list_contains(coalesce(fields, []), name)
                AND NOT (name = 'date' AND list_has_all(coalesce(fields, []), ['year', 'month']))
        ] AS absent
    FROM records
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)
)"""

MISSING_COLUMNS_SQL = f"""{WITH_CSV_HEADERS}
SELECT file_id, coalesce(array_to_string(absent, ','), '') AS missing, len(absent) = 0 AS accepted
FROM headers"""


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file's header for missing required columns before training."""
    lines_df = table(spark, data_dir, "csv_lines").withColumnRenamed("file_id", "file")
    header_checks_df = check_headers(CsvFiles.from_lines(lines_df).headers)
    return header_checks_df.selectExpr("file AS file_id", "missing", "accepted")


REQUIRED_COLUMNS_SQL = f"SELECT {', '.join(REPORT_TYPES)} FROM observations"


def select_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns required for training, with their expected types."""
    return validation.select_required(read_observations(spark, data_dir), REPORT_TYPES)


REPORT_VALIDATION_SQL = f"""
SELECT row_id,
    concat_ws(',', {INPUT_CHECK_EXPRS}, if(isfinite({PRICE}), NULL, '{PRICE}')) AS problems,
    problems = '' AS usable
FROM observations"""


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined reports to separate tables and return each report's errors."""
    valid_df, quarantined_df = ingest.validate_reports(
        read_observations(spark, data_dir), scratch_folder(spark, "validated")
    )
    results_df = valid_df.select(KEY, F.lit("").alias("problems")).union(
        quarantined_df[[KEY, "problems"]]
    )
    return results_df.withColumn("usable", F.col("problems") == "")


CHECKED_SCENARIOS = f"""
SELECT DISTINCT * EXCLUDE (submitted_at), concat_ws(',',
    if(country IS NULL, 'country', NULL),
    if(region IS NULL, 'region', NULL),
    if({INCOME_RANK_EXPR} IS NULL, 'income_level', NULL),
    if({SUBSIDY_RANK_EXPR} IS NULL, 'subsidy_level', NULL),
    if(brent_crude_usd BETWEEN 20 AND 150, NULL, 'brent_crude_usd'),
    if(tax_percentage BETWEEN 0 AND 100, NULL, 'tax_percentage'),
    if(year BETWEEN 2020 AND 2030, NULL, 'year'),
    if(month BETWEEN 1 AND 12, NULL, 'month'),
    if(model IN ('KNN', 'SVM', 'Random Forest'), NULL, 'model')) AS problems
FROM scenarios"""
SCENARIO_VALIDATION_SQL = f"""
SELECT scenario_id, problems, problems = '' AS valid FROM ({CHECKED_SCENARIOS})"""


def validate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scenario against the allowed levels, ranges and models."""
    validated_df = scoring.validate_scenarios(table(spark, data_dir, "scenarios"))
    return validated_df.select("scenario_id", "problems", "valid")


UNPIVOTED_LEVELS = f"""
SELECT region, 'income_level' AS column_name, income_level AS level, {INCOME_RANK_EXPR} + 1 AS position
FROM observations
UNION ALL SELECT region, 'subsidy_level', subsidy_level, {SUBSIDY_RANK_EXPR} + 1 FROM observations"""
INVALID_LEVELS_SQL = f"""
SELECT column_name, level AS value, count(*) AS n FROM ({UNPIVOTED_LEVELS})
WHERE position IS NULL GROUP BY ALL"""


def invalid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the income and subsidy values that the encoder would reject."""
    return validation.count_invalid_levels(read_observations(spark, data_dir), LEVELS)


PRESENT_LEVELS_SQL = f"""
SELECT DISTINCT * FROM ({UNPIVOTED_LEVELS}) WHERE region IS NOT NULL AND position IS NOT NULL"""


def present_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid levels observed in each region, used as segment report dimensions."""
    return validation.present_levels(
        read_observations(spark, data_dir), LEVELS, by=["region"]
    )


UNSEEN_FLAGS_SQL = """
SELECT DISTINCT scenario_id,
    NOT EXISTS (FROM observations o WHERE o.country = s.country) AS unseen_country,
    NOT EXISTS (FROM observations o WHERE o.region = s.region) AS unseen_region
FROM scenarios s"""


def flag_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scenario countries and regions that do not appear in the price history."""
    history_df = read_observations(spark, data_dir)
    columns = ("country", "region")
    scenarios_df = table(spark, data_dir, "scenarios").select("scenario_id", *columns)
    for column in columns:
        scenarios_df = validation.flag_unseen(scenarios_df, history_df, column)
    return scenarios_df.drop(*columns).distinct()


PARSED_DATES_SQL = (
    f"SELECT row_id, date, {PARSED_DATE_EXPR} AS parsed_date FROM observations"
)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw date string and its parsed date (null if invalid)."""
    parsed_date = dates.parse_date("date").alias("parsed_date")
    return read_observations(spark, data_dir).select(KEY, "date", parsed_date)


DATED_PRICES_SQL = f"""
SELECT row_id, day AS date, country, region, {PRICE} FROM (SELECT *, {PARSED_DATE_EXPR} AS day FROM observations)
WHERE day IS NOT NULL AND NOT isnan({PRICE})"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports with a missing price or a missing or unparseable date."""
    parsed_date = dates.parse_date("date").alias("date")
    reports_df = read_observations(spark, data_dir).select(
        KEY, parsed_date, "country", "region", PRICE
    )
    return validation.drop_missing(reports_df, ["date", PRICE])


NUMERIC_COLUMNS_SQL = """
SELECT row_id, brent_crude_usd, tax_percentage, petrol_usd_liter, diesel_usd_liter, lpg_usd_liter
FROM observations"""


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns that have a numeric type in the schema."""
    return validation.select_numeric_columns(read_observations(spark, data_dir))


MOST_SUBSIDISED_SQL = f"{NUMERIC_COLUMNS_SQL} WHERE subsidy_level = 'Very High'"


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of reports whose subsidy level is ``Very High``."""
    segment_df = validation.segment_filter(
        read_observations(spark, data_dir), "subsidy_level", "Very High"
    )
    return validation.select_numeric_columns(segment_df)
