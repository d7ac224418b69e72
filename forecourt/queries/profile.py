"""Data profiling queries for the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numeric import round_half_even
from forecourt.operators import profiling
from forecourt.operators.validation import numeric_column_names
from forecourt.plans import overview
from forecourt.prices import KEY, LEVELS, PRICE
from forecourt.queries.quality import PARSED_DATE_EXPR, NUMERIC_COLUMNS_SQL
from forecourt.queries.tables import read_observations, table_path
from forecourt.runtime import scratch_folder

FIRST_REPORTS_SQL = "SELECT * FROM observations ORDER BY row_id LIMIT 5"


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five reports as a sanity check on the loaded data."""
    return profiling.preview(read_observations(spark, data_dir), KEY)


SNAPSHOT_SQL = f"""
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE observations))::INT AS n_columns,
    count(DISTINCT country) AS n_countries, count(DISTINCT region) AS n_regions,
    min({PARSED_DATE_EXPR}) AS first_date, max({PARSED_DATE_EXPR}) AS last_date
FROM observations"""


def dataset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column, country and region counts and the date range."""
    return overview.price_snapshot(read_observations(spark, data_dir))


COLUMN_PROFILE_SQL = """
WITH present AS (
    UNPIVOT (
        SELECT count(
            if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan', NULL, COLUMNS(*))
        )
        FROM observations
    ) ON COLUMNS(*) INTO NAME column_name VALUE n_present
)
SELECT column_name, position,
    CASE column_type WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
        WHEN 'VARCHAR' THEN 'text' ELSE 'timestamp' END AS kind,
    n_present, (SELECT count(*) FROM observations) - n_present AS n_missing
FROM (SELECT *, row_number() OVER ()::INT AS position FROM (DESCRIBE observations))
JOIN present USING (column_name)"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type category and missing value count."""
    return profiling.column_profile(read_observations(spark, data_dir))


DISTINCT_VALUES_SQL = """
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value)::INT AS position
FROM (
    SELECT 'country' AS column_name, coalesce(country, 'nan') AS value FROM observations
    UNION SELECT 'region', coalesce(region, 'nan') FROM observations
)"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct countries and regions, used as scenario input options."""
    return profiling.distinct_values(
        read_observations(spark, data_dir), ["country", "region"]
    )


WITH_MEASURES = f"""
WITH features AS (
    SELECT column_name AS feature, row_number() OVER () AS place
    FROM (DESCRIBE {NUMERIC_COLUMNS_SQL}) WHERE feature != 'row_id'
), measures AS (
    FROM (UNPIVOT ({NUMERIC_COLUMNS_SQL}) ON COLUMNS(* EXCLUDE row_id) INTO NAME feature VALUE x)
    WHERE isfinite(x)
)"""
DESCRIPTION_SQL = f"""{WITH_MEASURES}
SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM features LEFT JOIN measures USING (feature) GROUP BY feature"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for every numeric column except the key."""
    reports_df = read_observations(spark, data_dir)
    return profiling.describe_numeric(
        reports_df, numeric_column_names(reports_df, [KEY])
    )


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics in a single scan, using approximate quartiles."""
    reports_df = read_observations(spark, data_dir)
    return profiling.describe_numeric(
        reports_df, numeric_column_names(reports_df, [KEY]), exact=False
    )


FINITE_PRICES = f"(SELECT *, {PRICE} AS x FROM observations WHERE isfinite({PRICE}))"
PRICE_CENTER_SQL = (
    f"SELECT count(*) AS n, avg(x) AS mean, median(x) AS median FROM {FINITE_PRICES}"
)


def center_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median price, used to annotate the price histogram."""
    return profiling.center_stats(read_observations(spark, data_dir), PRICE)


REGION_MEANS_SQL = f"""
SELECT region, count(x) AS n, avg(x) AS mean_price,
    (SELECT avg(x) FROM {FINITE_PRICES}) AS global_mean, round(avg(x), 4) AS shown_mean
FROM (SELECT region, if(isfinite({PRICE}), {PRICE}, NULL) AS x FROM observations)
WHERE region IS NOT NULL GROUP BY region"""


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regional and global mean prices used as prediction baselines."""
    means_df, global_mean = profiling.group_means(
        read_observations(spark, data_dir), "region", PRICE
    )
    return means_df.select(
        "region",
        "n",
        F.col("mean").alias("mean_price"),
        F.lit(global_mean).cast("double").alias("global_mean"),
        round_half_even("mean", 4).alias("shown_mean"),
    )


WITH_FENCES = f"""
WITH quartiles AS (
    SELECT region, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
    FROM {FINITE_PRICES} GROUP BY region
), fenced AS (
    SELECT *, CASE WHEN x < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN x > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM {FINITE_PRICES} JOIN quartiles USING (region)
)"""
REGION_BOXES_SQL = f"""{WITH_FENCES}
SELECT region, row_number() OVER (ORDER BY round(median, 9), region)::INT AS position,
    count(*) AS n, q1, median, q3,
    least(q1, min(x) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(x) FILTER (side IS NULL)) AS whisker_high,
    count(side) AS n_outliers
FROM fenced GROUP BY region, q1, median, q3"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles and box plot whiskers per region, ranked by median."""
    return profiling.box_stats(read_observations(spark, data_dir), "region", PRICE)


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's price spread and outlier count from approximate quartiles."""
    return profiling.approximate_box_stats(
        read_observations(spark, data_dir), "region", PRICE
    )


REGIONS_BY_MEDIAN_SQL = f"SELECT region, position, median FROM ({REGION_BOXES_SQL})"


def group_median_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by ascending median price."""
    return profiling.group_median_order(
        read_observations(spark, data_dir), "region", PRICE
    )


PRICE_OUTLIERS_SQL = f"""{WITH_FENCES}
SELECT row_id, country, region, {PRICE}, side FROM fenced WHERE side IS NOT NULL"""


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose price is an outlier for their region under the 1.5 * IQR rule."""
    reports_df = read_observations(spark, data_dir).select(
        KEY, "country", "region", PRICE
    )
    return profiling.box_outliers(reports_df, "region", PRICE)


HISTOGRAM_TEMPLATE = """
WITH points AS ({points}), span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM points HAVING count(*) > 0
), edges AS (
    SELECT bin::INT AS bin, bin * ((hi - lo) / {bins}) + lo AS lower_edge,
        if(bin + 1 = {bins}, hi, (bin + 1) * ((hi - lo) / {bins}) + lo) AS upper_edge
    FROM (SELECT *, unnest(range({bins})) AS bin FROM span)
)
SELECT edges.*, count(x) AS n
FROM edges LEFT JOIN points ON x >= lower_edge AND (x < upper_edge OR bin + 1 = {bins})
GROUP BY ALL"""
PRICE_HISTOGRAM_SQL = HISTOGRAM_TEMPLATE.format(
    points=f"SELECT x FROM {FINITE_PRICES}", bins=40
)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of petrol prices with 40 equal-width bins."""
    return profiling.histogram(read_observations(spark, data_dir), PRICE)


MONTHLY_MEAN_SQL = f"""
SELECT last_day({PARSED_DATE_EXPR}) AS month_end, count(*) AS n, avg(x) AS mean_price
FROM {FINITE_PRICES} WHERE month_end IS NOT NULL GROUP BY ALL"""


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean petrol price per month."""
    return overview.price_trend(read_observations(spark, data_dir))


CORRELATIONS_SQL = f"""{WITH_MEASURES}, measured AS (
    SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM measures a JOIN measures b USING (row_id) GROUP BY ALL
)
SELECT a.feature AS column_a, b.feature AS column_b, coalesce(n, 0) AS n, correlation
FROM features a JOIN features b ON a.place > b.place
LEFT JOIN measured ON a.feature = column_a AND b.feature = column_b"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between numeric columns, excluding the key."""
    reports_df = read_observations(spark, data_dir)
    return profiling.correlation_matrix(
        reports_df, numeric_column_names(reports_df, [KEY])
    )


VARIANCE_SHARES_SQL = f"""
WITH stacked AS (
    SELECT x, column_name, coalesce(text, 'nan') AS value
    FROM {FINITE_PRICES}
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (country, region, income_level, subsidy_level))
), compared AS (
    SELECT *, avg(x) OVER (PARTITION BY column_name, value) AS in_group, avg(x) OVER () AS overall
    FROM stacked
)
SELECT column_name, count(x) AS n, count(DISTINCT value) AS n_groups,
    if(min(x) < max(x), sum((in_group - overall) ^ 2) / sum((x - overall) ^ 2), NULL)
        AS variance_share
FROM unnest(['country', 'region', 'income_level', 'subsidy_level']) AS names(column_name)
LEFT JOIN compared USING (column_name) GROUP BY column_name"""


def category_variance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of price variance explained by each categorical column alone."""
    categorical_columns = ["country", "region", *LEVELS]
    return profiling.category_variance_share(
        read_observations(spark, data_dir), categorical_columns, PRICE
    )


LONG_FORMAT_TEMPLATE = """
SELECT '{0}' AS section, *
FROM (SELECT ({1})::TEXT AS item, COLUMNS(* EXCLUDE ({2}))::DOUBLE FROM ({3}))
UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(* EXCLUDE item)))"""
OVERVIEW_SQL = " UNION ALL ".join(
    [
        LONG_FORMAT_TEMPLATE.format(
            "snapshot", "'all'", "n_columns, first_date, last_date", SNAPSHOT_SQL
        ),
        LONG_FORMAT_TEMPLATE.format("describe", "feature", "feature", DESCRIPTION_SQL),
        LONG_FORMAT_TEMPLATE.format("histogram", "bin", "bin", PRICE_HISTOGRAM_SQL),
        LONG_FORMAT_TEMPLATE.format(
            "trend", "month_end", "month_end, n", MONTHLY_MEAN_SQL
        ),
        LONG_FORMAT_TEMPLATE.format("region", "region", "region, n", REGION_BOXES_SQL),
    ]
)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full dataset overview and return it in long format."""
    source_path = table_path(data_dir, "observations")
    return overview.build_dataset_overview(
        spark, source_path, scratch_folder(spark, "overview")
    )
