"""Sensitivity of predicted prices to crude oil price and tax, per country and saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numeric import at_least_zero
from forecourt.operators.encoding import CALENDAR
from forecourt.operators.features import FeatureSpec
from forecourt.operators.validation import validate_rows
from forecourt.plans.ingest import load_prices
from forecourt.plans.model_folder import score_all_models
from forecourt.plans.searches import TuningMode
from forecourt.plans.training import train_if_missing
from forecourt.prices import KEY, KNN, SCENARIO_RANGES
from forecourt.runtime import materialize, parallelism
from forecourt.sources.store import write_table

# Steps per unit for each input that is swept over its allowed range.
STEPS_PER_UNIT = {"brent_crude_usd": 2, "tax_percentage": 10}
CURVE_COLUMNS = (
    "country",
    "model",
    "varied",
    "step_no",
    "value",
    "base_row_id",
    "base_predicted",
    "predicted",
)


def get_latest_reports(reports: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the latest valid report's inputs per non-null country, breaking ties by highest id."""
    valid_df = validate_rows(reports, spec.checks(reports)).passed.dropna(
        subset="country"
    )
    inputs = F.struct(F.col(KEY).alias("base_row_id"), *spec.inputs, *CALENDAR)
    latest = F.max(F.struct(spec.day(reports).alias("day"), inputs.alias("inputs")))
    by_country = spec.with_calendar(valid_df).groupBy("country")
    return by_country.agg(latest.alias("latest")).select("latest.inputs.*")


def generate_variations(base_reports: DataFrame) -> DataFrame:
    """Explode each report into one row per ``varied`` input and ``step_no``, plus an unchanged row."""
    sweep_exprs = [
        f"""transform(sequence(0, {(high - low) * STEPS_PER_UNIT[name]}), step -> struct(
            '{name}' AS varied, step AS step_no, {low} + step / {STEPS_PER_UNIT[name]} AS value))"""
        for name, (low, high) in SCENARIO_RANGES.items()
        if name in STEPS_PER_UNIT
    ]
    overrides = {
        name: F.expr(f"if(varied = '{name}', value, {name})") for name in STEPS_PER_UNIT
    }
    steps = F.expr(f"inline(concat({', '.join(sweep_exprs)}, array(NULL)))")
    return (
        base_reports.repartition(parallelism(base_reports.sparkSession))
        .select("*", steps)
        .withColumns(overrides)
    )


def what_if_sweep(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str,
    tuning: TuningMode = TuningMode.NONE,
) -> DataFrame:
    """Write every country's price curves to ``output`` and return them as read back.

    Each curve is based on the country's latest report at ``source``, and each point includes the
    prediction for that unchanged report. Models are trained first only if one is missing.
    """
    models = train_if_missing(spark, source, model_folder, tuning).load_models()
    spec = models[KNN].encoder.spec
    variations = materialize(
        generate_variations(
            get_latest_reports(load_prices(spark, source, spec=spec), spec)
        )
    )
    base_prediction = F.max(F.when(F.isnull("varied"), F.col("predicted")))
    curves = (
        score_all_models(models, variations)
        .withColumn("predicted", at_least_zero("predicted"))
        .withColumn(
            "base_predicted",
            base_prediction.over(Window.partitionBy("country", "model")),
        )
    )
    return write_table(
        curves.filter("varied IS NOT NULL").select(*CURVE_COLUMNS), output
    )
