"""Experiments on how the country should be presented to the nearest-neighbour model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models.knn import KnnRegressor, neighbor_prediction
from forecourt.operators.encoding import (
    TargetMeans,
    apply_feature_weights,
    fit_scaling,
    replace_feature,
)
from forecourt.operators.features import DesignMatrix
from forecourt.operators.metrics import regression_metrics
from forecourt.operators.neighbors import NeighborIndex
from forecourt.operators.sampling import TEST, TRAIN
from forecourt.prices import COUNTRY_WEIGHT
from forecourt.runtime import run_concurrently

COUNTRY_WEIGHTS = (1, 2, 5, 10)


def _with_weighted_country(
    design: DesignMatrix, weight: float = COUNTRY_WEIGHT
) -> DataFrame:
    weights = {design.encoder.code_index: weight}
    return design.rows.withColumn("variant", apply_feature_weights("features", weights))


def _with_standardised_features(design: DesignMatrix) -> DataFrame:
    features = {
        f"x{i}": F.col("features")[i] for i in range(len(design.encoder.feature_names))
    }
    scalers = fit_scaling(design.train.withColumns(features), list(features))
    scaled_features = (
        scalers[name].apply(feature) for name, feature in features.items()
    )
    return design.rows.withColumn("variant", F.array(*scaled_features))


def _with_target_encoded_country(design: DesignMatrix) -> DataFrame:
    target_means = TargetMeans.fit(design.train, design.encoder.spec.coded, "label")
    variant = replace_feature(
        "features", design.encoder.code_index, F.col("mean_label")
    )
    return target_means.apply(design.rows, "mean_label").withColumn("variant", variant)


ENCODINGS = {
    "boosted": _with_weighted_country,
    "standardised": _with_standardised_features,
    "target": _with_target_encoded_country,
}


def _evaluate(design: DesignMatrix, df: DataFrame) -> DataFrame:
    """Compute test metrics for the default KNN model on the ``variant`` vectors.

    ``n_leaking`` counts the test rows that have a neighbour with a different country code.
    """
    model = KnnRegressor()
    k = model["n_neighbors"]
    country_code = F.col("features")[design.encoder.code_index].alias("code")
    train_df, test_df = (
        df.filter(F.col("split") == split).select(
            design.encoder.spec.key,
            "label",
            country_code,
            F.col("variant").alias("features"),
        )
        for split in (TRAIN, TEST)
    )
    predictions = (
        NeighborIndex.build(train_df, k)
        .search(test_df, k, model["metric"])
        .select(
            F.col("label").alias("actual"),
            neighbor_prediction(model["weights"]).alias("predicted"),
            F.exists(
                "neighbors", lambda neighbor: neighbor["code"] != F.col("code")
            ).alias("leaking"),
        )
    )
    return regression_metrics(
        predictions, by=(), also={"n_leaking": "count_if(leaking)"}
    )


def _run_variants(
    design: DesignMatrix, run_experiment, variants: Sequence
) -> DataFrame:
    tasks = [partial(run_experiment, variant) for variant in variants]
    return reduce(DataFrame.union, run_concurrently(design.rows.sparkSession, tasks))


def compare_encodings(design: DesignMatrix) -> DataFrame:
    """Compare test errors for a weighted country code, standardisation of all features, and
    target encoding of the country by its mean training price."""

    def evaluate_encoding(name: str) -> DataFrame:
        metrics = _evaluate(design, ENCODINGS[name](design))
        return metrics.select(F.lit(name).alias("encoding"), "n", "mae", "rmse", "r2")

    return _run_variants(design, evaluate_encoding, list(ENCODINGS))


def sweep_country_weight(
    design: DesignMatrix, weights: Sequence[float] = COUNTRY_WEIGHTS
) -> DataFrame:
    """Return test RMSE and the number of rows with a cross-country neighbour for each weight."""

    def evaluate_weight(weight: float) -> DataFrame:
        metrics = _evaluate(design, _with_weighted_country(design, weight))
        return metrics.select(
            F.lit(weight).alias("country_weight"), "n", "n_leaking", "rmse"
        )

    return _run_variants(design, evaluate_weight, weights)
