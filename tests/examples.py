"""Small labelled datasets for the model tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime import local_table


def make_examples_df(spark: SparkSession, features, labels=None) -> DataFrame:
    """Build a DataFrame of ``row_id`` (from 0), ``label``, ``features`` and ``fold`` (0 to 2)."""
    labels = np.zeros(len(features)) if labels is None else labels
    rows = [
        (i, float(labels[i]), list(map(float, x)), i % 3)
        for i, x in enumerate(features)
    ]
    return local_table(
        spark, rows, "row_id bigint, label double, features array<double>, fold int"
    )


def collect_predictions(model, df: DataFrame) -> np.ndarray:
    predictions = model.transform(df).select("row_id", "predicted").toArrow()
    return predictions.sort_by("row_id")["predicted"].to_numpy()


def make_nonlinear_data(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate four features (the last is constant) and a smooth nonlinear label with noise."""
    rng = np.random.default_rng(seed)
    features = np.column_stack([rng.uniform(-2, 2, (n_rows, 3)), np.ones(n_rows)])
    return features, features[:, 0] ** 2 + np.sin(2 * features[:, 1]) + rng.normal(
        0, 0.05, n_rows
    )


def r2(labels: np.ndarray, predictions: np.ndarray) -> float:
    return 1 - np.mean((labels - predictions) ** 2) / np.var(labels)
