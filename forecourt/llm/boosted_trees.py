"""Gradient-boosted trees trained with MLlib and scored as a plain SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from forecourt.functions.draws import DEFAULT_SEED

_SPLIT_OR_LEAF = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def _subtree_to_sql(nodes: Iterator[tuple[str, str, str]]) -> str:
    """Consume the next subtree from a pre-order node iterator and convert it to SQL."""
    feature, threshold, leaf_value = next(nodes)
    if leaf_value:
        return f"{leaf_value}D"
    return f"if(features[{feature}] <= {threshold}D, {_subtree_to_sql(nodes)}, {_subtree_to_sql(nodes)})"


def fit_margin_sql(
    train_df: DataFrame, n_trees: int, max_depth: int, step_size: float
) -> str:
    """Fit a GBT classifier on an array column ``features`` and a 0/1 ``label``.

    Returns a SQL expression over ``features`` that is positive where the model predicts 1. Unlike
    the model's ``transform``, it can score array elements without exploding them into rows.
    """
    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=step_size, seed=DEFAULT_SEED
    )
    gbt.setCheckpointInterval(-1)
    model = gbt.fit(train_df.withColumn("features", array_to_vector("features")))
    trees = (
        _subtree_to_sql(iter(_SPLIT_OR_LEAF.findall(tree.toDebugString)))
        for tree in model.trees
    )
    return " + ".join(
        f"{weight!r}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )
