"""Nearest-neighbour, support-vector and random-forest regression as ``pyspark.ml`` estimators."""

from forecourt.models.forest import ForestModel, ForestRegressor
from forecourt.models.knn import KnnModel, KnnRegressor
from forecourt.models.svr import SupportVectorModel, SupportVectorRegressor

__all__ = [
    "ForestModel",
    "ForestRegressor",
    "KnnModel",
    "KnnRegressor",
    "SupportVectorModel",
    "SupportVectorRegressor",
]
