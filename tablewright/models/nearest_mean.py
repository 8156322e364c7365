"""Nearest class mean (nearest centroid) classifier, a simple baseline for the other classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tablewright.models.base import MAX_CLASSES, RowModel
from tablewright.neighbors.distances import lengths
from tablewright.operators.aggregates import mean_vectors
from tablewright.runtime import collect_bounded


@dataclass(frozen=True)
class NearestMean:
    """Predicts the class with the nearest mean feature vector. Ties resolve to the lowest class label."""

    def fit(self, rows: DataFrame) -> NearestMeanModel:
        centroids = sorted(
            collect_bounded(mean_vectors(rows, "label"), MAX_CLASSES, "classes")
        )
        return NearestMeanModel(
            np.array([label for label, _ in centroids]),
            np.array([mean for _, mean in centroids]),
        )


@dataclass(frozen=True)
class NearestMeanModel(RowModel):
    classes: np.ndarray
    means: np.ndarray
    prediction_type = "int"

    def predict(self, points: np.ndarray) -> np.ndarray:
        return self.classes[
            np.argmin([lengths(points - mean, 2) for mean in self.means], axis=0)
        ]
