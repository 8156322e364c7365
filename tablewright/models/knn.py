"""k-nearest-neighbour (k-NN) regression. The fitted model is a distributed index of the training rows."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sqrt

from tablewright.blocks import Block, Columns, map_batches
from tablewright.functions.vectors import all_finite, get_minkowski_order
from tablewright.neighbors.index import PointIndex
from tablewright.neighbors.nearest import build_knn_index, find_neighbor_lists
from tablewright.settings import require_choice, require_positive

WEIGHTINGS = ("uniform", "distance")
_WEIGHT_EXPRESSIONS = {
    "uniform": "transform(neighbor_distance, d -> 1D)",
    "distance": "if(array_min(neighbor_distance) = 0, transform(neighbor_distance, d -> double(d = 0)), "
    "transform(neighbor_distance, d -> 1 / d))",
}


@dataclass(frozen=True)
class KnnRegressor:
    """Predicts the mean label of the ``k`` nearest training rows under the Minkowski distance of order ``p``.

    With 'distance' weights, neighbours are weighted by inverse distance. If any are at distance 0, those are weighted
    equally and the rest are ignored.
    """

    k: int = 5
    weights: str = "uniform"
    p: float = 2

    def __post_init__(self) -> None:
        require_positive(self, "k")
        require_choice(self, weights=WEIGHTINGS)
        get_minkowski_order(self.p)

    def fit(self, df: DataFrame) -> KnnModel:
        return KnnModel(
            self, build_knn_index(df.select("row_id", "features", "label"), self.k)
        )


@dataclass(frozen=True)
class KnnModel:
    settings: KnnRegressor
    index: PointIndex

    def under_order(self, p: float) -> KnnModel:
        """Return a copy of the model with Minkowski order ``p``. The index supports any order, so it is reused."""
        return replace(self, settings=replace(self.settings, p=p))

    def _neighbors(self, df: DataFrame) -> DataFrame:
        queries = df.filter(all_finite("features"))
        return find_neighbor_lists(
            self.index, queries, self.settings.k, self.settings.p, values=["label"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``df``, whose ``row_id`` values must be unique."""
        sum_template = "aggregate({}, 0D, (total, x) -> total + x)"
        weighted_sum = sum_template.format(
            "zip_with(shares, neighbor_label, (share, label) -> share * label)"
        )
        weighted_neighbors = self._neighbors(
            df.select("row_id", "features")
        ).withColumn("shares", expr(_WEIGHT_EXPRESSIONS[self.settings.weights]))
        return df.join(
            weighted_neighbors.selectExpr(
                "row_id",
                f"{weighted_sum} / {sum_template.format('shares')} AS prediction",
            ),
            "row_id",
            "left",
        )

    def error_curves(self, df: DataFrame, *, rounded: bool = False) -> DataFrame:
        """Compute the RMSE on labelled rows for both weighting schemes and every k up to this model's ``k``.

        The result has ``weights``, ``k`` and ``rmse`` columns. The neighbour list for a smaller k is a prefix of the
        full list, so a single k-NN join covers every k.
        """
        max_k = self.settings.k

        def sum_squared_errors(batch: Block) -> Columns:
            distances = batch["neighbor_distance"]
            labels = batch["neighbor_label"]
            inverse_distances = np.divide(
                1, distances, out=np.ones_like(distances), where=distances > 0
            )
            weights = np.stack(
                [
                    np.ones_like(distances),
                    np.where(distances[:, :1] == 0, distances == 0, inverse_distances),
                ]
            )
            predictions = (weights * labels).cumsum(axis=2) / weights.cumsum(axis=2)
            sse = (
                (
                    (np.rint(predictions) if rounded else predictions)
                    - batch["label"][:, None]
                )
                ** 2
            ).sum(axis=1)
            return {
                "weights": np.repeat(WEIGHTINGS, max_k),
                "k": np.tile(np.arange(1, max_k + 1), 2),
                "squares": sse.take(np.arange(max_k), axis=1, mode="clip").ravel(),
                "rows": np.full(2 * max_k, batch.size),
            }

        neighbor_lists = self._neighbors(
            df.select("row_id", "features", "label")
        ).select("label", "neighbor_distance", "neighbor_label")
        partial_sums = map_batches(
            neighbor_lists,
            sum_squared_errors,
            "weights string, k int, squares double, rows bigint",
        )
        return partial_sums.groupBy("weights", "k").agg(
            sqrt(F.sum("squares") / F.sum("rows")).alias("rmse")
        )
