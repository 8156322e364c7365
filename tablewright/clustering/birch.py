"""BIRCH (Zhang, Ramakrishnan and Livny 1996), using the spatial index instead of an in-memory CF tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablewright.clustering.agglomerative import Agglomerative
from tablewright.clustering.condensing import CondensedRows
from tablewright.neighbors.copies import DistinctPoints
from tablewright.neighbors.index import PointIndex
from tablewright.neighbors.nearest import find_neighbor_lists
from tablewright.operators.joins import skew_safe_lookup_join
from tablewright.runtime import materialize
from tablewright.settings import require_positive


@dataclass(frozen=True)
class Birch:
    """Groups rows into subclusters with an RMS radius of at most ``threshold`` and merges them by Ward linkage.

    Subclusters stay in a distributed DataFrame regardless of their number. The output also includes ``subcluster``, the
    id of each row's nearest subcluster. Ward linkage weights each subcluster by its row count.
    """

    threshold: float = 0.5
    n_clusters: int = 3

    def __post_init__(self) -> None:
        require_positive(self, "threshold", "n_clusters")

    def fit_predict(self, rows: DataFrame) -> DataFrame:
        distinct = DistinctPoints.of(rows)
        subclusters = CondensedRows.of(distinct, self.threshold)
        centroids_df = subclusters.summaries.drop("weight")
        nearest_df = find_neighbor_lists(
            PointIndex.build(centroids_df, subclusters.count), distinct.points, k=1
        )
        members_df = materialize(
            nearest_df.selectExpr(
                "row_id", "weight", "neighbor_row_id[0] AS subcluster"
            )
        )
        sizes_df = members_df.groupBy("subcluster").agg(
            F.sum("weight").alias("weight"), count("*").alias("count")
        )
        weighted_df = centroids_df.join(
            sizes_df.selectExpr("subcluster AS row_id", "weight"), "row_id"
        )
        clusters_df = (
            Agglomerative(self.n_clusters, "ward")
            .merge_weighted(weighted_df)
            .toDF("subcluster", "cluster")
        )
        labels_df = skew_safe_lookup_join(
            members_df, clusters_df, "subcluster", sizes_df
        )
        return distinct.expand(labels_df.select("row_id", "cluster", "subcluster"))
