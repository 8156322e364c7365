"""Agglomerative hierarchical clustering with Euclidean distance.

Single linkage uses the exact minimum spanning tree. The other linkages proceed level by level, starting with one
cluster per distinct row. Clusters are partitioned into blocks by proximity, and each block proposes merges between
reciprocal nearest neighbors. Only merges up to a global height threshold are applied. The rest are deferred to the
next level, which uses different block boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, struct

from tablewright.blocks import Block, Columns
from tablewright.clustering.linkage import (
    REPRESENTATIVES_PER_CLUSTER,
    apply_merges,
    propose_merges,
)
from tablewright.graph.components import connected_components
from tablewright.neighbors.copies import DistinctPoints
from tablewright.neighbors.index import PointIndex, nearby_blocks
from tablewright.neighbors.spanning_tree import spanning_tree
from tablewright.operators.sets import union_tagged
from tablewright.runtime import Workspace, materialize, materialize_with_count
from tablewright.settings import require_choice, require_positive

LINKAGES = ("ward", "complete", "average", "single")
MERGE_BLOCK_ROWS = 512
# Fraction of the proposed merges applied at each level, in ascending order of height.
MERGE_FRACTION = 2 / 3
_MERGES_SCHEMA = "src bigint, dst bigint, height double, step bigint"


@dataclass(frozen=True)
class Agglomerative:
    """Repeatedly merges the two closest clusters until ``n_clusters`` remain.

    A cluster at a block boundary may miss its nearest neighbor, but never merges above its level's height threshold.
    """

    n_clusters: int = 2
    linkage: str = "ward"

    def __post_init__(self) -> None:
        require_positive(self, "n_clusters")
        require_choice(self, linkage=LINKAGES)

    def fit_predict(self, rows: DataFrame) -> DataFrame:
        if self.linkage == "single":
            return assign_clusters_from_merges(
                rows, single_linkage(rows, self.n_clusters)
            )
        distinct = DistinctPoints.of(rows)
        return distinct.expand(self.merge_weighted(distinct.points))

    def merge_weighted(self, points: DataFrame) -> DataFrame:
        """Return ``row_id`` and ``cluster`` for points that each represent ``weight`` rows.

        Single linkage is not supported.
        """
        parts_expr = "concat(array(double(weight), 0D), features) AS parts"
        extra_exprs = (
            [parts_expr] if self.linkage in REPRESENTATIVES_PER_CLUSTER else []
        )
        points = points.selectExpr(
            "row_id", "features", "double(weight) AS weight", *extra_exprs
        )
        points, num_points = materialize_with_count(points)
        if num_points <= self.n_clusters:
            return points.selectExpr("row_id", "row_id AS cluster")
        with Workspace(points.sparkSession) as workspace:
            levels = self._levels(points, num_points, workspace)
        merges_df, num_merges = materialize_with_count(
            union_tagged(dict(enumerate(levels)), "level")
        )
        num_cuts = num_merges - (num_points - self.n_clusters)
        return assign_clusters_from_merges(
            points,
            _flag_last_merges(
                merges_df, struct("level", "height", "step", "src"), num_cuts
            ),
        )

    def _levels(
        self, clusters: DataFrame, count: int, work: Workspace
    ) -> list[DataFrame]:
        """Return the merges applied per level. The much larger clusters and proposals are released after each level."""
        parts_ddl = (
            ", parts array<double>"
            if self.linkage in REPRESENTATIVES_PER_CLUSTER
            else ""
        )
        levels = []
        schema = f"row_id bigint, features array<double>, weight double{parts_ddl}"
        while count > self.n_clusters:
            proposals = nearby_blocks(clusters, count, MERGE_BLOCK_ROWS).map(
                partial(propose_merges, self.linkage)
            )
            if proposals.count == 1:
                return [
                    *levels,
                    materialize(proposals.to_rows(_as_edges, _MERGES_SCHEMA)),
                ]
            with proposals.cached():
                merges_df = proposals.to_rows(_as_edges, _MERGES_SCHEMA)
                max_height = merges_df.agg(
                    percentile_approx("height", MERGE_FRACTION)
                ).first()[0]
                levels.append(
                    materialize(merges_df.filter(col("height") <= max_height))
                )
                merged_clusters = proposals.to_rows(
                    partial(apply_merges, self.linkage, max_height), schema
                )
                previous_clusters, (clusters, count) = clusters, work.store_counted(
                    merged_clusters
                )
            work.release(previous_clusters)
        return levels


def _as_edges(block: Block) -> Columns:
    edges = block.with_columns(src=block["row_id"], dst=block["row_id"][block["into"]])
    return edges.take(edges["src"] != edges["dst"])


def _flag_last_merges(merges_df: DataFrame, order: Column, count: int) -> DataFrame:
    """Add an ``is_cut`` column that flags the last ``count`` merges."""
    first_cut = merges_df.orderBy(order.desc()).limit(count).agg(F.min(order)).scalar()
    return merges_df.withColumn("is_cut", coalesce(order >= first_cut, lit(False)))


def single_linkage(rows: DataFrame, clusters: int) -> DataFrame:
    """Return the exact merges as ``src``, ``dst`` and ``distance``; ``is_cut`` flags the last ``clusters - 1``."""
    distinct = DistinctPoints.of(rows)
    tree_edges = spanning_tree(
        PointIndex.build(distinct.points, distinct.count), rounded=True
    )
    duplicate_edges = (
        distinct.owners()
        .filter("row_id != point")
        .selectExpr("point", "row_id", "0D", "0D")
    )
    merges_df = _flag_last_merges(
        materialize(tree_edges.union(duplicate_edges)),
        struct("weight", "src", "dst"),
        clusters - 1,
    )
    return merges_df.select("src", "dst", col("unrounded").alias("distance"), "is_cut")


def assign_clusters_from_merges(rows: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``cluster``, the lowest ``row_id`` in the row's connected component of uncut merges."""
    components_df = connected_components(merges_df.filter("NOT is_cut")).toDF(
        "row_id", "cluster"
    )
    return (
        rows.selectExpr("row_id", "row_id AS cluster")
        .union(components_df)
        .groupBy("row_id")
        .agg(F.min("cluster").alias("cluster"))
    )
