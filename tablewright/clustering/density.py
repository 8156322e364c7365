"""Exact DBSCAN (Ester et al. 1996) and the exact, order-independent part of OPTICS (Ankerst et al. 1999).

Neither materializes all pairs within the radius, since their number is quadratic in dense regions. Two core points are
connected at a radius if and only if the mutual reachability spanning forest connects them by edges no longer than that
radius, so one forest is reused for all radii. A single radius needs neither core distances nor a forest, only neighbor
counts and one edge between groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablewright.blocks import Block, Columns
from tablewright.functions.vectors import Metric, get_minkowski_order
from tablewright.graph.components import connected_components
from tablewright.neighbors.cells import CellDirectory
from tablewright.neighbors.copies import DistinctPoints
from tablewright.neighbors.distances import PointCloud
from tablewright.neighbors.index import PointIndex
from tablewright.neighbors.linking import find_core_components
from tablewright.neighbors.nearest import block_rows_for, with_core_distances
from tablewright.neighbors.radius import RadiusSearch, with_core_flags
from tablewright.neighbors.spanning_tree import spanning_tree
from tablewright.runtime import materialize, run_concurrently
from tablewright.settings import require_between, require_positive


def _build_core_distance_index(
    distinct: DistinctPoints,
    min_samples: int,
    order: float,
    limit: float,
    floor: float = 0.0,
) -> PointIndex:
    index = PointIndex.build(
        distinct.points, distinct.count, block_rows_for(min_samples)
    )
    if floor == limit:
        return with_core_flags(index, min_samples, order, limit)
    return with_core_distances(index, min_samples, order, limit, floor)


class _BorderSearch(RadiusSearch):
    """Finds the core points from which each point is reachable at a radius where it is not itself a core point.

    Each point has fewer than ``min_samples`` matches. With ``first_only``, only the match with the smallest
    reachability distance is kept.
    """

    def __init__(
        self,
        block: Block,
        directory: CellDirectory,
        radii: Sequence[float],
        order: float,
        first_only: bool,
    ):
        super().__init__(
            block.take(block["core"] > min(radii)), directory, max(radii), order
        )
        self.first_only = first_only

    def meet(self, other: Block, cloud: PointCloud) -> Iterable[Columns]:
        core_points = other.take(other["core"] <= self.radius)
        if core_points.size == 0:
            return
        query_idx, core_idx, distances = self.pairs(PointCloud(core_points["features"]))
        reachability = np.maximum(distances, core_points["core"][core_idx])
        match_idx = np.flatnonzero(reachability < self.queries["core"][query_idx])
        if self.first_only:
            match_idx = match_idx[np.argsort(reachability[match_idx], kind="stable")]
            match_idx = match_idx[np.unique(query_idx[match_idx], return_index=True)[1]]
        query_columns = {
            name: self.queries[name][query_idx[match_idx]]
            for name in ("row_id", "core")
        }
        yield {
            **query_columns,
            "node": core_points["row_id"][core_idx[match_idx]],
            "reach": reachability[match_idx],
        }


def run_multi_radius_dbscan(
    rows: DataFrame,
    radii: Sequence[float],
    min_samples: int,
    metric: Metric,
    *,
    nearest_core: bool = False,
) -> DataFrame:
    """Run DBSCAN at each radius, returning ``layer`` (the index into ``radii``), ``row_id``, ``kind`` and ``cluster``.

    A row is 'core' if at least ``min_samples`` rows, including itself, lie within the radius. Connected core rows form
    a cluster whose ID is their lowest ``row_id``. A 'border' row is assigned to the reachable cluster with the lowest
    ID or, with ``nearest_core``, to that of the core row with the smallest reachability distance. All other rows are
    'noise'.
    """
    order = get_minkowski_order(metric)
    distinct = DistinctPoints.of(rows)
    index = _build_core_distance_index(
        distinct, min_samples, order, limit=max(radii), floor=min(radii)
    )
    exploded_radii = expr(
        f"posexplode(array({', '.join(f'{float(radius)!r}D' for radius in radii)})) AS (layer, radius)"
    )

    def compute_core_components() -> DataFrame:
        if len(radii) == 1:
            return materialize(
                find_core_components(index, radii[0], metric).selectExpr(
                    "0 AS layer", "*"
                )
            )
        edges_df = (
            spanning_tree(index, metric, limit=max(radii))
            .select("*", exploded_radii)
            .filter("weight <= radius")
        )
        return materialize(connected_components(edges_df))

    def find_border_points() -> DataFrame:
        matches_df = index.search(
            lambda block, _, directory: _BorderSearch(
                block, directory, radii, order, nearest_core
            ),
            "row_id bigint, core double, node bigint, reach double",
        )
        return (
            materialize(matches_df)
            .select("*", exploded_radii)
            .filter("reach <= radius AND radius < core")
        )

    components_df, border_matches_df = run_concurrently(
        rows.sparkSession, compute_core_components, find_border_points
    )

    def build_candidate(rank_expr: str, reach_expr: str, cluster_expr: str) -> Column:
        return expr(
            f"struct({rank_expr} AS rank, {reach_expr} AS reach, {cluster_expr} AS cluster) AS claim"
        )

    # Each point defaults to a singleton cluster or noise. Its final assignment is the minimum of its candidate structs.
    points_df = index.blocks.to_rows(
        lambda block: block, "row_id bigint, core double"
    ).select("*", exploded_radii)
    defaults_df = points_df.select(
        "layer",
        "row_id",
        build_candidate(
            "if(core <= radius, 0, 2)", "0D", "if(core <= radius, row_id, NULL)"
        ),
    )
    core_df = components_df.select(
        "layer", "node", build_candidate("0", "0D", "component")
    )
    border_df = border_matches_df.join(
        components_df.hint("merge"), ["layer", "node"], "left"
    )
    border_df = border_df.select(
        "layer",
        "row_id",
        build_candidate(
            "1", "reach" if nearest_core else "0D", "coalesce(component, node)"
        ),
    )
    assignments_df = (
        defaults_df.union(core_df)
        .union(border_df)
        .groupBy("layer", "row_id")
        .agg(F.min("claim").alias("claim"))
    )
    kind_expr = "array('core', 'border', 'noise')[claim.rank] AS kind"
    return distinct.expand(
        assignments_df.selectExpr("layer", "row_id", kind_expr, "claim.cluster")
    )


@dataclass(frozen=True)
class Dbscan:
    """DBSCAN at a single radius; see ``run_multi_radius_dbscan``. The output also includes the ``kind`` column."""

    eps: float = 0.5
    min_samples: int = 5
    metric: Metric = "euclidean"

    def __post_init__(self) -> None:
        require_positive(self, "eps", "min_samples")
        get_minkowski_order(self.metric)

    def fit_predict(self, rows: DataFrame) -> DataFrame:
        return run_multi_radius_dbscan(
            rows, [self.eps], self.min_samples, self.metric
        ).select("row_id", "cluster", "kind")


class _ReachabilitySearch(RadiusSearch):
    def __init__(
        self, block: Block, directory: CellDirectory, radius: float, order: float
    ):
        super().__init__(block, directory, radius, order)
        self.count = np.zeros(block.size, np.int64)
        self.reach = np.full(block.size, np.inf)

    def meet(self, other: Block, cloud: PointCloud) -> Iterable[Columns]:
        query_idx, other_idx, distances = self.pairs(cloud)
        np.add.at(self.count, query_idx, other["weight"][other_idx])
        # Exclude self-matches unless the point has duplicates.
        is_valid = (self.queries["row_id"][query_idx] != other["row_id"][other_idx]) | (
            other["weight"][other_idx] > 1
        )
        np.minimum.at(
            self.reach,
            query_idx[is_valid],
            np.maximum(distances, other["core"][other_idx])[is_valid],
        )
        return ()

    def finish(self) -> Iterable[Columns]:
        yield self.queries.with_columns(
            neighbor_count=self.count,
            core_distance=self.queries["core"],
            reachability=self.reach,
        )


@dataclass(frozen=True)
class Optics:
    """OPTICS density analysis up to radius ``max_eps``, using the Minkowski distance of order ``p``."""

    min_samples: int = 5
    max_eps: float = 1.0
    p: float = 2

    def __post_init__(self) -> None:
        require_positive(self, "min_samples", "max_eps")
        require_between(self, p=(1, math.inf))

    def fit_predict(self, rows: DataFrame) -> DataFrame:
        """Return the flat clusters at ``max_eps``, assigning each border row to its nearest core row's cluster."""
        return run_multi_radius_dbscan(
            rows, [self.max_eps], self.min_samples, self.p, nearest_core=True
        ).select("row_id", "cluster")

    def reachability(self, rows: DataFrame) -> DataFrame:
        """Return ``row_id``, ``neighbor_count`` within ``max_eps``, ``core_distance`` and the minimum ``reachability``.

        Reachability from another row is the larger of that row's core distance and the distance between the two. Each
        distance column is null where it would exceed ``max_eps``.
        """
        radius = self.max_eps
        order = get_minkowski_order(self.p)
        distinct = DistinctPoints.of(rows)
        index = _build_core_distance_index(distinct, self.min_samples, order, radius)
        reachability_df = index.search(
            lambda block, _, directory: _ReachabilitySearch(
                block, directory, radius, order
            ),
            "row_id bigint, neighbor_count bigint, core_distance double, reachability double",
        )
        return distinct.expand(
            reachability_df.replace(math.inf, None, ["core_distance", "reachability"])
        )
