"""Exact HDBSCAN (Campello, Moulavi and Sander 2013).

The mutual reachability spanning tree is contracted until every remaining edge separates two clusters of at least the
minimum size. Each point is then a *member* of a leaf cluster (``node``), starting at some edge weight (``level``).
The hierarchy above the leaves is built bottom-up in *bands*: batches of edges in ascending weight order. Each subtree
formed in a band becomes a single leaf of the next, so no task holds more than one band's clusters, regardless of the
total. A band's disjoint subtrees are hash-partitioned into *forests*, so executors can build them and select clusters
in parallel.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    nullif,
    pmod,
    xxhash64,
)

from tablewright.blocks import Block, Columns
from tablewright.clustering.cluster_tree import NOISE, ClusterTree
from tablewright.clustering.summaries import create_empty_labels
from tablewright.functions.vectors import Metric, get_minkowski_order
from tablewright.graph.components import connected_components
from tablewright.graph.spanning_forest import (
    get_min_weight_edges,
    merge_nodes,
    init_contraction_graph,
)
from tablewright.neighbors.copies import DistinctPoints
from tablewright.neighbors.index import PointIndex
from tablewright.neighbors.nearest import block_rows_for, with_core_distances
from tablewright.neighbors.spanning_tree import spanning_tree
from tablewright.operators.aggregates import top_per_group
from tablewright.operators.joins import skew_safe_lookup_join
from tablewright.runtime import (
    Workspace,
    map_concurrently,
    materialize,
    parallelism,
    ship_package,
)
from tablewright.settings import require_between, require_positive

BAND_EDGES = 250_000
# A forest's members are salted into slices of about this many rows, and the forest is replicated to each slice.
SLICE_ROWS = 250_000
_MEMBERS_SCHEMA = (
    "row_id bigint, node bigint, level double, copies bigint, cluster bigint"
)
_SELECTION_SCHEMA = "entry bigint, chosen bigint, is_leaf boolean, node bigint, formed_at double, best_below double"


@dataclass(frozen=True)
class Hdbscan:
    """Selects the most stable clusters of at least ``min_cluster_size`` rows, excluding the root cluster.

    A row's core distance is the distance to its ``min_samples``-th nearest row, including itself. The mutual
    reachability distance of two rows is the maximum of their core distances and their distance divided by ``alpha``.
    """

    min_cluster_size: int = 5
    min_samples: int = 5
    metric: Metric = "euclidean"
    alpha: float = 1.0

    def __post_init__(self) -> None:
        require_between(self, min_cluster_size=(2, math.inf))
        require_positive(self, "min_samples", "alpha")
        get_minkowski_order(self.metric)

    def fit_predict(self, rows: DataFrame) -> DataFrame:
        distinct = DistinctPoints.of(rows)
        if distinct.total_weight < 2 * self.min_cluster_size:
            return create_empty_labels(rows)
        k = min(self.min_samples, distinct.total_weight)
        index = PointIndex.build(distinct.points, distinct.count, block_rows_for(k))
        index = with_core_distances(index, k, self.metric)
        tree_df = spanning_tree(index, self.metric, self.alpha).drop("unrounded")

        points_df = index.blocks.to_rows(
            lambda block: block, "row_id bigint, core double, weight bigint"
        )
        members_df = points_df.selectExpr(
            "row_id", "row_id AS node", "core AS level", "weight AS copies"
        )
        with Workspace(rows.sparkSession) as work:
            members_df, graph_df = self._contract(
                members_df, init_contraction_graph(tree_df), work
            )
            return distinct.expand(
                materialize(
                    _assign_clusters_bottom_up(
                        members_df, self._leaves(members_df), graph_df, work
                    )
                )
            )

    def _contract(
        self, members_df: DataFrame, graph_df: DataFrame, work: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Merge each node that is undersized at its minimum-weight edge into that neighbor, until none remain.

        Its members belong to the neighbor only at levels of at least that edge's weight.
        """
        members_df, n_members = work.store_counted(members_df)
        while True:
            undersized_df, n_undersized = work.store_counted(
                self._small_nodes(members_df, graph_df)
            )
            if n_undersized == 0:
                return members_df, graph_df
            components_df = connected_components(
                undersized_df.selectExpr("node AS src", "other AS dst"),
                size=n_undersized,
            )
            mapping_df = work.store(
                components_df.join(undersized_df.drop("other"), "node", "left")
            )
            remapped_df = skew_safe_lookup_join(
                members_df,
                mapping_df,
                "node",
                members_df.groupBy("node").count(),
                "left",
                at_most=n_members,
            )
            remapped_df = remapped_df.selectExpr(
                "row_id",
                "coalesce(component, node) AS node",
                "greatest(level, weight) AS level",
                "copies",
            )
            stale_dfs = (members_df, graph_df, undersized_df, mapping_df)
            contracted_df = merge_nodes(graph_df, mapping_df.drop("weight"), n_members)
            members_df, graph_df = map_concurrently(
                members_df.sparkSession, work.store, [remapped_df, contracted_df]
            )
            work.release(*stale_dfs)

    def _small_nodes(self, members_df: DataFrame, graph_df: DataFrame) -> DataFrame:
        """Return the nodes with fewer than ``min_cluster_size`` rows below the level of their minimum-weight edge.

        Only a node's lowest-level members affect the result, so a node holding most of the rows does not cause skew.
        """
        first_members_df = top_per_group(
            members_df, ["node"], ["level"], self.min_cluster_size
        )
        min_edges_df = get_min_weight_edges(graph_df).select(
            "node", "other", "edge.weight"
        )
        size_expr = expr("sum(if(level < weight, copies, 0)) AS mass")
        sizes_df = (
            first_members_df.join(min_edges_df, "node")
            .groupBy("node", "other", "weight")
            .agg(size_expr)
        )
        return sizes_df.filter(col("mass") < self.min_cluster_size).drop("mass")

    def _leaves(self, members_df: DataFrame) -> DataFrame:
        """Return each leaf with the level at which it reaches ``min_cluster_size``."""
        first_members_df = top_per_group(
            members_df, ["node"], ["level"], self.min_cluster_size
        )
        cumulative_df = first_members_df.withColumn(
            "mass", F.sum("copies").over(Window.partitionBy("node").orderBy("level"))
        )
        eligible_df = cumulative_df.filter(col("mass") >= self.min_cluster_size)
        return eligible_df.groupBy("node").agg(
            F.min("level").alias("formed_at"), lit(0.0).alias("best_below")
        )


def _assign_clusters_bottom_up(
    members_df: DataFrame, leaves_df: DataFrame, graph_df: DataFrame, work: Workspace
) -> DataFrame:
    """Return ``row_id`` and ``cluster``. A cluster selected in a later band replaces its descendants."""
    spark = members_df.sparkSession
    n_members = members_df.count()
    members_df = members_df.withColumn("cluster", lit(NOISE).cast("bigint"))
    id_offset = 0
    stride = parallelism(spark)
    for edges_left in range(graph_df.count(), 0, -BAND_EDGES):
        band_df = work.store(graph_df.orderBy("edge").limit(BAND_EDGES))
        n_edges = min(edges_left, BAND_EDGES)
        subtrees_df = connected_components(
            band_df.selectExpr("a AS src", "b AS dst"), size=n_edges
        )
        subtrees_df = work.store(
            subtrees_df.withColumn("forest", pmod(xxhash64("component"), lit(stride)))
        )
        joined_df = skew_safe_lookup_join(
            members_df,
            subtrees_df,
            "node",
            members_df.groupBy("node").count(),
            "left",
            at_most=n_members,
        )
        joined_df, forests_df = map_concurrently(
            spark, work.store, [joined_df, _grow(leaves_df, band_df, subtrees_df)]
        )
        attached_df = work.store(
            _attach_members_to_subtrees(
                joined_df.filter("forest IS NOT NULL"), forests_df, stride
            )
        )
        selection_df = work.store(_select_clusters(attached_df, forests_df, stride))

        entry_counts_df = attached_df.groupBy("entry").count()
        assignments_df = skew_safe_lookup_join(
            attached_df,
            selection_df.select("entry", "chosen"),
            "entry",
            entry_counts_df,
            at_most=n_members,
        )
        assignments_df = assignments_df.withColumn(
            "cluster", expr(f"if(chosen = {NOISE}, cluster, chosen + {id_offset})")
        )
        stale_dfs = (
            members_df,
            leaves_df,
            graph_df,
            band_df,
            subtrees_df,
            joined_df,
            forests_df,
            attached_df,
            selection_df,
        )
        members_df = assignments_df.select(members_df.columns).union(
            joined_df.filter("forest IS NULL").select(members_df.columns)
        )
        # Keep IDs unique across bands: each edge adds at most two leaves and one merged cluster.
        id_offset += 3 * n_edges * stride
        if edges_left > BAND_EDGES:
            roots_df = (
                selection_df.filter("is_leaf")
                .join(subtrees_df.filter("node = component"), "node")
                .select(leaves_df.columns)
            )
            next_band_dfs = members_df, leaves_df.join(
                subtrees_df, "node", "left_anti"
            ).unionByName(roots_df)
            next_band_dfs += (
                merge_nodes(
                    graph_df, subtrees_df.select("node", "component"), edges_left
                ),
            )
            members_df, leaves_df, graph_df = map_concurrently(
                spark, work.store, next_band_dfs
            )
            work.release(*stale_dfs)
    return members_df.select("row_id", nullif("cluster", lit(NOISE)).alias("cluster"))


def _grow(
    leaves_df: DataFrame, band_df: DataFrame, subtrees_df: DataFrame
) -> DataFrame:
    """Return one row per ``forest``, with its pickled ``ClusterTree`` in ``clusters``."""

    def build_forest(leaves: Block, merges: Block) -> Columns:
        sorted_merges = merges.take(
            np.lexsort([merges["dst"], merges["src"], merges["weight"]])
        )
        tree = ClusterTree.of(leaves.take(np.argsort(leaves["node"])), sorted_merges)
        return {"forest": leaves["forest"][:1], "clusters": [pickle.dumps(tree)]}

    edges_df = band_df.select("a", "b", "edge.*").join(
        subtrees_df.selectExpr("node AS a", "forest"), "a"
    )
    return _apply_cogrouped(
        leaves_df.join(subtrees_df, "node"),
        edges_df,
        ["forest"],
        build_forest,
        "forest bigint, clusters binary",
    )


def _attach_members_to_subtrees(
    members_df: DataFrame, forests_df: DataFrame, stride: int
) -> DataFrame:
    """Remap members to their subtree's node, adding their ``entry`` cluster and ``stability`` contribution.

    Cluster i of a forest gets the ID ``i * stride + forest``, which is unique across forests.
    """

    def assign_entry_clusters(forest: Block, members: Block) -> Columns:
        tree = pickle.loads(forest["clusters"][0])
        entry_idx = tree.entered_by(members)
        stability = members["copies"] * tree.density_range(entry_idx, members["level"])
        passthrough = {
            name: members[name]
            for name in ("row_id", "level", "copies", "cluster", "forest")
        }
        return passthrough | {
            "node": members["component"],
            "entry": entry_idx * stride + members["forest"],
            "stability": stability,
        }

    slice_counts_df = broadcast(
        members_df.groupBy("forest").agg(ceil(count("*") / SLICE_ROWS).alias("slices"))
    )
    salted_df = members_df.join(slice_counts_df, "forest").withColumn(
        "slice", pmod(xxhash64("row_id"), "slices")
    )
    # Replicate in two stages so that a single task does not write every replica of a forest.
    fanout_df = forests_df.join(slice_counts_df, "forest").selectExpr(
        "*", f"explode(sequence(0, least(slices, {stride}) - 1)) AS lane"
    )
    replicas_df = fanout_df.repartition(stride, "forest", "lane")
    replicas_df = replicas_df.selectExpr(
        "forest", "clusters", f"explode(sequence(lane, slices - 1, {stride})) AS slice"
    )
    schema = f"{_MEMBERS_SCHEMA}, forest bigint, entry bigint, stability double"
    return _apply_cogrouped(
        replicas_df, salted_df, ["forest", "slice"], assign_entry_clusters, schema
    )


def _select_clusters(
    attached_df: DataFrame, forests_df: DataFrame, stride: int
) -> DataFrame:
    """Return each ``entry`` with its enclosing ``chosen`` cluster, its root's statistics and, if a leaf, its ``node``."""

    def select_in_forest(forest: Block, entries: Block) -> Columns:
        tree = pickle.loads(forest["clusters"][0])
        selection = tree.select(
            entries.with_columns(cluster=entries["entry"] // stride)
        )
        local_ids = np.arange(selection.size)
        global_ids = local_ids * stride + forest["forest"][0]
        return {
            "entry": global_ids,
            "chosen": np.where(
                selection["chosen"] == NOISE, NOISE, global_ids[selection["chosen"]]
            ),
            "is_leaf": local_ids < len(tree.leaves),
            "node": np.pad(tree.leaves, (0, selection.size - len(tree.leaves))),
            "formed_at": tree.formed_at[selection["root"]],
            "best_below": selection["best_below"][selection["root"]],
        }

    totals_df = attached_df.groupBy("forest", "entry").agg(
        expr("sum(copies) rows"), expr("sum(stability) stability")
    )
    return _apply_cogrouped(
        forests_df, totals_df, ["forest"], select_in_forest, _SELECTION_SCHEMA
    )


def _apply_cogrouped(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    work: Callable[[Block, Block], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``work`` to each pair of groups."""

    def apply_to_group(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return pa.table(
            work(Block.from_arrow(left_table), Block.from_arrow(right_table))
        )

    ship_package(left_df.sparkSession)
    # Re-alias the columns, because Spark treats keys that both sides inherit from the same DataFrame as ambiguous.
    left, right = (
        df.select(*keys, *df.drop(*keys).columns) for df in (left_df, right_df)
    )
    left, right = (df.toDF(*df.columns).groupBy(keys) for df in (left, right))
    return left.cogroup(right).applyInArrow(apply_to_group, schema)
