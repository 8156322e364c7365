"""Minimum spanning forests of edge tables, using Boruvka's algorithm.

Edges are ordered by ``weight``, then ``src``, then ``dst``, which makes the forest unique. During contraction, each row
holds its current endpoints ``a`` and ``b`` and the original ``edge``, a struct whose fields follow that sort order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from tablewright.blocks import Block
from tablewright.graph import components as contraction
from tablewright.graph.components import connected_components, label_components
from tablewright.operators.joins import skew_safe_lookup_join
from tablewright.operators.sets import union_by_position
from tablewright.runtime import (
    Workspace,
    materialize,
    materialize_with_count,
    ship_package,
)

_EDGE_SORT_COLUMNS = ("weight", "src", "dst")


def find_forest_rows(edges: Block, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return row indices of the minimum spanning forest of in-memory ``edges``. Edge i joins ``src[i]`` and ``dst[i]``."""
    rows = np.lexsort([edges[column] for column in reversed(_EDGE_SORT_COLUMNS)])
    nodes, endpoints = np.unique(np.stack([src[rows], dst[rows]]), return_inverse=True)
    forest_rows = [rows[:0]]
    while (is_crossing := endpoints[0] != endpoints[1]).any():
        rows = rows[is_crossing]
        endpoints = endpoints.compress(is_crossing, axis=1)
        min_edges = np.full(len(nodes), len(rows))
        for endpoint in endpoints:
            np.minimum.at(min_edges, endpoint, np.arange(len(rows)))
        selected_edges = np.unique(min_edges[min_edges < len(rows)])
        forest_rows.append(rows[selected_edges])
        endpoints = label_components(*endpoints[:, selected_edges], len(nodes))[
            endpoints
        ]
    return np.concatenate(forest_rows)


def init_contraction_graph(edges: DataFrame) -> DataFrame:
    """Drop self-loops and initialize ``a`` and ``b`` to each edge's original endpoints."""
    edge = struct(*_EDGE_SORT_COLUMNS, *edges.drop(*_EDGE_SORT_COLUMNS).columns).alias(
        "edge"
    )
    return edges.filter("src != dst").select(
        col("src").alias("a"), col("dst").alias("b"), edge
    )


def get_min_weight_edges(graph: DataFrame) -> DataFrame:
    """Return each ``node`` with its minimum-weight ``edge`` and that edge's ``other`` endpoint."""
    directed_edges = graph.selectExpr("stack(2, a, b, b, a) AS (node, other)", "edge")
    return (
        directed_edges.groupBy("node")
        .agg(F.min(struct("edge", "other")).alias("lightest"))
        .select("node", "lightest.*")
    )


def merge_nodes(graph: DataFrame, components: DataFrame, max_edges: int) -> DataFrame:
    """Replace endpoints with their component IDs, keeping only the minimum-weight edge between any two components.

    ``max_edges`` is an upper bound on the number of edges in ``graph``.
    """
    for endpoint_col, degrees in [
        (endpoint_col, graph.groupBy(endpoint_col).count())
        for endpoint_col in ("a", "b")
    ]:
        joined = skew_safe_lookup_join(
            graph,
            components.toDF(endpoint_col, "component"),
            endpoint_col,
            degrees,
            "left",
            at_most=max_edges,
        )
        graph = joined.withColumn(
            endpoint_col, coalesce("component", endpoint_col)
        ).drop("component")
    edges_by_pair = graph.filter("a != b").groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return edges_by_pair.agg(F.min("edge").alias("edge"))


def spanning_forest(edges: DataFrame, max_local_edges: int | None = None) -> DataFrame:
    """Return the materialized ``edges`` of the minimum spanning forest. Each iteration at least halves the node count."""

    def prune_edges(batch: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
        batch_edges = Block.from_arrow(batch)
        return batch.take(
            find_forest_rows(batch_edges, batch_edges["a"], batch_edges["b"])
        )

    def solve_locally(table: pa.Table) -> pa.Table:
        return prune_edges(table).drop_columns(["a", "b"])

    ship_package(edges.sparkSession)
    max_local_edges = (
        contraction.FINISH_EDGES if max_local_edges is None else max_local_edges
    )
    graph, num_edges = materialize_with_count(init_contraction_graph(edges))
    forest_parts = []
    with Workspace(edges.sparkSession) as work:
        while num_edges > max_local_edges:
            min_edges, num_min_edges = work.store_counted(get_min_weight_edges(graph))
            forest_parts.append(min_edges.select("edge.*").distinct())
            components = work.store(
                connected_components(
                    min_edges.toDF("src", "edge", "dst"), max_local_edges, num_min_edges
                )
            )
            previous_graph, (graph, num_edges) = graph, work.store_counted(
                merge_nodes(graph, components, num_edges)
            )
            work.release(previous_graph, components)
        # An edge excluded from its own batch's forest has the maximum weight on a cycle, so it is safe to prune.
        flattened = graph.select("a", "b", "edge.*")
        pruned = flattened.mapInArrow(
            lambda batches: map(prune_edges, batches), flattened.schema
        )
        final_edges = pruned.groupBy().applyInArrow(
            solve_locally, graph.schema["edge"].dataType
        )
        return materialize(
            union_by_position([*forest_parts, final_edges]).select(edges.columns)
        )
