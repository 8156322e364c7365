"""Connected components by iterative graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct

from tablewright.blocks import Block, Columns, map_batches, hash_keys
from tablewright.operators.joins import skew_safe_lookup_join
from tablewright.runtime import (
    Workspace,
    materialize,
    materialize_with_count,
    ship_package,
    store,
)

# Graphs are contracted at least once, until at most this many edges remain; a single task then solves the remainder.
FINISH_EDGES = 250_000
_COMPONENTS_SCHEMA = "layer int, node bigint, component bigint"


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node (0 to ``num_nodes - 1``) of an in-memory graph with the minimum node ID in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def _contract_to_stars(edges: Block, salt: int | None) -> Columns:
    """Map each node to its component's root: the minimum node ID, or a pseudorandom node if ``salt`` is given."""
    layer_results = []
    for layer in np.unique(edges["layer"]):
        layer_edges = edges.take(edges["layer"] == layer)
        nodes, endpoints = np.unique(
            np.concatenate([layer_edges["src"], layer_edges["dst"]]),
            return_inverse=True,
        )
        if salt is not None:
            order = np.argsort(hash_keys(nodes, salt))
            nodes = nodes[order]
            endpoints = np.argsort(order)[endpoints]
        roots = nodes[
            label_components(
                endpoints[: layer_edges.size], endpoints[layer_edges.size :], len(nodes)
            )
        ]
        layer_results.append(
            Block(
                {
                    "layer": np.full(len(nodes), layer, np.int32),
                    "node": nodes,
                    "component": roots,
                }
            )
        )
    return Block.concat(layer_results)


def connected_components(
    edges: DataFrame, max_local_edges: int | None = None, size: int | None = None
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the ``src``-``dst`` edges.

    A component's ID is its minimum node ID. An optional int column ``layer`` separates independent graphs over the same
    nodes and is included in the output. If ``edges`` is already materialized, pass its row count as ``size``.
    """
    if "layer" not in edges.columns:
        return connected_components(
            edges.withColumn("layer", lit(0)), max_local_edges, size
        ).drop("layer")
    max_local_edges = FINISH_EDGES if max_local_edges is None else max_local_edges
    edges = edges.select("layer", "src", "dst")
    if size is None:
        edges, size = materialize_with_count(edges)
    if size <= max_local_edges or _count_max_layer_edges(edges) <= max_local_edges:
        return _contract_once(edges)
    with Workspace(edges.sparkSession) as work:
        labelled = work.store(_contract(edges, max_local_edges, 0, work))
        min_nodes = work.store(
            _group_by_node(labelled, "component").agg(
                expr("min(node) lowest"), expr("count(*) count")
            )
        )
        joined = skew_safe_lookup_join(
            _with_node_key(labelled, "component"), min_nodes, "key", min_nodes
        )
        return store(joined.selectExpr("layer", "node", "lowest AS component"))


def _with_node_key(rows: DataFrame, node: str) -> DataFrame:
    return rows.withColumn("key", struct("layer", col(node).alias("node")))


def _group_by_node(rows: DataFrame, node: str) -> GroupedData:
    return _with_node_key(rows, node).groupBy("key")


def _count_max_layer_edges(edges: DataFrame) -> int:
    return edges.groupBy("layer").count().agg(F.max("count")).first()[0] or 0


def _solve_components_locally(edges: DataFrame) -> DataFrame:
    ship_package(edges.sparkSession)
    return edges.groupBy("layer").applyInArrow(
        lambda table: pa.table(_contract_to_stars(Block.from_arrow(table), None)),
        _COMPONENTS_SCHEMA,
    )


def _contract_once(edges: DataFrame) -> DataFrame:
    """Contract each edge batch to stars rooted at their minimum nodes, then locally merge roots that share a node."""
    stars = map_batches(
        edges, lambda batch: _contract_to_stars(batch, None), _COMPONENTS_SCHEMA
    ).groupBy("layer", "node")
    node_roots = materialize(
        stars.agg(
            F.min("component").alias("home"), collect_set("component").alias("roots")
        )
    )
    root_edges = (
        node_roots.selectExpr("layer", "explode(roots) AS src", "home AS dst")
        .filter("src != dst")
        .distinct()
    )
    joined = node_roots.drop("roots").join(
        _solve_components_locally(root_edges).toDF("layer", "home", "component"),
        ["layer", "home"],
        "left",
    )
    return joined.selectExpr("layer", "node", "coalesce(component, home) AS component")


def _contract(
    edges: DataFrame, max_local_edges: int, depth: int, work: Workspace
) -> DataFrame:
    """Contract each edge batch to stars, then recursively solve the smaller graph of roots that share a node.

    Random roots shorten long chains by a constant factor per step. A high-degree node produces one row per batch rather
    than one per edge.
    """
    stars = work.store(
        map_batches(
            edges, lambda batch: _contract_to_stars(batch, depth), _COMPONENTS_SCHEMA
        )
    )
    node_roots = work.store(
        stars.groupBy("layer", "node").agg(F.min("component").alias("home"))
    )
    root_edges = stars.join(node_roots, ["layer", "node"]).filter("component != home")
    root_edges = work.store(
        root_edges.selectExpr("layer", "component AS src", "home AS dst").distinct()
    )
    work.release(stars)
    fits_locally = _count_max_layer_edges(root_edges) <= max_local_edges
    root_components = (
        _solve_components_locally(root_edges)
        if fits_locally
        else _contract(root_edges, max_local_edges, depth + 1, work)
    )
    component_lookup = _with_node_key(root_components, "node").select(
        "key", "component"
    )
    joined = skew_safe_lookup_join(
        _with_node_key(node_roots, "home"),
        component_lookup,
        "key",
        _group_by_node(node_roots, "home").count(),
        "left",
    )
    return joined.selectExpr("layer", "node", "coalesce(component, home) AS component")
