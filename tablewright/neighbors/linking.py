"""Exact connected components of the graph that links points within a fixed radius.

A fixed radius needs no spanning tree: any close pair merges two components, and pairs within a component can be
skipped. Each block first finds its local components (``part``). One landmark per cell then merges these into coarse
components (``family``), and a spatial join searches for close pairs only between different coarse components.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import Block, Columns
from tablewright.functions.vectors import Metric, get_minkowski_order
from tablewright.graph.components import connected_components, label_components
from tablewright.neighbors.cells import CellDirectory, owns_pair
from tablewright.neighbors.distances import PointCloud, chunk_slices, lengths, paired
from tablewright.neighbors.index import PointIndex
from tablewright.neighbors.radius import RadiusSearch


class _LinkCriterion(NamedTuple):
    radius: float
    order: float

    def unite(
        self,
        points: np.ndarray,
        labels: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Merge component ``labels`` wherever a point in ``rows`` is close to one in ``columns``, keeping the lowest."""
        if len(rows) == 0 or len(columns) == 0:
            return labels
        (unique_labels, codes), cloud = np.unique(
            labels, return_inverse=True
        ), PointCloud(points[columns])
        # Start with the row nearest to the centroid of the columns, which often connects them all on its own.
        rows = rows[np.argsort(lengths(points[rows] - cloud.points.mean(axis=0), 2))]
        lhs, rhs, _ = cloud.factors(points[rows])
        threshold = (self.radius / cloud.euclidean_share(self.order)) ** 2 * (1 + 1e-6)
        for chunk in (slice(1), *chunk_slices(len(rows), len(columns))):
            src_codes = codes[rows[chunk]]
            dst_codes = codes[columns]
            src, dst = np.nonzero(
                (src_codes[:, None] != dst_codes) & (lhs[chunk] @ rhs <= threshold)
            )
            is_edge = (
                paired(points, cloud.points, rows[chunk][src], dst, self.order)
                <= self.radius
            )
            if is_edge.any():
                codes = label_components(
                    src_codes[src[is_edge]], dst_codes[dst[is_edge]], len(unique_labels)
                )[codes]
                if np.ptp(np.concatenate([codes[rows], codes[columns]])) == 0:
                    break
        return unique_labels[codes]

    def among_cores(self, block: Block, labels: np.ndarray) -> np.ndarray:
        core_indices = np.flatnonzero(block["core"] <= self.radius)
        return self.unite(block["features"], labels, core_indices, core_indices)


class _LinkSearch(RadiusSearch):
    """Yields edges from each local component to its coarse component, and between adjacent coarse components."""

    def __init__(self, block: Block, directory: CellDirectory, step: _LinkCriterion):
        super().__init__(block.take(block["core"] <= step.radius), directory, *step)
        query_cell = directory.cell_of_block(block.number)
        self.cells = {cell for cell in self.cells if owns_pair(query_cell, cell)}
        self.step = step

    def meet(self, other: Block, cloud: PointCloud) -> Iterable[Columns]:
        queries = self.queries
        is_core = other["core"] <= self.radius
        if (
            other.number == queries.number
            or len(np.union1d(queries["family"], other["family"][is_core])) == 1
        ):
            return
        query_idx = np.flatnonzero(self.cloud.gaps_to(cloud, self.order) <= self.radius)
        other_idx = np.flatnonzero(
            is_core & (cloud.gaps_to(self.cloud, self.order) <= self.radius)
        )
        if len(query_idx) == 0 or len(other_idx) == 0:
            return
        points, labels = (
            np.concatenate([queries[name][query_idx], other[name][other_idx]])
            for name in ("features", "family")
        )
        rows, columns = np.split(np.arange(len(points)), [len(query_idx)])
        # In a dense region most points of both blocks share one component, whose internal pairs are skipped in bulk.
        is_dominant = labels == np.sort(labels[rows])[len(rows) // 2]
        merged_labels = self.step.unite(
            points, labels, rows[is_dominant[rows]], columns[~is_dominant[columns]]
        )
        merged_labels = self.step.unite(
            points, merged_labels, rows[~is_dominant[rows]], columns
        )
        yield _build_relabel_edges(labels, merged_labels)

    def finish(self) -> Iterable[Columns]:
        yield _build_relabel_edges(self.queries["part"], self.queries["family"])


def _build_relabel_edges(old_labels: np.ndarray, new_labels: np.ndarray) -> Block:
    unique_labels, first_idx = np.unique(old_labels, return_index=True)
    return Block({"src": unique_labels, "dst": new_labels[first_idx]}).take(
        unique_labels != new_labels[first_idx]
    )


def find_core_components(
    index: PointIndex, radius: float, metric: Metric = "euclidean"
) -> DataFrame:
    """Return each point with ``core`` within ``radius`` as ``node``, with its lowest connected id as ``component``."""
    criterion = _LinkCriterion(radius, get_minkowski_order(metric))
    directory = index.directory

    def select_landmark(block: Block) -> dict[int, Block]:
        dist_to_median = lengths(
            block["features"] - np.median(block["features"], axis=0), 2
        )
        landmark = block.take(np.argmin(block["core"] + dist_to_median, keepdims=True))
        return {directory.value.cell_of_block(block.number): landmark}

    labelled = index.blocks.map(
        lambda block: block.with_columns(
            part=criterion.among_cores(block, block["row_id"])
        )
    )
    labelled, to_coarse = labelled.materialize(), {}
    if landmarks_by_cell := labelled.aggregate(
        select_landmark, lambda left, right: left | right
    ):
        landmarks = Block.concat(list(landmarks_by_cell.values()))
        to_coarse = dict(
            zip(
                landmarks["part"].tolist(),
                criterion.among_cores(landmarks, landmarks["part"]).tolist(),
            )
        )

    def add_coarse_labels(block: Block) -> Block:
        labels, inverse = np.unique(block["part"], return_inverse=True)
        return block.with_columns(
            family=np.array([to_coarse.get(label, label) for label in labels.tolist()])[
                inverse
            ]
        )

    edges = index.with_blocks(labelled.map(add_coarse_labels).table).search(
        lambda block, _, cell_directory: _LinkSearch(block, cell_directory, criterion),
        "src bigint, dst bigint",
    )
    core_points = labelled.to_rows(
        lambda block: block.take(block["core"] <= radius), "row_id bigint, part bigint"
    )
    joined = core_points.join(
        connected_components(edges).toDF("part", "component"), "part", "left"
    )
    return joined.selectExpr("row_id AS node", "coalesce(component, part) AS component")
