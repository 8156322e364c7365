"""Range joins over all pairs of rows within a fixed distance."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import BLOCK_SCHEMA, Block, Columns
from tablewright.functions.vectors import Metric, get_minkowski_order
from tablewright.neighbors.cells import CellDirectory, SearchRegion, owns_pair
from tablewright.neighbors.distances import PointCloud, Pairs, box_distance
from tablewright.neighbors.index import PointIndex, Search


class RadiusSearch(Search):
    """Base class for searches over all indexed rows within ``radius`` (inclusive) of a query."""

    def __init__(
        self, queries: Block, directory: CellDirectory, radius: float, order: float
    ):
        self.queries = queries
        self.radius = radius
        self.order = order
        self.cells = directory.cells_within(self._balls)

    @cached_property
    def cloud(self) -> PointCloud:
        return PointCloud(self.queries["features"])

    @cached_property
    def _balls(self) -> SearchRegion:
        return SearchRegion(
            self.cloud.points, np.full(self.queries.size, self.radius), self.order
        )

    def reach_into(self, cell: int) -> SearchRegion:
        return self._balls

    def pairs(self, cloud: PointCloud) -> Pairs:
        """Return the query index, ``cloud`` row index and distance of each pair within the radius."""
        active_idx = np.flatnonzero(
            self.cloud.gaps_to(cloud, self.order) <= self.radius
        )
        if len(active_idx) == 0:
            return active_idx, active_idx, np.empty(0)
        rows, columns, distance = cloud.within(
            self.cloud.points[active_idx],
            np.full(len(active_idx), self.radius),
            self.order,
        )
        return active_idx[rows], columns, distance


class _NeighborCountSearch(RadiusSearch):
    """Counts the rows within the radius of each point, starting with its own block and stopping early at k."""

    def __init__(
        self,
        block: Block,
        directory: CellDirectory,
        k: int,
        radius: float,
        order: float,
    ):
        self.block = block
        self.order = order
        self.radius = radius
        self.missing = np.full(block.size, float(k))
        self._count(np.arange(block.size), block, PointCloud(block["features"]))
        self.searching = np.flatnonzero(self.missing > 0)
        super().__init__(self.queries, directory, radius, order)

    @cached_property
    def queries(self) -> Block:
        return self.block.take(self.searching)

    def meet(self, other: Block, cloud: PointCloud) -> Iterable[Columns]:
        if other.number != self.block.number and len(self.searching):
            points = self.block["features"][self.searching]
            in_range = (
                box_distance(points, points, *cloud.box, self.order) <= self.radius
            )
            if in_range.any():
                self._count(self.searching[in_range], other, cloud)
                self.searching = self.searching[self.missing[self.searching] > 0]
        return ()

    def _count(self, query_idx: np.ndarray, other: Block, cloud: PointCloud) -> None:
        points = self.block["features"][query_idx]
        remaining = self.missing[query_idx]
        self.missing[query_idx] -= cloud.weight_within(
            points, self.radius, self.order, other["weight"], remaining
        )

    def finish(self) -> Iterable[Columns]:
        core = np.where(self.missing > 0, np.inf, 0.0)
        yield {
            "block": [self.block.number],
            "data": [self.block.with_columns(core=core)],
        }


def with_core_flags(
    index: PointIndex, k: int, metric: Metric, radius: float
) -> PointIndex:
    """Add ``core`` to an index of weighted points: 0 if at least k rows are within ``radius``, otherwise infinity."""
    order = get_minkowski_order(metric)
    return index.with_blocks(
        index.search(
            lambda block, _, directory: _NeighborCountSearch(
                block, directory, k, radius, order
            ),
            BLOCK_SCHEMA,
        )
    )


class _PairSearch(RadiusSearch):
    def __init__(
        self, queries: Block, directory: CellDirectory, radius: float, order: float
    ):
        super().__init__(queries, directory, radius, order)
        query_cell = directory.cell_of_block(queries.number)
        self.cells = {cell for cell in self.cells if owns_pair(query_cell, cell)}
        self.siblings = directory.blocks_of(query_cell)

    def meet(self, other: Block, cloud: PointCloud) -> Iterable[Columns]:
        if other.number in self.siblings and not owns_pair(
            self.queries.number, other.number
        ):
            return
        rows, columns, distance = self.pairs(cloud)
        dedup_mask = (rows < columns) | (other.number != self.queries.number)
        query_ids = self.queries["row_id"][rows[dedup_mask]]
        neighbor_ids = other["row_id"][columns[dedup_mask]]
        yield {
            "src": np.minimum(query_ids, neighbor_ids),
            "dst": np.maximum(query_ids, neighbor_ids),
            "distance": distance[dedup_mask],
        }


def radius_join(
    df: DataFrame, radius: float, metric: Metric = "euclidean"
) -> DataFrame:
    """Return unique row pairs at most ``radius`` apart, as ``src`` (the lower ``row_id``), ``dst`` and ``distance``."""
    order = get_minkowski_order(metric)
    index = PointIndex.build(df.select("row_id", "features"))
    return index.search(
        lambda block, _, directory: _PairSearch(block, directory, radius, order),
        "src bigint, dst bigint, distance double",
    )
