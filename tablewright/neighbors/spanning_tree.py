"""Exact minimum spanning tree of a point set, using plain or mutual reachability distance.

By the cycle property, an edge cannot be in the tree if a path of lighter edges connects its endpoints. Each block first
computes a local tree, and a tree over one landmark per cell connects the blocks. The maximum edge weights on those
paths bound each point's search radius, so one spatial join finds a small superset of the tree's edges, which
``spanning_forest`` then reduces.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import Block, Columns
from tablewright.functions.vectors import Metric, get_minkowski_order
from tablewright.graph.spanning_forest import find_forest_rows, spanning_forest
from tablewright.neighbors.cells import CellDirectory, SearchRegion, owns_pair
from tablewright.neighbors.distances import (
    RANK_DECIMALS,
    RANK_TOLERANCE,
    PointCloud,
    lengths,
    paired,
)
from tablewright.neighbors.index import SplittableSearch, PointIndex

MAX_PENDING_EDGES = 200_000
EDGE_SCHEMA = "src bigint, dst bigint, weight double, unrounded double"


@dataclass(frozen=True)
class _MutualReachability:
    """Edge weights defined as max(distance / alpha, both core distances). Edges above ``limit`` are excluded."""

    order: float
    alpha: float
    limit: float
    rounded: bool

    def estimates(
        self, left: Block, right: Block, cloud: PointCloud
    ) -> Iterator[tuple[slice, np.ndarray, float]]:
        """Yield approximate pairwise weights in batches of left rows, each with an error bound."""
        has_core_distances = left["core"].any() or right["core"].any()
        for batch, weights, error in cloud.distances(left["features"], self.order):
            if self.alpha != 1:
                weights *= 1 / self.alpha
            if has_core_distances:
                np.maximum(
                    np.maximum(weights, left["core"][batch, None], out=weights),
                    right["core"],
                    out=weights,
                )
            yield batch, weights, error / self.alpha

    def exact(
        self, left: Block, right: Block, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        distance = (
            paired(left["features"], right["features"], left_idx, right_idx, self.order)
            / self.alpha
        )
        return np.maximum(
            distance, np.maximum(left["core"][left_idx], right["core"][right_idx])
        )

    def chain_block(self, points: Block) -> Block:
        """Apply ``_sort_in_prim_order`` to a block using a precomputed weight matrix."""
        _, batches, errors = zip(
            *self.estimates(points, points, PointCloud(points["features"]))
        )
        matrix = np.concatenate(batches)
        return _sort_in_prim_order(
            points, lambda row, others: matrix[row, others], max(errors)
        )

    def chain_landmarks(self, points: Block) -> Block:
        """Apply ``_sort_in_prim_order`` with weights computed on demand, as the full matrix would be too large."""
        return _sort_in_prim_order(
            points,
            lambda row, others: self.exact(
                points, points, np.full_like(others, row), others
            ),
            0.0,
        )


def _sort_in_prim_order(
    points: Block, weight_fn: Callable[[int, np.ndarray], np.ndarray], error: float
) -> Block:
    """Sort points in Prim's visit order and add ``link``, a tight upper bound on each point's connecting edge weight.

    The maximum edge weight on the tree path between two points is then below the largest ``link`` between them.
    """
    unvisited = np.arange(1, points.size)
    cost = np.full(points.size - 1, np.inf)
    order, links = [0], [0.0]
    while len(unvisited):
        min_idx = np.minimum(cost, weight_fn(order[-1], unvisited), out=cost).argmin()
        order.append(unvisited[min_idx])
        links.append(cost[min_idx])
        unvisited[min_idx], cost[min_idx] = unvisited[-1], cost[-1]
        unvisited, cost = unvisited[:-1], cost[:-1]
    return points.take(np.array(order)).with_columns(
        link=_add_tolerance(np.array(links) + error)
    )


def _add_tolerance(weight: np.ndarray) -> np.ndarray:
    return weight * (1 + 1e-12) + RANK_TOLERANCE


def _path_bounds(links: np.ndarray, start: int) -> np.ndarray:
    """Return an upper bound on the edge weights along the path from ``start`` to each point, in Prim's order."""
    before = np.maximum.accumulate(links[start:0:-1])[::-1]
    return np.concatenate([before, [0.0], np.maximum.accumulate(links[start + 1 :])])


class _TreeSearch(SplittableSearch):
    def __init__(
        self,
        own: Block,
        directory: CellDirectory,
        landmarks: Block,
        weights: _MutualReachability,
    ):
        self.own, self.weights = own, weights
        cell = directory.cell_of_block(own.number)
        landmark_idx = int(np.flatnonzero(landmarks["cell"] == cell)[0])
        to_landmark = weights.exact(
            own, landmarks, np.arange(own.size), np.full(own.size, landmark_idx)
        )
        bound = np.maximum(
            _path_bounds(own["link"], int(to_landmark.argmin())),
            _add_tolerance(to_landmark.min()),
        )
        self.bound = np.where(
            own["core"] < np.inf, np.minimum(bound, weights.limit), -1
        )

        cell_bounds = np.empty(landmarks.size)
        cell_bounds[landmarks["cell"]] = np.minimum(
            _path_bounds(landmarks["link"], landmark_idx), weights.limit
        )
        # The bound is symmetric, so only one cell of each pair needs to search with it.
        cell_bounds[~owns_pair(cell, np.arange(landmarks.size))] = -1
        region = SearchRegion(
            own["features"], self.bound * weights.alpha, weights.order
        )
        self.cells = directory.cells_within(region, cell_bounds * weights.alpha)
        self.floors = {other: cell_bounds[other] for other in self.cells}
        self.edges: list[Block] = []

    @cached_property
    def cloud(self) -> PointCloud:
        return PointCloud(self.own["features"])

    def reach_into(self, cell: int) -> SearchRegion:
        radius = np.maximum(self.bound, self.floors[cell]) * self.weights.alpha
        return SearchRegion(self.cloud.points, radius, self.weights.order)

    def meet(self, other: Block, cloud: PointCloud) -> Iterable[Columns]:
        rows, columns = self._candidates(other, cloud)
        weight = self.weights.exact(self.own, other, rows, columns)
        valid = (weight <= self.weights.limit) & (weight < np.inf)
        if valid.any():
            self._add(
                self.own["row_id"][rows[valid]],
                other["row_id"][columns[valid]],
                weight[valid],
                real=True,
            )
            # Virtual edges represent paths within the other block, so this task can prune heavier alternatives.
            endpoints = np.unique(columns[valid])
            path_bounds = np.maximum.reduceat(
                other["link"][: endpoints[-1] + 1], endpoints[:-1] + 1
            )
            self._add(
                other["row_id"][endpoints[:-1]],
                other["row_id"][endpoints[1:]],
                path_bounds,
                real=False,
            )
        self._reduce_if_many()
        return ()

    def findings(self) -> Iterable[Block]:
        if self.edges:
            # A replica of this search may not have scanned its own block, whose paths prune most long-range edges.
            self._add(
                self.own["row_id"][:-1],
                self.own["row_id"][1:],
                self.own["link"][1:],
                real=False,
            )
        return self.finish()

    def absorb(self, partial_result: Block) -> None:
        self.edges.append(partial_result)
        self._reduce_if_many()

    def _rows_in_reach(
        self, other: Block, cloud: PointCloud, bound: np.ndarray
    ) -> np.ndarray:
        """Return the indices of this block's rows that pass the cheap bounding-box and nearest-neighbor filters."""
        own, weights = self.own, self.weights
        box_distance = self.cloud.gaps_to(cloud, weights.order) / weights.alpha
        nearby = np.flatnonzero(
            np.maximum(np.maximum(box_distance, own["core"]), other["core"].min())
            <= bound
        )
        if len(nearby) == 0 or other.number == own.number:
            return nearby
        closest, min_distance = cloud.closest(
            self.cloud.points[nearby], bound[nearby] * weights.alpha, weights.order
        )
        cross_weights = weights.exact(own, other, nearby, closest)
        pivot = cross_weights.argmin()
        path_bounds = np.maximum(
            _path_bounds(own["link"], nearby[pivot]),
            max(_add_tolerance(cross_weights[pivot]), other["link"].max()),
        )
        return nearby[
            min_distance / weights.alpha <= np.minimum(bound, path_bounds)[nearby]
        ]

    def _candidates(
        self, other: Block, cloud: PointCloud
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs that are not connected by a known path of lighter edges."""
        own = self.own
        bound = np.maximum(self.bound, self.floors[other["cell"][0]])
        nearby = self._rows_in_reach(other, cloud, bound)
        rows, columns = [nearby[:0]], [nearby[:0]]
        for batch, weights, error in (
            self.weights.estimates(own.take(nearby), other, cloud)
            if len(nearby)
            else ()
        ):
            batch_rows = nearby[batch]
            min_weights = weights.min(axis=1)
            if not (
                active := np.flatnonzero(min_weights <= bound[batch_rows] + error)
            ).size:
                continue
            batch_rows, weights, pivot = (
                batch_rows[active],
                weights[active],
                int(min_weights[active].argmin()),
            )
            if other.number == own.number:
                path_bounds = np.array(
                    [_path_bounds(own["link"], row) for row in batch_rows]
                )
            else:
                # These rows are sequential in Prim's order, so a path through their lightest edge bounds them all.
                pivot_col = int(weights[pivot].argmin())
                own_bounds = np.maximum(
                    _path_bounds(own["link"], batch_rows[pivot])[batch_rows],
                    _add_tolerance(weights[pivot, pivot_col] + error),
                )
                path_bounds = np.maximum(
                    own_bounds[:, None], _path_bounds(other["link"], pivot_col)
                )
            weights -= error
            matches = np.flatnonzero(
                (weights <= path_bounds) & (weights <= bound[batch_rows, None])
            )
            rows.append(batch_rows[matches // other.size])
            columns.append(matches % other.size)
        return np.concatenate(rows), np.concatenate(columns)

    def _add(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        weight: np.ndarray,
        real: bool,
    ) -> None:
        endpoints = {
            "src": np.minimum(left_ids, right_ids),
            "dst": np.maximum(left_ids, right_ids),
        }
        rank_weight = weight.round(RANK_DECIMALS) if self.weights.rounded else weight
        self.edges.append(
            Block(
                {
                    **endpoints,
                    "weight": rank_weight,
                    "unrounded": weight,
                    "real": np.full(len(weight), real),
                }
            )
        )

    def _reduce_if_many(self) -> None:
        if sum(edges.size for edges in self.edges[1:]) > MAX_PENDING_EDGES:
            self._reduce()

    def _reduce(self) -> Block:
        edges = Block.concat(self.edges)
        self.edges = [edges.take(find_forest_rows(edges, edges["src"], edges["dst"]))]
        return self.edges[0]

    def finish(self) -> Iterable[Block]:
        if self.edges:
            edges = self._reduce()
            yield edges.take(edges["real"])


def spanning_tree(
    index: PointIndex,
    metric: Metric = "euclidean",
    alpha: float = 1.0,
    limit: float = math.inf,
    rounded: bool = False,
) -> DataFrame:
    """Return the minimum spanning tree's edges as ``src``, ``dst`` and ``weight``, with the lower ``row_id`` first.

    If the index has core distances, the edge weight is max(both core distances, distance / ``alpha``). Edges above
    ``limit`` are excluded, which can produce a forest. With ``rounded``, weights equal to 9 decimals are treated as
    ties; the ``unrounded`` column keeps full precision.
    """
    spark = index.blocks.table.sparkSession
    directory = index.directory
    if index.blocks.rows == 0:
        return spark.createDataFrame([], EDGE_SCHEMA)
    weights = _MutualReachability(get_minkowski_order(metric), alpha, limit, rounded)

    def sort_block(block: Block) -> Block:
        cell = np.full(
            block.size, directory.value.cell_of_block(block.number), np.int32
        )
        return weights.chain_block(
            block.with_columns(core=block.get("core", np.zeros(block.size)), cell=cell)
        )

    def select_landmark(block: Block) -> dict[int, Block]:
        distance_to_median = lengths(
            block["features"] - np.median(block["features"], axis=0), 2
        )
        return {
            block["cell"][0]: block.take(
                np.argmin(block["core"] + distance_to_median, keepdims=True)
            )
        }

    sorted_index = index.with_blocks(index.blocks.map(sort_block).table)
    landmarks_by_cell = sorted_index.blocks.aggregate(
        select_landmark, lambda acc, x: acc | x
    )
    landmarks = spark.sparkContext.broadcast(
        weights.chain_landmarks(Block.concat(list(landmarks_by_cell.values())))
    )
    candidates = sorted_index.search(
        lambda block, _, cells: _TreeSearch(block, cells, landmarks.value, weights),
        EDGE_SCHEMA,
        divisible=True,
    )
    return spanning_forest(candidates)
