"""Gaussian affinity graph over weighted points, partitioned into patches.

With a wide kernel, most pairs of points in a cluster share an edge. A patch with too many edges to store therefore
keeps only its points and halo, and recomputes the same edges on demand, a few rows at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np

from tablewright.blocks import BLOCK_SCHEMA, Block, BlockTable, Columns
from tablewright.graph.patches import BasePatch, Patch
from tablewright.neighbors.cells import CellDirectory
from tablewright.neighbors.distances import PointCloud, chunk_slices
from tablewright.neighbors.index import PointIndex
from tablewright.neighbors.probing import point_addresses
from tablewright.neighbors.radius import RadiusSearch
from tablewright.runtime import materialize

MIN_AFFINITY = 1e-6
# Maximum edge count at which a patch stores its edges instead of recomputing them.
STORED_EDGES = 500_000

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class KernelPatch(BasePatch):
    """A patch whose edges are computed on demand.

    An edge's strength is the total affinity between the rows of two points, excluding a row's affinity with itself.
    """

    points: Block
    halo: Block
    gamma: float
    borders: dict[int, np.ndarray]

    @property
    def nodes(self) -> int:
        return self.points.size + self.halo.size

    def volumes(self) -> np.ndarray:
        return self.points["volume"]

    def spread(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                strengths @ values
                for strengths in self._strengths(np.arange(self.points.size))
            ]
        )

    def edges_between(self, group: np.ndarray) -> Edges:
        """Return the summed edges between groups of nodes, sorted by source group."""
        edges = []
        for group_id, totals in self._group_totals(group):
            targets = np.flatnonzero(totals)
            edges.append((np.full(len(targets), group_id), targets, totals[targets]))
        return tuple(map(np.concatenate, zip(*edges)))

    def closest_edges(self, group: np.ndarray, weights: np.ndarray) -> Edges:
        """Return each group's strongest edge in ``edges_between``, relative to the target group's weight.

        The group's remaining edges are summed into a self-loop.
        """
        group_weights = np.bincount(group, weights, self.nodes)
        edges = []
        group_weights[group_weights == 0] = 1
        for group_id, totals in self._group_totals(group):
            volume, totals[group_id] = totals.sum(), 0
            closest_group = (totals / group_weights).argmax()
            edges.append((group_id, group_id, volume - totals[closest_group]))
            if totals[closest_group]:
                edges.append((group_id, closest_group, totals[closest_group]))
        return tuple(map(np.array, zip(*edges)))

    def settled(self) -> BasePatch:
        """Return a patch with stored edges if they fit in ``STORED_EDGES``, or else with only ``volume`` precomputed."""
        volumes, edges, num_edges = [], [], 0
        for strengths in self._strengths(np.arange(self.points.size)):
            volumes.append(strengths.sum(axis=1, dtype=np.float64))
            if (
                num_edges <= STORED_EDGES
                and (num_edges := num_edges + np.count_nonzero(strengths))
                <= STORED_EDGES
            ):
                edge_mask = strengths > 0
                edges.append(
                    (
                        edge_mask.sum(axis=1),
                        edge_mask.nonzero()[1].astype(np.int32),
                        strengths[edge_mask],
                    )
                )
        if num_edges <= STORED_EDGES:
            return Patch(self.points, *map(np.concatenate, zip(*edges)), self.borders)
        return replace(
            self, points=self.points.with_columns(volume=np.concatenate(volumes))
        )

    def _group_totals(self, group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(group[: self.points.size], kind="stable")
        rows = zip(
            group[order].tolist(),
            (row for strengths in self._strengths(order) for row in strengths),
        )
        for group_id, members in groupby(rows, key=lambda member: member[0]):
            total = np.zeros(self.nodes)
            for _, row in members:
                total += row
            yield group_id, np.bincount(group, total, self.nodes)

    def _strengths(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the matrix of edge strengths from the given local points to all nodes, in row chunks (0: no edge)."""
        features, weights = (
            np.concatenate([self.points[column], self.halo[column]])
            for column in ("features", "weight")
        )
        left_factor, right_factor, _ = PointCloud(features).factors(features[rows])
        left_factor *= -self.gamma
        for chunk in chunk_slices(len(rows), self.nodes):
            chunk_rows = rows[chunk]
            affinities = left_factor[chunk] @ right_factor
            edge_mask = affinities >= math.log(MIN_AFFINITY)
            np.exp(
                affinities.clip(math.log(MIN_AFFINITY), 0, out=affinities),
                out=affinities,
            )
            affinities *= weights
            affinities *= weights[chunk_rows, None]
            affinities[np.arange(len(chunk_rows)), chunk_rows] = np.maximum(
                weights[chunk_rows] * (weights[chunk_rows] - 1), MIN_AFFINITY**2
            )
            yield affinities.astype(np.float32) * edge_mask


class _HaloSearch(RadiusSearch):
    """Finds each block's halo: the points of adjacent blocks within the search radius of its bounding box."""

    def __init__(
        self, gamma: float, block: Block, _home: Block, directory: CellDirectory
    ):
        super().__init__(
            block, directory, math.sqrt(-math.log(MIN_AFFINITY) / gamma), 2.0
        )
        self.gamma = gamma
        self.borders = {}
        self.halos = {}

    def meet(self, other: Block, cloud: PointCloud) -> Iterable[Columns]:
        border = np.flatnonzero(self.cloud.gaps_to(cloud, 2.0) <= self.radius)
        halo = np.flatnonzero(cloud.gaps_to(self.cloud, 2.0) <= self.radius)
        if other.number != self.queries.number and len(border) and len(halo):
            self.borders[other.number], self.halos[other.number] = border, other.take(
                halo
            )
        return ()

    def finish(self) -> Iterable[Columns]:
        local_points = self.queries
        borders = dict(sorted(self.borders.items()))
        empty_block = Block(
            {column: local_points[column][:0] for column in ("features", "weight")}
        )
        halo = Block.concat(
            [empty_block, *(self.halos[block_id] for block_id in borders)]
        )
        patch = KernelPatch(
            local_points.with_columns(address=point_addresses(local_points)),
            halo,
            self.gamma,
            borders,
        )
        yield {"block": [local_points.number], "data": [patch.settled()]}


def build_gaussian_patches(index: PointIndex, gamma: float) -> BlockTable:
    """Build patches from indexed points with a ``weight`` column, using affinity exp(-``gamma`` d^2) between rows."""
    patches = materialize(
        index.search(partial(_HaloSearch, gamma), BLOCK_SCHEMA, team_blocks=1)
    )
    return replace(index.blocks, table=patches)
