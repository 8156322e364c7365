"""Partitions feature space into cells of similar size. This is the bounded, broadcast part of the spatial index."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tablewright.neighbors.distances import box_distance, lengths

CURVE_BITS = 48


@dataclass(frozen=True)
class CellTree:
    """A k-d tree fitted to a sample, like range partitioning in multiple dimensions. Nearby cells get nearby IDs.

    A negative child is a leaf with cell ID ``~child``. Node 0 is a sentinel that routes every point to the root.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, capacity: float) -> CellTree:
        """Split until each cell contains at most ``capacity`` sample points, or only duplicates of one point."""
        features = [0]
        thresholds = [np.inf]
        children = [[0, 0]]
        n_cells, stack = 0, [(sample, 0, 0)]
        while stack:
            points, parent, side = stack.pop()
            split = _find_best_split(points) if len(points) > capacity else None
            if split is None:
                children[parent][side] = ~n_cells
                n_cells += 1
                continue
            node = children[parent][side] = len(children)
            features.append(split[0])
            thresholds.append(split[1])
            children.append([0, 0])
            right_mask = points[:, split[0]] > split[1]
            stack += [(points[right_mask], node, 1), (points[~right_mask], node, 0)]
        return cls(np.array(features), np.array(thresholds), np.array(children))

    @property
    def cells(self) -> int:
        return len(self.feature)

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell ID of each point."""
        nodes = np.zeros(len(points), np.int64)
        active = np.arange(len(points))
        while len(active):
            current = nodes[active]
            nodes[active] = self.children[
                current,
                (
                    points[active, self.feature[current]] > self.threshold[current]
                ).astype(np.intp),
            ]
            active = active[nodes[active] >= 0]
        return ~nodes


def _find_best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the highest-variance feature and its split threshold, or ``None`` if all points are identical.

    The threshold maximises variance reduction, among balanced splits if any exist, which favours gaps between clusters.
    """
    variances = np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), -1)
    feature = int(variances.argmax())
    if variances[feature] < 0:
        return None
    values = np.sort(points[:, feature])
    n_left = np.arange(1, len(values))
    n_right = np.arange(len(values) - 1, 0, -1)
    gain = np.cumsum(values - values.mean())[:-1] ** 2 / (n_left * n_right)
    is_valid = values[1:] > values[:-1]
    is_balanced = is_valid & (np.minimum(n_left, n_right) >= 0.3 * len(values))
    split_idx = int(
        np.where(is_balanced if is_balanced.any() else is_valid, gain, -1).argmax()
    )
    midpoint = values[split_idx] / 2 + values[split_idx + 1] / 2
    return feature, midpoint if midpoint < values[split_idx + 1] else values[split_idx]


@dataclass(frozen=True)
class CellCurves:
    """A space-filling curve per cell, built by repeatedly bisecting the widest side of its sample's bounding box."""

    tree: CellTree
    low: np.ndarray
    span: np.ndarray
    halved: np.ndarray

    @classmethod
    def fit(cls, tree: CellTree, sample: np.ndarray) -> CellCurves:
        cell_ids = tree.cell_of(sample)
        shape = (tree.cells, sample.shape[1])
        low = np.full(shape, np.inf)
        high = np.full(shape, -np.inf)
        np.minimum.at(low, cell_ids, sample)
        np.maximum.at(high, cell_ids, sample)
        extents = high - low
        split_features = np.empty((CURVE_BITS, tree.cells), np.int32)
        for features in split_features:
            features[:] = extents.argmax(axis=1)
            extents[np.arange(tree.cells), features] /= 2
        return cls(tree, low, np.where(high > low, high - low, 1), split_features)

    def place_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's cell ID and its position along that cell's curve."""
        cell_ids = self.tree.cell_of(points)
        row_idx = np.arange(len(points))
        normalised = (points - self.low[cell_ids]) / self.span[cell_ids]
        key = np.zeros(len(points), np.int64)
        for feature in self.halved[:, cell_ids]:
            in_upper_half = normalised[row_idx, feature] >= 0.5
            normalised[row_idx, feature] += normalised[row_idx, feature] - in_upper_half
            key = 2 * key + in_upper_half
        return np.column_stack([cell_ids, key])


class SearchRegion(NamedTuple):
    """A set of balls to search for neighbours, each defined by a query point and a radius."""

    points: np.ndarray
    radius: np.ndarray
    order: float

    def touched(
        self, low: np.ndarray, high: np.ndarray, min_radius: np.ndarray | float = -1.0
    ) -> list[int]:
        """Return the indices of boxes that intersect any ball. ``min_radius`` is a per-box lower bound on the radii."""
        if len(self.points) == 0:
            return []
        min_radius, by_radius_desc = np.broadcast_to(min_radius, len(low)), np.argsort(
            -self.radius
        )
        points = np.asfortranarray(self.points[by_radius_desc])
        radius = self.radius[by_radius_desc]
        min_dist = box_distance(
            points.min(axis=0), points.max(axis=0), low, high, self.order
        )

        def intersects_batch(box: int, batch: slice) -> bool:
            distances = box_distance(
                points[batch], points[batch], low[box], high[box], self.order
            )
            return bool((distances <= np.maximum(radius[batch], min_radius[box])).any())

        def intersects_region(box: int) -> bool:
            n_candidates = (
                len(radius)
                if min_dist[box] <= min_radius[box]
                else np.count_nonzero(radius >= min_dist[box])
            )
            # Check the largest balls first, which short-circuits for most boxes.
            return intersects_batch(box, slice(32)) or (
                n_candidates > 32 and intersects_batch(box, slice(32, n_candidates))
            )

        return list(
            filter(
                intersects_region,
                np.flatnonzero(min_dist <= np.maximum(radius[0], min_radius)).tolist(),
            )
        )


@dataclass(frozen=True)
class CellDirectory:
    """Per-cell metadata: bounding box, row count and first block."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    first_block: np.ndarray

    def blocks_of(self, cell: int) -> range:
        return range(self.first_block[cell], self.first_block[cell + 1])

    def cell_of_block(self, block: int) -> int:
        return cell_of_block(self.first_block, block)

    def cells_within(
        self, region: SearchRegion, min_radius: np.ndarray | float = -1.0
    ) -> set[int]:
        return set(region.touched(self.low, self.high, min_radius))

    def radius_holding(self, points: np.ndarray, k: int, order: float) -> np.ndarray:
        """Return a radius for each point that covers enough whole cells to guarantee at least ``k`` indexed rows."""
        centre = points.mean(axis=0)
        max_dist = lengths(np.maximum(self.high - centre, centre - self.low), order)
        by_distance = np.argsort(max_dist)
        cutoff_idx = np.searchsorted(np.cumsum(self.rows[by_distance]), k)
        covering_radius = (
            max_dist[by_distance[cutoff_idx]] if cutoff_idx < len(max_dist) else np.inf
        )
        return (covering_radius + lengths(points - centre, order)) * (1 + 1e-12)


def cell_of_block(first_block: np.ndarray, block: int) -> int:
    """Return the ID of the cell that contains the block."""
    return int(np.searchsorted(first_block, block, side="right")) - 1


def owns_pair(own_id: int, other_id: int | np.ndarray) -> bool | np.ndarray:
    """Return whether the cell or block ``own_id`` is responsible for processing its pair with ``other_id``.

    Each pair has exactly one owner. Ownership alternates by parity, so each ID processes about half of its pairs.
    """
    return (own_id == other_id) | (
        (own_id < other_id) == ((own_id + other_id) % 2 == 0)
    )
