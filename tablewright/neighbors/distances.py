"""Minkowski distances between the rows of two blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np

# Distances that agree to this many decimals are tied. Ties are broken by the lower row id.
RANK_DECIMALS = 9
RANK_TOLERANCE = 2 * 10.0**-RANK_DECIMALS
# Temporary matrices are chunked to about this many entries, to fit in the CPU cache.
CACHE_ENTRIES = 1 << 15
# Under non-Euclidean norms most candidate pairs are false positives, so they are verified in batches of this size.
CANDIDATE_BATCH = 1 << 17

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def chunk_slices(
    rows: int, width: int, chunk_entries: int = CACHE_ENTRIES
) -> Iterator[slice]:
    """Yield row slices that each cover about ``chunk_entries`` entries of a matrix of the given width."""
    step = max(8, chunk_entries // max(width, 1))
    return (slice(start, start + step) for start in range(0, rows, step))


def lengths(vectors: np.ndarray, order: float) -> np.ndarray:
    """Return the norm of each row."""
    if order == 2:
        return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    if order == math.inf:
        return np.abs(vectors, order="F").max(axis=1, initial=0)
    return np.einsum("ij->i", fast_power(np.abs(vectors), order)) ** (1 / order)


def fast_power(values: np.ndarray, exponent: float) -> np.ndarray:
    """Compute ``values ** exponent``, using repeated multiplication where that is several times faster."""
    if exponent not in range(2, 9):
        return values if exponent == 1 else values**exponent
    result = values * values
    for _ in range(int(exponent) - 2):
        result *= values
    return result


def box_distance(
    low: np.ndarray,
    high: np.ndarray,
    other_low: np.ndarray,
    other_high: np.ndarray,
    order: float,
) -> np.ndarray:
    """Return the row-wise minimum distance between boxes, slightly underestimated. For a point, pass equal corners."""
    gaps = other_low - high
    np.maximum(gaps, low - other_high, out=gaps)
    return lengths(gaps.clip(0, np.inf, out=gaps), order) * (1 - 1e-12)


def paired(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    order: float,
) -> np.ndarray:
    """Compute the distances from ``left[rows]`` to ``right[columns]``, pair by pair, at full precision."""
    result = np.empty(len(rows))
    for chunk in chunk_slices(len(rows), left.shape[1]):
        diffs = left.take(rows[chunk], axis=0)
        diffs -= right.take(columns[chunk], axis=0)
        result[chunk] = lengths(diffs, order)
    return result


class PointCloud:
    """A set of points with cached intermediate values to speed up repeated distance queries."""

    def __init__(self, points: np.ndarray):
        self.points = points

    def __reduce__(self) -> tuple:
        return PointCloud, (self.points,)

    @cached_property
    def by_column(self) -> np.ndarray:
        return np.asfortranarray(self.points)

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        return self.by_column.min(axis=0), self.by_column.max(axis=0)

    @cached_property
    def _centred(self) -> tuple[np.ndarray, np.ndarray, float]:
        sample = np.sort(self.points[:: max(1, len(self.points) // 15)], axis=0)
        centre = sample[len(sample) // 2]
        offsets = (self.by_column - centre).T
        sq_norms = np.einsum("ij,ij->j", offsets, offsets)
        return (
            centre,
            np.vstack([offsets, np.ones_like(sq_norms), sq_norms]),
            float(sq_norms.max()),
        )

    def gaps_to(self, other: PointCloud, order: float) -> np.ndarray:
        """Return a lower bound on the distance from each point in this cloud to any point in ``other``."""
        return box_distance(self.by_column, self.by_column, *other.box, order)

    def factors(
        self, queries: np.ndarray, kind: type = np.float64
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return two matrices whose product holds the squared Euclidean distances, and an error bound per query.

        The product never overestimates, so filtering on it drops no pair and duplicates never get a positive distance.
        """
        centre, rhs, max_sq_norm = self._centred
        tolerance = (queries.shape[1] + 8) * 2 * float(np.finfo(kind).eps)
        offsets = queries - centre
        sq_norms = np.einsum("ij,ij->i", offsets, offsets)
        lhs = np.empty((len(queries), len(rhs)), kind)
        lhs[:, :-2], lhs[:, -2], lhs[:, -1] = (
            -2 * offsets,
            sq_norms * (1 - tolerance),
            1 - tolerance,
        )
        return (
            lhs,
            rhs.astype(kind, copy=False),
            2 * tolerance * (sq_norms + max_sq_norm),
        )

    def _factors_for(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``factors``, using float32 (twice as fast) when it is accurate enough to filter by these radii."""
        if 1e-12 < radius.max() < 1e12 and self._centred[2] < 1e24:
            float32_factors = self.factors(queries, np.float32)
            if np.count_nonzero(float32_factors[2] > 0.1 * radius**2) < 0.1 * len(
                radius
            ):
                return float32_factors
        return self.factors(queries)

    def distances(
        self, queries: np.ndarray, order: float = 2.0
    ) -> Iterator[tuple[slice, np.ndarray, float]]:
        """Yield all distances in chunks of queries, each with an error bound relative to ``paired``."""
        if order == 2:
            lhs, rhs, error = self.factors(queries)
        combine, exponent = (np.maximum, 1) if order == math.inf else (np.add, order)
        for chunk in chunk_slices(len(queries), len(self.points)):
            if order == 2:
                sq_dists = lhs[chunk] @ rhs
                yield chunk, np.sqrt(
                    sq_dists.clip(0, np.inf, out=sq_dists), out=sq_dists
                ), math.sqrt(error[chunk].max())
                continue
            total = np.zeros((len(queries[chunk]), len(self.points)))
            for query_coords, point_coords in zip(queries[chunk].T, self.by_column.T):
                diffs = query_coords[:, None] - point_coords
                combine(
                    total, fast_power(np.abs(diffs, out=diffs), exponent), out=total
                )
            total = fast_power(total, 1 / exponent)
            yield chunk, total, 1e-13 * total.max()

    def closest(
        self, queries: np.ndarray, radius: np.ndarray, order: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each query, return a nearby point's index and a lower bound on all distances, tight around ``radius``."""
        lhs, rhs, _ = self._factors_for(queries, radius)
        columns = np.empty(len(queries), np.intp)
        min_sq_dists = np.empty(len(queries))
        for chunk in chunk_slices(len(queries), len(self.points), 2 * CACHE_ENTRIES):
            sq_dists = lhs[chunk] @ rhs
            columns[chunk] = sq_dists.argmin(axis=1)
            min_sq_dists[chunk] = sq_dists[np.arange(len(sq_dists)), columns[chunk]]
        return columns, np.sqrt(np.maximum(min_sq_dists, 0)) * self.euclidean_share(
            order
        )

    def euclidean_share(self, order: float) -> float:
        """Return the minimum ratio of this norm to the Euclidean norm, which a matrix product computes far faster."""
        return min(1.0, self.points.shape[1] ** (1 / order - 0.5))

    def kth_distance(self, queries: np.ndarray, k: int, order: float) -> np.ndarray:
        """For each query, return a radius that contains at least k points: its k nearest by Euclidean distance."""
        (lhs, rhs, error), result = self.factors(queries), np.empty(len(queries))
        for chunk in chunk_slices(len(queries), len(self.points)):
            sq_dists = lhs[chunk] @ rhs
            if order == 2:
                sq_dists.partition(k - 1, axis=1)
                result[chunk] = np.sqrt(
                    np.maximum(sq_dists[:, k - 1] + error[chunk], 0)
                )
            else:
                rows = np.repeat(np.arange(len(sq_dists)), k)
                columns = sq_dists.argpartition(k - 1)[:, :k].ravel()
                result[chunk] = (
                    paired(queries[chunk], self.points, rows, columns, order)
                    .reshape(-1, k)
                    .max(axis=1)
                )
        return result

    def weight_within(
        self,
        queries: np.ndarray,
        radius: float,
        order: float,
        weights: np.ndarray,
        weight_caps: np.ndarray,
    ) -> np.ndarray:
        """For each query, sum the weights of the points within ``radius``, up to its entry in ``weight_caps``.

        Exact distances are computed only where the Euclidean bounds are inconclusive and the query is below its cap.
        """
        (lhs, rhs, error), totals = self.factors(queries), np.zeros(len(queries))
        max_norm_ratio = max(1.0, queries.shape[1] ** (1 / order - 0.5))
        weights = weights.astype(np.float64)
        inner_bound = (radius / max_norm_ratio) ** 2 * (1 - 1e-6) - error[:, None]
        outer_bound = (radius / self.euclidean_share(order)) ** 2 * (1 + 1e-6)
        for chunk in chunk_slices(len(queries), len(self.points)):
            sq_dists = lhs[chunk] @ rhs
            totals[chunk] = (sq_dists <= inner_bound[chunk]) @ weights
            pending = np.flatnonzero(totals[chunk] < weight_caps[chunk])
            rows, columns = np.nonzero(
                (sq_dists[pending] > inner_bound[chunk][pending])
                & (sq_dists[pending] <= outer_bound)
            )
            in_radius = (
                paired(queries[chunk], self.points, pending[rows], columns, order)
                <= radius
            )
            totals[chunk] += np.bincount(
                pending[rows[in_radius]], weights[columns[in_radius]], len(sq_dists)
            )
        return np.minimum(totals, weight_caps)

    def within(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        order: float,
        *,
        k: int | None = None,
        precise: bool = True,
    ) -> Pairs:
        """Return query index, point index and distance for the pairs within each query's ``radius``, in query order.

        With ``k``, pairs that cannot be among a query's k nearest may be omitted. Unless ``precise`` is set,
        Euclidean distances may carry the rounding error of a matrix product.
        """
        verify = precise or order != 2
        width = len(self.points)
        batches = []
        for flat_indices, sq_dists in self._candidates(
            queries, radius, order, k, verify
        ):
            rows = flat_indices // width
            columns = flat_indices - rows * width
            if verify:
                distances = paired(queries, self.points, rows, columns, order)
                in_radius = np.flatnonzero(distances <= radius[rows])
                batches.append(
                    (rows[in_radius], columns[in_radius], distances[in_radius])
                )
            else:
                batches.append((rows, columns, np.sqrt(sq_dists.clip(0, np.inf))))
        return (
            batches[0]
            if len(batches) == 1
            else tuple(map(np.concatenate, zip(*batches)))
        )

    def _candidates(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        order: float,
        k: int | None,
        verify: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs as flat indices and, unless ``verify`` is set, squared distances."""
        l2_radius = radius / self.euclidean_share(order)
        width = len(self.points)
        lhs, rhs, error = (
            self._factors_for(queries, l2_radius) if verify else self.factors(queries)
        )
        threshold = (l2_radius**2 * (1 + 1e-6)).astype(lhs.dtype)[:, None]
        index_buffer = [np.empty(0, np.intp)]
        sq_dist_buffer = [np.empty(0)]
        num_buffered = 0
        for chunk in chunk_slices(len(queries), width, 2 * CACHE_ENTRIES):
            if num_buffered > CANDIDATE_BATCH:
                yield np.concatenate(index_buffer), np.concatenate(sq_dist_buffer)
                index_buffer = index_buffer[:1]
                sq_dist_buffer = sq_dist_buffer[:1]
                num_buffered = 0
            sq_dists = lhs[chunk] @ rhs
            is_candidate = sq_dists <= threshold[chunk]
            if (
                k is not None
                and order == 2
                and np.count_nonzero(is_candidate)
                > (2 * k + width // 32) * len(sq_dists)
            ):
                kth = np.sqrt(
                    np.maximum(
                        np.partition(sq_dists, k - 1, axis=1)[:, k - 1] + error[chunk],
                        0,
                    )
                )
                is_candidate &= sq_dists <= ((kth + RANK_TOLERANCE) ** 2)[:, None]
            indices = np.flatnonzero(is_candidate)
            index_buffer.append(indices + chunk.start * width)
            num_buffered += len(indices)
            if not verify:
                sq_dist_buffer.append(sq_dists.take(indices))
        yield np.concatenate(index_buffer), np.concatenate(sq_dist_buffer)


def pairwise_distances(
    left: np.ndarray, right: np.ndarray, order: float = 2.0
) -> tuple[np.ndarray, float]:
    """Return the full distance matrix and a bound on each entry's error relative to ``paired``."""
    matrix = np.empty((len(left), len(right)))
    max_error = 0.0
    for chunk, distances, error in PointCloud(right).distances(left, order):
        matrix[chunk], max_error = distances, max(max_error, error)
    return matrix, max_error


def nearest_centre(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each point, return the index of the nearest centre and the squared Euclidean distance to it."""
    origin = centres.mean(axis=0)
    offsets = centres - origin
    biases = np.einsum("ij,ij->i", offsets, offsets) / 2 + offsets @ origin
    nearest = np.empty(len(points), np.intp)
    sq_dists = np.empty(len(points))
    for chunk in chunk_slices(len(points), max(centres.shape)):
        nearest[chunk] = (biases - points[chunk] @ offsets.T).argmin(axis=1)
        diffs = points[chunk] - centres.take(nearest[chunk], axis=0)
        sq_dists[chunk] = np.einsum("ij,ij->i", diffs, diffs)
    return nearest, sq_dists
