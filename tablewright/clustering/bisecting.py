"""Bisecting k-means. MLlib's implementation supports neither restarts nor a configurable split strategy."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import Block, BlockTable
from tablewright.clustering.summaries import (
    label_rows,
    create_empty_labels,
    weighted_blocks,
)
from tablewright.settings import require_choice, require_positive, warn_unconverged

STRATEGIES = ("biggest_inertia", "largest_cluster")

# (parent cluster ID, pair of centres). In split i, the first child keeps the parent's ID and the second gets ID i + 1.
Split = tuple[int, np.ndarray]


@dataclass
class _Cluster:
    """A node in the bisection tree.

    Once ``measured``, it holds its best pair of ``centres`` and, unless it is a single point, two child clusters in
    ``halves``.
    """

    weight: float
    mean: np.ndarray
    inertia: float
    measured: bool = False
    centres: np.ndarray | None = None
    halves: list[_Cluster] = field(default_factory=list)

    @classmethod
    def of(cls, moments: np.ndarray, origin: np.ndarray) -> _Cluster:
        """Build a cluster from its weight and the weighted sums of squared and raw offsets from ``origin``."""
        weight = moments[0]
        mean_offset = moments[2:] / moments[0]
        return cls(
            weight,
            origin + mean_offset,
            max(moments[1] - weight * mean_offset @ mean_offset, 0),
        )


@dataclass(frozen=True)
class BisectingKMeans:
    """Repeatedly splits the cluster with the highest inertia or row count, using the best of ``n_init`` 2-means runs.

    Each run uses all rows of its cluster, and one pass over the data updates all runs of all candidate clusters. A run
    converges when the relative decrease in its inertia falls below ``tol``.
    """

    n_clusters: int = 8
    n_init: int = 1
    strategy: str = "biggest_inertia"
    max_iter: int = 300
    tol: float = 1e-3
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(self, "n_clusters", "n_init", "max_iter", "tol")
        require_choice(self, strategy=STRATEGIES)

    def fit_predict(self, df: DataFrame) -> DataFrame:
        with weighted_blocks(df) as blocks:
            if blocks.rows == 0:
                return create_empty_labels(df)
            weight, weighted_sum = blocks.aggregate(
                lambda block: (
                    block["weight"].sum(),
                    block["weight"] @ block["features"],
                )
            )
            root = _Cluster(weight, weighted_sum / weight, np.inf)
            splits, pending = self._grow(root)
            while pending:
                self._bisect(blocks, splits, pending)
                splits, pending = self._grow(root)
        return label_rows(df, partial(_assign_clusters, splits))

    def _grow(self, root: _Cluster) -> tuple[list[Split], dict[int, _Cluster]]:
        """Return the splits determined so far and the clusters, keyed by ID, to evaluate before splitting further."""
        clusters, splits = [root], []
        while len(clusters) < self.n_clusters:
            priorities = {
                cluster_id: (
                    cluster.weight
                    if self.strategy == "largest_cluster"
                    else cluster.inertia
                )
                for cluster_id, cluster in enumerate(clusters)
                if cluster.halves or not cluster.measured
            }
            candidate_ids = sorted(priorities, key=priorities.get, reverse=True)[
                : self.n_clusters - len(clusters)
            ]
            if not candidate_ids or not clusters[candidate_ids[0]].measured:
                return splits, {
                    i: clusters[i] for i in candidate_ids if not clusters[i].measured
                }
            splits.append((candidate_ids[0], clusters[candidate_ids[0]].centres))
            clusters[candidate_ids[0]], second_child = clusters[candidate_ids[0]].halves
            clusters.append(second_child)
        return splits, {}

    def _bisect(
        self, blocks: BlockTable, splits: list[Split], clusters: dict[int, _Cluster]
    ) -> None:
        """Run 2-means with k-means++ initialization. Arrays are indexed by cluster, run and child."""
        means = np.array([cluster.mean for cluster in clusters.values()])
        passes = _BisectionPasses(splits, list(clusters), means, self.n_init, self.seed)
        first_centres = blocks.aggregate(
            partial(passes.draw, None), _min_by_first_column
        )[..., 1:]
        second_centres = blocks.aggregate(
            partial(passes.draw, first_centres), _min_by_first_column
        )[..., 1:]
        centres = np.stack([first_centres, second_centres], axis=2)
        inertia = np.inf
        for passes_left in reversed(range(self.max_iter)):
            moments, prev_inertia = (
                blocks.aggregate(partial(passes.measure, centres)),
                inertia,
            )
            weights = moments[..., 0]
            mean_offsets = moments[..., 2:] / np.maximum(moments[..., :1], 1e-300)
            inertia = np.maximum(
                moments[..., 1] - weights * (mean_offsets**2).sum(axis=-1), 0
            ).sum(axis=-1)
            if (inertia >= (1 - self.tol) * prev_inertia).all():
                break
            if passes_left:
                centres = means[:, None, None] + mean_offsets
            else:
                warn_unconverged(self, "max_iter")

        is_valid_split = weights.all(axis=-1)
        best_runs = np.where(is_valid_split, inertia, np.inf).argmin(axis=1)
        for i, (cluster, run) in enumerate(zip(clusters.values(), best_runs)):
            cluster.measured, cluster.centres = True, centres[i, run]
            if is_valid_split[i, run]:
                cluster.halves = [
                    _Cluster.of(child_moments, cluster.mean)
                    for child_moments in moments[i, run]
                ]


@dataclass(frozen=True)
class _BisectionPasses:
    """Per-block partial aggregations for bisecting the clusters whose IDs are in ``numbers``."""

    splits: list[Split]
    numbers: list[int]
    means: np.ndarray
    runs: int
    seed: int

    def _members(self, block: Block) -> list[Block]:
        assignments = _assign_clusters(self.splits, block["features"])
        return [block.take(assignments == cluster_id) for cluster_id in self.numbers]

    def draw(self, first_centres: np.ndarray | None, block: Block) -> np.ndarray:
        """Sample one row per cluster and run, returning the smallest random key followed by that row's features.

        Keys are exponentially distributed. The rate is the row's weight, multiplied by its squared distance from the
        run's first centre if ``first_centres`` is given.
        """
        rng = np.random.default_rng(
            [self.seed, len(self.splits), block.number, first_centres is None]
        )
        samples = np.zeros((len(self.numbers), self.runs, 1 + self.means.shape[1]))
        samples[..., 0] = np.inf
        for i, rows in enumerate(self._members(block)):
            for run in range(self.runs if rows.size else 0):
                sq_dists = (
                    1
                    if first_centres is None
                    else ((rows["features"] - first_centres[i, run]) ** 2).sum(axis=1)
                )
                sample_keys = rng.exponential(size=rows.size) / np.maximum(
                    rows["weight"] * sq_dists, 1e-300
                )
                samples[i, run] = (
                    sample_keys.min(),
                    *rows["features"][sample_keys.argmin()],
                )
        return samples

    def measure(self, centres: np.ndarray, block: Block) -> np.ndarray:
        """Compute the weighted moments about the cluster mean for each cluster, run and child."""
        moments = []
        for rows, mean, centre_pairs in zip(self._members(block), self.means, centres):
            offsets = rows["features"] - mean
            values = (
                np.column_stack([np.ones(rows.size), (offsets**2).sum(axis=1), offsets])
                * rows["weight"][:, None]
            )
            in_second_child = np.array(
                [
                    _is_nearer_second_centre(rows["features"], pair)
                    for pair in centre_pairs
                ]
            )
            moments.append(
                np.stack([~in_second_child @ values, in_second_child @ values], axis=1)
            )
        return np.array(moments)


def _min_by_first_column(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.where(some[..., :1] <= others[..., :1], some, others)


def _is_nearer_second_centre(points: np.ndarray, centre_pair: np.ndarray) -> np.ndarray:
    return (
        np.einsum(
            "ij,j->i",
            points - centre_pair.mean(axis=0),
            centre_pair[1] - centre_pair[0],
        )
        > 0
    )


def _assign_clusters(splits: list[Split], points: np.ndarray) -> np.ndarray:
    """Return each point's cluster ID after applying the splits in order."""
    assignments = np.zeros(len(points), np.int64)
    for child_id, (parent_id, centre_pair) in enumerate(splits, 1):
        member_idx = np.flatnonzero(assignments == parent_id)
        assignments[
            member_idx[_is_nearer_second_centre(points[member_idx], centre_pair)]
        ] = child_id
    return assignments
