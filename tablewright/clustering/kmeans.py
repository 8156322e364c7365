"""k-means with restarts.

MLlib runs one initialization per call. Here, each pass over the data updates all runs at once, and each run is
first fitted on micro-clusters so that few full passes are needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import Block, BlockTable
from tablewright.clustering.summaries import (
    MicroClusters,
    sum_by_group,
    label_rows,
    create_empty_labels,
    weighted_blocks,
)
from tablewright.neighbors.distances import nearest_centre
from tablewright.settings import require_positive, warn_unconverged

INIT_MICRO_CLUSTERS = 512
# A run converges once at most this fraction of the rows is reassigned in a pass.
CONVERGENCE_FRACTION = 0.001


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm, keeping the best of ``n_init`` runs by inertia (sum of squared distances to the centres)."""

    n_clusters: int = 8
    n_init: int = 3
    max_iter: int = 300
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(self, "n_clusters", "n_init", "max_iter")

    def fit_predict(self, df: DataFrame) -> DataFrame:
        with weighted_blocks(df) as blocks:
            if blocks.rows == 0:
                return create_empty_labels(df)
            centres = self.fit_centres(blocks)
        return label_rows(df, lambda points: nearest_centre(points, centres)[0])

    def fit_centres(self, blocks: BlockTable) -> np.ndarray:
        """Fit cluster centres on non-empty weighted blocks."""
        summaries = MicroClusters.fit(
            blocks, INIT_MICRO_CLUSTERS, self.n_clusters, self.seed
        )
        rng = np.random.default_rng(self.seed)
        max_reassigned = CONVERGENCE_FRACTION * summaries.weights.sum()
        initial_centres = fit_initial_centres(
            summaries.centres, summaries.weights, self.n_clusters, self.n_init, rng
        )
        active_runs = [_KMeansRun(centres) for centres in initial_centres]
        results_by_inertia = {}
        for passes_left in reversed(range(self.max_iter)):
            run_stats = zip(
                active_runs, blocks.aggregate(partial(_evaluate_runs, active_runs))
            )
            active_runs = []
            for run, (totals, inertia, reassigned_weight) in run_stats:
                converged = reassigned_weight <= max_reassigned and totals[:, 0].all()
                if converged or passes_left == 0:
                    results_by_inertia[inertia] = run.centres, converged
                else:
                    active_runs.append(
                        run.advanced(totals, summaries.seeds["features"])
                    )
            if not active_runs:
                break
        centres, converged = results_by_inertia[min(results_by_inertia)]
        if not converged:
            warn_unconverged(self, "max_iter")
        return centres


class _KMeansRun(NamedTuple):
    centres: np.ndarray
    previous: np.ndarray | None = None

    def measure(self, block: Block) -> tuple[np.ndarray, float, float]:
        """Return a block's cluster totals, its inertia and the total weight of its reassigned rows."""
        points = block["features"]
        weights = block["weight"]
        assignments, sq_dists = nearest_centre(points, self.centres)
        reassigned_weights = (
            weights
            if self.previous is None
            else weights[assignments != nearest_centre(points, self.previous)[0]]
        )
        return (
            compute_cluster_totals(assignments, len(self.centres), weights, points),
            sq_dists @ weights,
            reassigned_weights.sum(),
        )

    def advanced(self, totals: np.ndarray, seed_points: np.ndarray) -> _KMeansRun:
        """Update centres to the cluster means, reseeding empty clusters at the seed points farthest from any centre."""
        means = compute_cluster_means(totals, self.centres)
        empty_idx = np.flatnonzero(totals[:, 0] == 0)
        means[empty_idx] = seed_points[
            np.argsort(-nearest_centre(seed_points, means)[1])[: len(empty_idx)]
        ]
        return _KMeansRun(means, self.centres)


def _evaluate_runs(runs: list[_KMeansRun], block: Block) -> list[tuple]:
    return [run.measure(block) for run in runs]


def compute_cluster_totals(
    assignments: np.ndarray, n_clusters: int, weights: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return one row per cluster: its total weight, followed by the weighted sum of its points."""
    return np.column_stack(
        [
            np.bincount(assignments, weights, n_clusters),
            sum_by_group(assignments, n_clusters, weights, points),
        ]
    )


def compute_cluster_means(totals: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Compute cluster means from the output of ``compute_cluster_totals``, using ``fallback`` for empty clusters."""
    return np.divide(
        totals[..., 1:], totals[..., :1], out=fallback.copy(), where=totals[..., :1] > 0
    )


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` well-separated centres from a small set of weighted points using greedy k-means++."""
    centre_idx = []
    sq_dists = np.full(len(points), np.inf)
    sampling_weights, n_trials = weights, 1
    while len(centre_idx) < k and sampling_weights.sum() > 0:
        candidate_idx = rng.choice(
            len(points), n_trials, p=sampling_weights / sampling_weights.sum()
        )
        trial_sq_dists = np.minimum(
            sq_dists, ((points - points[candidate_idx, None]) ** 2).sum(axis=2)
        )
        best = int((trial_sq_dists @ weights).argmin())
        centre_idx.append(candidate_idx[best])
        sq_dists = trial_sq_dists[best]
        sampling_weights = trial_sq_dists[best] * weights
        n_trials = 2 + int(np.log(k))
    return points[centre_idx]


def fit_initial_centres(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    n_init: int,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Run k-means on a small set of weighted points and return the distinct sets of centres, lowest inertia first."""
    centres_by_inertia = {}
    for _ in range(n_init):
        centres = init_kmeans_plus_plus(points, weights, k, rng)
        prev_assignments = None
        for _ in range(100):
            assignments, sq_dists = nearest_centre(points, centres)
            if np.array_equal(assignments, prev_assignments):
                break
            centres = compute_cluster_means(
                compute_cluster_totals(assignments, len(centres), weights, points),
                centres,
            )
            prev_assignments = assignments
        centres_by_inertia[float(sq_dists @ weights)] = centres
    return [centres_by_inertia[inertia] for inertia in sorted(centres_by_inertia)]
