"""Gaussian mixtures fitted by expectation-maximisation (EM), with one pass over the data per iteration.

MLlib's implementation supports only full covariances.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import Block, BlockTable
from tablewright.clustering.kmeans import (
    INIT_MICRO_CLUSTERS,
    KMeans,
    init_kmeans_plus_plus,
)
from tablewright.clustering.summaries import (
    MicroClusters,
    label_rows,
    create_empty_labels,
    weighted_blocks,
)
from tablewright.neighbors.distances import nearest_centre
from tablewright.settings import require_choice, require_positive, warn_unconverged

COVARIANCE_TYPES = ("full", "tied", "diag", "spherical")
INIT_METHODS = ("kmeans", "k-means++", "random", "random_from_data")
# Rows with a responsibility at or below this threshold are excluded from a component's sufficient statistics.
MIN_RESPONSIBILITY = 1e-12

# Maps a block to each component's responsibility for each row, and the block's log-likelihood.
ResponsibilityFn = Callable[[Block], tuple[np.ndarray, float]]


@dataclass(frozen=True)
class _Components:
    """Mixture parameters. ``whitening`` holds one matrix per component, or one vector for diagonal covariances."""

    offsets: np.ndarray
    means: np.ndarray
    whitening: np.ndarray

    def log_densities(self, points: np.ndarray) -> np.ndarray:
        result = np.empty((len(self.means), len(points)))
        for i, (mean, whitening) in enumerate(zip(self.means, self.whitening)):
            whitened = (
                (points - mean) @ whitening
                if whitening.ndim == 2
                else (points - mean) * whitening
            )
            result[i] = self.offsets[i] - np.einsum("ij,ij->i", whitened, whitened) / 2
        return result

    def shares(self, block: Block) -> tuple[np.ndarray, float]:
        log_probs = self.log_densities(block["features"])
        max_log_prob = log_probs.max(axis=0)
        scaled_probs = np.exp(np.maximum(log_probs - max_log_prob, -100))
        total = scaled_probs.sum(axis=0)
        return scaled_probs / total, (max_log_prob + np.log(total)) @ block["weight"]


@dataclass(frozen=True)
class GaussianMixture:
    """Gaussian mixture model that assigns each row to its most probable component.

    Fitting converges when the mean log-likelihood changes by less than ``tol``.
    """

    n_gaussians: int = 1
    covariance: str = "full"
    init: str = "kmeans"
    added_variance: float = 1e-6
    tol: float = 1e-3
    max_iter: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(self, "n_gaussians", "added_variance", "max_iter")
        require_choice(self, covariance=COVARIANCE_TYPES, init=INIT_METHODS)

    def fit_predict(self, df: DataFrame) -> DataFrame:
        with weighted_blocks(df) as blocks:
            if blocks.rows == 0:
                return create_empty_labels(df)
            components, log_likelihood = self._step(blocks, *self._start(blocks))
            for _ in range(self.max_iter):
                prev_log_likelihood = log_likelihood
                components, log_likelihood = self._step(
                    blocks, components.means, components.shares
                )
                if abs(log_likelihood - prev_log_likelihood) < self.tol:
                    break
            else:
                warn_unconverged(self, "max_iter")
        return label_rows(
            df, lambda points: components.log_densities(points).argmax(axis=0)
        )

    def _start(self, blocks: BlockTable) -> tuple[np.ndarray, ResponsibilityFn]:
        rng = np.random.default_rng(self.seed)
        if self.init == "kmeans":
            centres = KMeans(self.n_gaussians, n_init=1, seed=self.seed).fit_centres(
                blocks
            )
        else:
            micro_clusters = MicroClusters.fit(
                blocks, INIT_MICRO_CLUSTERS, self.n_gaussians, self.seed
            )
            points = micro_clusters.seeds["features"]
            probs = micro_clusters.weights / micro_clusters.weights.sum()
            if self.init == "k-means++":
                centres = init_kmeans_plus_plus(points, probs, self.n_gaussians, rng)
            else:
                centres = rng.choice(
                    points, min(self.n_gaussians, len(points)), replace=False, p=probs
                )

        def assign_to_nearest(block: Block) -> tuple[np.ndarray, float]:
            return (
                np.eye(len(centres))[:, nearest_centre(block["features"], centres)[0]],
                -math.inf,
            )

        def assign_randomly(block: Block) -> tuple[np.ndarray, float]:
            samples = np.random.default_rng([self.seed, block.number]).random(
                (len(centres), block.size)
            )
            return samples / samples.sum(axis=0), -math.inf

        return centres, assign_randomly if self.init == "random" else assign_to_nearest

    def _moments(
        self, origins: np.ndarray, resp_fn: ResponsibilityFn, block: Block
    ) -> tuple:
        """Compute each component's weight and first two moments, about its own origin for numerical stability."""
        responsibilities, log_likelihood = resp_fn(block)
        moments = []
        for origin, resp in zip(origins, responsibilities):
            row_idx = np.flatnonzero(resp > MIN_RESPONSIBILITY)
            weights = resp[row_idx] * block["weight"][row_idx]
            diffs = block["features"][row_idx] - origin
            second_moment = (
                (diffs.T * weights) @ diffs
                if self.covariance in ("full", "tied")
                else weights @ diffs**2
            )
            moments.append((weights.sum(), weights @ diffs, second_moment))
        return *map(np.array, zip(*moments)), log_likelihood

    def _step(
        self, blocks: BlockTable, origins: np.ndarray, resp_fn: ResponsibilityFn
    ) -> tuple[_Components, float]:
        weights, first_moment, second_moment, log_likelihood = blocks.aggregate(
            partial(self._moments, origins, resp_fn)
        )
        is_active = weights > 0
        weights = weights[is_active]
        second_moment = second_moment[is_active]
        n_dims = origins.shape[1]
        shift = first_moment[is_active] / weights[:, None]
        if self.covariance in ("full", "tied"):
            covariances = (
                second_moment / weights[:, None, None]
                - shift[:, :, None] * shift[:, None, :]
            )
            if self.covariance == "tied":
                covariances[:] = np.average(covariances, axis=0, weights=weights)
            variances, axes = np.linalg.eigh(covariances)
        else:
            variances = second_moment / weights[:, None] - shift**2
            axes = None
            if self.covariance == "spherical":
                variances = np.repeat(
                    variances.mean(axis=1, keepdims=True), n_dims, axis=1
                )
        scales = (np.maximum(variances, 0) + self.added_variance) ** -0.5
        offsets = (
            np.log(weights / weights.sum())
            + np.log(scales).sum(axis=1)
            - n_dims * math.log(2 * math.pi) / 2
        )
        whitening = scales if axes is None else axes * scales[:, None, :]
        return (
            _Components(offsets, origins[is_active] + shift, whitening),
            log_likelihood / weights.sum(),
        )
