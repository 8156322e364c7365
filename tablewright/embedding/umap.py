"""UMAP (McInnes, Healy and Melville 2018) on a partitioned graph.

The embedding minimises the standard sampled cross-entropy of the fuzzy neighbour graph, with three changes for
distributed execution: it is initialised with PCA, all points in a patch are updated simultaneously, and patches
synchronise positions only at each exchange. Rows with duplicate features count toward neighbourhoods but share one
position.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import Columns
from tablewright.embedding.patches import LayoutInput, solve_scales
from tablewright.embedding.pca import PrincipalAxes
from tablewright.graph.patches import Patch
from tablewright.graph.teams import Outbox, Inbox, PatchGroups
from tablewright.neighbors.distances import lengths
from tablewright.runtime import Materializer, Workspace, store
from tablewright.settings import require_between, require_positive

NEGATIVE_SAMPLE_RATE = 5
GRADIENT_CLIP = 4.0
INIT_STDDEV = 5.0
# Samples per point per epoch: edges for attraction, and negatives for repulsion (this many local, this many remote).
ATTRACTION_SAMPLES = 6
REPULSION_SAMPLES = 16
MOMENTUM = 0.8
# At each exchange, a patch sends about NEGATIVE_POOL_SIZE random points as negative samples, split across at most
# NEGATIVE_POOL_PATCHES other patches chosen at random.
NEGATIVE_POOL_SIZE = 512
NEGATIVE_POOL_PATCHES = 64


@dataclass(frozen=True)
class Umap:
    """UMAP estimator. ``n_neighbors`` includes the point itself. ``epochs`` are split across ``exchanges`` shuffles."""

    n_neighbors: int = 15
    min_dist: float = 0.1
    n_components: int = 2
    epochs: int = 200
    exchanges: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(self, "n_components")
        require_between(
            self, n_neighbors=(2, math.inf), min_dist=(0, 1), exchanges=(1, self.epochs)
        )

    def fit_transform(self, df: DataFrame) -> DataFrame:
        """Return ``row_id`` and ``embedding`` for a DataFrame with ``row_id`` and finite ``features``."""
        return self.layouts(
            LayoutInput.of(df, self.n_neighbors), {"embedding": self.n_components}
        )

    def layouts(
        self,
        data: LayoutInput,
        dims: Mapping[str, int],
        materializer: Materializer = store,
    ) -> DataFrame:
        """Return ``row_id`` and one embedding column per entry of ``dims``, sharing the graph and the shuffles."""
        schema = ", ".join(
            ["row_id bigint", *(f"{name} array<double>" for name in dims)]
        )
        # The graph is much larger than the embedding, so release it as soon as the embedding is materialised.
        with Workspace(data.distinct.points.sparkSession) as workspace:
            patches = data.patches(
                self.n_neighbors,
                self._memberships,
                _fuzzy_union,
                workspace.store,
                dealt=False,
            )
            optimizer = _LayoutOptimizer(
                self,
                *fit_ab_params(self.min_dist),
                dict(dims),
                data.axes,
                patches.count,
                patches.rows,
            )
            patch_groups = PatchGroups.of(patches)
            messages = patch_groups.start(optimizer.start)
            for superstep in range(self.exchanges - 1):
                messages = patch_groups.exchange(
                    messages, partial(optimizer.advance, superstep)
                )
            return data.distinct.expand(
                materializer(patch_groups.finish(messages, optimizer.finish, schema))
            )

    def _memberships(
        self, distances: np.ndarray, duplicate_counts: np.ndarray
    ) -> np.ndarray:
        """Compute membership strengths: 1 at the nearest neighbour, decaying so that they sum to log2(n_neighbors)."""
        neighbor_counts = np.diff(
            np.minimum(np.cumsum(duplicate_counts, axis=1), self.n_neighbors), prepend=1
        ).astype(np.float32)
        mean_distance = np.maximum(
            distances.mean(axis=1, keepdims=True), np.finfo(float).tiny
        )
        nearest_distance = distances[:, min(1, distances.shape[1] - 1), None]
        scaled_diffs = (
            np.minimum(nearest_distance - distances, 0) / mean_distance
        ).astype(np.float32)

        def compute_strengths(scale: np.ndarray) -> np.ndarray:
            return np.exp(np.maximum(scaled_diffs / scale[:, None], -40))

        def compute_residual(scale: np.ndarray) -> np.ndarray:
            return np.einsum(
                "ij,ij->i", compute_strengths(scale), neighbor_counts
            ) - math.log2(self.n_neighbors)

        ones = np.ones(len(scaled_diffs), np.float32)
        strengths = compute_strengths(
            solve_scales(compute_residual, ones / 1000, ones * 1000)
        )
        # An edge is sampled strength * epochs times, so prune edges that are too weak to be sampled at all.
        strengths *= (strengths >= 1 / self.epochs) & (neighbor_counts > 0)
        strengths[:, 0], strengths[:, 1:2] = 0, 1
        return strengths


def _fuzzy_union(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return forward + backward - forward * backward


def fit_ab_params(min_dist: float) -> tuple[float, float]:
    """Fit a and b so that 1 / (1 + a d^2b) approximates a curve that is flat up to ``min_dist`` and then decays."""
    distance = np.linspace(0, 3, 300)[1:]
    target = np.exp(np.minimum(min_dist - distance, 0))
    design = np.column_stack([np.ones_like(distance), 2 * np.log(distance)])
    params = np.array([0.0, 1.0])
    for _ in range(50):
        fitted = 1 / (1 + np.exp(design @ params))
        params += np.linalg.lstsq(
            design * (fitted * (1 - fitted))[:, None], fitted - target
        )[0]
    return math.exp(params[0]), float(params[1])


@dataclass(frozen=True)
class _LayoutOptimizer:
    """Per-patch embedding optimiser. All requested embeddings are stacked column-wise and exchanged as one matrix."""

    settings: Umap
    a: float
    b: float
    widths: dict[str, int]
    axes: PrincipalAxes
    patches: int
    points: int

    def start(self, patch: Patch) -> Outbox:
        rng = self._random(patch, -1)
        embeddings = [
            self.axes.project(patch.points["features"], n_dims)
            for n_dims in self.widths.values()
        ]
        positions = np.hstack(embeddings) * INIT_STDDEV
        return self._post(
            patch,
            (positions + rng.normal(0, 1e-4, positions.shape)).astype(np.float32),
            rng,
        )

    def advance(self, superstep: int, patch: Patch, inbox: Inbox) -> Outbox:
        rng = self._random(patch, superstep)
        return self._post(
            patch, np.hstack(self._move(patch, inbox, superstep, rng)), rng
        )

    def finish(self, patch: Patch, inbox: Inbox) -> Columns:
        superstep = self.settings.exchanges - 1
        embeddings = self._move(patch, inbox, superstep, self._random(patch, superstep))
        return {"row_id": patch.points["row_id"], **dict(zip(self.widths, embeddings))}

    def _random(self, patch: Patch, superstep: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.settings.seed, patch.points.number, superstep + 1]
        )

    def _post(
        self, patch: Patch, positions: np.ndarray, rng: np.random.Generator
    ) -> Outbox:
        """Build outgoing messages, each with halo positions, a negative sample pool and the source patch's size."""
        patch_id = patch.points.number
        size = len(positions)
        empty_idx = np.empty(0, np.intp)
        offsets = 1 + rng.choice(
            self.patches - 1,
            min(self.patches - 1, NEGATIVE_POOL_PATCHES),
            replace=False,
        )
        pools = {
            int(patch_id + offset)
            % self.patches: rng.choice(positions, NEGATIVE_POOL_SIZE // len(offsets))
            for offset in offsets
        }
        halos = {patch_id: np.arange(size)} | patch.borders
        messages = {
            dst: (halos.get(dst, empty_idx), (pools.get(dst, positions[:0]), size))
            for dst in halos | pools
        }
        return Outbox(positions, messages)

    def _move(
        self, patch: Patch, inbox: Inbox, superstep: int, rng: np.random.Generator
    ) -> list[np.ndarray]:
        size = patch.points.size
        epochs = self.settings.epochs
        learning_rates = (
            1
            - np.array_split(np.arange(epochs), self.settings.exchanges)[superstep]
            / epochs
        )
        local_and_halo = patch.with_halo(
            inbox[patch.points.number][0], {src: msg[0] for src, msg in inbox.items()}
        )
        positions = np.concatenate(
            [local_and_halo, *(pool for _, (pool, _) in inbox.values())]
        )

        negatives, fractions = rng.integers(
            size, size=(len(learning_rates), REPULSION_SAMPLES)
        ), np.full(REPULSION_SAMPLES, size / self.points)
        pool_weights = np.concatenate(
            [
                np.full(len(pool), n_rows / max(len(pool), 1))
                for _, (pool, n_rows) in inbox.values()
            ]
        )
        if len(pool_weights):
            remote_negatives = len(local_and_halo) + rng.choice(
                len(pool_weights), negatives.shape, p=pool_weights / pool_weights.sum()
            )
            negatives, fractions = np.hstack(
                [negatives, remote_negatives]
            ), np.concatenate([fractions, 1 - fractions])
        # Halve the weights because an edge updates both endpoints, while a negative sample updates only one.
        negative_weights = (
            fractions * NEGATIVE_SAMPLE_RATE / 2 / REPULSION_SAMPLES
        ).astype(np.float32)
        positives = _sample_edges(
            patch, len(learning_rates) * ATTRACTION_SAMPLES, rng
        ).reshape(len(learning_rates), ATTRACTION_SAMPLES, size)

        embeddings = np.split(
            positions, np.cumsum(list(self.widths.values()))[:-1], axis=1
        )
        return [
            self._descend(
                emb.copy(), positives, negatives, negative_weights, learning_rates
            )
            for emb in embeddings
        ]

    def _descend(
        self,
        positions: np.ndarray,
        positives: np.ndarray,
        negatives: np.ndarray,
        negative_weights: np.ndarray,
        learning_rates: np.ndarray,
    ) -> np.ndarray:
        a = self.a
        b = self.b
        local_positions = positions[: positives.shape[-1]]
        velocity = np.zeros_like(local_positions)
        for positive_idx, negative_idx, learning_rate in zip(
            positives, negatives, learning_rates.tolist()
        ):
            diffs = positions.take(positive_idx, axis=0)
            diffs -= local_positions
            sq_dists = np.einsum("sij,sij->si", diffs, diffs) + 1e-8
            powers = a * sq_dists**b
            attraction = (
                (2 * b / ATTRACTION_SAMPLES) * powers / (sq_dists * (1 + powers))
            )
            force = np.einsum("si,sij->ij", attraction, diffs)

            points = local_positions - local_positions[0]
            neg_points = positions[negative_idx] - local_positions[0]
            sq_dists = (
                np.add.outer(lengths(neg_points, 2) ** 2, lengths(points, 2) ** 2)
                - 2 * neg_points @ points.T
            )
            sq_dists.clip(1e-8, np.inf, out=sq_dists)
            repulsion = np.minimum(
                2 * b / ((0.001 + sq_dists) * (1 + a * sq_dists**b)),
                GRADIENT_CLIP / np.sqrt(sq_dists),
            )
            force += (negative_weights @ repulsion)[:, None] * points - repulsion.T @ (
                negative_weights[:, None] * neg_points
            )

            # Normalise the step by the total attraction so that a point does not overshoot its neighbours.
            velocity *= MOMENTUM
            velocity += (
                force
                * (learning_rate / (1 + learning_rate * attraction.sum(axis=0)))[
                    :, None
                ]
            )
            local_positions += velocity
        return local_positions


def _sample_edges(patch: Patch, n_samples: int, rng: np.random.Generator) -> np.ndarray:
    """Sample ``n_samples`` targets per point in proportion to edge weight, returning one row per sample."""
    size = patch.points.size
    if len(patch.targets) == 0:
        return np.broadcast_to(np.arange(size), (n_samples, size))
    cum_weights = np.cumsum(patch.strengths, dtype=np.float64)
    upper_bounds = cum_weights[np.cumsum(patch.degrees) - 1]
    total_weights = np.diff(upper_bounds, prepend=0)
    # Systematic sampling: on an evenly spaced grid with a random offset, draw each edge once per grid point in its
    # weight interval.
    cum_fractions = (cum_weights - np.repeat(upper_bounds, patch.degrees)) / np.repeat(
        total_weights, patch.degrees
    )
    cum_counts = np.floor(
        cum_fractions * n_samples
        + np.repeat(
            np.arange(1, size + 1) * n_samples + rng.random(size), patch.degrees
        )
    )
    sampled_targets = np.repeat(
        patch.targets, np.diff(cum_counts, prepend=0).astype(np.intp)
    )
    return sampled_targets.reshape(size, n_samples).T[rng.permutation(n_samples)]
