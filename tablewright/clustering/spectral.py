"""Spectral clustering: assign labels from the leading eigenvectors of the normalised affinity matrix.

The nearest-neighbour affinity graph covers all distinct rows. The Gaussian (RBF) affinity graph is built on
micro-clusters, as many as needed to keep each one small relative to the kernel bandwidth. Edges with negligible
affinity are omitted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode, var_pop

from tablewright.blocks import Block, BlockTable, apply_vector_udf
from tablewright.clustering.condensing import CondensedRows
from tablewright.clustering.kmeans import KMeans
from tablewright.clustering.summaries import (
    sum_by_group,
    label_rows,
    create_empty_labels,
    weighted_blocks,
)
from tablewright.embedding.patches import LayoutInput
from tablewright.graph.eigenvectors import LeadingEigenvectors
from tablewright.graph.kernel_patches import MIN_AFFINITY, build_gaussian_patches
from tablewright.neighbors.copies import DistinctPoints
from tablewright.neighbors.index import PointIndex
from tablewright.runtime import Workspace, materialize
from tablewright.settings import require_choice, require_positive, warn_unconverged

AFFINITIES = ("rbf", "nearest_neighbors")
LABEL_STRATEGIES = ("kmeans", "discretize", "cluster_qr")
# Upper bounds on a micro-cluster's radius, as fractions of the kernel bandwidth and of the dataset's RMS radius.
KERNEL_SHARE, SPREAD_SHARE = 0.15, 0.02


@dataclass(frozen=True)
class Spectral:
    """Spectral clustering with an RBF or nearest-neighbour affinity.

    The RBF affinity of two rows is exp(-``gamma`` d^2). The nearest-neighbour affinity adds 0.5 for each of the two
    that is among the other's ``graph_neighbors`` nearest neighbours.
    """

    n_clusters: int = 8
    affinity: str = "rbf"
    gamma: float = 1.0
    graph_neighbors: int = 10
    assign_labels: str = "kmeans"
    n_init: int = 10
    max_iter: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(
            self, "n_clusters", "gamma", "graph_neighbors", "n_init", "max_iter"
        )
        require_choice(self, affinity=AFFINITIES, assign_labels=LABEL_STRATEGIES)

    def fit_predict(self, df: DataFrame) -> DataFrame:
        if df.isEmpty():
            return create_empty_labels(df)
        if self.affinity == "nearest_neighbors":
            data = LayoutInput.of(df, self.graph_neighbors)
            with Workspace(df.sparkSession) as workspace:
                graph = data.patches(
                    self.graph_neighbors,
                    self._neighbor_affinities,
                    _mean,
                    workspace.store,
                    dealt=False,
                )
                return data.distinct.expand(self._cut(graph))

        distinct = DistinctPoints.of(df)
        radius = min(
            KERNEL_SHARE / math.sqrt(self.gamma),
            SPREAD_SHARE * _compute_rms_radius(distinct.points),
        )
        condensed = CondensedRows.of(distinct, radius)
        labels_df = self._cut(
            build_gaussian_patches(
                PointIndex.build(condensed.summaries, condensed.count), self.gamma
            )
        )
        return distinct.expand(condensed.expand(labels_df))

    def _neighbor_affinities(
        self, distances: np.ndarray, duplicate_counts: np.ndarray
    ) -> np.ndarray:
        """Weight each edge by the number of row pairs it represents.

        Nearer neighbours get slightly higher weights so that graph contraction merges them first.
        """
        neighbor_counts = np.diff(
            np.minimum(np.cumsum(duplicate_counts, axis=1), self.graph_neighbors),
            prepend=1,
        )
        affinities = (
            neighbor_counts
            * duplicate_counts[:, :1]
            * np.linspace(1, 0.999, distances.shape[1])
        )
        affinities[:, 0] += MIN_AFFINITY**2
        return affinities.astype(np.float32)

    def _cut(self, patches: BlockTable) -> DataFrame:
        embedding_df = _orthonormalize(
            materialize(LeadingEigenvectors(self.n_clusters).of(patches))
        )
        if self.assign_labels == "kmeans":
            return KMeans(self.n_clusters, self.n_init, seed=self.seed).fit_predict(
                embedding_df
            )
        with weighted_blocks(embedding_df) as blocks:
            pivots = blocks.aggregate(
                lambda block: _select_qr_pivots(block["features"]),
                lambda *pair: _select_qr_pivots(np.vstack(pair)),
            )
            rotation = _fit_rotation(pivots)
            if self.assign_labels == "cluster_qr":
                return label_rows(
                    embedding_df,
                    lambda points: np.abs(points @ rotation).argmax(axis=1),
                )
            rotation = self._discretize(blocks, rotation)
        return label_rows(
            embedding_df, lambda points: (points @ rotation).argmax(axis=1)
        )

    def _discretize(self, blocks: BlockTable, rotation: np.ndarray) -> np.ndarray:
        """Alternate between assigning labels and refitting the rotation to them (Yu and Shi 2003)."""
        for _ in range(self.max_iter):
            rotation, prev_rotation = (
                _fit_rotation(blocks.aggregate(partial(_sum_directions, rotation))),
                rotation,
            )
            if np.allclose(rotation, prev_rotation, atol=1e-3):
                return rotation
        warn_unconverged(self, "max_iter")
        return rotation


def _mean(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return (forward + backward) / 2


def _compute_rms_radius(points_df: DataFrame) -> float:
    """Return the root mean square distance from the mean."""
    variances_df = (
        points_df.select(posexplode("features"))
        .groupBy("pos")
        .agg(var_pop("col").alias("variance"))
    )
    return math.sqrt(variances_df.agg(F.sum("variance")).first()[0])


def _orthonormalize(vectors_df: DataFrame) -> DataFrame:
    """Orthonormalise the vectors under the ``volume``-weighted inner product, scaling entries to the order of 1."""

    def compute_gram(block: Block) -> tuple[np.ndarray, float]:
        return (block["features"].T * block["volume"]) @ block["features"], block[
            "volume"
        ].sum()

    gram, volume = BlockTable.at_random(vectors_df).aggregate(compute_gram)
    eigenvalues, eigenvectors = np.linalg.eigh(gram / volume)
    is_nonzero = eigenvalues > 1e-12 * eigenvalues[-1]
    basis = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    projected = apply_vector_udf(
        vectors_df.sparkSession, lambda points: points @ basis, "array<double>"
    )
    return materialize(
        vectors_df.select("row_id", "weight", projected.alias("features"))
    )


def _fit_rotation(directions: np.ndarray) -> np.ndarray:
    """Return the rotation that best aligns the rows of ``directions`` with the axes (orthogonal Procrustes)."""
    u, _, vt = np.linalg.svd(directions.T, full_matrices=False)
    return u @ vt


def _select_qr_pivots(embedding: np.ndarray) -> np.ndarray:
    """Select one representative row per cluster by pivoted QR factorisation (Damle, Minden and Ying 2019)."""
    residual, pivots = embedding.copy(), []
    while (
        len(pivots) < embedding.shape[1]
        and (sq_norms := np.einsum("ij,ij->i", residual, residual)).max() > 1e-20
    ):
        pivots.append(sq_norms.argmax())
        axis = residual[pivots[-1]] / math.sqrt(sq_norms.max())
        residual -= np.outer(residual @ axis, axis)
    return embedding[pivots]


def _sum_directions(rotation: np.ndarray, block: Block) -> np.ndarray:
    unit_vectors = block["features"] / np.maximum(
        np.linalg.norm(block["features"], axis=1, keepdims=True), 1e-300
    )
    return sum_by_group(
        (unit_vectors @ rotation).argmax(axis=1),
        rotation.shape[1],
        block["weight"],
        unit_vectors,
    )
