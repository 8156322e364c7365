"""Clustering methods for embedded scans, with their tuned hyperparameters and search spaces."""

from __future__ import annotations

from dataclasses import dataclass, replace

from tablewright.clustering import bisecting, kmeans, mixture, spectral
from tablewright.clustering.affinity import AffinityPropagation
from tablewright.clustering.agglomerative import LINKAGES, Agglomerative
from tablewright.clustering.birch import Birch
from tablewright.clustering.density import Optics
from tablewright.clustering.hdbscan import Hdbscan
from tablewright.clustering.labels import Clusterer
from tablewright.embedding.umap import Umap
from tablewright.tuning.spaces import Choice, FloatRange, IntRange, Params, Space


@dataclass(frozen=True)
class ClusteringMethod:
    layout: Umap
    clusterer: Clusterer
    space: Space

    def configured(self, params: Params) -> tuple[Umap, Clusterer]:
        """Return the UMAP estimator and the clusterer, with ``params`` overriding their tuned hyperparameters."""
        umap_params = {
            name: value for name, value in params.items() if name in UMAP_SEARCH_SPACE
        }
        clusterer_params = {
            name: value
            for name, value in params.items()
            if name not in UMAP_SEARCH_SPACE
        }
        return replace(self.layout, **umap_params), replace(
            self.clusterer, **clusterer_params
        )


UMAP_SEARCH_SPACE = {
    "n_neighbors": IntRange(2, 1000),
    "min_dist": FloatRange(0.01, 0.5),
    "n_components": IntRange(2, 24),
}
_CLUSTERS = IntRange(3, 20)
_STARTS = IntRange(1, 20)

METHODS = {
    "kmeans": ClusteringMethod(
        Umap(n_neighbors=844, min_dist=0.041, n_components=12),
        kmeans.KMeans(n_clusters=19, n_init=3),
        {"n_clusters": _CLUSTERS, "n_init": _STARTS},
    ),
    "bisecting_kmeans": ClusteringMethod(
        Umap(n_neighbors=467, min_dist=0.028, n_components=15),
        bisecting.BisectingKMeans(n_clusters=9, n_init=18, strategy="biggest_inertia"),
        {
            "n_clusters": _CLUSTERS,
            "n_init": _STARTS,
            "strategy": Choice(bisecting.STRATEGIES),
        },
    ),
    "gaussian_mixture": ClusteringMethod(
        Umap(n_neighbors=290, min_dist=0.168, n_components=15),
        mixture.GaussianMixture(n_gaussians=15, covariance="spherical", init="kmeans"),
        {
            "n_gaussians": IntRange(2, 24),
            "covariance": Choice(mixture.COVARIANCE_TYPES),
            "init": Choice(mixture.INIT_METHODS),
        },
    ),
    "hdbscan": ClusteringMethod(
        Umap(n_neighbors=131, min_dist=0.035, n_components=3),
        Hdbscan(min_cluster_size=760, min_samples=109, metric="chebyshev", alpha=0.365),
        {
            "min_cluster_size": IntRange(2, 1000),
            "min_samples": IntRange(1, 1000),
            "metric": Choice(("euclidean", "manhattan", "chebyshev")),
            "alpha": FloatRange(0.1, 1.0),
        },
    ),
    "optics": ClusteringMethod(
        Umap(n_neighbors=16, min_dist=0.287, n_components=16),
        Optics(min_samples=773, max_eps=1.986, p=5),
        {
            "min_samples": IntRange(2, 1000),
            "max_eps": FloatRange(0.1, 2.0),
            "p": IntRange(1, 5),
        },
    ),
    "agglomerative": ClusteringMethod(
        Umap(n_neighbors=100, min_dist=0.1, n_components=10),
        Agglomerative(n_clusters=10, linkage="ward"),
        {"n_clusters": _CLUSTERS, "linkage": Choice(LINKAGES)},
    ),
    "birch": ClusteringMethod(
        Umap(n_neighbors=822, min_dist=0.052, n_components=24),
        Birch(threshold=0.181, n_clusters=20),
        {"n_clusters": _CLUSTERS, "threshold": FloatRange(0.01, 1.0)},
    ),
    "spectral": ClusteringMethod(
        Umap(n_neighbors=698, min_dist=0.061, n_components=22),
        spectral.Spectral(
            n_clusters=7, affinity="rbf", gamma=1.721, assign_labels="cluster_qr"
        ),
        {
            "n_clusters": _CLUSTERS,
            "n_init": _STARTS,
            "gamma": FloatRange(0.01, 2.0),
            "affinity": Choice(spectral.AFFINITIES),
            "graph_neighbors": IntRange(2, 1000),
            "assign_labels": Choice(spectral.LABEL_STRATEGIES),
        },
    ),
    "affinity_propagation": ClusteringMethod(
        Umap(n_neighbors=969, min_dist=0.487, n_components=20),
        AffinityPropagation(damping=0.757),
        {"damping": FloatRange(0.5, 0.99)},
    ),
}


def get_method(name: str) -> ClusteringMethod:
    """Look up a method in ``METHODS``, raising a ``ValueError`` that lists the valid names if it is unknown."""
    if name not in METHODS:
        raise ValueError(f"method must be one of {list(METHODS)}, not {name!r}")
    return METHODS[name]
