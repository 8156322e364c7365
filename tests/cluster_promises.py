"""Check each clustering method's guarantees against brute-force references run on the job's output embedding."""

import numpy as np

from tablewright.functions.vectors import get_minkowski_order
from tests import exact_clustering as exact
from tests import points as brute


def check_clusters(method, settings, result):
    embedding = np.stack(result.embedding)
    labels = result.label.values
    n_clusters = len(set(labels))
    if method in ("kmeans", "bisecting_kmeans", "agglomerative"):
        assert n_clusters == settings.n_clusters
    if method == "kmeans":
        assert exact.nearest_centroid_agreement(embedding, labels) >= 0.99
    if method == "bisecting_kmeans" and settings.strategy == "biggest_inertia":
        reference_labels = exact.bisecting(embedding, n_clusters, settings.n_init)
        assert brute.sum_of_squares(embedding, labels) <= 1.2 * brute.sum_of_squares(
            embedding, reference_labels
        )
    if method == "gaussian_mixture" and settings.init != "random":
        assert (
            exact.mixture_label_agreement(embedding, labels, settings.covariance)
            >= 0.95
        )
    if method == "hdbscan":
        order = get_minkowski_order(settings.metric)
        expected = exact.hdbscan(
            embedding,
            settings.min_cluster_size,
            settings.min_samples,
            order,
            settings.alpha,
        )
        assert brute.adjusted_rand(labels, expected) >= 0.9
    if method == "optics":
        point_types, expected = exact.dbscan(
            embedding, settings.max_eps, settings.min_samples, settings.p
        )
        assert brute.relabel_by_first_occurrence(
            labels[point_types != "border"]
        ) == brute.relabel_by_first_occurrence(expected[point_types != "border"])
        for row in np.flatnonzero(point_types == "border"):
            core_points = embedding[(point_types == "core") & (labels == labels[row])]
            assert (
                brute.distances(embedding[[row]], core_points, settings.p).min()
                <= settings.max_eps
            )
    if method == "agglomerative":
        expected = exact.agglomerative(embedding, n_clusters, settings.linkage)
        assert settings.linkage != "single" or list(
            labels
        ) == brute.relabel_by_first_occurrence(expected)
        assert brute.sum_of_squares(embedding, labels) <= 1.5 * brute.sum_of_squares(
            embedding, expected
        )
    if method == "birch":
        assert n_clusters <= settings.n_clusters
        assert brute.sum_of_squares(embedding, labels) <= 2 * brute.sum_of_squares(
            embedding, exact.agglomerative(embedding, n_clusters, "ward")
        )
    if method == "affinity_propagation":
        exemplars = np.flatnonzero(result.scan_id == result.exemplar_id)
        assert len(exemplars) == n_clusters == result.exemplar_id.nunique()
        assert (
            labels[exemplars][
                brute.distances(embedding[exemplars], embedding).argmin(axis=0)
            ]
            == labels
        ).all()


def check_labels(result, scans):
    assert list(result.scan_id) == list(scans.index) and list(
        result.label
    ) == brute.relabel_by_first_occurrence(result.label.values)
    np.testing.assert_allclose(
        result.silhouette,
        brute.silhouettes(scans.values, result.label.values).mean(),
        atol=0.02,
    )


def check_tuned_quality(method, settings, result):
    embedding = np.stack(result.embedding)
    labels = result.label.values
    if method == "birch":
        assert (
            brute.sum_of_squares(embedding, result.subcluster.values)
            <= len(result) * settings.threshold**2
        )
        assert result.label.nunique() == min(
            settings.n_clusters, result.subcluster.nunique()
        )
    if method == "spectral":
        expected = exact.spectral(embedding, settings.n_clusters, settings.gamma)
        actual_ncut, expected_ncut = (
            exact.normalized_cut(embedding, cut, settings.gamma)
            for cut in (labels, expected)
        )
        assert (
            len(set(labels)) == len(set(expected))
            and actual_ncut <= expected_ncut + 0.1
        )
    if method == "affinity_propagation":
        expected = exact.exemplar_cost(
            embedding, exact.affinity_exemplars(embedding, settings.damping)
        )
        assert (
            exact.exemplar_cost(
                embedding, np.flatnonzero(result.scan_id == result.exemplar_id)
            )
            <= 1.5 * expected
        )
