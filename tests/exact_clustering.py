"""Brute-force reference implementations of the clustering algorithms, suitable only for small datasets."""

import numpy as np

from tests.points import distances, kruskal, sum_of_squares


def dbscan(points, eps, min_samples, order):
    """Return point types and cluster labels. A label is the cluster's lowest core point index, or -1 for noise."""
    is_neighbour = distances(points, points, order) <= eps
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        frontier = np.array([start] if labels[start] < 0 else [], int)
        while len(frontier):
            reached = is_neighbour[frontier].any(axis=0) & (labels < 0)
            labels[reached] = start
            frontier = np.flatnonzero(reached & is_core)
    return np.where(is_core, "core", np.where(labels >= 0, "border", "noise")), labels


def hdbscan(points, min_cluster_size, min_samples, order=2, alpha=1.0):
    """Return HDBSCAN labels, with -1 for noise. Edges of equal weight are removed together."""
    dist_matrix = distances(points, points, order)
    core_distances = np.sort(dist_matrix, axis=1)[:, min(min_samples, len(points)) - 1]
    roots = {row: ([row], 0.0, []) for row in range(len(points))}
    for a, b, weight in kruskal(
        np.maximum(
            dist_matrix / alpha, np.maximum.outer(core_distances, core_distances)
        )
    ):
        children = [
            child
            for root in (roots[a], roots[b])
            for child in (root[2] if root[2] and root[1] == weight else [root])
        ]
        merged = (roots[a][0] + roots[b][0], weight, children)
        roots.update(dict.fromkeys(merged[0], merged))

    def select_clusters(node, birth_density, is_root=False):
        members, stability = node[0], 0.0
        while True:
            density = 1 / max(node[1], 1e-150)
            large_children = [
                child for child in node[2] if len(child[0]) >= min_cluster_size
            ]
            n_remaining = len(large_children[0][0]) if len(large_children) == 1 else 0
            stability += (len(node[0]) - n_remaining) * (density - birth_density)
            if len(large_children) != 1:
                break
            node = large_children[0]
        selections = [select_clusters(child, density) for child in large_children]
        if is_root or stability < sum(score for score, _ in selections):
            return sum(score for score, _ in selections), [
                cluster for _, clusters in selections for cluster in clusters
            ]
        return stability, [members]

    labels = np.full(len(points), -1)
    for label, members in enumerate(select_clusters(roots[0], 0.0, is_root=True)[1]):
        labels[members] = label
    return labels


def agglomerative(points, n_clusters, linkage):
    """Repeatedly merge the two closest clusters, recomputing linkage distances from their member points."""
    dist_matrix = distances(points, points)
    labels = np.arange(len(points))
    merge_costs = dist_matrix**2 / 2 if linkage == "ward" else dist_matrix.copy()
    np.fill_diagonal(merge_costs, np.inf)
    centroids = points.astype(float)
    for _ in range(len(points) - n_clusters):
        a, b = np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        labels[labels == b] = a
        sizes, centroids[a] = np.bincount(labels, minlength=len(points)), points[
            labels == a
        ].mean(axis=0)
        if linkage == "ward":
            new_costs = (
                ((centroids - centroids[a]) ** 2).sum(axis=1)
                * sizes
                * sizes[a]
                / (sizes + sizes[a])
            )
        elif linkage == "average":
            new_costs = np.bincount(
                labels, dist_matrix[labels == a].mean(axis=0), len(points)
            ) / np.maximum(sizes, 1)
        else:
            combine = np.maximum if linkage == "complete" else np.minimum
            new_costs = np.full(len(points), 0.0 if linkage == "complete" else np.inf)
            combine.at(new_costs, labels, combine.reduce(dist_matrix[labels == a]))
        new_costs[(sizes == 0) | (np.arange(len(points)) == a)] = np.inf
        merge_costs[b] = merge_costs[:, b] = np.inf
        merge_costs[a] = merge_costs[:, a] = new_costs
    return labels


def affinity_exemplars(points, damping, n_iter=200):
    similarity = -distances(points, points) ** 2
    np.fill_diagonal(similarity, np.median(similarity))
    similarity *= 1 + 1e-12 * np.random.default_rng(0).normal(size=similarity.shape)
    responsibility = np.zeros_like(similarity)
    availability = np.zeros_like(similarity)
    diagonal = np.eye(len(points), dtype=bool)
    for _ in range(n_iter):
        scores = similarity + availability
        second_best, best = np.partition(scores, -2, axis=1)[:, -2:].T[:, :, None]
        responsibility += (1 - damping) * (
            similarity - np.where(scores == best, second_best, best) - responsibility
        )
        support = np.where(diagonal, responsibility, np.maximum(responsibility, 0))
        other_support = support.sum(axis=0) - support
        availability += (1 - damping) * (
            np.where(diagonal, other_support, np.minimum(other_support, 0))
            - availability
        )
    return np.flatnonzero((responsibility + availability)[diagonal] > 0)


def exemplar_cost(points, exemplars):
    sq_distances = distances(points, points) ** 2
    return sq_distances[:, exemplars].min(axis=1).sum() + np.median(sq_distances) * len(
        exemplars
    )


def lloyd(points, k, rng):
    """Run k-means once with k-means++ initialisation and return the labels."""
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < k:
        weights = distances(centroids, points).min(axis=0) ** 2
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    labels = None
    while not np.array_equal(
        labels, labels := distances(centroids, points).argmin(axis=0)
    ):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return labels


def bisecting(points, n_clusters, n_init):
    labels = np.zeros(len(points), int)
    rng = np.random.default_rng(1)
    for new_label in range(1, n_clusters):
        split_label = max(
            range(new_label),
            key=lambda label: sum_of_squares(
                points[labels == label], labels[labels == label]
            ),
        )
        rows = np.flatnonzero(labels == split_label)
        runs = [lloyd(points[rows], 2, rng) for _ in range(n_init)]
        labels[
            rows[
                runs[
                    np.argmin(
                        [
                            sum_of_squares(points[rows], run_labels)
                            for run_labels in runs
                        ]
                    )
                ]
                == 1
            ]
        ] = new_label
    return labels


def spectral(points, n_clusters, gamma):
    """Assign labels using pivoted QR on the leading eigenvectors of the full normalised affinity matrix."""
    affinity = np.exp(-gamma * distances(points, points) ** 2) - np.eye(len(points))
    scale = affinity.sum(axis=1) ** -0.5
    vectors = (
        np.linalg.eigh(affinity * np.outer(scale, scale))[1][:, -n_clusters:]
        * scale[:, None]
    )
    pivots = []
    for _ in range(n_clusters):
        basis = np.linalg.qr(vectors[pivots].T)[0]
        pivots.append(
            np.linalg.norm(vectors - vectors @ basis @ basis.T, axis=1).argmax()
        )
    u, _, vt = np.linalg.svd(vectors[pivots].T)
    return np.abs(vectors @ u @ vt).argmax(axis=1)


def normalized_cut(points, labels, gamma):
    affinity = np.exp(-gamma * distances(points, points) ** 2) - np.eye(len(points))
    return sum(
        affinity[labels == n][:, labels != n].sum() / affinity[labels == n].sum()
        for n in np.unique(labels)
    )


def nearest_centroid_agreement(points, labels):
    unique_labels = np.unique(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    return (unique_labels[distances(centroids, points).argmin(axis=0)] == labels).mean()


def mixture_label_agreement(points, labels, covariance_type):
    """Return the fraction of points whose label matches the prediction of a Gaussian mixture fitted to the labels."""
    unique_labels = np.unique(labels)
    identity = np.eye(points.shape[1])
    clusters = [points[labels == label] for label in unique_labels]
    covariances = [
        np.cov(cluster.T, bias=True) if len(cluster) > 1 else 0 * identity
        for cluster in clusters
    ]
    pooled = np.average(
        covariances, axis=0, weights=[len(cluster) for cluster in clusters]
    )
    scores = []
    for cluster, cov in zip(clusters, covariances):
        cov_by_type = {
            "full": cov,
            "tied": pooled,
            "diag": cov * identity,
            "spherical": cov.diagonal().mean() * identity,
        }
        regularized_cov = cov_by_type[covariance_type] + 1e-6 * identity
        residuals = points - cluster.mean(axis=0)
        sq_mahalanobis = (residuals @ np.linalg.inv(regularized_cov) * residuals).sum(
            axis=1
        )
        scores.append(
            np.log(len(cluster))
            - (np.linalg.slogdet(regularized_cov)[1] + sq_mahalanobis) / 2
        )
    return (unique_labels[np.argmax(scores, axis=0)] == labels).mean()
