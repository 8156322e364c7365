import numpy as np
import pytest

from tablewright.clustering import affinity, agglomerative, hdbscan
from tablewright.clustering import labels as labels_module
from tablewright.clustering.affinity import AffinityPropagation
from tablewright.clustering.agglomerative import Agglomerative, single_linkage
from tablewright.clustering.birch import Birch
from tablewright.clustering.bisecting import BisectingKMeans
from tablewright.clustering.density import Dbscan, Optics, run_multi_radius_dbscan
from tablewright.clustering.hdbscan import Hdbscan
from tablewright.clustering.kmeans import KMeans
from tablewright.clustering.labels import assign_cluster_labels
from tablewright.clustering.mixture import GaussianMixture
from tablewright.clustering.spectral import Spectral
from tablewright.graph import components
from tablewright.runtime import materialize
from tablewright.settings import ConvergenceWarning
from tests import exact_clustering as exact
from tests import points as brute
from tests.compare import assert_same_rows
from tests.points import (
    adjusted_rand,
    make_edge_case_points,
    make_blobs,
    collect_ordered_column,
    relabel_by_first_occurrence,
    make_row_ids,
    sum_of_squares,
    to_frame,
)

ALL_METHODS = [
    KMeans(3),
    BisectingKMeans(3),
    GaussianMixture(3),
    Agglomerative(3),
    Birch(0.5, 3),
    Spectral(3),
    AffinityPropagation(),
    Dbscan(),
    Hdbscan(),
]


def cluster(spark, method, points):
    return np.array(
        relabel_by_first_occurrence(
            collect_ordered_column(
                method.fit_predict(to_frame(spark, points)), "cluster"
            )
        )
    )


def make_rings(count=600):
    rng = np.random.default_rng(0)
    true_labels = np.arange(count) % 2
    angles = rng.uniform(0, 2 * np.pi, count)
    return (2 + 4 * true_labels[:, None]) * np.column_stack(
        [np.cos(angles), np.sin(angles)]
    ) + rng.normal(0, 0.1, (count, 2)), true_labels


@pytest.mark.parametrize(
    "method", ALL_METHODS, ids=lambda method: type(method).__name__
)
def test_handles_empty_input_and_two_distinct_points(spark, method):
    assert len(cluster(spark, method, np.empty((0, 2)))) == 0
    true_labels = np.arange(40) % 2
    assert (
        cluster(spark, method, true_labels[:, None] * np.array([9.0, 5.0])).tolist()
        == true_labels.tolist()
    )


def test_kmeans_converges_with_inertia_close_to_serial_runs(spark):
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(2500, 4)) * 30, make_edge_case_points()]
    )
    labels = cluster(spark, KMeans(12, n_init=3), points)
    serial_inertias = [
        sum_of_squares(points, exact.lloyd(points, 12, np.random.default_rng(seed)))
        for seed in range(5)
    ]
    assert (
        len(set(labels)) == 12
        and exact.nearest_centroid_agreement(points, labels) >= 0.99
    )
    assert sum_of_squares(points, labels) <= 1.05 * np.median(serial_inertias)


def test_bisecting_strategy_selects_cluster_to_split(spark):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(0, 0.1, (400, 2)), rng.normal(100, 5, (60, 2))])
    for strategy, expected_counts in [
        ("biggest_inertia", [1, 2]),
        ("largest_cluster", [2, 1]),
    ]:
        labels = cluster(spark, BisectingKMeans(3, n_init=4, strategy=strategy), points)
        assert [len(set(labels[:400])), len(set(labels[400:]))] == expected_counts


@pytest.mark.parametrize(
    "covariance, init",
    [
        ("spherical", "kmeans"),
        ("diag", "k-means++"),
        ("full", "random_from_data"),
        ("full", "random"),
    ],
)
def test_mixture_separates_concentric_gaussians_by_variance(spark, covariance, init):
    true_labels = np.arange(900) % 2
    points = (
        np.random.default_rng(0).normal(size=(900, 4))
        * (0.2 + 4 * true_labels[:, None])
        + 1000
    )
    assert (
        adjusted_rand(
            cluster(spark, GaussianMixture(2, covariance, init, tol=1e-5), points),
            true_labels,
        )
        > 0.95
    )


def test_tied_covariance_mixture_separates_anisotropic_clusters(spark):
    true_labels = np.arange(800) % 2
    points = np.random.default_rng(0).normal(size=(800, 2)) @ [
        [2, 2],
        [0.2, -0.2],
    ] + true_labels[:, None] * [6, 0]
    assert (
        adjusted_rand(cluster(spark, GaussianMixture(2, "tied"), points), true_labels)
        > 0.99
    )


@pytest.mark.parametrize("linkage", ["ward", "complete", "average"])
def test_linkages_match_reference_implementation(spark, monkeypatch, linkage):
    points = make_blobs([150, 90, 60, 40, 30, 20, 5], spread=4)[0]
    expected = exact.agglomerative(points, 6, linkage)
    assert cluster(
        spark, Agglomerative(6, linkage), points
    ).tolist() == relabel_by_first_occurrence(expected)
    monkeypatch.setattr(agglomerative, "MERGE_BLOCK_ROWS", 64)
    multilevel_labels = cluster(spark, Agglomerative(6, linkage), points)
    assert len(set(multilevel_labels)) == 6
    assert sum_of_squares(points, multilevel_labels) <= 1.1 * sum_of_squares(
        points, expected
    )


def test_linkage_supports_cluster_count_above_block_size(spark):
    points, true_labels = make_blobs([4] * 1500, spread=0.01)
    labels = cluster(spark, Agglomerative(1500), points)
    assert len(set(labels)) == 1500 and adjusted_rand(labels, true_labels) > 0.98


def test_single_linkage_is_exact_with_ties_and_duplicates(spark):
    points = make_edge_case_points()
    ids = make_row_ids(450).tolist()
    merges = brute.kruskal(brute.distances(points, points), rounded=True)
    expected = [
        (ids[a], ids[b], distance, i >= len(merges) - 19)
        for i, (a, b, distance) in enumerate(merges)
    ]
    assert_same_rows(single_linkage(to_frame(spark, points), 20).collect(), expected)
    assert (
        adjusted_rand(
            cluster(spark, Agglomerative(2, "single"), make_rings()[0]), make_rings()[1]
        )
        == 1
    )


def test_birch_subclusters_respect_threshold(spark):
    points, true_labels = make_blobs([300, 200, 100, 50])
    result_df = materialize(
        Birch(threshold=0.9, n_clusters=4).fit_predict(to_frame(spark, points))
    )
    subclusters = collect_ordered_column(result_df, "subcluster")
    assert (
        4 < len(set(subclusters)) < 300
        and sum_of_squares(points, subclusters) <= len(points) * 0.9**2
    )
    assert adjusted_rand(collect_ordered_column(result_df, "cluster"), true_labels) == 1


@pytest.mark.parametrize(
    "kind, assignment",
    [("rbf", "cluster_qr"), ("rbf", "kmeans"), ("nearest_neighbors", "discretize")],
)
def test_spectral_clustering_separates_rings(spark, kind, assignment):
    points, true_labels = make_rings()
    method = Spectral(2, kind, gamma=1.0, graph_neighbors=20, assign_labels=assignment)
    assert adjusted_rand(cluster(spark, method, points), true_labels) == 1


@pytest.mark.parametrize(
    "method",
    [Spectral(2, "nearest_neighbors"), Spectral(2, gamma=1.0)],
    ids=["graph", "rbf"],
)
def test_spectral_clustering_separates_two_long_lines(spark, method):
    true_labels = np.arange(20_000) % 2
    points = np.column_stack([np.arange(20_000) // 2 * 0.25, true_labels * 4.0])
    assert adjusted_rand(cluster(spark, method, points), true_labels) == 1


def test_spectral_clustering_keeps_many_connected_components_intact(spark):
    points, true_labels = make_blobs([2] * 2000, spread=0.001)
    labels = cluster(
        spark,
        Spectral(3, "nearest_neighbors", graph_neighbors=2, assign_labels="cluster_qr"),
        points,
    )
    assert len(set(labels)) == 3 and len(set(zip(true_labels, labels))) == 2000


def test_spectral_normalized_cut_of_connected_graph_is_close_to_reference(spark):
    points = np.random.default_rng(0).uniform(0, 8, (900, 2))
    labels = cluster(spark, Spectral(5, gamma=1.7, assign_labels="cluster_qr"), points)
    assert len(set(labels)) == 5
    assert (
        exact.normalized_cut(points, labels, 1.7)
        <= exact.normalized_cut(points, exact.spectral(points, 5, 1.7), 1.7) + 0.1
    )


@pytest.mark.parametrize("block_rows", [320, 50])
def test_affinity_propagation_cost_is_close_to_reference(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(affinity, "MESSAGE_BLOCK_ROWS", block_rows)
    points = make_blobs([120, 90, 60, 30], spread=12)[0]
    exemplar_ids = collect_ordered_column(
        AffinityPropagation(damping=0.8).fit_predict(to_frame(spark, points)),
        "exemplar_id",
    )
    exemplar_indices = np.searchsorted(
        make_row_ids(len(points)), np.unique(exemplar_ids)
    )
    assert (
        np.unique(exemplar_ids)[
            brute.distances(points[exemplar_indices], points).argmin(axis=0)
        ]
        == exemplar_ids
    ).all()
    assert exact.exemplar_cost(points, exemplar_indices) <= 1.1 * exact.exemplar_cost(
        points, exact.affinity_exemplars(points, 0.8)
    )


def test_dbscan_is_exact_at_every_radius(spark):
    points = np.vstack([make_edge_case_points(width=2), make_rings(300)[0].round(1)])
    radii = [0.2, 0.5, 1.0]
    ids = make_row_ids(len(points)).tolist()
    expected = []
    for layer, radius in enumerate(radii):
        reference_rows = zip(ids, *exact.dbscan(points, radius, 6, np.inf))
        expected += [
            (row_id, layer, str(kind), ids[min_index] if min_index >= 0 else None)
            for row_id, kind, min_index in reference_rows
        ]
    layers_df = run_multi_radius_dbscan(to_frame(spark, points), radii, 6, "chebyshev")
    assert_same_rows(
        layers_df.select("row_id", "layer", "kind", "cluster").collect(), expected
    )


def test_border_point_joins_lowest_id_cluster_in_dbscan_and_nearest_in_optics(spark):
    points = np.array(
        [[-1.6], [-1.5], [-1.4], [-1.0], [0.0], [0.9], [1.4], [1.5], [1.6]]
    )
    assert (
        cluster(spark, Dbscan(eps=1.0, min_samples=4), points).tolist()
        == [0] * 5 + [1] * 4
    )
    assert (
        cluster(spark, Optics(min_samples=4, max_eps=1.0, p=5), points).tolist()
        == [0] * 4 + [1] * 5
    )


def test_join_based_connected_components_are_exact_on_skewed_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "FINISH_EDGES", 20)
    points = make_blobs([400, 30, 20], width=2)[0]
    ids = make_row_ids(450).tolist()
    assert cluster(
        spark, Dbscan(0.8, 5), points
    ).tolist() == relabel_by_first_occurrence(exact.dbscan(points, 0.8, 5, 2)[1])
    expected = [
        (ids[a], ids[b], distance)
        for a, b, distance in brute.kruskal(
            brute.distances(points, points), rounded=True
        )
    ]
    assert_same_rows(
        single_linkage(to_frame(spark, points), 3).drop("is_cut").collect(), expected
    )


@pytest.mark.parametrize(
    "method",
    [
        KMeans(9, max_iter=1),
        BisectingKMeans(2, max_iter=1),
        GaussianMixture(3, max_iter=1),
    ],
    ids=str,
)
def test_warns_when_max_iter_is_reached(spark, method):
    with pytest.warns(ConvergenceWarning, match="max_iter"):
        method.fit_predict(to_frame(spark, make_rings()[0]))


@pytest.mark.parametrize(
    "method, band_edges",
    [(Hdbscan(12, 6), 3), (Hdbscan(25, 10, "chebyshev", 0.4), 1000)],
    ids=["bands", "scaled"],
)
def test_hdbscan_is_exact(spark, monkeypatch, method, band_edges):
    monkeypatch.setattr(hdbscan, "BAND_EDGES", band_edges)
    points = np.vstack(
        [
            make_edge_case_points(150, width=2),
            make_blobs([120, 80, 60, 40, 30, 20], width=2, spread=7, seed=3)[0],
        ]
    )
    order = 2 if method.metric == "euclidean" else np.inf
    expected = exact.hdbscan(
        points, method.min_cluster_size, method.min_samples, order, method.alpha
    )
    assert len(set(expected)) > 3
    assert cluster(spark, method, points).tolist() == relabel_by_first_occurrence(
        expected
    )


def test_hdbscan_builds_and_selects_clusters_on_executors(spark, monkeypatch):
    # Executors re-import the class, so the methods are removed only on the driver.
    monkeypatch.delattr(hdbscan.ClusterTree, "of")
    monkeypatch.delattr(hdbscan.ClusterTree, "select")
    monkeypatch.setattr(hdbscan, "BAND_EDGES", 40)
    monkeypatch.setattr(hdbscan, "SLICE_ROWS", 2, raising=False)
    points = make_blobs([80, 60, 40, 20], width=2, spread=7, seed=3)[0]
    expected = exact.hdbscan(points, 2, 2, 2, 1.0)
    assert len(set(expected)) > 3
    assert cluster(
        spark, Hdbscan(2, 2), points
    ).tolist() == relabel_by_first_occurrence(expected)


@pytest.mark.parametrize("inline", [1, 256])
def test_clusters_are_numbered_by_min_row_id(spark, monkeypatch, inline):
    monkeypatch.setattr(labels_module, "MAX_INLINE_CLUSTERS", inline)
    df = spark.createDataFrame(
        list(enumerate([2**40, None, -1, 2**40, None])), "row_id bigint, cluster bigint"
    )
    for keep_noise, expected in [(False, [0, 1, 2, 0, 1]), (True, [0, -1, 1, 0, -1])]:
        labeled_df, n_clusters = assign_cluster_labels(df, keep_noise=keep_noise)
        assert (collect_ordered_column(labeled_df, "label").tolist(), n_clusters) == (
            expected,
            max(expected) + 1,
        )
