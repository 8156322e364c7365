import numpy as np
import pytest

from tablewright.blocks import map_records
from tablewright.neighbors import index as index_module
from tablewright.neighbors import nearest, silhouette
from tablewright.neighbors.copies import DistinctPoints
from tablewright.neighbors.index import PointIndex
from tablewright.neighbors.nearest import knn_join, neighbor_graph, with_core_distances
from tablewright.neighbors.probing import (
    approximate_neighbor_graph,
    build_probe_requests,
)
from tablewright.neighbors.radius import RadiusSearch, radius_join
from tablewright.neighbors.spanning_tree import spanning_tree
from tablewright.operators.sets import union_tagged
from tests import points as brute
from tests.compare import assert_same_rows
from tests.points import (
    make_edge_case_points,
    make_blobs,
    collect_ordered_column,
    make_row_ids,
    to_frame,
)


def expected_graph(points, k, order=2):
    ids, (neighbor_indices, distances) = make_row_ids(len(points)), brute.nearest(
        points, points, k + 1, order
    )
    edges = []
    for row in range(len(points)):
        neighbors = [
            (neighbor, distance)
            for neighbor, distance in zip(neighbor_indices[row], distances[row])
            if neighbor != row
        ][:k]
        edges += [
            (int(ids[row]), rank, int(ids[neighbor]), float(distance))
            for rank, (neighbor, distance) in enumerate(neighbors, 1)
        ]
    return edges


@pytest.mark.parametrize("order", [1, 2, 3, np.inf])
def test_neighbor_graph_is_exact_with_ties_outliers_and_duplicates(spark, order):
    points = make_edge_case_points()
    assert_same_rows(
        neighbor_graph(to_frame(spark, points), 7, order).collect(),
        expected_graph(points, 7, order),
    )


@pytest.mark.parametrize("count, k", [(0, 3), (1, 3), (5, 16), (300, 120)])
def test_neighbor_graph_with_few_rows_or_large_k(spark, count, k):
    points = np.random.default_rng(2).normal(size=(count, 3))
    assert_same_rows(
        neighbor_graph(to_frame(spark, points), k).collect(),
        expected_graph(points, k) if count else [],
    )


@pytest.fixture
def few_cells(monkeypatch):
    """Lower the index limits so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr(index_module, "MAX_CELLS", 2)
    monkeypatch.setattr(index_module, "FAN_OUT", 2)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 20)


def test_joins_are_exact_with_many_blocks_per_cell(spark, few_cells):
    points = make_edge_case_points()
    ids = make_row_ids(450).tolist()
    df = to_frame(spark, points)
    distances = brute.distances(points, points)
    assert_same_rows(neighbor_graph(df, 5).collect(), expected_graph(points, 5))
    assert (
        radius_join(df, 1.0).distinct().count()
        == radius_join(df, 1.0).count()
        == np.triu(distances <= 1, 1).sum()
    )
    expected_edges = [
        (ids[a], ids[b], distance)
        for a, b, distance in brute.kruskal(distances, rounded=True)
    ]
    tree_df = spanning_tree(PointIndex.build(df, block_rows=40), rounded=True)
    assert_same_rows(tree_df.drop("weight").collect(), expected_edges)


def test_search_in_large_cell_visits_only_nearby_blocks(spark, few_cells):
    class CountingSearch(RadiusSearch):
        def meet(self, other, cloud):
            yield {"block": [other.number]}

    index = PointIndex.build(
        to_frame(spark, np.random.default_rng(0).random((4000, 2))), block_rows=20
    )
    visited_df = index.search(
        lambda block, _, cells: CountingSearch(block, cells, 0.01, 2),
        "block int",
        team_blocks=1,
    )
    assert index.tree.cells < 5 and index.blocks.count >= 200
    assert visited_df.count() < 10 * index.blocks.count


def test_knn_join_finds_neighbors_for_queries_far_from_indexed_points(spark):
    points = make_edge_case_points()
    queries = np.vstack(
        [make_edge_case_points(90, seed=5), make_edge_case_points()[:40], [[1e7] * 4]]
    )
    neighbor_indices, distances = brute.nearest(queries, points, 4)
    ids = make_row_ids(len(points)).tolist()
    expected = [
        (ids[q], r + 1, ids[neighbor_indices[q, r]], float(distances[q, r]))
        for q in range(len(queries))
        for r in range(4)
    ]
    assert_same_rows(
        knn_join(to_frame(spark, queries), to_frame(spark, points), 4).collect(),
        expected,
    )


@pytest.mark.parametrize("count, k", [(0, 3), (1, 3), (5, 16), (450, 7), (450, 120)])
def test_probing_is_exact_with_few_candidate_blocks(spark, count, k):
    points = make_edge_case_points()[:count]
    actual = approximate_neighbor_graph(to_frame(spark, points), k).collect()
    assert_same_rows(actual, expected_graph(points, k) if count else [])


def recall(graph_df, points, k, every=1):
    neighbors_pdf = (
        graph_df.where(f"(row_id - {2**33}) % {7 * every} = 0")
        .toPandas()
        .sort_values(["row_id", "neighbor_rank"])
    )
    true_kth_distances = brute.nearest(points[::every], points, k + 1)[1][:, -1:]
    return (
        neighbors_pdf.distance.values.reshape(-1, k) <= true_kth_distances + 1e-9
    ).mean()


def test_probing_has_high_recall_with_many_blocks_per_cell(spark, few_cells):
    points = np.random.default_rng(3).normal(size=(1500, 5))
    assert (
        recall(approximate_neighbor_graph(to_frame(spark, points), 4), points, 4) > 0.95
    )


def test_probing_cost_scales_linearly_with_row_count_in_twelve_dimensions(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 150)
    points = np.random.default_rng(3).normal(size=(24_000, 12))

    def count_probes(row_count):
        requests = build_probe_requests(
            PointIndex.build(to_frame(spark, points[:row_count]), block_rows=150),
            17,
            probes=32,
        )
        return (
            map_records(requests, lambda *request: [{"n": [request[-1].size]}], "n int")
            .groupBy()
            .sum()
            .first()[0]
        )

    assert count_probes(24_000) <= 4.5 * count_probes(6_000)
    assert (
        recall(
            approximate_neighbor_graph(to_frame(spark, points), 16),
            points,
            16,
            every=100,
        )
        >= 0.9
    )


@pytest.mark.parametrize("order", [1, 2, 5, np.inf])
def test_radius_join_includes_pairs_on_boundary(spark, order):
    points = make_edge_case_points()
    ids = make_row_ids(450).tolist()
    distances = brute.distances(points, points, order)
    expected = [
        (ids[a], ids[b], float(distances[a, b]))
        for a, b in zip(*np.nonzero(np.triu(distances <= 1, 1)))
    ]
    assert_same_rows(
        radius_join(to_frame(spark, points), 1.0, order).collect(), expected
    )


@pytest.mark.parametrize(
    "order, k, alpha, limit",
    [(2, 1, 1, np.inf), (np.inf, 9, 0.4, np.inf), (1, 5, 1, 2.5)],
)
def test_spanning_tree_under_mutual_reachability(spark, order, k, alpha, limit):
    points = make_edge_case_points()
    distinct = DistinctPoints.of(to_frame(spark, points))
    index = with_core_distances(PointIndex.build(distinct.points), k, order, limit)
    unique_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
    distances = brute.distances(points[unique_indices], points, order)
    core_distances = np.sort(distances, axis=1)[:, k - 1]
    weights = np.maximum(
        distances[:, unique_indices] / alpha,
        np.maximum.outer(core_distances, core_distances),
    )
    ids = make_row_ids(len(points))[unique_indices].tolist()
    expected = [
        (ids[a], ids[b], weight)
        for a, b, weight in brute.kruskal(np.where(weights <= limit, weights, np.inf))
    ]
    assert_same_rows(
        spanning_tree(index, order, alpha, limit).drop("unrounded").collect(), expected
    )


@pytest.mark.parametrize("labels", [1, 3, 60])
def test_silhouette_scores_are_exact_across_tiles(spark, monkeypatch, labels):
    monkeypatch.setattr(silhouette, "BAND_ROWS", 200)
    monkeypatch.setattr(silhouette, "STRIP_ROWS", 70)
    points = make_edge_case_points()
    cluster_ids = np.random.default_rng(4).integers(0, labels, len(points))
    cluster_ids[5] = labels if labels > 1 else 0
    scores = collect_ordered_column(
        silhouette.silhouette_scores(to_frame(spark, points, label=cluster_ids)),
        "score",
    )
    np.testing.assert_allclose(
        scores, brute.silhouettes(points, cluster_ids), atol=1e-9
    )


def test_pruning_distant_clusters_preserves_silhouette_scores(spark, monkeypatch):
    for name, value in {"CHEAP_PAIRS": 0, "BAND_ROWS": 400, "STRIP_ROWS": 70}.items():
        monkeypatch.setattr(silhouette, name, value)
    points, true_labels = make_blobs([200, 90, *[12] * 30, 1], spread=3)
    points[::3] = points[0]
    clusterings = [
        true_labels,
        np.where(true_labels % 4 == 1, -1, true_labels),
        true_labels * 0,
    ]
    df = union_tagged(
        {
            i: to_frame(spark, points, label=cluster_ids)
            for i, cluster_ids in enumerate(clusterings)
        },
        "labelling",
    )
    scores = [row.score for row in sorted(silhouette.silhouette_scores(df).collect())]
    np.testing.assert_allclose(
        scores,
        np.concatenate(
            [brute.silhouettes(points, cluster_ids) for cluster_ids in clusterings]
        ),
        atol=1e-9,
    )


def test_silhouette_of_identical_rows_is_zero(spark):
    df = to_frame(spark, np.full((40, 3), 123.456), label=np.arange(40) % 2)
    assert silhouette.mean_silhouettes(df, tolerance=0.01) == {0: 0.0}


def test_sampled_silhouette_increases_sample_size_to_meet_tolerance(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "FIRST_DEVIATION", 0.04)
    monkeypatch.setattr(silhouette, "CHEAP_PAIRS", 0)
    points, true_labels = make_blobs([1500, 900, 600], spread=25)
    estimate = silhouette.mean_silhouettes(
        to_frame(spark, points, label=true_labels), tolerance=0.03
    )[0]
    assert estimate == pytest.approx(
        brute.silhouettes(points, true_labels).mean(), abs=0.03
    )
