"""Tests for the scratch disk usage of clustering methods."""

from tablewright.clustering import agglomerative
from tablewright.clustering.agglomerative import Agglomerative
from tablewright.clustering.spectral import Spectral
from tests.points import make_blobs, collect_ordered_column, to_frame
from tests.traffic import count_new_scratch_bytes, measured, get_scratch_file_sizes


def test_agglomerative_retains_only_merges_from_completed_levels(spark, monkeypatch):
    (points, true_labels), initial_file_sizes = make_blobs(
        [700, 600, 500], width=40
    ), get_scratch_file_sizes(spark)
    # Keep a reference to every checkpoint so garbage collection cannot remove any during the test.
    dataframe_cls = type(spark.range(0))
    checkpoints = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    labels = collect_ordered_column(
        Agglomerative(3, "average").fit_predict(to_frame(spark, points)), "cluster"
    )
    assert len(set(zip(labels, true_labels))) == len(set(labels)) == 3
    assert count_new_scratch_bytes(spark, initial_file_sizes) < 8 * points.nbytes


def test_spectral_clustering_does_not_copy_or_leak_neighbor_graph(spark):
    (points, true_labels), initial_file_sizes = make_blobs(
        [1_500, 1_500], width=3
    ), get_scratch_file_sizes(spark)
    method = Spectral(
        2, "nearest_neighbors", graph_neighbors=500, assign_labels="cluster_qr"
    )
    with measured(spark) as metrics:
        labels = collect_ordered_column(
            method.fit_predict(to_frame(spark, points)), "cluster"
        )
    assert len(set(zip(labels, true_labels))) == len(set(labels)) == 2
    n_edges = len(points) * method.graph_neighbors
    assert metrics.shuffled < 20 * n_edges
    assert count_new_scratch_bytes(spark, initial_file_sizes) < 3 * n_edges


def test_ward_linkage_omits_cluster_shape_columns(spark, monkeypatch):
    (points, true_labels), columns, original_nearby_blocks = (
        make_blobs([400, 300, 200]),
        set(),
        agglomerative.nearby_blocks,
    )
    monkeypatch.setattr(
        agglomerative,
        "nearby_blocks",
        lambda df, *sizes: columns.update(df.columns)
        or original_nearby_blocks(df, *sizes),
    )
    labels = collect_ordered_column(
        Agglomerative(3, "ward").fit_predict(to_frame(spark, points)), "cluster"
    )
    assert len(set(zip(labels, true_labels))) == len(set(labels)) == 3
    assert columns == {"row_id", "features", "weight"}
