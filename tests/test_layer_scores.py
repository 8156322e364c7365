import numpy as np
import pytest

from tablewright.clustering import labels
from tablewright.neighbors import label_bounds
from tablewright.operators.sets import union_tagged
from tests.points import make_blobs, make_row_ids, silhouettes, to_frame


def test_layers_with_many_clusters_are_scored_in_batches_within_label_limit(
    spark, monkeypatch
):
    points, true_labels = make_blobs([20] * 12, spread=5)
    clusterings = [true_labels, true_labels // 2, true_labels // 3, true_labels * 0]
    batch_label_counts = []
    original_mean_silhouettes = labels.mean_silhouettes

    def spy_mean_silhouettes(df, tolerance):
        batch_label_counts.append(df.select("labelling", "label").distinct().count())
        return original_mean_silhouettes(df, tolerance)

    def make_layer(cluster_ids):
        return to_frame(
            spark,
            points,
            cluster=make_row_ids(len(points))[
                np.unique(cluster_ids, return_index=True)[1][cluster_ids]
            ],
        )

    monkeypatch.setattr(labels, "mean_silhouettes", spy_mean_silhouettes)
    for module in (labels, label_bounds):
        monkeypatch.setattr(module, "MAX_BOUNDED_LABELS", 14)
    layers_df = union_tagged(
        dict(enumerate(map(make_layer, clusterings))), "layer"
    ).drop("features")
    layer_scores = labels.score_layers(to_frame(spark, points), layers_df)
    assert sum(batch_label_counts) == 22 and max(batch_label_counts) <= 14
    for layer_id, cluster_ids in enumerate(clusterings):
        assert layer_scores[layer_id] == (
            cluster_ids.max() + 1,
            0,
            pytest.approx(silhouettes(points, cluster_ids).mean(), abs=1e-9),
        )
