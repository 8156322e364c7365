import numpy as np
import pytest

from tablewright.embedding.patches import LayoutInput
from tablewright.embedding.umap import Umap, fit_ab_params
from tablewright.runtime import materialize
from tests.points import (
    make_edge_case_points,
    make_blobs,
    collect_ordered_column,
    nearest,
    make_row_ids,
    to_frame,
    trustworthiness,
)


def compute_embedding(estimator, df):
    embedding_df = materialize(estimator.fit_transform(df))
    if isinstance(estimator, Umap):
        return collect_ordered_column(embedding_df, "embedding")
    return np.column_stack(
        [
            collect_ordered_column(embedding_df, "component_0"),
            collect_ordered_column(embedding_df, "component_1"),
        ]
    )


def test_ab_params_match_published_constants():
    assert fit_ab_params(0.1) == pytest.approx((1.577, 0.895), abs=1e-3)


def test_patches_from_truncated_neighbor_lists_form_symmetric_graph(spark):
    points = np.random.default_rng(0).normal(size=(200, 3))
    layout_input = LayoutInput.of(to_frame(spark, points), 30).materialize()
    patches = layout_input.patches(6, lambda distances, _: distances, np.add)

    def sum_edge_weights(patch):
        return {
            **patch.points,
            "total": np.add.reduceat(
                patch.strengths, np.cumsum(patch.degrees) - patch.degrees
            ),
        }

    neighbor_indices, neighbor_distances = nearest(points, points, 6)
    expected = neighbor_distances.sum(axis=1) + np.bincount(
        neighbor_indices.ravel(), neighbor_distances.ravel()
    )
    assert patches.count > 3
    np.testing.assert_allclose(
        collect_ordered_column(
            patches.to_rows(sum_edge_weights, "row_id bigint, total double"), "total"
        ),
        expected,
        rtol=1e-5,
    )


def test_embedding_is_equal_for_duplicates_and_independent_of_partitioning(spark):
    points = make_edge_case_points()
    estimator = Umap(n_neighbors=1000, n_components=6, exchanges=2)
    embedding = compute_embedding(estimator, to_frame(spark, points))
    assert embedding.shape == (len(points), 6) and np.isfinite(embedding).all()
    assert len(np.unique(np.hstack([points, embedding]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    np.testing.assert_array_equal(
        embedding, compute_embedding(estimator, to_frame(spark, points).repartition(7))
    )
