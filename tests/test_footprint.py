"""Tests for the shuffle, storage and memory footprint of jobs."""

import pickle

import numpy as np
import pytest

from tablewright.blocks import Block
from tablewright.neighbors import index as index_module
from tablewright.neighbors import probing, silhouette
from tablewright.neighbors.index import PointIndex
from tests import points as brute
from tests.points import make_blobs, collect_ordered_column, make_row_ids, to_frame
from tests.traffic import measured


def test_block_serialization_downcasts_losslessly():
    float64_values = np.random.default_rng(0).normal(size=(500, 4))
    downcastable_block = Block(
        {
            "row_id": make_row_ids(500),
            "features": float64_values.astype(np.float32).astype(np.float64),
        },
        7,
    )
    int64_limits = np.resize([-(2**63), 2**63 - 1], 500)
    block = downcastable_block.with_columns(
        exact=float64_values,
        huge=float64_values * 1e300,
        extremes=int64_limits,
        negative=np.arange(-400, 100),
    )
    deserialized = pickle.loads(pickle.dumps(block))
    assert deserialized.number == 7
    for name, values in block.items():
        np.testing.assert_array_equal(deserialized[name], values, strict=True)
    assert len(pickle.dumps(downcastable_block)) < 0.5 * sum(
        values.nbytes for values in downcastable_block.values()
    )


def test_silhouette_scores_do_not_shuffle_full_table_per_partition(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "LANE_ROWS", 50)
    points, true_labels = make_blobs([500, 300, 200], width=40, spread=20)
    with measured(spark) as metrics:
        scores = collect_ordered_column(
            silhouette.silhouette_scores(to_frame(spark, points, label=true_labels)),
            "score",
        )
    np.testing.assert_allclose(
        scores, brute.silhouettes(points, true_labels), atol=1e-9
    )
    assert points.nbytes < metrics.shuffled < 10 * points.nbytes


@pytest.mark.parametrize("cells", [2, 1_000])
def test_map_nearest_does_not_shuffle_long_neighbor_lists(spark, monkeypatch, cells):
    monkeypatch.setattr(index_module, "MAX_CELLS", cells)
    points = np.random.default_rng(0).normal(size=(2_000, 5))
    k = 200
    index = PointIndex.build(to_frame(spark, points))
    schema = "row_id bigint, neighbor_row_id array<bigint>"
    with measured(spark) as metrics:
        neighbor_ids = collect_ordered_column(
            probing.map_nearest(index, k, ["row_id"], lambda block: [block], schema),
            "neighbor_row_id",
        )
    np.testing.assert_array_equal(
        np.sort(neighbor_ids),
        np.sort(make_row_ids(2_000)[brute.nearest(points, points, k)[0]]),
    )
    assert metrics.shuffled < neighbor_ids.nbytes / 2
