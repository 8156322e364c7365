import math

import numpy as np
import pytest

from tablewright.clustering import density
from tablewright.neighbors import distances, nearest
from tablewright.neighbors import index as index_module
from tablewright.neighbors.distances import PointCloud
from tablewright.neighbors.index import PointIndex
from tablewright.neighbors.radius import with_core_flags
from tests.points import collect_ordered_column, to_frame


@pytest.mark.parametrize("order", [1, 2, 5, math.inf])
def test_core_flags_match_brute_force(spark, order):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 2, (600, 3)).round()
    weights = rng.integers(1, 4, 600)
    index = with_core_flags(
        PointIndex.build(to_frame(spark, points, weight=weights)), 90, order, 2.0
    )
    core_flags = collect_ordered_column(
        index.blocks.to_rows(lambda block: block, "row_id bigint, core double"), "core"
    )
    is_core = (
        np.linalg.norm(points[:, None] - points, order, axis=2) <= 2
    ) @ weights >= 90
    assert 0.1 < is_core.mean() < 0.95
    np.testing.assert_array_equal(core_flags, np.where(is_core, 0, np.inf))


def test_dense_neighborhoods_skip_pairwise_distance_computation(monkeypatch):
    points = np.random.default_rng(0).random((1_000, 4))
    pair_counts = []
    original_paired = distances.paired
    monkeypatch.setattr(
        distances,
        "paired",
        lambda *args: pair_counts.append(len(args[2])) or original_paired(*args),
    )
    total_weights = PointCloud(points).weight_within(
        points, 1.0, 5, np.ones(1_000), np.full(1_000, 200)
    )
    np.testing.assert_array_equal(total_weights, 200)
    assert sum(pair_counts) == 0


@pytest.mark.parametrize("order, cells", [(1, 3), (5, 1_000)])
def test_single_radius_dbscan_matches_multi_radius_without_building_spanning_tree(
    spark, monkeypatch, order, cells
):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 60)
    monkeypatch.setattr(index_module, "MAX_CELLS", cells)
    rng = np.random.default_rng(0)
    df = to_frame(
        spark,
        np.vstack([rng.normal(size=(900, 2)), rng.uniform(-15, 15, (900, 2))]).round(1),
    )
    expected = (
        density.run_multi_radius_dbscan(df, [1.0, 0.5], 4, order)
        .filter("layer = 0")
        .collect()
    )
    monkeypatch.delattr(density, "spanning_tree")
    assert sorted(
        density.run_multi_radius_dbscan(df, [1.0], 4, order).collect()
    ) == sorted(expected)
    assert len({row.cluster for row in expected}) > 20
