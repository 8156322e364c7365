import tracemalloc

import numpy as np

from tablewright.blocks import Block
from tablewright.neighbors import probing
from tablewright.neighbors.cells import CellDirectory
from tablewright.neighbors.distances import PointCloud


def test_manhattan_search_does_not_materialize_all_candidate_pairs():
    points = np.random.default_rng(0).random((1_500, 10))
    tracemalloc.start()
    try:
        rows, columns, _ = PointCloud(points).within(
            points, np.full(len(points), 1.6), 1
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    within_radius = np.array(
        [np.abs(points - point).sum(axis=1) <= 1.6 for point in points]
    )
    np.testing.assert_array_equal((rows, columns), np.nonzero(within_radius))
    assert peak_bytes < 8 * within_radius.size


def test_large_k_search_does_not_store_payload_columns_per_candidate():
    points = np.random.default_rng(0).normal(size=(6, 1_000, 8))
    k = 300
    ids = np.arange(6_000).reshape(6, -1)
    weights = np.ones(1_000, np.int64)
    blocks = [
        Block({"row_id": ids[n], "features": points[n], "weight": weights}, n)
        for n in range(6)
    ]
    directory = CellDirectory(
        points.min(axis=1), points.max(axis=1), np.full(6, 1_000), np.arange(7)
    )
    settings = {
        "k": k,
        "carry": ["row_id", "weight"],
        "work": lambda block: [block],
        "probes": 6,
        "precise": False,
    }
    search = probing._ProbeSearch(blocks[0], blocks[0], directory, **settings)
    tracemalloc.start()
    try:
        for block in blocks:
            search.meet(block, PointCloud(block["features"]))
        (neighbors,) = search.finish()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    for point, neighbor_ids in zip(points[0, :50], neighbors["neighbor_row_id"]):
        assert set(neighbor_ids) == set(
            np.linalg.norm(points - point, axis=2).argsort(axis=None)[:k]
        )
    assert peak_bytes < 150 * neighbors["neighbor_row_id"].size
