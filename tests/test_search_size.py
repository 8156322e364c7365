"""Search objects are persisted and shuffled, so each should serialize only one copy of its points."""

import pickle

import numpy as np

from tablewright.blocks import Block
from tablewright.neighbors import nearest, radius, spanning_tree
from tablewright.neighbors.cells import CellDirectory
from tablewright.neighbors.distances import PointCloud
from tests.points import make_row_ids

# Readings and embeddings are float32 values upcast to float64.
POINTS = (
    np.random.default_rng(0)
    .normal(size=(600, 20))
    .astype(np.float32)
    .astype(np.float64)
)
BLOCK = Block(
    {"row_id": make_row_ids(600), "features": POINTS, "weight": np.ones(600, np.int64)}
)
DIRECTORY = CellDirectory(
    POINTS.min(axis=0)[None],
    POINTS.max(axis=0)[None],
    np.array([600]),
    np.array([0, 1]),
)


def check_serialized_size(search, block=BLOCK):
    pickled = pickle.dumps(search)
    results = [
        [*s.meet(block, PointCloud(block["features"])), *s.finish()]
        for s in (search, pickle.loads(pickled))
    ]
    np.testing.assert_equal(*results)
    assert results[0] and len(pickled) < 5 * POINTS.size


def test_nearest_neighbor_search_serializes_points_once():
    check_serialized_size(
        nearest.NearestSearch(BLOCK, BLOCK, DIRECTORY, k=2, order=2, carry=["row_id"])
    )


def test_core_distance_search_serializes_points_once():
    check_serialized_size(
        nearest._CoreSearch(BLOCK, DIRECTORY, k=5, order=2, limit=np.inf, floor=0.0)
    )


def test_spanning_tree_search_serializes_points_once():
    weights = spanning_tree._MutualReachability(
        order=2, alpha=1.0, limit=np.inf, rounded=False
    )
    chained = weights.chain_block(
        BLOCK.with_columns(core=np.zeros(600), cell=np.zeros(600, np.int32))
    )
    check_serialized_size(
        spanning_tree._TreeSearch(chained, DIRECTORY, chained.take(slice(1)), weights),
        chained,
    )


def test_radius_searches_serialize_points_once():
    check_serialized_size(
        radius._NeighborCountSearch(BLOCK, DIRECTORY, k=50, radius=4.5, order=2)
    )
    check_serialized_size(radius._PairSearch(BLOCK, DIRECTORY, radius=4.5, order=2))
