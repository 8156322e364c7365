import pickle

import numpy as np

from tablewright.blocks import Block
from tablewright.neighbors import index as index_module
from tablewright.neighbors import nearest
from tablewright.neighbors.index import PointIndex
from tests import points as brute
from tests.points import collect_ordered_column, make_row_ids, to_frame
from tests.traffic import measured


def test_query_groups_requesting_all_blocks_share_replicas(spark, monkeypatch):
    monkeypatch.setattr(index_module, "parallelism", lambda _: 2)
    monkeypatch.setattr(nearest, "TEAM_BLOCKS", 1)
    points = np.random.default_rng(0).normal(size=(1_000, 24))
    index = PointIndex.build(to_frame(spark, points), block_rows=20)
    with measured(spark) as metrics:
        neighbor_ids = collect_ordered_column(
            nearest.find_neighbor_lists(index, None, 3), "neighbor_row_id"
        )
    np.testing.assert_array_equal(
        neighbor_ids, make_row_ids(1_000)[brute.nearest(points, points, 3)[0]]
    )
    assert index.blocks.count > 50 and metrics.shuffled < 15 * points.nbytes


def test_blocks_are_delivered_compressed(spark):
    points = np.random.default_rng(0).normal(200, 2, (4_000, 24)).astype(np.float32)
    index = PointIndex.build(to_frame(spark, points))
    requests_df = spark.range(index.blocks.count).selectExpr(
        "0 AS task", "0 AS team", "int(id) AS block"
    )
    payloads = [row.data for row in index._deliver(requests_df, 1).collect()]
    merged_block = Block.concat([pickle.loads(payload) for payload in payloads])
    np.testing.assert_array_equal(
        merged_block["features"][np.argsort(merged_block["row_id"])], points
    )
    assert sum(map(len, payloads)) < 0.75 * points.nbytes
