"""Tests that blocks per task stay bounded, even though exact high-dimensional searches read most blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.neighbors import index as index_module
from tablewright.neighbors.index import PointIndex
from tablewright.neighbors.nearest import find_neighbor_lists, with_core_distances
from tablewright.neighbors.spanning_tree import spanning_tree
from tests import points as brute
from tests.points import collect_ordered_column, make_row_ids, to_frame

BAND = 6
# Round to a coarse grid to produce many distance ties.
POINTS = np.random.default_rng(0).normal(size=(600, 24)).round()


@pytest.fixture
def received(monkeypatch):
    """Record the maximum number of blocks sent to a single task by each ``_deliver`` call."""
    max_block_counts = []
    original_deliver = PointIndex._deliver

    def deliver_spy(index, requests, tasks):
        replicas_df = original_deliver(index, requests, tasks)
        max_block_counts.append(
            replicas_df.groupBy("task").count().agg(F.max("count")).first()[0] or 0
        )
        return replicas_df

    monkeypatch.setattr(index_module, "parallelism", lambda _: 2)
    monkeypatch.setattr(PointIndex, "_deliver", deliver_spy)
    return max_block_counts


def test_spanning_tree_is_unchanged_with_one_band_per_task(
    spark, monkeypatch, received
):
    index = PointIndex.build(to_frame(spark, POINTS), block_rows=40)
    expected = sorted(spanning_tree(index, rounded=True).collect())
    assert received.pop() > 3 * BAND and len(expected) == len(POINTS) - 1
    monkeypatch.setattr(index_module, "BAND_BLOCKS", BAND, raising=False)
    assert sorted(spanning_tree(index, rounded=True).collect()) == expected
    assert max(received) <= BAND


@pytest.mark.parametrize(
    "cells, others",
    [(1_000, None), (3, POINTS[:200] * 2)],
    ids=["own rows", "other rows"],
)
def test_nearest_neighbors_are_exact_with_one_band_per_task(
    spark, monkeypatch, received, cells, others
):
    monkeypatch.setattr(index_module, "BAND_BLOCKS", BAND, raising=False)
    monkeypatch.setattr(index_module, "MAX_CELLS", cells)
    index = PointIndex.build(to_frame(spark, POINTS), block_rows=40)
    neighbors_df = find_neighbor_lists(
        index, None if others is None else to_frame(spark, others), 17
    )
    expected, _ = brute.nearest(POINTS if others is None else others, POINTS, 17)
    np.testing.assert_array_equal(
        collect_ordered_column(neighbors_df, "neighbor_row_id"),
        make_row_ids(len(POINTS))[expected],
    )
    assert max(received) <= BAND


def test_core_distances_are_exact_with_one_band_per_task(spark, monkeypatch, received):
    monkeypatch.setattr(index_module, "BAND_BLOCKS", BAND, raising=False)
    index = with_core_distances(
        PointIndex.build(to_frame(spark, POINTS, weight=np.ones(600)), block_rows=40),
        5,
        2,
        5,
    )
    core_distances = collect_ordered_column(
        index.blocks.to_rows(lambda block: block, "row_id bigint, core double"), "core"
    )
    expected = brute.nearest(POINTS, POINTS, 5)[1][:, -1]
    np.testing.assert_array_equal(
        core_distances, np.where(expected <= 5, expected, np.inf)
    )
    assert max(received) <= BAND
