from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import GroupedData

from tablewright.graph.components import connected_components
from tablewright.graph.spanning_forest import spanning_forest
from tests.compare import assert_same_rows
from tests.points import kruskal


@pytest.mark.parametrize("finish_edges", [5, 100_000])
def test_connected_components_of_path_star_and_self_loop(spark, finish_edges):
    path_edges = [(node, node + 1) for node in range(100, 700)]
    star_edges = [(2**40, node) for node in range(1000, 1300)]
    edges_df = spark.createDataFrame(
        [*path_edges, *star_edges, *star_edges[:9], (-5, -5)], "src bigint, dst bigint"
    ).repartition(8)
    expected = (
        {-5: -5, 2**40: 1000}
        | dict.fromkeys(range(100, 701), 100)
        | dict.fromkeys(range(1000, 1300), 1000)
    )
    assert sorted(connected_components(edges_df, finish_edges).collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("finish_edges", [0, 100])
def test_connected_components_are_computed_per_layer(spark, finish_edges):
    edges_df = spark.createDataFrame(
        [(0, 1, 2), (0, 2, 3), (1, 2, 3)], "layer int, src bigint, dst bigint"
    )
    expected = [(0, 1, 1), (0, 2, 1), (0, 3, 1), (1, 2, 2), (1, 3, 2)]
    assert sorted(connected_components(edges_df, finish_edges).collect()) == expected


@pytest.mark.parametrize("finish_edges", [150, 100_000])
def test_spanning_forest_breaks_ties_by_node(spark, finish_edges):
    rng = np.random.default_rng(0)
    weights = np.where(
        rng.random((140, 140)) < 0.06, rng.integers(0, 4, (140, 140)), np.inf
    )
    weights[:70, 70:] = np.inf
    edges = [
        (int(a), int(b), float(weights[a, b]))
        for a, b in zip(*np.nonzero(np.triu(weights < np.inf, 1)))
    ]
    forest_df = spanning_forest(
        spark.createDataFrame(edges, "src bigint, dst bigint, weight double"),
        finish_edges,
    )
    assert_same_rows(forest_df.collect(), kruskal(weights))


def test_edges_are_reduced_per_partition_before_final_task(spark, monkeypatch):
    original_apply = GroupedData.applyInArrow
    input_row_counts = []

    def spy_apply_in_arrow(grouped_data, *args):
        input_row_counts.append(
            sum(row["count"] for row in grouped_data.count().collect())
        )
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    clique_rdd = spark.sparkContext.parallelize(
        [(a, b, float(b - a)) for a, b in combinations(range(60), 2)], 4
    )
    edges_df = spark.createDataFrame(
        clique_rdd, "src bigint, dst bigint, weight double"
    )
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(60)
    ]
    assert sorted(spanning_forest(edges_df).collect()) == [
        (node, node + 1, 1.0) for node in range(59)
    ]
    assert [row_count < 4 * 60 for row_count in input_row_counts] == [True, True]
