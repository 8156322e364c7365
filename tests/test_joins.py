from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tablewright.operators.joins import (
    skew_safe_lookup_join,
    lookup_join,
    ordered_pairs,
    cross_join_values,
    salted_join,
)
from tests.compare import assert_same_rows

LEFT_KEYS = (
    ["hot"] * 60
    + ["left-heavy"] * 90
    + ["right-heavy", "unmatched"]
    + ["alone"] * 70
    + [None] * 80
)
RIGHT_KEYS = ["hot"] * 50 + ["left-heavy"] + ["right-heavy"] * 120 + [None] * 3


@pytest.mark.parametrize(
    "how, null_safe", [("inner", False), ("left", False), ("inner", True)]
)
def test_salted_join_matches_unsalted_join(spark, how, null_safe):
    left_df = spark.createDataFrame(
        [(key, i % 7) for i, key in enumerate(LEFT_KEYS)], "a string, x int"
    )
    right_df = spark.createDataFrame(
        [(key, i % 2) for i, key in enumerate(RIGHT_KEYS)], "b string, y int"
    )
    expected_df = left_df.join(
        right_df,
        left_df.a.eqNullSafe(right_df.b) if null_safe else left_df.a == right_df.b,
        how,
    )
    joined_df = salted_join(
        left_df, right_df, "a", "b", how, null_safe=null_safe, tile_pairs=4
    )
    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_ordered_pairs_distributes_skewed_group_across_partitions(spark):
    members_df = spark.range(600).selectExpr(
        "id", "1 AS trip", "string(id % 200) AS name"
    )
    pairs_df = ordered_pairs(members_df, "trip", "name", tile_pairs=2000)
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * 199 // 2 * 9
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_join_uses_latest_value_even_if_null(spark):
    lookup_df = spark.createDataFrame(
        [
            (1, 1, "old"),
            (5, 1, "new"),
            (2, 2, "old"),
            (3, 2, None),
            (4, None, "keyless"),
        ],
        "row_id int, key int, value string",
    )
    df = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "key int")
    expected = [(1, "new"), (1, "new"), (2, None), (3, None), (None, None)]
    assert_same_rows(lookup_join(df, lookup_df, "key", "value").collect(), expected)


@pytest.mark.parametrize("values, max_inline", [(0, 5), (3, 5), (8, 5)])
def test_cross_join_values_with_short_long_and_empty_lists(spark, values, max_inline):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "name string")
    expected = [
        (name, value) for name in ("a", "a", None) for value in range(values) or [None]
    ]
    assert_same_rows(
        cross_join_values(df, spark.range(values), max_inline=max_inline).collect(),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_lookup_join_splits_hot_key_across_partitions(
    spark, many_partitions, how
):
    df = spark.range(0, 9000, numPartitions=12).selectExpr(
        "id", "nullif(if(id % 3 = 0, id % 30, 1), 3) AS key"
    )
    lookup_df = spark.range(20).selectExpr("id AS key", "-id AS value").hint("merge")
    joined_df = skew_safe_lookup_join(
        df, lookup_df, "key", df.groupBy("key").count(), how, slice_rows=500
    )
    actual = joined_df.select("*", spark_partition_id().alias("task")).collect()
    assert_same_rows(
        [row[:-1] for row in actual], df.join(lookup_df, "key", how).collect()
    )
    assert len({row.task for row in actual if row.key == 1}) > 3
