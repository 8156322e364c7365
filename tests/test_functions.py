import math
import sys

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tablewright.functions.text import words
from tablewright.functions.values import round_half_even, threshold_label, truncate
from tablewright.functions.vectors import all_finite, distance, get_minkowski_order


def evaluate(spark, expression, values, data_type):
    return [
        row[0]
        for row in spark.createDataFrame(
            [(value,) for value in values], f"x {data_type}"
        )
        .select(expression)
        .collect()
    ]


def test_words_matches_python_str_split(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ] + list("​᠎﻿-")
    texts = [
        "",
        " ",
        *(f"{character}a{character}{character}B" for character in characters),
    ]
    assert evaluate(spark, words("x"), [*texts, None], "string") == [
        *(text.split() for text in texts),
        None,
    ]


def test_rounding_and_truncation_to_integers(spark):
    values = [0.5, 1.5, -2.5, -0.9, 3e9, 1e30, math.nan, math.inf, None]
    assert evaluate(spark, round_half_even("x"), values, "double") == [
        0,
        2,
        -2,
        -1,
        *[None] * 5,
    ]
    assert evaluate(spark, truncate("x"), values, "double") == [
        0,
        1,
        -2,
        0,
        3_000_000_000,
        *[None] * 4,
    ]


def test_threshold_label_returns_null_for_missing_values(spark):
    label = threshold_label("x", 65, "young", "old")
    assert evaluate(spark, label, [64.9, 65.0, math.inf, math.nan, None], "double") == [
        "young",
        "old",
        "old",
        None,
        None,
    ]


def test_all_finite(spark):
    vectors = [
        [1.0, -2.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf],
        None,
    ]
    assert evaluate(spark, all_finite("x"), vectors, "array<float>") == [
        True,
        *[False] * 5,
    ]


@pytest.mark.parametrize(
    "metric, expected",
    [("manhattan", 7), ("euclidean", 5), ("chebyshev", 4), (3, 91 ** (1 / 3))],
)
def test_distances(spark, metric, expected):
    actual = evaluate(
        spark,
        distance("x", lit([1.0, 1.0]), metric),
        [[4.0, -3.0], [4.0, None]],
        "array<double>",
    )
    assert actual == [pytest.approx(expected), None]


def test_distance_rejects_unequal_lengths_and_unknown_metrics(spark):
    with pytest.raises(SparkRuntimeException, match="differ in length"):
        evaluate(spark, distance("x", lit([1.0])), [[1.0, 2.0]], "array<double>")
    for metric in ("cosine", 0.5):
        with pytest.raises(ValueError, match="metric"):
            get_minkowski_order(metric)
