from dataclasses import replace

import numpy as np
import pytest
from tablewright.tuning.spaces import (
    Choice,
    FloatRange,
    IntRange,
    grid_candidates,
    random_candidates,
)
from tests.points import nearest, to_frame

SPACE = {"x": FloatRange(-2, 2), "n": IntRange(1, 50), "kind": Choice(("a", "b", None))}


def quadratic_objective(params):
    return (params["x"] - 0.7) ** 2 + (params["n"] / 10 - 1) ** 2 + (
        params["kind"] != "b"
    ), {"n": params["n"]}


def test_random_candidates_are_unique():
    grid = {"a": [1, 2, 3], "b": ["x", "y"]}
    assert sorted(map(str, random_candidates(grid, 100))) == sorted(
        map(str, grid_candidates(grid))
    )
    assert len(random_candidates({name: range(1000) for name in "abcde"}, 7)) == 7


@pytest.fixture(scope="module")
def parabola(spark):
    points = np.random.default_rng(0).uniform(-2, 2, (150, 1))
    labels = points[:, 0] ** 2
    fold_ids = np.arange(150, dtype=np.int32) % 2
    return (
        points,
        labels,
        fold_ids,
        to_frame(spark, points, label=labels, fold=fold_ids),
    )
