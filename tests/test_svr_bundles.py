"""No step of SVR training should cost O(rows * landmarks^2) on a large table."""

from dataclasses import replace

import numpy as np

from tablewright import blocks
from tablewright.blocks import repartition_evenly
from tablewright.models import svr
from tablewright.models.svr import Svr

RANDOM = np.random.default_rng(0)
POINTS = RANDOM.uniform(-1, 1, (20_001, 2))
FOLDS = np.arange(20_001) % 3
LABELS = (
    5
    + 3 * np.sin(3 * POINTS[:, 0])
    + 4 * POINTS.prod(axis=1)
    + RANDOM.exponential(1.5, len(POINTS))
)
SETTINGS = Svr("poly", epsilon=0.3, gamma=0.5, coef0=0.8, degree=5)


def test_only_candidate_rows_are_evaluated_against_all_landmarks(monkeypatch):
    landmarks = svr._Landmarks.none(Svr(gamma=30)._kernel, 1e-3, 2).extended(
        POINTS[:2_000]
    )
    landmarks = replace(landmarks, tolerance=0.01)
    original = svr._Landmarks.shortfall
    calls = []
    points = np.vstack([POINTS, [[2, 2]]])
    above_tolerance = points[landmarks.shortfall(points) > 0]
    monkeypatch.setattr(
        svr._Landmarks,
        "shortfall",
        lambda self, batch: calls.append(batch) or original(self, batch),
    )
    assert [2, 2] in landmarks.wanted_among(points).tolist()
    assert len(calls[0]) < len(points) / 4 and set(map(tuple, above_tolerance)) <= set(
        map(tuple, calls[0])
    )


def test_partition_count_is_multiple_of_parallelism_for_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "parallelism", lambda _: 12)
    assert (
        repartition_evenly(
            spark.range(220).selectExpr("int(id) AS block"), "block", 220
        ).rdd.getNumPartitions()
        == 24
    )
