from dataclasses import replace

import numpy as np
import pytest
from tablewright.models.knn import KnnRegressor
from tablewright.models.mlp import Mlp
from tablewright.models.svr import Svr
from tablewright.settings import ConvergenceWarning
from tests import exact_models as exact
from tests.points import collect_ordered_column, nearest, to_frame


def make_nonlinear_regression(n_samples, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.uniform(-1, 1, (n_samples, 3)).round(1)
    points[::9], points[:, 2] = points[0], 0.5
    return points, 5 + 3 * np.sin(3 * points[:, 0]) + 4 * points[:, 0] * points[
        :, 1
    ] + rng.normal(0, 0.3, n_samples)


def make_checkerboard_classification(n_samples, seed=0):
    """Generate imbalanced, linearly inseparable classes with low-cardinality features so binning is lossless."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 8, (n_samples, 4)).astype(float)
    labels = np.where(
        (points[:, 0] > 2) ^ (points[:, 1] > 4), 7, np.where(points[:, 2] > 6, 3, -1)
    )
    points[:, 3] = 10
    return points, np.where(rng.random(n_samples) < 0.1, 3, labels).astype(np.int32)


def rms(errors):
    return np.sqrt(np.mean(errors**2))


@pytest.mark.parametrize(
    "settings",
    [
        KnnRegressor(5, "uniform", 1),
        KnnRegressor(17, "distance"),
        KnnRegressor(500, "distance"),
    ],
)
def test_knn_matches_brute_force_and_skips_invalid_rows(spark, settings):
    (points, labels), queries = make_nonlinear_regression(300), np.vstack(
        [
            make_nonlinear_regression(40, seed=1)[0],
            make_nonlinear_regression(300)[0][:3],
            [np.nan, 0, 0],
        ]
    )
    predictions = collect_ordered_column(
        settings.fit(to_frame(spark, points, label=labels)).transform(
            to_frame(spark, queries)
        ),
        "prediction",
    )
    assert predictions[-1] is None
    for prediction, neighbor_indices, distances in zip(
        predictions, *nearest(queries[:-1], points, settings.k, settings.p)
    ):
        weights = (
            None
            if settings.weights == "uniform"
            else distances == 0 if distances[0] == 0 else 1 / distances
        )
        assert prediction == pytest.approx(
            np.average(labels[neighbor_indices], weights=weights)
        )


def test_svr_adds_landmarks_until_kernel_residuals_are_within_tolerance(spark):
    points = np.random.default_rng(0).uniform(-3, 3, (900, 3))
    train_df = to_frame(spark, points, label=np.sin(points).sum(axis=1))
    estimator = Svr("rbf", gamma=0.5)
    model = estimator.fit(train_df)
    landmarks = model.features.landmarks
    cross_kernel, landmark_kernel = (
        exact.kernel_matrix("rbf", landmarks, other, 0.5, 0, 0)
        for other in (points, landmarks)
    )
    assert len(landmarks) > 300
    assert (
        1
        - (cross_kernel * np.linalg.lstsq(landmark_kernel, cross_kernel)[0]).sum(axis=0)
    ).max() <= 0.05 / 900**0.5
    assert (
        np.abs(
            estimator.refit(model, train_df).predict(points) - model.predict(points)
        ).mean()
        < 0.01
    )


@pytest.mark.parametrize(
    "learner, limit",
    [
        (Svr(max_landmarks=3, tol=0.1), "max_landmarks"),
        (Svr(max_iter=1), "max_iter"),
        (Mlp(max_epochs=2), "max_epochs"),
    ],
)
def test_fit_emits_convergence_warning_when_limit_is_reached(spark, learner, limit):
    points, labels = make_nonlinear_regression(200)
    with pytest.warns(ConvergenceWarning, match=limit):
        learner.fit(to_frame(spark, points, label=labels))


@pytest.mark.filterwarnings("ignore::tablewright.settings.ConvergenceWarning")
@pytest.mark.parametrize("activation", ["tanh", "relu", "logistic"])
def test_mlp_outperforms_least_squares_on_holdout_set(spark, activation):
    (points, labels), (queries, true_labels) = make_nonlinear_regression(
        1500
    ), make_nonlinear_regression(300, seed=1)
    estimator = Mlp(
        (24, 24), activation, batch_size=128, learning_rate=0.02, max_epochs=150
    )
    predictions = collect_ordered_column(
        estimator.fit(to_frame(spark, points, label=labels)).transform(
            to_frame(spark, queries)
        ),
        "prediction",
    )
    assert rms(predictions - true_labels) < 0.4 * rms(
        exact.least_squares(points, labels, queries) - true_labels
    )
    assert len(set(predictions[::9])) == 1
