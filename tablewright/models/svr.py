"""Support vector regression, solved in the primal on Nystrom features (Williams and Seeger 2001).

The dual problem requires the full kernel matrix. Instead, the executors select landmark rows until the kernel
approximation error is within tolerance for every row. The weights are then fitted on all rows by iteratively reweighted
least squares (IRLS), one pass per step. The sigmoid kernel is not positive definite; only its positive part is used.

An IRLS step costs O(rows * landmarks^2). When that is expensive, each is followed by L-BFGS steps (Nocedal 1980) that
reuse its Hessian and cost O(rows * landmarks). They minimise the same loss over all rows, but only IRLS steps determine
convergence. For large tables, the Hessian is sketched from randomly signed sums of rows (Pilanci and Wainwright 2016),
which reduces the IRLS step to O(rows * landmarks) too. The Hessian only affects the search direction: the loss and
gradient are exact, so the optimum is unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import Block, BlockTable, add
from tablewright.linear import solve_lower, solve_positive
from tablewright.models.base import BatchLearner, Fit, RowModel, training_blocks
from tablewright.neighbors.distances import (
    PointCloud,
    chunk_slices,
    lengths,
    pairwise_distances,
    fast_power,
)
from tablewright.settings import (
    require_between,
    require_choice,
    require_positive,
    warn_unconverged,
)

KERNELS = ("linear", "poly", "rbf", "sigmoid")
# Maximum landmark candidates per block and pass, drawn from rows whose approximation error exceeds the tolerance.
LANDMARK_CANDIDATES = 2_048
CHUNK_ROWS = 1_024
# Rows are evaluated against this many landmarks at a time, until their approximation error is within tolerance.
LANDMARK_PANEL = 96
# Relative error in a kernel value that is attributed to floating-point rounding and ignored.
ROUNDING_TOLERANCE = 1e-10
# Smoothing width around the hinge points of the loss, as a multiple of tol.
SMOOTHING = 10
# Any step multiplier below 2 still reduces the loss, and larger values converge faster.
OVER_RELAXATION = 1.8
# Up to this value of rows * features^2, recomputing the Hessian is cheaper than the extra L-BFGS passes.
HESSIAN_COST_THRESHOLD = 4e9
# Step multipliers that the line search evaluates in a single pass.
STEP_LENGTHS = np.array([0, 0.05, 0.2, 0.5, 1, 2.5])
# Recompute the Hessian once an L-BFGS step changes the predictions by less than this fraction of tol.
STALL_RATIO = 0.5
# Minimum number of rows in the Hessian sketch, per feature and in total.
SKETCH_ROWS_PER_FEATURE = 64
MIN_SKETCH_ROWS = 16_384
# Sketching saves no work with fewer rows per bucket than this.
MIN_BUCKET_SIZE = 8


class _Kernel(NamedTuple):
    name: str
    gamma: float
    coef0: float
    degree: int
    max_landmarks: int

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.name == "rbf":
            return np.exp(-self.gamma * pairwise_distances(left, right)[0] ** 2)
        return self._of_products(left @ right.T)

    def _of_products(self, products: np.ndarray) -> np.ndarray:
        if self.name == "linear":
            return products
        products = products * float(self.gamma)
        products += self.coef0
        return (
            fast_power(products, self.degree)
            if self.name == "poly"
            else np.tanh(products, out=products)
        )

    def fill(
        self, out: np.ndarray, points: np.ndarray, landmarks: PointCloud
    ) -> np.ndarray:
        """Write the kernel matrix between points and landmarks to ``out``, avoiding large temporary arrays."""
        if self.name == "linear":
            return np.matmul(points, landmarks.points.T, out=out)
        if self.name == "rbf":
            left, right, _ = landmarks.factors(points)
            left *= -self.gamma
        else:
            left = np.column_stack(
                [points * self.gamma, np.full(len(points), self.coef0)]
            )
            right = np.vstack([landmarks.by_column.T, np.ones(len(landmarks.points))])
        for chunk in chunk_slices(*out.shape):
            values = np.matmul(left[chunk], right, out=out[chunk])
            if self.name == "rbf":
                np.exp(values.clip(-np.inf, 0, out=values), out=values)
            elif self.name == "poly":
                values *= fast_power(values, self.degree - 1)
            else:
                np.tanh(values, out=values)
        return out

    def diagonal(self, points: np.ndarray) -> np.ndarray:
        return (
            np.ones(len(points))
            if self.name == "rbf"
            else self._of_products(lengths(points, 2) ** 2)
        )


@dataclass(frozen=True)
class _Landmarks:
    """Landmark points and the whitening matrix that maps their kernel values to orthonormal coordinates."""

    kernel: _Kernel
    tolerance: float
    points: np.ndarray
    whitening: np.ndarray

    @classmethod
    def none(cls, kernel: _Kernel, tolerance: float, n_features: int) -> _Landmarks:
        definite_kernel = (
            kernel._replace(name="rbf") if kernel.name == "sigmoid" else kernel
        )
        return cls(
            definite_kernel, tolerance, np.empty((0, n_features)), np.empty((0, 0))
        )

    def coordinates(self, points: np.ndarray) -> np.ndarray:
        return (
            self.kernel(points, self.points) @ self.whitening
            if len(self.points)
            else np.empty((len(points), 0))
        )

    def shortfall(self, points: np.ndarray) -> np.ndarray:
        """Return the amount by which each point's kernel approximation error exceeds the tolerance."""
        chunks = chunk_slices(len(points), 1, CHUNK_ROWS)
        approx_diag = np.concatenate(
            [
                [],
                *(lengths(self.coordinates(points[chunk]), 2) ** 2 for chunk in chunks),
            ]
        )
        return (
            self.kernel.diagonal(points) * (1 - ROUNDING_TOLERANCE)
            - approx_diag
            - self.tolerance
        )

    def in_doubt(self, points: np.ndarray) -> np.ndarray:
        """Return the points whose approximation error may exceed the tolerance.

        Coordinates do not depend on later landmarks, so most points can be pruned early.
        """
        excess_error, values = self.kernel.diagonal(points) - self.tolerance, np.empty(
            (len(points), 0)
        )
        for end in range(LANDMARK_PANEL, len(self.points), LANDMARK_PANEL):
            if len(points) == 0:
                break
            panel = slice(end - LANDMARK_PANEL, end)
            buffer = np.empty((len(points), LANDMARK_PANEL))
            values = np.hstack(
                [
                    values,
                    self.kernel.fill(buffer, points, PointCloud(self.points[panel])),
                ]
            )
            excess_error -= lengths(values @ self.whitening[:end, panel], 2) ** 2
            points, values, excess_error = (
                array[excess_error > 0] for array in (points, values, excess_error)
            )
        return points

    def extended(self, candidates: np.ndarray) -> _Landmarks:
        """Extend the landmarks by pivoted Cholesky, greedily selecting the candidate with the largest error."""
        n_existing = len(self.points)
        excess_error = self.shortfall(candidates)
        pivots = []
        factors = np.empty(
            (
                min(self.kernel.max_landmarks, n_existing + len(candidates)),
                len(candidates),
            )
        )
        factors[:n_existing] = self.coordinates(candidates).T
        while (rank := n_existing + len(pivots)) < len(factors) and excess_error[
            pivot := int(excess_error.argmax())
        ] > 0:
            column = (
                self.kernel(candidates[[pivot]], candidates)[0]
                - factors[:rank, pivot] @ factors[:rank]
            )
            factors[rank] = column / math.sqrt(column[pivot])
            excess_error -= factors[rank] ** 2
            pivots.append(pivot)
        cross = factors[:n_existing, pivots]
        inv = solve_lower(factors[n_existing:rank, pivots].T, np.eye(len(pivots))).T
        whitening = np.block(
            [
                [self.whitening, -self.whitening @ cross @ inv],
                [np.zeros((len(pivots), n_existing)), inv],
            ]
        )
        return replace(
            self,
            points=np.concatenate([self.points, candidates[pivots]]),
            whitening=whitening,
        )

    def wanted_among(self, points: np.ndarray) -> np.ndarray:
        """Select new landmarks from the points whose approximation error exceeds the tolerance.

        Candidates are the points with the largest errors plus an evenly spaced sample of the rest.
        """
        points = np.concatenate(
            [
                self.in_doubt(points[chunk])
                for chunk in chunk_slices(len(points), 1, CHUNK_ROWS)
            ]
        )
        excess_error = self.shortfall(points)
        half = LANDMARK_CANDIDATES // 2
        ranked_idx = np.argsort(-excess_error)[: np.count_nonzero(excess_error > 0)]
        candidates = points[
            np.concatenate(
                [ranked_idx[:half], ranked_idx[half :: len(ranked_idx) // half + 1]]
            )
        ]
        selected = self.extended(candidates).points[len(self.points) :]
        return selected if len(selected) else candidates[:1]


@dataclass(frozen=True)
class _FeatureMap:
    """Nystrom features whose inner products approximate the kernel, followed by a constant intercept column."""

    kernel: _Kernel
    landmarks: np.ndarray
    projection: np.ndarray

    @classmethod
    def of(cls, kernel: _Kernel, landmarks: np.ndarray) -> _FeatureMap:
        gram = kernel(landmarks, landmarks)
        scale = np.maximum(gram.diagonal(), 1) ** -0.5
        eigvals, eigvecs = np.linalg.eigh(gram * np.outer(scale, scale))
        keep_mask = eigvals > np.abs(eigvals).max() * (
            1e-6 if kernel.name == "sigmoid" else 1e-14
        )
        return cls(
            kernel,
            landmarks,
            scale[:, None] * eigvecs[:, keep_mask] / np.sqrt(eigvals[keep_mask]),
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        features = np.ones((len(points), self.projection.shape[1] + 1))
        for chunk in chunk_slices(len(points), len(self.landmarks)):
            features[chunk, :-1] = (
                self.kernel(points[chunk], self.landmarks) @ self.projection
            )
        return features

    def coefficients(self, weights: np.ndarray) -> np.ndarray:
        """Convert feature weights to the equivalent kernel coefficients, followed by the intercept."""
        return np.concatenate([self.projection @ weights[:-1], weights[-1:]])

    def of_sums(self, sums: np.ndarray) -> np.ndarray:
        """Project each row of summed kernel values into feature space, preserving the trailing intercept column."""
        return np.hstack([sums[:, :-1] @ self.projection, sums[:, -1:]])


def _iter_kernel_chunks(
    kernel: _Kernel, landmarks: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk's slice and kernel values. The buffer is reused, so each chunk overwrites the previous one."""
    cloud = PointCloud(landmarks)
    buffer = np.empty((min(len(points), CHUNK_ROWS), len(landmarks)))
    for chunk in chunk_slices(len(points), 1, CHUNK_ROWS):
        yield chunk, kernel.fill(buffer[: len(points[chunk])], points[chunk], cloud)


@dataclass(frozen=True)
class SvrModel(RowModel):
    features: _FeatureMap
    weights: np.ndarray

    def predict(self, points: np.ndarray) -> np.ndarray:
        coefficients = self.features.coefficients(self.weights)
        predictions = np.empty(len(points))
        for chunk, values in _iter_kernel_chunks(
            self.features.kernel, self.features.landmarks, points
        ):
            predictions[chunk] = values @ coefficients[:-1] + coefficients[-1]
        return predictions


@dataclass(frozen=True)
class Svr(BatchLearner):
    """Minimises half the squared norm of the weights plus ``c`` times the ``epsilon``-insensitive loss.

    Fitting stops once a step's RMS change in predictions is below ``tol``. Landmarks are added until every row is well
    approximated. ``max_landmarks`` only limits memory use; reaching it or ``max_iter`` emits a warning.
    """

    kernel: str = "rbf"
    c: float = 1.0
    epsilon: float = 0.1
    gamma: float = 1.0
    degree: int = 3
    coef0: float = 0.0
    tol: float = 1e-3
    max_landmarks: int = 4096
    max_iter: int = 200

    def __post_init__(self) -> None:
        require_choice(self, kernel=KERNELS)
        require_positive(
            self, "c", "gamma", "degree", "tol", "max_landmarks", "max_iter"
        )
        require_between(self, epsilon=(0, math.inf))

    @classmethod
    def fit_many(
        cls, rows: DataFrame, fits: Sequence[Fit[Svr]], guide: SvrModel | None = None
    ) -> list[SvrModel]:
        with training_blocks(rows).cached() as blocks:
            # The error in a prediction is about c * sqrt(rows) times the kernel approximation error.
            tolerance = 0.05 / (
                max(fit.settings.c for fit in fits) * math.sqrt(blocks.rows)
            )
            feature_maps = _fit_feature_maps(
                blocks, {fit.settings._kernel: fit.settings for fit in fits}, tolerance
            )
            solvers = [
                _Solver(fit, feature_maps[fit.settings._kernel], guide, blocks.rows)
                for fit in fits
            ]
            while active := [solver for solver in solvers if not solver.done]:
                lbfgs_solvers, stats = [], blocks.aggregate(
                    partial(_evaluate_by_kernel, _compute_solver_stats, active)
                )
                for solver, (hessian, *sums) in zip(active, stats):
                    solver.advance(hessian, *sums)
                    if not solver.done and solver.glides:
                        lbfgs_solvers.append(_LbfgsSolver(solver, hessian))
                while lbfgs_solvers := [
                    lbfgs for lbfgs in lbfgs_solvers if not lbfgs.spent
                ]:
                    lines = [lbfgs.line() for lbfgs in lbfgs_solvers]
                    for lbfgs, sums in zip(
                        lbfgs_solvers,
                        blocks.aggregate(
                            partial(
                                _evaluate_by_kernel, _compute_line_search_stats, lines
                            )
                        ),
                    ):
                        lbfgs.advance(*sums)
        return [SvrModel(solver.features, solver.weights) for solver in solvers]

    def refit(self, model: SvrModel, rows: DataFrame) -> SvrModel:
        """Like ``fit``, but warm-start from a similar model's predictions to converge in fewer steps."""
        return self.fit_many(rows, [Fit(self)], guide=model)[0]

    @property
    def _kernel(self) -> _Kernel:
        return _Kernel(
            self.kernel, self.gamma, self.coef0, self.degree, self.max_landmarks
        )


class _Solver:
    """IRLS solver for one model. Each step minimises a quadratic majoriser (a tangent upper bound) of the loss.

    When the Hessian is sketched from buckets of ``bundle`` rows, the step is approximate and the line search in
    ``_LbfgsSolver`` determines its length.
    """

    def __init__(
        self, fit: Fit[Svr], features: _FeatureMap, guide: SvrModel | None, rows: int
    ):
        self.settings = fit.settings
        self.left_out = fit.left_out
        self.features = features
        self.guide = guide
        self.weights = np.zeros(features.projection.shape[1] + 1)
        self.penalised = np.append(np.ones(len(self.weights) - 1), 0)
        self.last_step = self.weights
        self.steps = 0
        self.done = False
        self.glides = rows * len(self.weights) ** 2 > HESSIAN_COST_THRESHOLD
        max_bucket_size = min(
            CHUNK_ROWS,
            rows // max(MIN_SKETCH_ROWS, SKETCH_ROWS_PER_FEATURE * len(self.weights)),
        )
        self.bundle = (
            2 ** int(math.log2(max_bucket_size))
            if self.glides and max_bucket_size >= MIN_BUCKET_SIZE
            else 1
        )

    def measure(
        self, rows: Block, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float, int]:
        """Return the majoriser's Hessian and negative gradient, the sum of squared prediction deltas, and row count."""
        settings = self.settings
        train_mask = rows["fold"] != self.left_out
        features = features[train_mask]
        residuals = rows["label"][train_mask] - features @ self.weights
        margins = np.stack([residuals - settings.epsilon, residuals + settings.epsilon])
        tangent_margins = (
            margins - self.guide.predict(rows["features"][train_mask])
            if self.guide
            else margins
        )
        irls_weights = (
            settings.c
            / 2
            / np.maximum(np.abs(tangent_margins), SMOOTHING * settings.tol)
        )
        scaled = features * np.sqrt(irls_weights.sum(axis=0))[:, None]
        deltas = features @ self.last_step
        return (
            scaled.T @ scaled,
            (irls_weights * margins).sum(axis=0) @ features,
            deltas @ deltas,
            len(features),
        )

    def weigh(
        self, rows: Block, predictions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's IRLS weight and its target prediction delta, split into an initial delta and a remainder.

        Sketching error is proportional to the step size. For the large initial step from zero weights, the error
        cancels out if the initial delta is sketched too.
        """
        settings = self.settings
        residuals = rows["label"] - predictions
        margins = np.stack([residuals - settings.epsilon, residuals + settings.epsilon])
        warm_start = (
            self.guide.predict(rows["features"]) if self.guide else np.zeros(rows.size)
        )
        irls_weights = (
            settings.c
            / 2
            / np.maximum(np.abs(margins - warm_start), SMOOTHING * settings.tol)
        )
        row_weights = irls_weights.sum(axis=0)
        target_deltas = (irls_weights * margins).sum(axis=0) / row_weights
        init_deltas = warm_start if self.guide or self.steps else target_deltas
        return (
            row_weights * (rows["fold"] != self.left_out),
            init_deltas,
            target_deltas - init_deltas,
        )

    def advance(
        self,
        hessian: np.ndarray,
        neg_grad: np.ndarray,
        squared_deltas: float,
        rows: int,
    ) -> None:
        converged = self.steps > 0 and squared_deltas <= rows * self.settings.tol**2
        self.done, self.guide = rows == 0 or converged, None
        if not self.done and self.steps == self.settings.max_iter:
            warn_unconverged(self.settings, "max_iter")
            self.done = True
        if not self.done:
            step = solve_positive(
                hessian + np.diag(self.penalised),
                neg_grad - self.penalised * self.weights,
            )
            self.last_step = step * OVER_RELAXATION if self.steps else step
            self.weights, self.steps = self.weights + self.last_step, self.steps + 1


class _LineSearch(NamedTuple):
    """Line search along a step. The two columns of ``coefficients`` give the starting predictions and their deltas."""

    settings: Svr
    left_out: int
    landmarks: np.ndarray
    coefficients: np.ndarray

    def measure(
        self, rows: Block, outputs: np.ndarray, row_neg_grads: np.ndarray
    ) -> tuple[np.ndarray, float, int]:
        """Return the loss at each step length, the full step's sum of squared prediction deltas, and the row count.

        ``outputs`` holds the predictions and their deltas. ``row_neg_grads`` is filled with each row's negative
        gradient at each step length.
        """
        settings = self.settings
        train_mask = rows["fold"] != self.left_out
        width = SMOOTHING * self.settings.tol
        # Held-out rows get a zero residual, so they have no gradient and add the same loss at every step length.
        deltas = outputs[1] * train_mask
        residuals = (rows["label"] - outputs[0]) * train_mask - np.outer(
            STEP_LENGTHS, deltas
        )
        margins = (
            residuals + np.array([-settings.epsilon, settings.epsilon])[:, None, None]
        )
        clipped = margins.clip(-width, width)
        scale = settings.c / 2 / width
        np.multiply(clipped[0] + clipped[1], scale, out=row_neg_grads)
        losses = (np.vecdot(clipped, margins) - np.vecdot(clipped, clipped) / 2).sum(
            axis=0
        )
        return scale * losses, deltas @ deltas, np.count_nonzero(train_mask)


class _LbfgsSolver:
    """Continues from a solver's last step with L-BFGS, refining that step's Hessian using subsequent gradients."""

    def __init__(self, solver: _Solver, hessian: np.ndarray):
        self.solver = solver
        self.curvature = hessian + np.diag(solver.penalised)
        self.start = solver.weights - solver.last_step
        self.step = solver.last_step
        self.history: list[tuple[np.ndarray, np.ndarray]] = []
        self.passes, self.spent = 0, False

    def line(self) -> _LineSearch:
        coefficients = self.solver.features.coefficients(
            np.column_stack([self.start, self.step])
        )
        return _LineSearch(
            self.solver.settings,
            self.solver.left_out,
            self.solver.features.landmarks,
            coefficients,
        )

    def advance(
        self,
        losses: np.ndarray,
        neg_grads: np.ndarray,
        squared_deltas: float,
        rows: int,
    ) -> None:
        solver = self.solver
        settings = self.solver.settings
        rms_delta = math.sqrt(squared_deltas / rows)
        if self.passes == 0 and rms_delta <= settings.tol:
            solver.done = self.spent = True
            return
        candidates = self.start + np.outer(STEP_LENGTHS, self.step)
        best = int(np.argmin(losses + candidates**2 @ solver.penalised / 2))
        neg_grads = solver.features.of_sums(neg_grads) - solver.penalised * candidates
        weight_diff = candidates[best] - self.start
        grad_diff = neg_grads[0] - neg_grads[best]
        # Skip the initial step from zero weights, which is uninformative about the curvature near the optimum.
        if self.start.any() and weight_diff @ grad_diff > 0:
            self.history.append((weight_diff, grad_diff))
        solver.weights = self.start = candidates[best]
        self.step, self.passes = self._direction(neg_grads[best]), self.passes + 1
        self.spent = (
            STEP_LENGTHS[best] * rms_delta <= STALL_RATIO * settings.tol
            or self.passes == settings.max_iter
        )

    def _direction(self, neg_grad: np.ndarray) -> np.ndarray:
        alphas = []
        for weight_diff, grad_diff in reversed(self.history):
            alphas.append(weight_diff @ neg_grad / (weight_diff @ grad_diff))
            neg_grad = neg_grad - alphas[-1] * grad_diff
        step = solve_positive(self.curvature, neg_grad)
        for weight_diff, grad_diff in self.history[-1:]:
            step *= (
                weight_diff
                @ grad_diff
                / (grad_diff @ solve_positive(self.curvature, grad_diff))
            )
        for (weight_diff, grad_diff), alpha in zip(self.history, reversed(alphas)):
            step += (alpha - grad_diff @ step / (weight_diff @ grad_diff)) * weight_diff
        return step


def _fit_feature_maps(
    blocks: BlockTable, kernels: dict[_Kernel, Svr], tolerance: float
) -> dict[_Kernel, _FeatureMap]:
    """Fit a feature map per kernel, adding landmarks each pass until every row is approximated within tolerance."""
    n_features = blocks.aggregate(lambda block: block["features"].shape[1], max)
    pending = {
        kernel: _Landmarks.none(kernel, tolerance, n_features) for kernel in kernels
    }
    feature_maps = {}
    while pending:
        landmark_sets = list(pending.values())
        proposals = blocks.aggregate(
            partial(_propose_landmarks, landmark_sets),
            partial(_merge_landmarks, landmark_sets),
        )
        for (kernel, current), candidates in zip(list(pending.items()), proposals):
            pending[kernel] = current.extended(candidates)
            if len(pending[kernel].points) == len(current.points):
                if len(candidates) and len(current.points) == kernel.max_landmarks:
                    warn_unconverged(kernels[kernel], "max_landmarks")
                del pending[kernel]
                feature_maps[kernel] = _FeatureMap.of(
                    kernel,
                    (
                        current.points
                        if len(current.points)
                        else np.zeros((1, n_features))
                    ),
                )
    return feature_maps


def _propose_landmarks(asked: list[_Landmarks], block: Block) -> list[np.ndarray]:
    # Deduplicate by kernel: sigmoid uses the RBF kernel's landmarks, so a search over both would repeat the work.
    by_kernel = {current.kernel: current for current in asked}
    proposals = {
        kernel: current.wanted_among(block["features"])
        for kernel, current in by_kernel.items()
    }
    return [proposals[current.kernel] for current in asked]


def _merge_landmarks(
    asked: list[_Landmarks], some: list[np.ndarray], more: list[np.ndarray]
) -> list[np.ndarray]:
    pools = map(np.concatenate, zip(some, more))
    return [
        current.wanted_among(pool) if len(pool) > LANDMARK_CANDIDATES else pool
        for current, pool in zip(asked, pools)
    ]


def _evaluate_by_kernel(
    measure: Callable[[list, Block], list],
    fits: list[_Solver] | list[_LineSearch],
    block: Block,
) -> list:
    """Evaluate the fits grouped by kernel so they share kernel values. Return the results in input order."""
    kernels = [fit.settings._kernel for fit in fits]
    groups = {
        kernel: [fit for fit, fit_kernel in zip(fits, kernels) if fit_kernel == kernel]
        for kernel in kernels
    }
    results = {kernel: iter(measure(group, block)) for kernel, group in groups.items()}
    return [next(results[kernel]) for kernel in kernels]


def _compute_solver_stats(solvers: list[_Solver], block: Block) -> list:
    """Aggregate IRLS statistics over a block for solvers that share a kernel."""

    def compute_chunk_stats(start: int) -> list[tuple]:
        rows = block.take(slice(start, start + CHUNK_ROWS))
        features = solvers[0].features(rows["features"])
        return [solver.measure(rows, features) for solver in solvers]

    if solvers[0].bundle > 1:
        return _compute_sketched_stats(solvers, block)
    return reduce(add, map(compute_chunk_stats, range(0, block.size, CHUNK_ROWS)))


def _compute_sketched_stats(solvers: list[_Solver], block: Block) -> list:
    """Like ``_compute_solver_stats``, but project only per-bucket sums of rows into feature space.

    Random signs cancel the cross terms between different rows in expectation.
    """
    feature_map = solvers[0].features
    bucket_size = solvers[0].bundle
    n_solvers = len(solvers)
    weights = [solver.weights for solver in solvers] + [
        solver.last_step for solver in solvers
    ]
    coefficients = feature_map.coefficients(np.column_stack(weights))
    signs = np.random.default_rng([block.number, solvers[0].steps]).choice(
        [-1.0, 1.0], block.size
    )
    buckets, neg_grads, squared_deltas = [], 0, 0
    for chunk, values in _iter_kernel_chunks(
        feature_map.kernel, feature_map.landmarks, block["features"]
    ):
        rows, (predictions, deltas) = block.take(chunk), np.split(
            _compute_predictions(values, coefficients), 2
        )
        row_weights, init_deltas, remainders = np.stack(
            [solver.weigh(rows, pred) for solver, pred in zip(solvers, predictions)],
            axis=1,
        )
        neg_grads += _weighted_sums(row_weights * remainders, values)
        squared_deltas += np.vecdot(deltas, deltas * (row_weights > 0))
        scales = np.sqrt(row_weights) * signs[chunk]
        scales, init_deltas = (
            _split_into_buckets(matrix.T, bucket_size).mT
            for matrix in (scales, scales * init_deltas)
        )
        buckets.append(
            (
                _weighted_sums(scales, _split_into_buckets(values, bucket_size)),
                init_deltas.sum(axis=2),
            )
        )
    sums, init_deltas = map(np.concatenate, zip(*buckets))
    neg_grads = feature_map.of_sums(neg_grads)

    def compute_totals(i: int) -> tuple[np.ndarray, np.ndarray, float, int]:
        sketch = feature_map.of_sums(sums[:, i])
        n_rows = np.count_nonzero(block["fold"] != solvers[i].left_out)
        return (
            sketch.T @ sketch,
            neg_grads[i] + init_deltas[:, i] @ sketch,
            squared_deltas[i],
            n_rows,
        )

    return [compute_totals(i) for i in range(n_solvers)]


def _compute_line_search_stats(lines: list[_LineSearch], block: Block) -> list:
    """Aggregate loss and gradient statistics over a block for line searches that share a kernel."""
    coefficients, sums, neg_grads = (
        np.hstack([line.coefficients for line in lines]),
        [],
        0,
    )
    for chunk, values in _iter_kernel_chunks(
        lines[0].settings._kernel, lines[0].landmarks, block["features"]
    ):
        rows, outputs = block.take(chunk), np.split(
            _compute_predictions(values, coefficients), len(lines)
        )
        row_neg_grads = np.empty((len(lines), len(STEP_LENGTHS), rows.size))
        sums.append(
            [
                line.measure(rows, *args)
                for line, *args in zip(lines, outputs, row_neg_grads)
            ]
        )
        neg_grads += _weighted_sums(row_neg_grads.reshape(-1, rows.size), values)
    return [
        (losses, neg_grad, *rest)
        for (losses, *rest), neg_grad in zip(
            reduce(add, sums), np.split(neg_grads, len(lines))
        )
    ]


def _compute_predictions(values: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return one row of predictions for each column of ``coefficients``."""
    return np.ascontiguousarray((values @ coefficients[:-1] + coefficients[-1]).T)


def _weighted_sums(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the weighted sums of the kernel values and the intercept column for each row of ``weights``."""
    return np.concatenate(
        [weights @ values, weights.sum(axis=-1, keepdims=True)], axis=-1
    )


def _split_into_buckets(matrix: np.ndarray, bucket_size: int) -> np.ndarray:
    """Reshape a matrix into a stack of buckets of ``bucket_size`` rows, zero-padding the last bucket."""
    if padding := -len(matrix) % bucket_size:
        matrix = np.pad(matrix, [(0, padding), (0, 0)])
    return matrix.reshape(len(matrix) // bucket_size, bucket_size, -1)
