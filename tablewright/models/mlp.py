"""A feed-forward regression network trained with Adam (Kingma and Ba 2015). MLlib only provides a classifier.

Running one Spark job per mini-batch would be dominated by scheduling overhead. Instead, each random block trains on
local mini-batches for one or a few epochs, and the weights and Adam moments are averaged across blocks after each pass.

Parameter averaging makes only as much progress as a single replica. For large tables, the blocks within a task are
therefore trained sequentially (a *relay*), each starting from the previous block's state, so that more rows increase
the progress per epoch as well as its cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import Block
from tablewright.models.base import BatchLearner, Fit, RowModel, training_blocks
from tablewright.runtime import map_concurrently, parallelism
from tablewright.settings import (
    require_between,
    require_choice,
    require_positive,
    warn_unconverged,
)

# (activation, derivative in terms of the activation's output) pairs. Both may modify their argument in place.
ACTIVATIONS = {
    "tanh": (
        lambda x: np.tanh(x, out=x),
        lambda y: np.subtract(1, np.square(y, out=y), out=y),
    ),
    "relu": (lambda x: np.maximum(x, 0, out=x), lambda y: y > 0),
    "logistic": (lambda x: (1 + np.tanh(x / 2)) / 2, lambda y: y * (1 - y)),
}
RELAY_BLOCKS = 32
# A pass runs whole epochs until each block has taken this many steps, capped at ``patience`` epochs.
STEPS_PER_PASS = 200
_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class MlpModel(RowModel):
    """A fitted MLP. ``parameters`` is a flat vector of each layer's weight matrix followed by its biases."""

    sizes: tuple[int, ...]
    activation: str
    parameters: np.ndarray

    def layers(self, flat_params: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        offsets = np.cumsum(
            [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.sizes)]
        )
        matrices = [
            part.reshape(-1, fan_out)
            for part, fan_out in zip(np.split(flat_params, offsets), self.sizes[1:])
        ]
        return [(layer[:-1], layer[-1]) for layer in matrices]

    def outputs(
        self, layers: list, points: np.ndarray, buffers: Sequence[np.ndarray] = ()
    ) -> list[np.ndarray]:
        """Return the input and each layer's output. ``buffers`` are optional preallocated arrays, one per layer."""
        activate = ACTIVATIONS[self.activation][0]
        outputs = [points]
        for i, (weights, biases) in enumerate(layers):
            pre_activation = np.matmul(
                outputs[-1], weights, out=buffers[i][: len(points)] if buffers else None
            )
            pre_activation += biases
            outputs.append(
                pre_activation if i == len(layers) - 1 else activate(pre_activation)
            )
        return outputs

    def predict(self, points: np.ndarray) -> np.ndarray:
        # Matmul rounding depends on batch shape. Cast to float32 so that identical rows get identical predictions.
        return self.outputs(self.layers(self.parameters.astype(np.float64)), points)[
            -1
        ][:, 0].astype(np.float32)


@dataclass(frozen=True)
class Mlp(BatchLearner):
    """MLP regressor that minimises half the squared error plus an L2 penalty weighted by ``alpha``.

    Each mini-batch has ``batch_size`` rows, regardless of table size. Training stops early when the loss improves
    by less than ``tol`` for more than ``patience`` consecutive epochs.
    """

    hidden_layers: tuple[int, ...] = (100,)
    activation: str = "relu"
    alpha: float = 1e-4
    batch_size: int = 200
    learning_rate: float = 1e-3
    max_epochs: int = 200
    tol: float = 1e-4
    patience: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        require_choice(self, activation=ACTIVATIONS)
        require_positive(self, "batch_size", "learning_rate", "max_epochs", "patience")
        require_between(self, alpha=(0, math.inf), tol=(0, math.inf))

    @classmethod
    def fit_many(cls, rows: DataFrame, fits: Sequence[Fit[Mlp]]) -> list[MlpModel]:
        n_features = rows.selectExpr("max(size(features))").first()[0]
        with training_blocks(rows, longest_relay=RELAY_BLOCKS).cached() as blocks:
            row_counts = blocks.aggregate(
                lambda block: [
                    int((block["fold"] != fit.left_out).sum()) for fit in fits
                ]
            )
            trainings = [
                _TrainingState.start(fit, n_features, n, blocks.count, blocks.relay)
                for fit, n in zip(fits, row_counts)
            ]
            # Train networks in shared passes, unless there are too few relay tasks to saturate the cluster.
            n_groups = min(
                len(fits),
                math.ceil(parallelism(rows.sparkSession) * blocks.relay / blocks.count),
            )
            groups = [trainings[i::n_groups] for i in range(n_groups)]
            map_concurrently(
                rows.sparkSession, partial(_train_networks, blocks), groups, n_groups
            )
        return [training.model for training in trainings]


@dataclass
class _TrainingState:
    """A network's training state between passes. ``moments`` holds Adam's first and second moment estimates."""

    fit: Fit[Mlp]
    rows: int
    blocks: int
    relay: int
    model: MlpModel
    moments: np.ndarray
    epoch: int = 0
    best_losses: dict[int, float] = field(default_factory=dict)
    stalled: int = 0

    @classmethod
    def start(
        cls, fit: Fit[Mlp], width: int, rows: int, blocks: int, relay: int = 1
    ) -> _TrainingState:
        rng = np.random.default_rng(fit.settings.seed)
        sizes = (width, *fit.settings.hidden_layers, 1)
        glorot_params = [
            rng.uniform(-1, 1, (m + 1) * n) * math.sqrt(6 / (m + n))
            for m, n in pairwise(sizes)
        ]
        model = MlpModel(
            sizes,
            fit.settings.activation,
            np.concatenate(glorot_params).astype(np.float32),
        )
        return cls(
            fit,
            rows,
            blocks,
            relay,
            model,
            np.zeros((2, len(model.parameters)), np.float32),
        )

    @property
    def goes_on(self) -> bool:
        return (
            self.rows > 0
            and self.stalled <= self.fit.settings.patience
            and self.epochs_per_pass > 0
        )

    @property
    def epochs_per_pass(self) -> int:
        settings = self.fit.settings
        steps_per_epoch = math.ceil(self.rows / self.blocks / settings.batch_size)
        epochs = math.ceil(STEPS_PER_PASS / steps_per_epoch) if self.relay == 1 else 1
        return min(epochs, settings.patience, settings.max_epochs - self.epoch)

    def absorb(self, losses: np.ndarray, state: np.ndarray) -> None:
        """Update the model, Adam moments and early-stopping state with the results of a pass.

        Within a pass, each block increasingly fits its local rows, and averaging undoes some of that. Each epoch's loss
        is therefore compared with the best at the same offset in earlier passes, and the improvement is divided by the
        number of epochs in the pass.
        """
        settings = self.fit.settings
        self.model, self.moments = replace(self.model, parameters=state[0]), state[1:]
        self.epoch += len(losses)
        for offset, loss in enumerate(losses):
            best_loss = self.best_losses.get(offset, math.inf)
            self.stalled = (
                0
                if (best_loss - loss) / len(losses) > settings.tol
                else self.stalled + 1
            )
            self.best_losses[offset] = min(best_loss, loss)
        if self.epoch == settings.max_epochs and self.stalled <= settings.patience:
            warn_unconverged(settings, "max_epochs")


class _TrainingPass:
    """A single training pass of one network over the blocks of one relay."""

    def __init__(self, training: _TrainingState):
        self.training = training
        self.settings = training.fit.settings
        self.model = training.model
        self.state = np.vstack([self.model.parameters, training.moments])
        self.losses = np.zeros(training.epochs_per_pass)
        self.rows = 0
        self.blocks = 0

    def run(self, block: Block) -> None:
        settings = self.settings
        training = self.training
        train_mask = block["fold"] != self.training.fit.left_out
        points = block["features"][train_mask]
        labels = block["label"][train_mask, None]
        (parameters, first_moment, second_moment), gradient = self.state, np.empty_like(
            self.state[0]
        )
        layers = self.model.layers(parameters)
        grads = self.model.layers(gradient)

        batch_size = min(settings.batch_size, len(points))
        n_batches = math.ceil(len(points) / settings.batch_size)
        # Reuse these buffers across steps, since they are expensive to allocate.
        buffers = [
            [
                np.empty((batch_size, width), np.float32)
                for width in self.model.sizes[1:]
            ]
            for _ in range(2)
        ]
        for offset, epoch in enumerate(
            range(training.epoch, training.epoch + len(self.losses))
        ):
            indices = np.random.default_rng(
                [settings.seed, block.number, epoch]
            ).permutation(len(points))
            completed_steps = (epoch * training.relay + self.blocks) * n_batches
            for step, start in enumerate(
                range(0, len(points), settings.batch_size), completed_steps + 1
            ):
                batch = (
                    column.take(indices[start : start + batch_size], axis=0)
                    for column in (points, labels)
                )
                self.losses[offset] += self._backpropagate(
                    layers, grads, *batch, *buffers
                )
                first_moment += (1 - _DECAY) * (gradient - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (
                    gradient * gradient - second_moment
                )
                step_size = (
                    settings.learning_rate
                    * math.sqrt(1 - _SQUARE_DECAY**step)
                    / (1 - _DECAY**step)
                )
                parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        self.rows, self.blocks = self.rows + len(points), self.blocks + 1

    def outcome(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-epoch losses and final state, weighted by this relay's fraction of the training rows."""
        return self.losses / self.training.rows, self.state * (
            self.rows / self.training.rows
        )

    def _backpropagate(
        self,
        layers: list,
        grads: list,
        points: np.ndarray,
        labels: np.ndarray,
        fwd_buffers: list,
        bwd_buffers: list,
    ) -> float:
        """Write the gradients to ``grads`` and return the summed loss. Rows are weighted as in a full-size batch."""
        batch_size = len(fwd_buffers[0])
        penalty = self.settings.alpha / batch_size
        derivative = ACTIVATIONS[self.model.activation][1]
        outputs = self.model.outputs(layers, points, fwd_buffers)
        residuals = outputs.pop() - labels
        delta = residuals / batch_size
        for (weights, _), (weight_grad, bias_grad) in zip(
            reversed(layers), reversed(grads)
        ):
            inputs = outputs.pop()
            np.add(inputs.T @ delta, penalty * weights, out=weight_grad)
            delta.sum(axis=0, out=bias_grad)
            if outputs:
                multiply = np.multiply if weights.shape[1] == 1 else np.matmul
                delta = multiply(
                    delta, weights.T, out=bwd_buffers[len(outputs) - 1][: len(points)]
                )
                delta *= derivative(inputs)
        squared_weights = sum(float(np.vdot(weights, weights)) for weights, _ in layers)
        return (
            float(np.vdot(residuals, residuals))
            + len(labels) * penalty * squared_weights
        ) / 2


def _train_networks(blocks: Blocks, trainings: list[_TrainingState]) -> None:
    while active := [training for training in trainings if training.goes_on]:
        for training, (losses, state) in zip(
            active, blocks.aggregate_relays(partial(_run_training_pass, active))
        ):
            training.absorb(losses, state)


def _run_training_pass(
    trainings: list[_TrainingState], relay: Iterable[Block]
) -> list[tuple[np.ndarray, np.ndarray]]:
    passes = [_TrainingPass(training) for training in trainings]
    for block in relay:
        float32_block = block.with_columns(
            **{name: block[name].astype(np.float32) for name in ("features", "label")}
        )
        for training_pass in passes:
            training_pass.run(float32_block)
    return [training_pass.outcome() for training_pass in passes]
