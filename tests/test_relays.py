"""More rows should improve MLP convergence per epoch, not just increase the cost of an epoch."""

from dataclasses import replace

import numpy as np
import pytest

from tablewright import blocks
from tablewright.blocks import BlockTable
from tablewright.models import mlp
from tablewright.models.mlp import Mlp
from tablewright.settings import ConvergenceWarning
from tests.points import make_row_ids, to_frame

POINTS = np.random.default_rng(0).uniform(-1, 1, (16_000, 2))
LABELS = 2 + POINTS @ [1, -2]


@pytest.fixture(autouse=True)
def short_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "SHARD_ROWS", 260)


@pytest.mark.parametrize("cores", [3, 100])
def test_block_sequences_cover_each_row_once_regardless_of_parallelism(
    spark, monkeypatch, cores
):
    def summarize_sequence(block_sequence):
        positions, id_sum = np.zeros(64, int), 0
        for position, block in enumerate(block_sequence, 1):
            positions[block.number], id_sum = position, id_sum + block["row_id"].sum()
        return positions, id_sum

    monkeypatch.setattr(blocks, "parallelism", lambda _: cores)
    with BlockTable.at_random(
        to_frame(spark, POINTS), longest_relay=4
    ).cached() as block_table:
        positions, id_sum = block_table.aggregate_relays(summarize_sequence)
    assert (
        positions.tolist() == np.repeat([1, 2, 3, 4], 16).tolist()
        and id_sum == make_row_ids(len(POINTS)).sum()
    )


def test_sequential_block_training_needs_fewer_epochs_than_per_block_averaging(
    spark, monkeypatch
):
    df = to_frame(spark, POINTS, label=LABELS)
    estimator = Mlp((8,), "tanh", batch_size=25, learning_rate=0.003)

    def compute_training_mae(epochs):
        with pytest.warns(ConvergenceWarning):
            model = replace(estimator, max_epochs=epochs).fit(df)
        return np.abs(model.predict(POINTS) - LABELS).mean()

    sequential_mae = compute_training_mae(2)
    monkeypatch.setattr(mlp, "RELAY_BLOCKS", 1, raising=False)
    assert sequential_mae < compute_training_mae(10)
