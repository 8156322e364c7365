import pickle
from types import SimpleNamespace

import numpy as np

from tablewright.blocks import Block
from tablewright.graph import teams
from tablewright.graph.patches import build_edge_fragments
from tablewright.neighbors.probing import SLOT_BITS
from tests.points import make_row_ids


def test_block_compression_is_lossless():
    doubles = np.random.default_rng(0).normal(size=(700, 4))
    columns = {
        "row_id": make_row_ids(700),
        "exact": doubles,
        "single": doubles.astype(np.float32),
        "widened": doubles.astype(np.float32).astype(np.float64),
        "by_column": np.asfortranarray(doubles),
        "strided": doubles[:, 1],
        "special": np.resize([np.nan, -0.0, 0.0, np.inf, -np.inf, 5e-324], 700),
        "extremes": np.resize([-(2**63), 2**63 - 1], 700),
        "negative": np.arange(-400, 300),
        "flag": doubles[:, 0] > 0,
        "name": np.resize(np.array(["a", "b"]), 700),
        "no_columns": doubles[:, :0],
    }
    deserialized = pickle.loads(pickle.dumps(Block(columns, 7).compressed()))
    assert type(deserialized) is Block and deserialized.number == 7
    for name, values in columns.items():
        np.testing.assert_array_equal(deserialized[name], values, strict=True)
        assert deserialized[name].tobytes() == values.tobytes()


def test_edge_fragments_serialize_compactly():
    rng, n_edges = np.random.default_rng(0), 80_000
    targets = rng.integers(1, 20, n_edges) << SLOT_BITS | rng.integers(
        1_000, size=n_edges
    )
    source_block = Block({"row_id": make_row_ids(1_000)})
    slots = np.arange(n_edges) // 80
    fragments = build_edge_fragments(
        source_block, slots, targets, rng.random(n_edges, np.float32)
    )
    assert (
        sum(len(pickle.dumps(fragment["data"])) for fragment in fragments)
        < 12 * n_edges
    )


def test_position_messages_are_compressed_losslessly():
    positions = np.random.default_rng(0).normal(6, 0.3, (1_000, 15)).astype(np.float32)
    patch = SimpleNamespace(points=Block({}, 0))
    outbox = teams.Outbox(positions, {0: (np.arange(1_000), None)})
    (batch,) = teams._build_message_batches(1, 1, patch, outbox)
    serialized = pickle.dumps(batch["data"][0])
    (inbox,) = teams._deliver_messages(
        lambda _, inbox: [inbox], [(0, patch)], [(0, 0, pickle.loads(serialized))]
    )
    np.testing.assert_array_equal(inbox[0][0], positions, strict=True)
    assert len(serialized) < 0.8 * positions.nbytes
