import numpy as np

from tablewright.embedding.patches import LayoutInput
from tablewright.embedding.umap import Umap
from tablewright.graph import teams
from tablewright.neighbors import nearest
from tests.points import collect_ordered_column, to_frame
from tests.traffic import measured


def test_grouping_blocks_reduces_shuffle_without_changing_embedding(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 200)
    points = np.random.default_rng(0).normal(size=(4_000, 16))
    n_components = 100
    umap = Umap(n_neighbors=40, epochs=24, exchanges=4)
    data = LayoutInput.of(to_frame(spark, points), 40)

    def compute_embedding(cores):
        monkeypatch.setattr(teams, "parallelism", lambda _: cores)
        with measured(spark) as metrics:
            embedding = collect_ordered_column(
                umap.layouts(data, {"embedding": n_components}), "embedding"
            )
        return embedding, metrics.shuffled

    (grouped, grouped_bytes), (ungrouped, ungrouped_bytes) = compute_embedding(
        2
    ), compute_embedding(data.index.blocks.count)
    np.testing.assert_array_equal(grouped, ungrouped)
    assert grouped_bytes < 0.6 * ungrouped_bytes
