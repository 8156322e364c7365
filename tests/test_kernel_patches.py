import numpy as np

from tablewright.blocks import Block
from tablewright.clustering.spectral import Spectral
from tablewright.graph import eigenvectors, kernel_patches
from tablewright.graph.kernel_patches import KernelPatch
from tablewright.graph.patches import Patch
from tests.points import collect_ordered_column, to_frame
from tests.traffic import measured


def test_recomputed_edges_match_stored_edges(monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 2, (900, 3))
    weights = rng.integers(1, 5, 900).astype(float)
    nodes = Block({"features": points, "weight": weights, "address": np.arange(900)})
    kernel_patch = KernelPatch(
        nodes.take(slice(500)), nodes.take(slice(500, None)), 0.7, {1: np.arange(500)}
    )
    stored_patch = kernel_patch.settled()
    monkeypatch.setattr(kernel_patches, "STORED_EDGES", 0)
    recomputed_patch = kernel_patch.settled()
    assert (type(stored_patch), type(recomputed_patch)) == (Patch, KernelPatch)

    kernel = np.exp(-0.7 * ((points[:500, None] - points) ** 2).sum(axis=2))
    affinity = (
        weights[:500, None] * (weights - np.eye(500, 900)) * kernel * (kernel >= 1e-6)
    )
    values = rng.random((900, 4))
    contracted_blocks = []
    for patch in (stored_patch, recomputed_patch):
        np.testing.assert_allclose(patch.spread(values), affinity @ values, rtol=1e-6)
        np.testing.assert_allclose(patch.volumes(), affinity.sum(axis=1), rtol=1e-6)
        grouped_patch = eigenvectors.LeadingEigenvectors(3)._contract(patch)
        contracted_blocks.append(
            eigenvectors._contract_patch(grouped_patch, {1: 500 + np.arange(400) // 5})[
                "data"
            ][0][1]
        )
    for name, column in contracted_blocks[0].items():
        np.testing.assert_allclose(contracted_blocks[1][name], column, rtol=1e-12)


def test_wide_kernel_avoids_shuffling_full_affinity_matrix(spark):
    true_labels = np.arange(6_000) % 2
    points = np.random.default_rng(0).normal(size=(6_000, 8)) + 5 * true_labels[:, None]
    estimator = Spectral(2, gamma=0.03, assign_labels="cluster_qr")
    with measured(spark) as metrics:
        labels = collect_ordered_column(
            estimator.fit_predict(to_frame(spark, points)), "cluster"
        )
    np.testing.assert_array_equal(labels != labels[0], true_labels)
    affinity_bytes = 4 * len(points) ** 2
    assert metrics.shuffled < affinity_bytes / 2
