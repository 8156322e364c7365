"""Ward, complete and average linkage for the clusters within one block.

Each cluster has a ``weight``, a centroid in ``features``, and representatives in ``parts``: a few weighted points, each
with a variance, that approximate its shape. Ward linkage needs only the centroid. Complete and average linkage are
exact as long as every representative is a single row.
"""

from __future__ import annotations

import numpy as np

from tablewright.blocks import Block
from tablewright.clustering.condensing import aggregate_rows
from tablewright.clustering.summaries import sum_by_group
from tablewright.graph.components import label_components
from tablewright.neighbors.distances import (
    PointCloud,
    lengths,
    nearest_centre,
    pairwise_distances,
)

REPRESENTATIVES_PER_CLUSTER = {"complete": 12, "average": 12}


def _get_representatives(block: Block) -> np.ndarray:
    """Return the weight, variance and position of each cluster's representatives. Unused slots have zero weight."""
    return block["parts"].reshape(block.size, -1, 2 + block["features"].shape[1])


def _compute_linkage_distances(block: Block, linkage: str) -> np.ndarray:
    weights = block["weight"]
    if linkage == "ward":
        return pairwise_distances(block["features"], block["features"])[
            0
        ] ** 2 / np.add.outer(1 / weights, 1 / weights)
    is_used = _get_representatives(block)[..., 0] > 0
    reps = _get_representatives(block)[is_used]
    cluster_idx = np.nonzero(is_used)[0]
    starts = np.flatnonzero(np.diff(cluster_idx, prepend=-1))
    fractions = reps[:, 0] / weights[cluster_idx]
    reducer = np.maximum if linkage == "complete" else np.add
    reduced_chunks = []
    for chunk, distances, _ in PointCloud(reps[:, 2:]).distances(reps[:, 2:]):
        if linkage == "average":
            distances = (
                np.sqrt(distances**2 + reps[chunk, 1, None] + reps[:, 1])
                * fractions[chunk, None]
                * fractions
            )
        reduced_chunks.append(reducer.reduceat(distances, starts, axis=1))
    return reducer.reduceat(np.concatenate(reduced_chunks), starts)


def propose_merges(linkage: str, block: Block) -> Block:
    """Add the block's dendrogram as columns: each cluster's merge target (``into``), ``height`` and ``step``.

    Uses the nearest-neighbour chain algorithm to merge reciprocal nearest neighbours, and the Lance-Williams formula
    to update the distances (Murtagh 1983). The root cluster keeps an infinite height.
    """
    dists = _compute_linkage_distances(block, linkage)
    weights = block["weight"].astype(np.float64)
    chain = []
    dists = np.maximum(dists, dists.T)
    np.fill_diagonal(dists, np.inf)
    parent = np.arange(block.size)
    height = np.full(block.size, np.inf)
    step = np.zeros(block.size, np.int64)
    last_merge_height = np.zeros(block.size)
    for merge_step in range(block.size - 1):
        chain = chain or [int(np.flatnonzero(weights)[0])]
        while len(chain) == 1 or dists[chain[-1]].min() < dists[chain[-1], chain[-2]]:
            chain.append(int(dists[chain[-1]].argmin()))
        a, b = sorted((chain.pop(), chain.pop()))
        parent[b], step[b] = a, merge_step
        height[b] = last_merge_height[a] = max(
            dists[a, b], last_merge_height[a], last_merge_height[b]
        )
        if linkage == "complete":
            merged_dists = np.maximum(dists[a], dists[b])
        elif linkage == "average":
            merged_dists = (weights[a] * dists[a] + weights[b] * dists[b]) / (
                weights[a] + weights[b]
            )
        else:
            numerator = (
                (weights + weights[a]) * dists[a]
                + (weights + weights[b]) * dists[b]
                - weights * dists[a, b]
            )
            merged_dists = numerator / (weights + weights[a] + weights[b])
        dists[a] = dists[:, a] = merged_dists
        dists[b] = dists[:, b] = np.inf
        weights[a], weights[b] = weights[a] + weights[b], 0
    return block.with_columns(into=parent, height=height, step=step)


def apply_merges(linkage: str, limit: float, block: Block) -> Block:
    """Apply the proposed merges with a height of at most ``limit`` and return the resulting clusters."""
    accepted = np.flatnonzero(block["height"] <= limit)
    cluster_ids = block["row_id"][
        label_components(accepted, block["into"][accepted], block.size)
    ]
    merged = aggregate_rows(block, cluster_ids)
    if linkage not in REPRESENTATIVES_PER_CLUSTER:
        return merged
    reps = _get_representatives(block)
    merged_reps = np.zeros(
        (merged.size, REPRESENTATIVES_PER_CLUSTER[linkage], reps.shape[2])
    )
    for cluster_reps, cluster_id, centroid in zip(
        merged_reps, merged["row_id"], merged["features"]
    ):
        candidates = np.concatenate(reps[cluster_ids == cluster_id])
        selected = _select_representatives(
            candidates[candidates[:, 0] > 0], centroid, linkage
        )
        cluster_reps[: len(selected)] = selected
    return merged.with_columns(parts=merged_reps.reshape(merged.size, -1))


def _select_representatives(
    candidates: np.ndarray, centroid: np.ndarray, linkage: str
) -> np.ndarray:
    """Select representatives by farthest-point sampling.

    Complete linkage keeps only the selected points. Average linkage merges each candidate into the nearest one.
    """
    if len(candidates) <= REPRESENTATIVES_PER_CLUSTER[linkage]:
        return candidates
    weights = candidates[:, 0]
    variances = candidates[:, 1]
    points = candidates[:, 2:]
    selected = []
    min_distances = lengths(points - centroid, 2)
    for _ in range(REPRESENTATIVES_PER_CLUSTER[linkage]):
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, lengths(points - points[selected[-1]], 2)
        )
    if linkage == "complete":
        return candidates[selected]
    assignments = np.unique(
        nearest_centre(points, points[selected])[0], return_inverse=True
    )[1]
    group_weights = np.bincount(assignments, weights)
    centres = (
        sum_by_group(assignments, len(group_weights), weights, points)
        / group_weights[:, None]
    )
    scatter = np.bincount(
        assignments,
        weights * (variances + lengths(points - centres[assignments], 2) ** 2),
    )
    return np.column_stack([group_weights, scatter / group_weights, centres])
