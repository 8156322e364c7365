"""Density-based cluster hierarchy and stability-based cluster selection.

Density is 1 / level, where a level is an edge weight of the spanning tree. A cluster exists from the level at which it
forms until it merges into its parent. Its stability is the sum, over its rows, of the density range in which each row
belongs to it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablewright.blocks import Block

# Duplicate points merge at level 0, so levels are clamped to this value to avoid division by zero.
MIN_LEVEL = 1e-150
NOISE = -1


@dataclass(frozen=True)
class ClusterTree:
    """A forest of clusters, indexed with the leaves first and the rest in order of the level at which they form.

    A root is its own parent. ``best_below`` is the total stability of the best cluster selection within each leaf.
    """

    leaves: np.ndarray
    parent: np.ndarray
    formed_at: np.ndarray
    best_below: np.ndarray
    jump: np.ndarray

    @classmethod
    def of(cls, leaves: Block, merges: Block) -> ClusterTree:
        """Build the hierarchy from leaves sorted by ``node`` and their ``a``-``b`` edges sorted by ``weight``."""
        endpoints = np.searchsorted(leaves["node"], [merges["a"], merges["b"]])
        parents = _build_parent_pointers(endpoints.T.tolist(), leaves.size)
        formed_at = np.concatenate([leaves["formed_at"], merges["weight"]])
        return cls(
            leaves["node"],
            np.array(parents),
            formed_at,
            leaves["best_below"],
            np.array(_build_jump_pointers(parents)),
        )

    def entered_by(self, members: Block) -> np.ndarray:
        """Return each member's entry cluster: the one that contains its leaf ``node`` at its ``level``."""
        clusters = np.searchsorted(self.leaves, members["node"])
        levels = members["level"]
        active_idx = np.arange(members.size)
        while len(active_idx):
            parents = self.parent[clusters[active_idx]]
            active_idx = active_idx[
                (parents != clusters[active_idx])
                & (self.formed_at[parents] <= levels[active_idx])
            ]
            jumps = self.jump[clusters[active_idx]]
            active_parents = self.parent[clusters[active_idx]]
            clusters[active_idx] = np.where(
                self.formed_at[jumps] <= levels[active_idx], jumps, active_parents
            )
        return clusters

    def density_range(self, clusters: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the density range over which each cluster contains a row that joins it at the given level."""
        start_levels = np.maximum(levels, self.formed_at[clusters])
        end_levels = self.formed_at[self.parent[clusters]]
        return 1 / np.maximum(start_levels, MIN_LEVEL) - 1 / np.maximum(
            end_levels, MIN_LEVEL
        )

    def select(self, entries: Block) -> Block:
        """Select the most stable clusters, returning ``chosen``, ``root`` and ``best_below`` for every cluster.

        ``chosen`` is the selected cluster that contains it, or ``NOISE``. ``entries`` holds the ``rows`` and
        ``stability`` of the members that join each ``cluster`` directly. A non-root cluster is selected if no ancestor
        is selected and it is at least as stable as the best selection among its descendants.
        """
        n_clusters = len(self.parent)
        parents = self.parent.tolist()
        row_counts = np.bincount(
            entries["cluster"], entries["rows"], n_clusters
        ).tolist()
        stability = np.bincount(
            entries["cluster"], entries["stability"], n_clusters
        ).tolist()
        lifetime = self.density_range(np.arange(n_clusters), self.formed_at).tolist()
        best_below = np.pad(
            self.best_below, (0, n_clusters - len(self.leaves))
        ).tolist()
        tree_edges = [
            (cluster, parent)
            for cluster, parent in enumerate(parents)
            if parent != cluster
        ]
        for cluster, parent in tree_edges:
            row_counts[parent] += row_counts[cluster]
            stability[parent] += row_counts[cluster] * lifetime[parent]
            best_below[parent] += max(stability[cluster], best_below[cluster])
        selected = [NOISE] * n_clusters
        roots = list(range(n_clusters))
        for cluster, parent in reversed(tree_edges):
            is_selected = (
                selected[parent] == NOISE and stability[cluster] >= best_below[cluster]
            )
            selected[cluster], roots[cluster] = (
                cluster if is_selected else selected[parent]
            ), roots[parent]
        return Block(
            {
                "chosen": np.array(selected),
                "root": np.array(roots),
                "best_below": np.array(best_below),
            }
        )


def _build_parent_pointers(merges: list[list[int]], n_leaves: int) -> list[int]:
    parents = list(range(n_leaves + len(merges)))
    ancestors = parents.copy()
    for merged_id, endpoints in enumerate(merges, n_leaves):
        for cluster in endpoints:
            while ancestors[cluster] != cluster:
                ancestors[cluster], cluster = merged_id, ancestors[cluster]
            parents[cluster] = ancestors[cluster] = merged_id
    return parents


def _build_jump_pointers(parents: list[int]) -> list[int]:
    """Build one jump pointer per cluster so that any ancestor is reachable in O(log n) hops (Myers 1983)."""
    jumps, depths = parents.copy(), [0] * len(parents)
    for cluster, parent in reversed(
        [
            (cluster, parent)
            for cluster, parent in enumerate(parents)
            if parent != cluster
        ]
    ):
        equal_spans = (
            depths[parent] - depths[jumps[parent]]
            == depths[jumps[parent]] - depths[jumps[jumps[parent]]]
        )
        jumps[cluster], depths[cluster] = (
            jumps[jumps[parent]] if equal_spans else parent
        ), depths[parent] + 1
    return jumps
