"""Leading eigenvectors of the random walk on a partitioned graph, computed by multilevel subspace iteration.

Plain iteration needs as many shuffles as a walk needs steps to cross the graph. Instead, the graph is coarsened: each
patch contracts its strongest edges and neighbouring patches are merged until one patch remains. Its exact eigenvectors
are prolonged back to the finer levels, where a few smoothing steps of the walk restore the detail lost in coarsening.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import Block, BlockTable, Columns, repartition_evenly
from tablewright.graph.components import label_components
from tablewright.graph.kernel_patches import KernelPatch
from tablewright.graph.patches import (
    MESSAGE_SCHEMA,
    FRAGMENT_SCHEMA,
    BasePatch,
    Patch,
    build_patches,
    exchange,
    build_messages,
    group_rows_by_block,
)
from tablewright.neighbors.probing import SLOT_BITS
from tablewright.runtime import materialize

# At each level, every patch is contracted to this many nodes and 2 ** PATCH_MERGE_BITS patches are merged into one.
CONTRACTED_NODES = 160
PATCH_MERGE_BITS = 3
# Small affinity added between all rows, which breaks ties between disconnected components by their density.
_EPSILON = 1e-8
# Sentinel sender ID for the message in which a patch sends itself its points' group assignments.
_SELF_SENDER = -1


@dataclass(frozen=True)
class LeadingEigenvectors:
    """Solver for the top ``count`` eigenvectors, refined by ``sweeps`` lazy random walk steps at each level."""

    count: int
    sweeps: int = 8

    def of(self, patches: BlockTable) -> DataFrame:
        """Return ``row_id``, ``weight``, ``volume`` (total affinity) and ``features`` for each point.

        Every point must have an edge. The columns of ``features`` span the eigenvectors but are not exactly orthogonal.
        """

        def build_rows(patch: BasePatch, inbox: dict[int, np.ndarray]) -> Columns:
            return {
                **patch.points,
                "volume": patch.volumes(),
                "features": inbox[patch.points.number],
            }

        schema = "row_id bigint, weight double, volume double, features array<double>"
        return exchange(
            _repartition_patches(patches),
            self._solve(patches, SLOT_BITS),
            build_rows,
            schema,
        )

    def _solve(self, patches: BlockTable, bits: int) -> DataFrame:
        """Solve recursively and return the messages that carry each patch's rows of the eigenvectors."""
        if patches.count == 1:
            return patches.to_rows(
                lambda patch: patch.post(self._exact(patch)), MESSAGE_SCHEMA
            )
        # Keep group assignments separate so the edges are stored once and shuffled once per pass (coarsen and refine).
        groups = patches.to_rows(
            lambda patch: patch.post(self._contract(patch).points["group"]),
            MESSAGE_SCHEMA,
        )
        groups = materialize(groups)
        repartitioned = _repartition_patches(patches)
        coarse_layout = replace(
            patches, count=(patches.count - 1 >> PATCH_MERGE_BITS) + 1
        )
        fragments = exchange(
            repartitioned, groups, _contract_from_messages, FRAGMENT_SCHEMA
        )
        coarse = build_patches(
            fragments,
            coarse_layout,
            partial(_merge_patches, bits + PATCH_MERGE_BITS),
            dealt=False,
        )

        coarse_messages = exchange(
            _repartition_patches(coarse),
            self._solve(coarse, bits + PATCH_MERGE_BITS),
            partial(_send_to_finer_level, bits),
        )
        self_messages = groups.filter("block = sender").selectExpr(
            "block", f"{_SELF_SENDER} AS sender", "data"
        )
        messages = exchange(
            repartitioned, materialize(coarse_messages).union(self_messages), _prolong
        )
        for _ in range(self.sweeps):
            messages = exchange(repartitioned, messages, _step_lazy_walk)
        return messages

    def _exact(self, patch: Patch) -> np.ndarray:
        weights = patch.points["weight"].astype(np.float64)
        affinity = np.outer(weights, weights) * (_EPSILON / weights.sum())
        affinity[patch.sources, patch.targets] += patch.strengths
        affinity = (affinity + affinity.T) / 2
        scale = affinity.sum(axis=1) ** -0.5
        return (
            np.linalg.eigh(affinity * np.outer(scale, scale))[1][:, -self.count :]
            * scale[:, None]
        )

    def _contract(self, patch: BasePatch) -> BasePatch:
        """Assign each point a ``group``, identified by the group's minimum address. Groups grow only along edges.

        In each step, the least self-contained groups merge with the neighbour to which their mean affinity is highest.
        That neighbour can be a halo point: groups that select it merge with each other, but it does not become a member.
        """
        num_local = patch.points.size
        num_nodes = patch.nodes
        max_groups = max(CONTRACTED_NODES, 4 * self.count)
        weights = np.append(
            patch.points["weight"],
            np.full(num_nodes - num_local, patch.points["weight"].max()),
        )
        group = np.arange(num_nodes)
        if isinstance(patch, KernelPatch):
            src, dst, strength = patch.closest_edges(group, weights)
        else:
            src = patch.sources
            dst = patch.targets.astype(np.int64)
            strength = patch.strengths.astype(np.float64)
        while (num_excess := len(np.unique(group[:num_local])) - max_groups) > 0 and (
            src != dst
        ).any():
            affinity = np.where(
                src != dst, strength / np.bincount(group, weights, num_nodes)[dst], 0
            )
            max_affinity = np.zeros(num_nodes)
            np.maximum.at(max_affinity, src, affinity)
            best_edges = np.flatnonzero((affinity == max_affinity[src]) & (src != dst))
            best_edges = best_edges[np.unique(src[best_edges], return_index=True)[1]]
            volumes = np.bincount(src, strength)[src[best_edges]]
            selected_edges = best_edges[
                np.argsort(-strength[best_edges] / volumes)[
                    : min(num_excess, (len(best_edges) + 1) // 2)
                ]
            ]
            labels = label_components(
                src[selected_edges], dst[selected_edges], num_nodes
            )
            group = labels[group]
            if isinstance(patch, KernelPatch):
                src, dst, strength = patch.closest_edges(group, weights)
            else:
                src, dst, strength = _sum_edges(labels[src], labels[dst], strength)
        group = group[:num_local]
        if num_excess > 0:
            # Only whole components remain. Any union of them gives an eigenvector, so merge the lowest-volume ones.
            group_ids, group_indices = np.unique(group, return_inverse=True)
            smallest_groups = np.argsort(np.bincount(group_indices, patch.volumes()))[
                : num_excess + 1
            ]
            group = np.where(
                np.isin(group_indices, smallest_groups),
                group_ids[smallest_groups].min(),
                group,
            )
        return replace(
            patch,
            points=patch.points.with_columns(group=patch.points["address"][group]),
        )


def _repartition_patches(patches: BlockTable) -> BlockTable:
    return replace(
        patches, table=repartition_evenly(patches.table, "block", patches.count)
    )


def _sum_edges(
    src: np.ndarray, dst: np.ndarray, strength: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum parallel edges and sort by source. Node IDs must be small enough to pack each pair into one integer."""
    stride = dst.max() + 1
    pair_keys, pair_indices = np.unique(src * stride + dst, return_inverse=True)
    return *np.divmod(pair_keys, stride), np.bincount(pair_indices, strength)


def _contract_from_messages(patch: BasePatch, inbox: dict[int, np.ndarray]) -> Columns:
    local_points = patch.points.with_columns(group=inbox[patch.points.number])
    return _contract_patch(replace(patch, points=local_points), inbox)


def _contract_patch(patch: BasePatch, inbox: dict[int, np.ndarray]) -> Columns:
    """Build a fragment with the patch's groups and their edges, keyed by its parent patch at the next coarser level."""
    local_points = patch.points
    group_ids, group_indices = np.unique(
        patch.with_halo(local_points["group"], inbox), return_inverse=True
    )
    if isinstance(patch, KernelPatch):
        src, dst, strength = patch.edges_between(group_indices)
    else:
        src, dst, strength = _sum_edges(
            group_indices[patch.sources], group_indices[patch.targets], patch.strengths
        )
    addresses, local_group_indices = np.unique(
        local_points["group"], return_inverse=True
    )
    nodes = Block(
        {
            "address": addresses,
            "weight": np.bincount(local_group_indices, local_points["weight"]),
        },
        local_points.number >> PATCH_MERGE_BITS,
    )
    edges = Block(
        {"own": group_ids[src], "other": group_ids[dst], "strength": strength}
    )
    return {
        "block": [nodes.number],
        "turn": [local_points.number],
        "data": [(nodes, edges)],
    }


def _merge_patches(bits: int, records: Iterator[tuple]) -> Patch:
    nodes, edges = map(Block.concat, zip(*(record[-1] for record in records)))
    edges = edges.take(np.argsort(edges["other"], kind="stable"))
    return Patch.of(
        nodes,
        np.searchsorted(nodes["address"], edges["own"]),
        edges["other"],
        edges["strength"],
        bits,
    )


def _send_to_finer_level(
    bits: int, coarse: Patch, inbox: dict[int, np.ndarray]
) -> Columns:
    group_ids = coarse.points["address"]
    values = inbox[coarse.points.number]
    rows_by_block = group_rows_by_block(group_ids >> bits)
    return build_messages(
        coarse.points.number,
        {
            block_id: (group_ids[rows], values[rows])
            for block_id, rows in rows_by_block.items()
        },
    )


def _prolong(patch: BasePatch, inbox: dict[int, np.ndarray | tuple]) -> Columns:
    group_ids, values = inbox[patch.points.number >> PATCH_MERGE_BITS]
    return patch.post(values[np.searchsorted(group_ids, inbox[_SELF_SENDER])])


def _step_lazy_walk(patch: BasePatch, inbox: dict[int, np.ndarray]) -> Columns:
    """Average each point's value with the edge-weighted mean of its neighbours' values."""
    local_values = inbox[patch.points.number]
    return patch.post(
        (
            local_values
            + patch.spread(patch.with_halo(local_values, inbox))
            / patch.volumes()[:, None]
        )
        / 2
    )
