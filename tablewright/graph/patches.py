"""A symmetric graph partitioned into patches, with shuffle-based message passing between them.

A *patch* owns the points of one block (its local points) and all their edges. Most edges stay within the patch; the
remote endpoints of the others form its *halo*. An iteration alternates between updating each patch's local points, with
the halo held fixed, and one shuffle that sends every patch its updated halo values.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import (
    BLOCK_SCHEMA,
    Block,
    BlockTable,
    Columns,
    compressed,
    repartition_evenly,
    map_cogroups,
    map_groups,
)
from tablewright.neighbors.probing import SLOT_BITS, SLOT_MASK, point_addresses
from tablewright.runtime import Materializer, materialize

MESSAGE_SCHEMA = "block int, sender int, data binary"
FRAGMENT_SCHEMA = "block int, turn int, data binary"
# A patch can have millions of edges, and table readers and writers hold all of a file's patches in memory.
PATCHES_PER_FILE = 3

# Combines the strengths of an edge's two directions into a single strength.
Symmetrize = Callable[[np.ndarray, np.ndarray], np.ndarray]


class BasePatch(ABC):
    """Base class for patches, independent of edge storage. Its *nodes* are the local points followed by the halo."""

    points: Block
    # Maps each adjacent block, in ascending order, to the local points in that block's halo.
    borders: dict[int, np.ndarray]

    @property
    @abstractmethod
    def nodes(self) -> int:
        """Exclusive upper bound on the node indices of all edge endpoints."""

    @abstractmethod
    def volumes(self) -> np.ndarray:
        """Return the total edge strength (weighted degree) of each local point."""

    @abstractmethod
    def spread(self, values: np.ndarray) -> np.ndarray:
        """Multiply the weighted adjacency matrix by ``values`` (one row per node). Each local point must have an edge."""

    def with_halo(
        self, local_values: np.ndarray, inbox: dict[int, np.ndarray]
    ) -> np.ndarray:
        """Concatenate the local values with those received from adjacent blocks, in the node order of ``targets``."""
        return np.concatenate(
            [local_values, *(inbox[block_id] for block_id in self.borders)]
        )

    def post(self, values: np.ndarray) -> Columns:
        """Build messages that send all per-point ``values`` to this patch, and each adjacent patch its halo values."""
        halo_values = {
            block_id: values[border] for block_id, border in self.borders.items()
        }
        return build_messages(
            self.points.number, {self.points.number: values, **halo_values}
        )


@dataclass(frozen=True)
class Patch(BasePatch):
    """A patch with stored edges, sorted by source. ``targets`` indexes the local points followed by the halo."""

    points: Block
    degrees: np.ndarray
    targets: np.ndarray
    strengths: np.ndarray
    borders: dict[int, np.ndarray]

    def __reduce__(self) -> tuple:
        borders = {
            block_id: compressed(border) for block_id, border in self.borders.items()
        }
        edges = map(compressed, (self.degrees, self.targets, self.strengths))
        return Patch, (self.points.compressed(), *edges, borders)

    @classmethod
    def of(
        cls,
        points: Block,
        src_slots: np.ndarray,
        dst_addresses: np.ndarray,
        strengths: np.ndarray,
        bits: int,
    ) -> Patch:
        """Build a patch from edges between the local points at ``src_slots`` and the ascending ``dst_addresses``.

        ``points`` must be sorted by ``address``. Shifting an address right by ``bits`` gives its block ID.
        """
        is_remote = dst_addresses >> bits != points.number
        halo_indices = (
            np.cumsum(is_remote & (np.diff(dst_addresses, prepend=-1) > 0)) - 1
        )
        local_indices = np.searchsorted(points["address"], dst_addresses)
        targets = np.where(is_remote, points.size + halo_indices, local_indices).astype(
            np.int32
        )
        remote_edges = {
            block_id: rows
            for block_id, rows in group_rows_by_block(dst_addresses >> bits).items()
            if block_id != points.number
        }
        borders = {
            block_id: np.flatnonzero(np.bincount(src_slots[rows]))
            for block_id, rows in remote_edges.items()
        }
        order = np.argsort(
            src_slots.astype(np.min_scalar_type(points.size)), kind="stable"
        )
        return cls(
            points,
            np.bincount(src_slots, minlength=points.size),
            targets[order],
            strengths[order],
            borders,
        )

    @property
    def sources(self) -> np.ndarray:
        """The index of each edge's local source point."""
        return np.repeat(np.arange(self.points.size), self.degrees)

    @property
    def nodes(self) -> int:
        return max(self.points.size, self.targets.max() + 1)

    def volumes(self) -> np.ndarray:
        return np.bincount(self.sources, self.strengths)

    def spread(self, values: np.ndarray) -> np.ndarray:
        offsets = np.cumsum(self.degrees) - self.degrees
        columns = values.T.copy()
        return np.transpose(
            [
                np.add.reduceat(column.take(self.targets) * self.strengths, offsets)
                for column in columns
            ]
        )


def build_messages(sender: int, payloads: dict[int, Any]) -> Columns:
    """Build one message record per entry of ``payloads``, which is keyed by destination block."""
    return {
        "block": list(payloads),
        "sender": [sender] * len(payloads),
        "data": list(payloads.values()),
    }


def exchange(
    patches: BlockTable,
    messages: DataFrame,
    handler: Callable[[Patch, dict[int, Any]], Columns],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle messages to their patches and call ``handler`` with each patch and its payloads, keyed by sender."""

    def handle_messages(patch_records: list[tuple], inbox: list[tuple]) -> Columns:
        return handler(
            patch_records[0][-1],
            dict(
                sorted((record[1:] for record in inbox), key=lambda message: message[0])
            ),
        )

    return map_cogroups(
        patches.table,
        repartition_evenly(messages, "block", patches.count),
        handle_messages,
        schema,
    )


def group_rows_by_block(block_ids: np.ndarray) -> dict[int, np.ndarray]:
    """Map each block ID, in ascending order, to the row indices where it occurs."""
    order = np.argsort(block_ids, kind="stable")
    starts = np.flatnonzero(np.diff(block_ids[order], prepend=-1))
    return dict(zip(block_ids[order[starts]].tolist(), np.split(order, starts[1:])))


def build_edge_fragments(
    points: Block,
    src_slots: np.ndarray,
    dst_addresses: np.ndarray,
    strengths: np.ndarray,
) -> Iterator[Columns]:
    """Yield fragments that route a block's outgoing edges to the blocks of both endpoints."""
    points = points.with_columns(address=point_addresses(points))
    outgoing = Block(
        {
            "slot": src_slots.astype(np.int32),
            "other": dst_addresses,
            "strength": strengths,
        }
    )
    yield {
        "block": [points.number],
        "turn": [0],
        "data": [(points.compressed(), outgoing.compressed())],
    }
    for block_id, rows in group_rows_by_block(dst_addresses >> SLOT_BITS).items():
        if block_id != points.number:
            yield {
                "block": [block_id],
                "turn": [1],
                "data": [_reverse_edges(points, outgoing.take(rows)).compressed()],
            }


def _reverse_edges(points: Block, edges: Block) -> Block:
    """Swap the source and destination of a block's outgoing edges."""
    return edges.with_columns(
        slot=(edges["other"] & SLOT_MASK).astype(np.int32),
        other=points["address"][edges["slot"]],
    )


def assemble_patches(
    fragments: DataFrame,
    blocks: BlockTable,
    symmetrize: Symmetrize,
    materializer: Materializer = materialize,
    *,
    dealt: bool = True,
) -> BlockTable:
    """Assemble patches from the ``build_edge_fragments`` output of all ``blocks``."""

    def assemble_patch(records: Iterator[tuple]) -> Patch:
        points, outgoing = next(records)[-1]
        local_incoming = _reverse_edges(
            points, outgoing.take(outgoing["other"] >> SLOT_BITS == points.number)
        )
        edges = Block.concat(
            [outgoing, local_incoming, *(record[-1] for record in records)]
        )
        pair_keys, pair_indices = np.unique(
            edges["other"] << SLOT_BITS | edges["slot"], return_inverse=True
        )
        directed_strengths = np.zeros((2, len(pair_keys)), np.float32)
        directed_strengths[0, pair_indices[: outgoing.size]] = outgoing["strength"]
        directed_strengths[1, pair_indices[outgoing.size :]] = edges["strength"][
            outgoing.size :
        ]
        return Patch.of(
            points,
            pair_keys & SLOT_MASK,
            pair_keys >> SLOT_BITS,
            symmetrize(*directed_strengths),
            SLOT_BITS,
        )

    return build_patches(fragments, blocks, assemble_patch, materializer, dealt=dealt)


def build_patches(
    fragments: DataFrame,
    blocks: BlockTable,
    build_patch: Callable[[Iterator[tuple]], Patch],
    materializer: Materializer = materialize,
    *,
    dealt: bool = True,
) -> BlockTable:
    """Build one patch from each block's fragments.

    If ``dealt`` is true, the patches are repartitioned by block so that all exchanges reuse one shuffle of them.
    """

    def process_block(records: Iterator[tuple]) -> Iterator[Columns]:
        patch = build_patch(records)
        yield {"block": [patch.points.number], "data": [patch]}

    patches = materializer(
        map_groups(
            fragments,
            blocks.count,
            process_block,
            BLOCK_SCHEMA,
            ["turn"],
            PATCHES_PER_FILE,
        )
    )
    return replace(
        blocks,
        table=repartition_evenly(patches, "block", blocks.count) if dealt else patches,
    )
