"""Batched message exchange between patches with overlapping halos.

In a high-degree graph, a point lies in the halos of dozens of patches, and of more as the table grows. Neighbouring
patches therefore form a *patch group* (the ``team`` column) that shares a task, and a point's value is sent only once
to each group.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import (
    BlockTable,
    Columns,
    compressed,
    repartition_evenly,
    map_records,
    stream_cogroups,
)
from tablewright.graph.patches import Patch
from tablewright.runtime import parallelism

# Maximum group size, since a task holds all serialized patches of one group in memory.
PATCHES_PER_GROUP = 48
_MESSAGE_BATCH_SCHEMA = "team int, sender int, data binary"


class Outbox(NamedTuple):
    """A patch's outgoing messages.

    ``letters`` maps each destination block to a pair of ascending row indices into ``values`` and message metadata.
    """

    values: np.ndarray
    letters: dict[int, tuple[np.ndarray, Any]]


# The values and metadata that a patch received, keyed by sender in ascending order.
Inbox = dict[int, tuple[np.ndarray, Any]]


@dataclass(frozen=True)
class PatchGroups:
    """A graph's ``patches`` patches, partitioned into ``count`` groups. All exchanges reuse one shuffle of them."""

    table: DataFrame
    count: int
    patches: int

    @classmethod
    def of(cls, patches: BlockTable) -> PatchGroups:
        num_cores = parallelism(patches.table.sparkSession)
        num_patches = max(patches.count, 1)
        num_groups = min(
            num_patches,
            num_cores * math.ceil(num_patches / (num_cores * PATCHES_PER_GROUP)),
        )
        table = patches.table.selectExpr(
            f"int(bigint(block) * {num_groups} div {num_patches}) AS team", "data"
        )
        return cls(
            repartition_evenly(table, "team", num_groups, 1), num_groups, num_patches
        )

    def start(self, build_outbox: Callable[[Patch], Outbox]) -> DataFrame:
        """Return the initial message batches."""
        build_batches = partial(_build_message_batches, self.count, self.patches)
        return map_records(
            self.table,
            lambda _, patch: build_batches(patch, build_outbox(patch)),
            _MESSAGE_BATCH_SCHEMA,
        )

    def exchange(
        self, parcels: DataFrame, react: Callable[[Patch, Inbox], Outbox]
    ) -> DataFrame:
        """Deliver the message batches in ``parcels``, call ``react`` on each patch and return the next batches."""
        build_batches = partial(_build_message_batches, self.count, self.patches)
        return self._deliver(
            parcels,
            lambda patch, inbox: build_batches(patch, react(patch, inbox)),
            _MESSAGE_BATCH_SCHEMA,
        )

    def finish(
        self, parcels: DataFrame, react: Callable[[Patch, Inbox], Columns], schema: str
    ) -> DataFrame:
        """Deliver the final message batches and return the rows that ``react`` produces for each patch."""
        return self._deliver(
            parcels, lambda patch, inbox: [react(patch, inbox)], schema
        )

    def _deliver(
        self,
        parcels: DataFrame,
        react: Callable[[Patch, Inbox], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        return stream_cogroups(
            self.table,
            repartition_evenly(parcels, "team", self.count, 1),
            partial(_deliver_messages, react),
            schema,
        )


def _build_message_batches(
    teams: int, patches: int, sender: Patch, dispatch: Outbox
) -> Iterator[Columns]:
    """Yield one batch per destination group, with the values its recipients need and a bitmask for each recipient."""
    for group_id, recipients in groupby(
        sorted(dispatch.letters), key=lambda block_id: block_id * teams // patches
    ):
        messages = {recipient: dispatch.letters[recipient] for recipient in recipients}
        recipient_masks = np.zeros((len(messages), len(dispatch.values)), bool)
        for mask, (rows, _) in zip(recipient_masks, messages.values()):
            mask[rows] = True
        group_mask = recipient_masks.any(axis=0)
        metadata_by_recipient = {
            recipient: metadata for recipient, (_, metadata) in messages.items()
        }
        payload = (
            compressed(dispatch.values[group_mask]),
            np.packbits(recipient_masks[:, group_mask], axis=1),
            metadata_by_recipient,
        )
        yield {"team": [group_id], "sender": [sender.points.number], "data": [payload]}


def _deliver_messages(
    react: Callable[[Patch, Inbox], Iterable[Columns]],
    members: Iterator[tuple],
    parcels: Iterator[tuple],
) -> Iterator[Columns]:
    messages_by_recipient = defaultdict(list)
    for _, sender, (values, bitmasks, metadata_by_recipient) in sorted(
        parcels, key=lambda batch: batch[1]
    ):
        for bitmask, (recipient, metadata) in zip(
            bitmasks, metadata_by_recipient.items()
        ):
            messages_by_recipient[recipient].append((sender, values, bitmask, metadata))
    for _, patch in members:
        inbox = {
            sender: (
                values.compress(np.unpackbits(bitmask, count=len(values)), axis=0),
                metadata,
            )
            for sender, values, bitmask, metadata in messages_by_recipient[
                patch.points.number
            ]
        }
        yield from react(patch, inbox)
