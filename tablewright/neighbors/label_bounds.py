"""Bounds on a point's mean distance to the rows of a label, using only the label's centroid and variance.

That mean is at least the distance to the centroid and at most the root mean square distance. Of many labels, only a
few can therefore be a point's nearest, and the rows of the others can be pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablewright.blocks import Block, BlockTable
from tablewright.neighbors.distances import PointCloud, lengths

# The bounds are broadcast, so above this many labels pruning is disabled and all rows are scanned.
MAX_BOUNDED_LABELS = 50_000


@dataclass(frozen=True)
class LabelBounds:
    """Per-label statistics: one row with ``labelling``, ``label``, ``size``, ``centre`` and ``scatter``."""

    labels: Block

    @classmethod
    def of(cls, blocks: BlockTable) -> LabelBounds | None:
        """Aggregate statistics from blocks of labelled rows. Return None if there are no labels, or too many."""

        def compute_stats(block: Block) -> Block:
            keys = {name: block[name] for name in ("labelling", "label")}
            row_stats = {
                "size": np.ones(block.size),
                "centre": block["features"],
                "scatter": np.zeros(block.size),
            }
            return _merge_label_stats(Block(keys | row_stats))

        def merge_stats(left: Block | None, right: Block | None) -> Block | None:
            merged = (
                None
                if left is None or right is None
                else _merge_label_stats(Block.concat([left, right]))
            )
            return (
                merged
                if merged is not None and merged.size <= MAX_BOUNDED_LABELS
                else None
            )

        stats = blocks.aggregate(compute_stats, merge_stats)
        return None if stats is None else cls(stats)

    def for_rows(self, rows: Block) -> CandidateLabels:
        """Bound each row's mean distance to its nearest other label. All ``rows`` must belong to one labelling."""
        stats = self.labels.take(self.labels["labelling"] == rows["labelling"][0])
        upper_bounds = np.empty(rows.size)
        variances = stats["scatter"] / stats["size"]
        for chunk, distances, error in PointCloud(stats["centre"]).distances(
            rows["features"]
        ):
            rms_dists = np.sqrt((distances + error) ** 2 + variances)
            upper_bounds[chunk] = np.where(
                rows["label"][chunk, None] == stats["label"], np.inf, rms_dists
            ).min(axis=1)
        return CandidateLabels(rows, stats, upper_bounds * (1 + 1e-9))


@dataclass(frozen=True)
class CandidateLabels:
    rows: Block
    labels: Block
    ceilings: np.ndarray

    def among(self, labels: np.ndarray) -> np.ndarray:
        """Return a mask of which ``labels`` (sorted ascending) are each row's own label or may be its nearest.

        Results for the first and last label are independent of the other labels, including rounding effects.
        """
        points = self.rows["features"]
        centres = self.labels["centre"][np.searchsorted(self.labels["label"], labels)]
        lower_bounds = np.concatenate(
            [distances for _, distances, _ in PointCloud(centres).distances(points)]
        )
        for boundary in {0, len(labels) - 1}:
            lower_bounds[:, boundary] = lengths(points - centres[boundary], 2)
        return (lower_bounds <= self.ceilings[:, None]) | (
            self.rows["label"][:, None] == labels
        )


def _merge_label_stats(parts: Block) -> Block:
    parts = parts.take(np.lexsort((parts["label"], parts["labelling"])))
    is_first = np.append(
        True, (np.diff(parts["labelling"]) != 0) | (np.diff(parts["label"]) != 0)
    )
    starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    first_rows = parts.take(starts)
    size = np.add.reduceat(parts["size"], starts)
    offsets = parts["centre"] - first_rows["centre"][group_ids]
    shift = np.add.reduceat(offsets * parts["size"][:, None], starts) / size[:, None]
    scatter = np.add.reduceat(
        parts["scatter"] + parts["size"] * lengths(offsets - shift[group_ids], 2) ** 2,
        starts,
    )
    return first_rows.with_columns(
        size=size, centre=first_rows["centre"] + shift, scatter=scatter
    )
