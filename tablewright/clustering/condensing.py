"""BIRCH-style summaries of nearby rows. Their radius is bounded but their count is not, so they stay in a DataFrame."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import Block, Columns
from tablewright.clustering.summaries import sum_by_group
from tablewright.neighbors.copies import DistinctPoints
from tablewright.neighbors.index import PointIndex
from tablewright.runtime import materialize_with_count


@dataclass(frozen=True)
class CondensedRows:
    """Weighted summaries and their membership mapping.

    ``summaries`` has ``count`` rows with ``row_id``, ``features`` and ``weight``. ``members`` maps each member's
    ``row_id`` to its ``summary``.
    """

    summaries: DataFrame
    count: int
    members: DataFrame

    @classmethod
    def of(cls, distinct: DistinctPoints, radius: float) -> CondensedRows:
        """Condense each block of nearby points into summaries with a root mean square radius of at most ``radius``."""
        blocks = (
            PointIndex.build(distinct.points, distinct.count)
            .blocks.map(partial(_gather, radius))
            .materialize()
        )
        summaries_df, n_summaries = materialize_with_count(
            blocks.to_rows(
                _summarize, "row_id bigint, features array<double>, weight double"
            )
        )
        return cls(
            summaries_df,
            n_summaries,
            blocks.to_rows(lambda block: block, "row_id bigint, summary bigint"),
        )

    def expand(self, results_df: DataFrame) -> DataFrame:
        """Join results keyed by summary ``row_id`` back to the members. Fan-out is at most one block per summary."""
        return self.members.join(
            results_df.withColumnRenamed("row_id", "summary"), "summary"
        ).drop("summary")


def _gather(radius: float, block: Block) -> Block:
    """Assign each point to the nearest summary, or start a new one if adding the point would exceed ``radius``."""
    centres = np.empty_like(block["features"])
    weights = np.zeros(block.size)
    scatter = np.zeros(block.size)
    seed_rows: list[int] = []
    seed_by_row = np.arange(block.size)
    for row_idx, (point, weight) in enumerate(
        zip(block["features"], block["weight"].tolist())
    ):
        if seed_rows:
            offsets = point - centres[: len(seed_rows)]
            sq_dists = np.einsum("ij,ij->i", offsets, offsets)
            nearest = sq_dists.argmin()
            new_weight = weights[nearest] + weight
            new_scatter = (
                scatter[nearest]
                + sq_dists[nearest] * weights[nearest] * weight / new_weight
            )
            if new_scatter <= new_weight * radius**2:
                centres[nearest] += offsets[nearest] * (weight / new_weight)
                weights[nearest], scatter[nearest], seed_by_row[row_idx] = (
                    new_weight,
                    new_scatter,
                    seed_rows[nearest],
                )
                continue
        centres[len(seed_rows)], weights[len(seed_rows)] = point, weight
        seed_rows.append(row_idx)
    return block.with_columns(summary=block["row_id"][seed_by_row])


def _summarize(block: Block) -> Columns:
    return aggregate_rows(block, block["summary"])


def aggregate_rows(block: Block, group_keys: np.ndarray) -> Block:
    """Return one row per group, with its key as ``row_id``, its total ``weight`` and its weighted mean ``features``."""
    unique_keys, group_idx = np.unique(group_keys, return_inverse=True)
    weights = np.bincount(group_idx, block["weight"])
    sums = sum_by_group(group_idx, len(unique_keys), block["weight"], block["features"])
    return Block(
        {"row_id": unique_keys, "features": sums / weights[:, None], "weight": weights}
    )
