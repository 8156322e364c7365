"""Shared helpers for centroid-based clustering: weighted blocks, label assignment and micro-cluster initialisation.

Seeds are sampled as in k-means|| (Bahmani et al. 2012), so they cover both dense regions and distant outliers. The
micro-clusters only provide initial centres; every later step uses all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewright.blocks import Block, BlockTable, apply_vector_udf, hash_keys
from tablewright.neighbors.distances import nearest_centre

SEEDING_PASSES = 3
MIN_MICRO_CLUSTERS = 64


@contextmanager
def weighted_blocks(rows: DataFrame) -> Iterator[BlockTable]:
    """Cache rows as blocks for multiple passes. ``weight`` is each row's frequency weight and defaults to 1."""
    weight = col("weight") if "weight" in rows.columns else lit(1)
    points_df = rows.select(
        "row_id",
        col("features").cast("array<double>"),
        weight.cast("double").alias("weight"),
    )
    with BlockTable.at_random(points_df).cached() as blocks:
        yield blocks


def label_rows(
    rows: DataFrame, predict_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return each ``row_id`` with the ``cluster`` that ``predict_fn`` assigns to its features."""
    return rows.select(
        "row_id",
        apply_vector_udf(rows.sparkSession, predict_fn, "bigint").alias("cluster"),
    )


def create_empty_labels(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Return a result with the label schema for an empty input DataFrame."""
    return rows.select(
        "row_id",
        *(lit(None).cast("bigint").alias(name) for name in ("cluster", *extra_cols)),
    )


def sum_by_group(
    group_ids: np.ndarray, n_groups: int, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the rows of ``values`` for each of ``n_groups`` groups."""
    if n_groups <= 2 * values.shape[1] <= 128:
        membership = np.zeros((n_groups, len(group_ids)))
        membership[group_ids, np.arange(len(group_ids))] = weights
        return membership @ values
    order = np.argsort(group_ids)
    unique_ids, starts = np.unique(group_ids[order], return_index=True)
    sums = np.zeros((n_groups, values.shape[1]))
    sums[unique_ids] = np.add.reduceat(values[order] * weights[order, None], starts)
    return sums


@dataclass(frozen=True)
class MicroClusters:
    """The total weight and centroid of the rows nearest to each seed row."""

    seeds: Block
    weights: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(
        cls, blocks: BlockTable, max_clusters: int, min_clusters: int = 1, seed: int = 0
    ) -> MicroClusters:
        """Aggregate non-empty weighted blocks into micro-clusters, targeting at least three rows each on average.

        Returns fewer than ``min_clusters`` only if there are not enough distinct points.
        """
        n_seeds = max(
            3 * min_clusters, min(max_clusters, blocks.rows // 3), MIN_MICRO_CLUSTERS
        )
        seeds = None
        for passes_left in range(SEEDING_PASSES, 0, -1):
            n_samples = (n_seeds - (seeds.size if seeds else 0)) // passes_left
            new_seeds = _sample_seeds(
                blocks, seeds, n_samples, seed * SEEDING_PASSES + passes_left
            )
            seeds = Block.concat([seeds, new_seeds]) if seeds else new_seeds

        def compute_moments(block: Block) -> np.ndarray:
            assignments = nearest_centre(block["features"], seeds["features"])[0]
            moments = np.column_stack(
                [
                    np.ones(block.size),
                    block["features"] - seeds["features"][assignments],
                ]
            )
            return sum_by_group(assignments, seeds.size, block["weight"], moments)

        sums = blocks.aggregate(compute_moments)
        is_nonempty = sums[:, 0] > 0
        weights = sums[is_nonempty, 0]
        shift = sums[is_nonempty, 1:] / sums[is_nonempty, :1]
        return cls(
            seeds.take(is_nonempty), weights, seeds["features"][is_nonempty] + shift
        )


def _sample_seeds(
    blocks: BlockTable, seeds: Block | None, n_samples: int, salt: int
) -> Block:
    """Sample distinct points without replacement.

    Sampling is uniform if there are no seeds yet, and weighted by squared distance to the nearest seed otherwise.
    """

    def take_smallest_keys(candidates: Block) -> Block:
        return candidates.take(
            np.unique(candidates["clock"], return_index=True)[1][:n_samples]
        )

    def sample_block(block: Block) -> Block:
        points = block["features"]
        # Hash the coordinates so that duplicate points share a sampling key and are sampled at most once.
        hashes = hash_keys(
            (points + 0.0).view(np.uint64)
            + hash_keys(np.arange(points.shape[1]), salt),
            salt,
        )
        keys = -np.log((hashes.sum(axis=1) + 1.0) / 2.0**64)
        weights = (
            np.ones(block.size)
            if seeds is None
            else nearest_centre(points, seeds["features"])[1]
        )
        is_eligible = weights > 0
        return take_smallest_keys(
            block.take(is_eligible).with_columns(
                clock=keys[is_eligible] / weights[is_eligible]
            )
        )

    return blocks.aggregate(
        sample_block,
        lambda left, right: take_smallest_keys(Block.concat([left, right])),
    )
