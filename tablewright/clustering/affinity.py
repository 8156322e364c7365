"""Affinity propagation (Frey and Dueck 2007), in its hierarchical, weighted form (Zhang, Furtlehner and Sebag 2008).

Message passing runs in parallel within blocks of nearby points. Each selected exemplar then represents the rows
assigned to it, and selection is repeated on the exemplars, regrouped into new blocks, until their number stabilizes.
Exemplars stay in a distributed DataFrame regardless of their number.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, percentile_approx

from tablewright.blocks import Block, BlockTable, Columns
from tablewright.clustering.condensing import aggregate_rows
from tablewright.clustering.summaries import create_empty_labels
from tablewright.neighbors.copies import DistinctPoints
from tablewright.neighbors.distances import lengths, pairwise_distances
from tablewright.neighbors.index import PointIndex, nearby_blocks
from tablewright.neighbors.nearest import find_neighbor_lists
from tablewright.runtime import materialize_with_count, run_concurrently
from tablewright.settings import require_between, require_positive, warn_unconverged

MESSAGE_BLOCK_ROWS = 320
# The first rounds scale the per-exemplar penalty by these factors, leaving more candidates for later rounds.
WARMUP_PREFERENCE_SCALES = (1 / 32, 1 / 6)
# Stop once a round at the full penalty removes less than this fraction of the exemplars.
CONVERGENCE_FRACTION = 0.05
NUM_RANDOM_CANDIDATES = 8


@dataclass(frozen=True)
class AffinityPropagation:
    """Affinity propagation with negative squared distance as the similarity and its median as the preference.

    The output also includes ``exemplar_id``. ``max_iter`` and ``convergence_iter`` assume a damping of 0.5 and are
    scaled up for higher damping, which slows the message updates.
    """

    damping: float = 0.5
    max_iter: int = 200
    convergence_iter: int = 15
    seed: int = 0

    def __post_init__(self) -> None:
        require_between(self, damping=(0.5, 0.999))
        require_positive(self, "max_iter", "convergence_iter")

    def fit_predict(self, rows: DataFrame) -> DataFrame:
        distinct = DistinctPoints.of(rows)
        if distinct.count == 0:
            return create_empty_labels(rows, "exemplar_id")
        points = distinct.points.drop("weight")
        means, index = run_concurrently(
            rows.sparkSession,
            lambda: self._cluster_means(distinct),
            lambda: PointIndex.build(points, distinct.count),
        )
        # The best exemplar for a cluster is the row closest to its mean.
        nearest_df = find_neighbor_lists(index, means, k=1).selectExpr(
            "neighbor_row_id[0] AS row_id"
        )
        exemplars = PointIndex.build(
            *materialize_with_count(points.join(nearest_df, "row_id", "left_semi"))
        )
        labels_df = find_neighbor_lists(exemplars, points, k=1).selectExpr(
            "row_id", "neighbor_row_id[0] AS cluster"
        )
        return distinct.expand(labels_df).withColumn("exemplar_id", col("cluster"))

    def _cluster_means(self, distinct: DistinctPoints) -> DataFrame:
        penalty = self._median_squared_distance(distinct.rows)
        warmup_scales = list(WARMUP_PREFERENCE_SCALES)
        candidates_df = distinct.points
        count = distinct.count
        while True:
            blocks = nearby_blocks(
                candidates_df.select("row_id", "features", "weight"),
                count,
                MESSAGE_BLOCK_ROWS,
            )
            scale = warmup_scales.pop(0) if warmup_scales and blocks.count > 1 else 1
            schema = (
                "row_id bigint, features array<double>, weight double, at_rest boolean"
            )
            exemplars_df = blocks.to_rows(partial(self._elect, scale * penalty), schema)
            candidates_df, count, converged = materialize_with_count(
                exemplars_df, bool_and("at_rest")
            )
            if scale == 1 and (
                blocks.count == 1 or count > (1 - CONVERGENCE_FRACTION) * blocks.rows
            ):
                if not converged:
                    warn_unconverged(self, "max_iter")
                return candidates_df.select("row_id", "features")

    def _median_squared_distance(self, rows: DataFrame) -> float:
        """Estimate the median squared distance by pairing each row with a few randomly sampled rows."""

        def sample_squared_distances(block: Block) -> Columns:
            rng = np.random.default_rng([self.seed, block.number])
            points = block["features"]
            diffs = (
                points - rng.choice(points, block.size)
                for _ in range(NUM_RANDOM_CANDIDATES)
            )
            return {"square": np.concatenate([lengths(diff, 2) ** 2 for diff in diffs])}

        distances_df = BlockTable.at_random(rows).to_rows(
            sample_squared_distances, "square double"
        )
        return distances_df.agg(percentile_approx("square", 0.5)).first()[0]

    def _elect(self, penalty: float, block: Block) -> Columns:
        """Select a block's exemplars and return one row for each, with the total weight and mean of its members."""
        squared_distances = (
            pairwise_distances(block["features"], block["features"])[0] ** 2
        )
        exemplars, converged = self._pass_messages(
            squared_distances * block["weight"][:, None], penalty
        )
        merged = aggregate_rows(
            block,
            block["row_id"][exemplars[squared_distances[:, exemplars].argmin(axis=1)]],
        )
        return merged.with_columns(at_rest=np.full(merged.size, converged))

    def _pass_messages(
        self, costs: np.ndarray, penalty: float
    ) -> tuple[np.ndarray, bool]:
        """Run message passing and return the lowest-cost exemplar set found and whether the run converged."""
        best_exemplars = np.argmin(costs.sum(axis=0), keepdims=True)
        best_cost = costs[:, best_exemplars].sum() + penalty
        exemplars = None
        stable_iters = 0
        if best_cost <= 2 * penalty:
            return best_exemplars, True
        similarity = -costs - penalty * np.eye(len(costs))
        similarity *= 1 + 1e-9 * np.random.default_rng(self.seed).normal(
            size=similarity.shape
        )
        responsibility = np.zeros_like(similarity)
        availability = np.zeros_like(similarity)

        iter_scale = 0.5 / (1 - self.damping)
        for _ in range(math.ceil(self.max_iter * iter_scale)):
            responsibility += (1 - self.damping) * (
                _compute_responsibilities(similarity, availability) - responsibility
            )
            availability += (1 - self.damping) * (
                _compute_availabilities(responsibility) - availability
            )
            exemplars, previous = (
                np.flatnonzero(responsibility.diagonal() + availability.diagonal() > 0),
                exemplars,
            )
            stable_iters = (
                stable_iters + 1
                if len(exemplars) and np.array_equal(exemplars, previous)
                else 0
            )
            if stable_iters >= self.convergence_iter * iter_scale:
                return best_exemplars, True
            if (
                len(exemplars)
                and (
                    cost := costs[:, exemplars].min(axis=1).sum()
                    + penalty * len(exemplars)
                )
                < best_cost
            ):
                best_exemplars, best_cost = exemplars, cost
        return best_exemplars, False


def _compute_responsibilities(
    similarity: np.ndarray, availability: np.ndarray
) -> np.ndarray:
    scores = similarity + availability
    row_idx = np.arange(len(similarity))
    best_idx = scores.argmax(axis=1)
    result = similarity - scores[row_idx, best_idx][:, None]
    scores[row_idx, best_idx] = scores.min()
    result[row_idx, best_idx] = similarity[row_idx, best_idx] - scores.max(axis=1)
    return result


def _compute_availabilities(responsibility: np.ndarray) -> np.ndarray:
    positive_responsibility = np.maximum(responsibility, 0)
    np.fill_diagonal(positive_responsibility, 0)
    column_sums = positive_responsibility.sum(axis=0)
    result = np.minimum(
        responsibility.diagonal() + column_sums - positive_responsibility, 0
    )
    np.fill_diagonal(result, column_sums)
    return result
