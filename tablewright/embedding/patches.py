"""The k-nearest-neighbour graph used for embeddings. Neighbours are found by probing, which bounds the cost per row."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from tablewright.blocks import Block, BlockTable, Columns, map_records
from tablewright.embedding.pca import PrincipalAxes
from tablewright.graph.patches import (
    FRAGMENT_SCHEMA,
    Symmetrize,
    assemble_patches,
    build_edge_fragments,
)
from tablewright.neighbors.copies import DistinctPoints
from tablewright.neighbors.distances import CACHE_ENTRIES, chunk_slices
from tablewright.neighbors.index import PointIndex
from tablewright.neighbors.nearest import block_rows_for
from tablewright.neighbors.probing import map_nearest
from tablewright.runtime import Materializer, materialize

_PASSTHROUGH_COLUMNS = ("weight", "address")

# Maps each point's neighbour distances and duplicate counts (the point itself first) to edge weights; 0 means no edge.
EdgeWeightFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LayoutInput:
    """Precomputed inputs shared by all embeddings of a table, regardless of their settings."""

    distinct: DistinctPoints
    index: PointIndex
    axes: PrincipalAxes
    neighbors: int
    stored_lists: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, n_neighbors: int) -> LayoutInput:
        """Prepare rows with ``row_id`` and finite ``features`` for graphs of up to ``n_neighbors`` edges per point."""
        distinct = DistinctPoints.of(df)
        index = PointIndex.build(
            distinct.points, distinct.count, block_rows_for(n_neighbors)
        )
        return cls(distinct, index, PrincipalAxes.fit(index.blocks), n_neighbors)

    def materialize(self) -> LayoutInput:
        """Run the neighbour search once and materialise the result for reuse across graphs."""
        knn_df = map_nearest(
            self.index,
            self.neighbors,
            _PASSTHROUGH_COLUMNS,
            lambda block: [{"data": [block]}],
            "data binary",
        )
        return replace(self, stored_lists=materialize(knn_df))

    def patches(
        self,
        k: int,
        weight_fn: EdgeWeightFn,
        symmetrize: Symmetrize,
        materializer: Materializer | None = None,
        *,
        dealt: bool = True,
    ) -> BlockTable:
        """Build the patches of the k-nearest-neighbour graph, where ``k`` includes the point itself."""

        def build_weighted_edges(block: Block) -> Iterator[Columns]:
            distances, duplicate_counts, targets = (
                block[f"neighbor_{name}"][:, :k]
                for name in ("distance", *_PASSTHROUGH_COLUMNS)
            )
            chunks = chunk_slices(*distances.shape, 2 * CACHE_ENTRIES)
            edge_weights = np.concatenate(
                [
                    weight_fn(distances[chunk], duplicate_counts[chunk])
                    for chunk in chunks
                ]
            )
            has_edge = edge_weights > 0
            local_points = Block(
                {name: block[name] for name in ("row_id", "features", "weight")},
                block.number,
            )
            return build_edge_fragments(
                local_points,
                np.nonzero(has_edge)[0],
                targets[has_edge],
                edge_weights[has_edge],
            )

        if self.stored_lists is None:
            fragments_df = map_nearest(
                self.index,
                k,
                _PASSTHROUGH_COLUMNS,
                build_weighted_edges,
                FRAGMENT_SCHEMA,
            )
        else:
            fragments_df = map_records(
                self.stored_lists, build_weighted_edges, FRAGMENT_SCHEMA
            )
        return assemble_patches(
            fragments_df,
            self.index.blocks,
            symmetrize,
            materializer or materialize,
            dealt=dealt,
        )


def solve_scales(
    residual_fn: Callable[[np.ndarray], np.ndarray],
    low: np.ndarray,
    high: np.ndarray,
    n_iter: int = 13,
) -> np.ndarray:
    """Find each row's root of the increasing ``residual_fn`` between ``low`` and ``high`` by log-scale bisection."""
    for _ in range(n_iter):
        mid = np.sqrt(low * high)
        is_above_root = residual_fn(mid) > 0
        low = np.where(is_above_root, low, mid)
        high = np.where(is_above_root, mid, high)
    return np.sqrt(low * high)
