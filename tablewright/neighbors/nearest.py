"""Nearest-neighbour joins. Neighbours are ranked by distance rounded to 9 decimals, then by ascending ``row_id``."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, posexplode

from tablewright.blocks import BLOCK_SCHEMA, Block, Columns, RaggedArray
from tablewright.functions.vectors import Metric, get_minkowski_order
from tablewright.neighbors.cells import CellDirectory, SearchRegion
from tablewright.neighbors.distances import RANK_DECIMALS, RANK_TOLERANCE, PointCloud
from tablewright.neighbors.index import (
    BLOCK_ROWS,
    TEAM_BLOCKS,
    SplittableSearch,
    PointIndex,
    Search,
)
from tablewright.operators.aggregates import top_per_group
from tablewright.runtime import materialize_with_count

# Approximate number of neighbours a task holds at once. The candidate count can be a few times higher.
MAX_NEIGHBORS_PER_GROUP = 400_000
# Searches with a larger k are not split, because their partial results would be much larger than the blocks.
MAX_SPLITTABLE_K = 32


def block_rows_for(k: int) -> int:
    """Return a block size larger than k, so that a point's own block is enough to bound its search radius."""
    return max(BLOCK_ROWS, 3 * k)


def group_blocks_for(k: int) -> int:
    """Return the number of blocks per group, reduced for large k to keep a task near ``MAX_NEIGHBORS_PER_GROUP``."""
    return max(1, min(TEAM_BLOCKS, MAX_NEIGHBORS_PER_GROUP // (k * block_rows_for(k))))


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment in a flattened array, given the segment lengths."""
    return np.cumsum(lengths) - lengths


class TopKCandidates:
    """Accumulates the k nearest candidates for each query.

    Each initial ``radius`` must contain at least k candidates, and shrinks as candidates are added.
    Unless ``precise`` is set, near ties are resolved in single precision.
    """

    def __init__(self, radius: np.ndarray, k: int, precise: bool):
        self.radius = radius.copy()
        self.k = k
        self.precise = precise
        self.found: list[Block] = []

    @staticmethod
    def first_radius(points: np.ndarray, k: int) -> np.ndarray:
        """Return a Euclidean radius around each point that contains k of the points, or infinity if there are fewer."""
        if len(points) < k:
            return np.full(len(points), np.inf)
        return PointCloud(points).kth_distance(points, k, 2) + RANK_TOLERANCE

    def add(self, candidates: Block) -> None:
        """Add candidates, each with a ``query`` index, a ``distance`` and any additional columns."""
        self.found.append(candidates)
        if sum(batch.size for batch in self.found[1:]) >= self.k * len(self.radius):
            self._shrink()

    def _shrink(self) -> None:
        """Reduce each radius to the current k-th smallest distance and prune the candidates outside it."""
        candidates = Block.concat(self.found)
        counts = np.bincount(candidates["query"], minlength=len(self.radius))
        has_k = counts >= self.k
        kth_keys = np.sort(_sort_keys(candidates))[
            segment_starts(counts)[has_k] + self.k - 1
        ]
        upper_bound = (
            (kth_keys.astype(np.uint32) + 1).view(np.float32).astype(np.float64)
        )
        self.radius[has_k] = np.fmin(self.radius[has_k], upper_bound + RANK_TOLERANCE)
        self.found = [
            candidates.take(
                np.flatnonzero(
                    candidates["distance"] <= self.radius[candidates["query"]]
                )
            )
        ]

    def neighbors(self) -> tuple[np.ndarray, Block]:
        """Return the neighbour count per query and the flattened neighbour columns, sorted by query and distance."""
        self._shrink()
        candidates = self.found.pop()
        if not self.precise:
            sort_idx = np.argsort(_sort_keys(candidates))
        elif "row_id" in candidates:
            sort_idx = np.lexsort(
                (
                    candidates["row_id"],
                    candidates["distance"].round(RANK_DECIMALS),
                    candidates["query"],
                )
            )
        else:
            sort_idx = np.argsort(candidates["distance"])
            query_idx = candidates["query"][sort_idx].astype(
                np.min_scalar_type(len(self.radius))
            )
            sort_idx = sort_idx[np.argsort(query_idx, kind="stable")]
        counts = np.bincount(candidates["query"], minlength=len(self.radius))
        rank = np.arange(candidates.size) - np.repeat(segment_starts(counts), counts)
        return np.minimum(counts, self.k), candidates.take(sort_idx[rank < self.k])


class NearestSearch(TopKCandidates, SplittableSearch):
    """Finds the exact k nearest indexed rows for each query.

    ``carry`` lists the neighbour columns to include, and ``limit`` is the maximum distance.
    """

    def __init__(
        self,
        queries: Block,
        home_block: Block,
        directory: CellDirectory,
        *,
        k: int,
        order: float,
        carry: Sequence[str],
        limit: float = math.inf,
    ):
        self.queries = queries
        self.home = home_block.number
        self.order = order
        self.carry = carry
        if home_block.size >= k:
            initial_radius = PointCloud(home_block["features"]).kth_distance(
                self.cloud.points, k, order
            )
        else:
            initial_radius = directory.radius_holding(self.cloud.points, k, order)
        super().__init__(
            np.minimum(initial_radius + RANK_TOLERANCE, limit), k, precise=True
        )
        home_cell = directory.cell_of_block(home_block.number)
        self.cells = directory.cells_within(self.reach_into(home_cell)) | {home_cell}

    @cached_property
    def cloud(self) -> PointCloud:
        return PointCloud(self.queries["features"])

    def reach_into(self, cell: int) -> SearchRegion:
        return SearchRegion(self.cloud.points, self.radius, self.order)

    def meet(self, other: Block, cloud: PointCloud) -> Iterable[Columns]:
        lower_bound = self.cloud.gaps_to(cloud, self.order)
        active_idx = np.flatnonzero(
            (lower_bound <= self.radius) | (other.number == self.home)
        )
        if len(active_idx):
            rows, columns, distance = cloud.within(
                self.cloud.points[active_idx],
                self.radius[active_idx],
                self.order,
                k=self.k,
            )
            carry_columns = {name: other[name][columns] for name in self.carry}
            self.add(
                Block(
                    {"query": active_idx[rows], "distance": distance, **carry_columns}
                )
            )
        return ()

    def findings(self) -> Iterable[Block]:
        if self.found:
            self._shrink()
        return self.found

    def absorb(self, partial_result: Block) -> None:
        self.add(partial_result)

    def finish(self) -> Iterable[Columns]:
        counts, neighbors = self.neighbors()
        neighbor_lists = {
            f"neighbor_{name}": RaggedArray(counts, neighbors[name])
            for name in ("distance", *self.carry)
        }
        yield {**self.queries, **neighbor_lists}


def _sort_keys(candidates: Block) -> np.ndarray:
    """Pack (query, distance) into one integer sort key. Non-negative floats sort the same as their bit patterns."""
    with np.errstate(over="ignore"):
        return candidates["query"].astype(np.int64, copy=False) << 32 | candidates[
            "distance"
        ].astype(np.float32).view(np.uint32)


def build_knn_index(rows: DataFrame, k: int) -> PointIndex:
    """Build an index for up to k neighbours. Duplicates of a vector beyond the first k never rank, so are dropped."""
    candidates_df, row_count = materialize_with_count(
        top_per_group(rows, ["features"], ["row_id"], k)
    )
    return PointIndex.build(candidates_df, row_count, block_rows_for(k))


def find_neighbor_lists(
    index: PointIndex,
    queries: DataFrame | None,
    k: int,
    metric: Metric = "euclidean",
    *,
    values: Sequence[str] = (),
) -> DataFrame:
    """Return one row per query with the arrays ``neighbor_distance``, ``neighbor_row_id`` and ``neighbor_<value>``.

    ``values`` names numeric columns of the indexed rows. Query columns must not contain nulls, and all except
    ``features`` are passed through. If ``queries`` is None, the indexed rows are used as the queries.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    order = get_minkowski_order(metric)
    carry = ("row_id", *values)
    query_dtypes = (
        [("row_id", "bigint")] if queries is None else queries.drop("features").dtypes
    )
    fields = [f"{name} {dtype}" for name, dtype in query_dtypes] + [
        "neighbor_row_id array<bigint>"
    ]
    fields += [f"neighbor_{name} array<double>" for name in ("distance", *values)]

    def create_search(
        block: Block, home_block: Block, directory: CellDirectory
    ) -> Search:
        return NearestSearch(
            block, home_block, directory, k=k, order=order, carry=carry
        )

    return index.search(
        create_search,
        ", ".join(fields),
        queries,
        group_blocks_for(k),
        divisible=k <= MAX_SPLITTABLE_K,
    )


def _to_edges(neighbors_df: DataFrame, *keep: str) -> DataFrame:
    exploded_df = neighbors_df.select(
        "row_id", *keep, posexplode(arrays_zip("neighbor_row_id", "neighbor_distance"))
    )
    return exploded_df.selectExpr(
        "row_id",
        "pos + 1 AS neighbor_rank",
        "col.neighbor_row_id AS neighbor_id",
        "col.neighbor_distance AS distance",
        *keep,
    )


def knn_join(
    queries: DataFrame, rows: DataFrame, k: int, metric: Metric = "euclidean"
) -> DataFrame:
    """Join each query to its exact k nearest ``rows``.

    The result has the columns ``row_id``, ``neighbor_rank``, ``neighbor_id`` and ``distance``.
    """
    index = build_knn_index(rows.select("row_id", "features"), k)
    return _to_edges(
        find_neighbor_lists(index, queries.select("row_id", "features"), k, metric)
    )


def neighbor_graph(rows: DataFrame, k: int, metric: Metric = "euclidean") -> DataFrame:
    """Return the ``knn_join`` of a table with itself, excluding self-matches but keeping duplicate vectors."""
    rows = rows.select("row_id", "features")
    index = build_knn_index(rows, k + 1)
    return to_edges_excluding_self(
        find_neighbor_lists(
            index, None if index.blocks.rows == rows.count() else rows, k + 1, metric
        ),
        k,
    )


def to_edges_excluding_self(neighbors_df: DataFrame, k: int) -> DataFrame:
    """Explode lists of k + 1 neighbours into ranked edges, dropping self-matches and keeping the top k."""
    edges_df = _to_edges(
        neighbors_df.withColumn(
            "own_rank", expr("array_position(neighbor_row_id, row_id)")
        ),
        "own_rank",
    )
    adjusted_rank = expr("neighbor_rank - int(own_rank BETWEEN 1 AND neighbor_rank)")
    reranked_df = edges_df.filter("neighbor_id != row_id").withColumn(
        "neighbor_rank", adjusted_rank
    )
    return reranked_df.filter(col("neighbor_rank") <= k).drop("own_rank")


class _CoreSearch(NearestSearch):
    """Computes core distances, skipping points that already have k rows within ``floor`` in their own block."""

    def __init__(
        self,
        block: Block,
        directory: CellDirectory,
        k: int,
        order: float,
        limit: float,
        floor: float,
    ):
        points = block["features"]
        self.block = block
        self.floor = floor
        self.searching = np.ones(block.size, bool)
        if floor > 0 and block.size >= k:
            max_norm_ratio = max(1.0, points.shape[1] ** (1 / order - 0.5))
            # Always include the first point so that the query set is never empty.
            self.searching[1:] = (
                PointCloud(points).kth_distance(points[1:], k, 2) * max_norm_ratio
                > floor
            )
        super().__init__(
            self.queries,
            block,
            directory,
            k=k,
            order=order,
            carry=["weight"],
            limit=limit,
        )

    @cached_property
    def queries(self) -> Block:
        return self.block.take(self.searching)

    def finish(self) -> Iterable[Columns]:
        counts, neighbors = self.neighbors()
        cum_weights = np.concatenate([[0], np.cumsum(neighbors["weight"])])
        offsets = segment_starts(counts)
        kth_idx = np.searchsorted(cum_weights, cum_weights[offsets] + self.k) - 1
        core = np.zeros(self.block.size)
        core[self.searching] = np.where(
            kth_idx < offsets + counts,
            neighbors["distance"].take(kth_idx, mode="clip"),
            np.inf,
        )
        core[core <= self.floor] = 0
        yield {
            "block": [self.block.number],
            "data": [self.block.with_columns(core=core)],
        }


def with_core_distances(
    index: PointIndex,
    k: int,
    metric: Metric,
    limit: float = math.inf,
    floor: float = 0.0,
) -> PointIndex:
    """Add a ``core`` distance column to an index of weighted points.

    The core distance is the smallest radius containing k rows, including the point's own duplicates. Distances above
    ``limit`` are reported as infinity and those up to ``floor`` as 0, which avoids most of the search.
    """
    order = get_minkowski_order(metric)

    def create_search(
        block: Block, _home_block: Block, directory: CellDirectory
    ) -> Search:
        return _CoreSearch(block, directory, k, order, limit, floor)

    blocks_df = index.search(
        create_search,
        BLOCK_SCHEMA,
        team_blocks=group_blocks_for(k),
        divisible=k <= MAX_SPLITTABLE_K,
    )
    return index.with_blocks(blocks_df)
