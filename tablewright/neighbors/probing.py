"""Approximate nearest neighbours at a bounded cost per row.

Exact search joins each block to every block that any of its points might need, which in high dimensions is all of them.
This module routes each point individually to its few nearest blocks, and only if they are closer than the k-th
neighbour in its own block. The result is exact whenever at most ``probes`` blocks meet that condition.

For large k the responses would be much larger than the blocks, so the probed blocks are shuffled to the points instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tablewright.blocks import Block, Columns, RaggedArray, map_groups, map_records
from tablewright.neighbors.cells import CellDirectory, cell_of_block
from tablewright.neighbors.distances import CACHE_ENTRIES, PointCloud, box_distance
from tablewright.neighbors.index import FAN_OUT, PointIndex, Search
from tablewright.neighbors.nearest import (
    TopKCandidates,
    to_edges_excluding_self,
    build_knn_index,
    segment_starts,
)
from tablewright.operators.joins import skew_safe_lookup_join
from tablewright.runtime import materialize

DEFAULT_PROBES = 32
# Largest k for which query points are shuffled to the blocks they probe.
SMALL_K_THRESHOLD = 32
# A point's address is its block number, followed by this many bits for its offset within the block.
SLOT_BITS = 16
SLOT_MASK = (1 << SLOT_BITS) - 1
_NO_BOX = int(np.float32(np.inf).view(np.int32)) << 32
_PROBE_REQUEST_SCHEMA = "block int, sender int, data binary"


def point_addresses(block: Block) -> np.ndarray:
    """Return the packed (block number, offset) address of each point in a block."""
    if block.size > SLOT_MASK:
        raise ValueError("too many neighbours: their blocks cannot be addressed")
    return (block.number << SLOT_BITS) + np.arange(block.size)


class _ProbeResponse(NamedTuple):
    """A block's dictionary-encoded response to a probe request. Each candidate is an index into ``carried``."""

    queries: np.ndarray
    counts: np.ndarray
    distances: np.ndarray
    places: np.ndarray
    carried: Block

    def candidates(self) -> Block:
        decoded = self.carried.take(self.places)
        return decoded.with_columns(
            query=np.repeat(self.queries, self.counts), distance=self.distances
        )


class _ProbeQueries(NamedTuple):
    """Query points that each probe at most ``limits`` blocks of a cell."""

    queries: Block
    limits: np.ndarray

    def touched(self, low: np.ndarray, high: np.ndarray) -> list[int]:
        return (
            [box for box, _ in _nearest_boxes(self.queries, low, high, self.limits)]
            if self.queries.size
            else []
        )


class _ProbeSearch(TopKCandidates, Search):
    """Searches each point's own block and its probed blocks, then passes the neighbour lists to ``work``.

    There can be millions of candidates, so each stores only an index (``place``) into the visited rows (``met``).
    """

    def __init__(
        self,
        own: Block,
        _home_block: Block,
        directory: CellDirectory,
        *,
        k: int,
        carry: Sequence[str],
        work: Callable[[Block], Iterable[Columns]],
        probes: int,
        precise: bool,
    ):
        super().__init__(TopKCandidates.first_radius(own["features"], k), k, precise)
        self.own = own
        self.carry = carry
        self.work = work
        self.probes = probes
        nearest_cells = _nearest_boxes(
            self._queries(), directory.low, directory.high, np.full(own.size, probes)
        )
        self.asking = {
            cell: Block({name: queries[name] for name in ("query", "rank")})
            for cell, queries in nearest_cells
        }
        empty_queries = Block(
            {"query": np.empty(0, np.intp), "rank": np.empty(0, np.intp)}
        )
        self.asking.setdefault(directory.cell_of_block(own.number), empty_queries)
        self.cells = set(self.asking)
        self.ordered_cells = sorted(self.cells)
        self.first_blocks = directory.first_block[self.ordered_cells]
        self.met: list[Block] = []
        self.met_rows = 0

    def _queries(self) -> Block:
        return Block(
            {
                "features": self.own["features"],
                "radius": self.radius,
                "query": np.arange(self.own.size),
            }
        )

    def reach_into(self, cell: int) -> _ProbeQueries:
        cell_queries = self.asking[cell]
        return _ProbeQueries(
            self._queries().take(cell_queries["query"]),
            _blocks_per_cell(self.probes, cell_queries["rank"]),
        )

    def meet(self, other: Block, cloud: PointCloud) -> Iterable[Columns]:
        queries = self._queries()
        if other.number != self.own.number:
            cell = self.ordered_cells[cell_of_block(self.first_blocks, other.number)]
            queries = queries.take(self.asking[cell]["query"])
            queries = queries.take(
                box_distance(queries["features"], queries["features"], *cloud.box, 2)
                <= queries["radius"]
            )
        if queries.size:
            matches = cloud.within(
                queries["features"],
                queries["radius"],
                2.0,
                k=self.k,
                precise=self.precise,
            )
            rows, columns, distance = matches
            if len(rows) or not self.met:
                query_idx = queries["query"].astype(np.min_scalar_type(self.own.size))[
                    rows
                ]
                candidate_idx = columns.astype(np.int32) + self.met_rows
                self.met.append(_select_carry_columns(other, self.carry))
                self.met_rows += other.size
                tiebreaker = (
                    {"row_id": other["row_id"][columns]}
                    if self.precise and "row_id" in self.carry
                    else {}
                )
                self.add(
                    Block(
                        {
                            "query": query_idx,
                            "distance": distance,
                            "place": candidate_idx,
                            **tiebreaker,
                        }
                    )
                )
        return ()

    def neighbors(self) -> tuple[np.ndarray, Block]:
        counts, neighbors = super().neighbors()
        return counts, Block.concat(self.met).take(neighbors["place"]).with_columns(
            distance=neighbors["distance"]
        )

    def finish(self) -> Iterable[Columns]:
        return self.work(_with_neighbors(self.own, self, self.carry))


def _select_carry_columns(block: Block, carry: Sequence[str]) -> Block:
    return Block(
        {
            name: point_addresses(block) if name == "address" else block[name]
            for name in carry
        }
    )


def _with_neighbors(own: Block, top_k: TopKCandidates, carry: Sequence[str]) -> Block:
    counts, neighbors = top_k.neighbors()
    padded_idx = segment_starts(counts)[:, None] + np.minimum(
        np.arange(counts.max()), counts[:, None] - 1
    )
    matrices = {
        f"neighbor_{name}": neighbors[name][padded_idx] for name in ("distance", *carry)
    }
    return own.with_columns(neighbor_count=counts, **matrices)


def _blocks_per_cell(probes: int, rank: np.ndarray) -> np.ndarray:
    return -(-probes // (rank + 1))


def map_nearest(
    index: PointIndex,
    k: int,
    carry: Sequence[str],
    work: Callable[[Block], Iterable[Columns]],
    schema: str,
    *,
    probes: int = DEFAULT_PROBES,
    precise: bool = False,
) -> DataFrame:
    """Attach each point's k nearest Euclidean neighbours, including itself, and apply ``work`` to each index block.

    Each block gets a ``neighbor_count`` column, a ``neighbor_distance`` matrix and a ``neighbor_<name>`` matrix for
    each column in ``carry``, which may include ``address``. Shorter rows are padded with their last neighbour.
    """
    if k > SMALL_K_THRESHOLD:
        create_search = partial(
            _ProbeSearch, k=k, carry=carry, work=work, probes=probes, precise=precise
        )
        return index.search(create_search, schema, team_blocks=1)

    def probe_block(own: Block, cloud: PointCloud, queries: Block) -> _ProbeResponse:
        rows, columns, distance = cloud.within(
            queries["features"], queries["radius"], 2.0, k=k, precise=precise
        )
        slots, candidate_idx = (
            np.unique(columns, return_inverse=True)
            if len(columns) < own.size
            else (slice(None), columns)
        )
        carry_columns = _select_carry_columns(own, carry).take(slots)
        counts = np.bincount(rows, minlength=queries.size)
        return _ProbeResponse(
            queries["query"],
            counts,
            distance,
            candidate_idx.astype(np.min_scalar_type(own.size)),
            carry_columns,
        )

    def handle_requests(records: Iterator[tuple]) -> Iterator[Columns]:
        block = next(records)[-1]
        cloud = PointCloud(block["features"])
        for _, sender, request in records:
            if sender == block.number:
                yield {
                    "block": [sender],
                    "sender": [None],
                    "data": [block.with_columns(radius=request["radius"])],
                }
            else:
                yield {
                    "block": [sender],
                    "sender": [block.number],
                    "data": [probe_block(block, cloud, request)],
                }

    def merge_responses(records: Iterator[tuple]) -> Iterable[Columns]:
        block = next(records)[-1]
        top_k = TopKCandidates(block.pop("radius"), k, precise)
        local_queries = block.with_columns(
            query=np.arange(block.size), radius=top_k.radius
        )
        top_k.add(
            probe_block(
                block, PointCloud(block["features"]), local_queries
            ).candidates()
        )
        for *_, response in records:
            top_k.add(response.candidates())
        return work(_with_neighbors(block, top_k, carry))

    blocks = index.blocks
    requests_df = blocks.table.selectExpr("block", "int(NULL) AS sender", "data").union(
        build_probe_requests(index, k, probes)
    )
    responses_df = map_groups(
        requests_df,
        blocks.count,
        handle_requests,
        _PROBE_REQUEST_SCHEMA,
        order=["sender"],
    )
    return map_groups(
        responses_df, blocks.count, merge_responses, schema, order=["sender"]
    )


def build_probe_requests(index: PointIndex, k: int, probes: int) -> DataFrame:
    """Return the query points and radii that each ``sender`` block routes to a target ``block``.

    A block's request to itself contains only the radii.
    """
    directory = index.directory
    probe_whole_cells = index.block_boxes is None

    def create_requests(block_id: int, block: Block) -> Iterator[Columns]:
        cells, points = directory.value, block["features"]
        radius = TopKCandidates.first_radius(points, k)
        requests = [(block_id, block_id, Block({"radius": radius}), False)]
        queries = Block(
            {"features": points, "radius": radius, "query": np.arange(block.size)}
        )
        for cell, cell_queries in _nearest_boxes(
            queries, cells.low, cells.high, np.full(block.size, probes)
        ):
            for target in (
                set(cells.blocks_of(cell)) - {block_id} if probe_whole_cells else [cell]
            ):
                requests.append((target, block_id, cell_queries, not probe_whole_cells))
        yield dict(zip(("block", "sender", "data", "to_cell"), zip(*requests)))

    def route_to_blocks(records: Iterator[tuple]) -> Iterator[Columns]:
        """Route each query to its nearest blocks in a multi-block cell, probing fewer blocks in more distant cells."""
        for *_, sender, payload in records:
            if sender is None:
                boxes = payload
                continue
            for box, queries in _nearest_boxes(
                payload,
                boxes["low"],
                boxes["high"],
                _blocks_per_cell(probes, payload["rank"]),
            ):
                if boxes["block"][box] != sender:
                    yield {
                        "block": [boxes["block"][box]],
                        "sender": [sender],
                        "data": [queries],
                    }

    requests_df = map_records(
        index.blocks.table, create_requests, f"{_PROBE_REQUEST_SCHEMA}, to_cell boolean"
    )
    if probe_whole_cells:
        return requests_df.drop("to_cell")
    requests_df = materialize(requests_df)
    num_groups = index.blocks.count
    cell_requests_df = requests_df.filter("to_cell").selectExpr(
        "block AS cell", f"sender div {FAN_OUT} AS lane", "sender", "data"
    )
    boxes_df = index.block_boxes.join(
        cell_requests_df.select("cell", "lane").distinct(), "cell"
    )
    combined_df = cell_requests_df.unionByName(boxes_df, allowMissingColumns=True)
    grouped_df = combined_df.select(
        pmod(F.hash("cell", "lane"), lit(num_groups)).alias("group"), "*"
    )
    routed_df = map_groups(
        grouped_df,
        num_groups,
        route_to_blocks,
        _PROBE_REQUEST_SCHEMA,
        order=["cell", "lane", "sender"],
    )
    return requests_df.filter("NOT to_cell").drop("to_cell").union(routed_df)


def _nearest_boxes(
    queries: Block, low: np.ndarray, high: np.ndarray, limits: np.ndarray
) -> Iterator[tuple[int, Block]]:
    """Select each query's nearest ``limits`` bounding boxes within its radius.

    Yield each selected box with its queries and a ``rank`` column giving the box's rank for each query.
    """
    points = queries["features"]
    max_boxes = int(limits.max())
    lower_bounds = box_distance(*PointCloud(points).box, low, high, 2)
    pending_boxes = np.argsort(lower_bounds, kind="stable")
    radius = queries["radius"].copy()
    # Keys sort by distance, then box index. Non-negative floats sort the same as their bit patterns.
    best_keys = np.full((queries.size, max_boxes), _NO_BOX)
    # Visit boxes nearest first, so a query can stop once all remaining boxes are farther than those it has selected.
    while len(pending_boxes) and len(
        rows := np.flatnonzero(radius >= lower_bounds[pending_boxes[0]])
    ):
        boxes, pending_boxes = np.split(
            pending_boxes, [max(max_boxes, CACHE_ENTRIES // len(rows))]
        )
        distances = _point_box_distances(points[rows], low[boxes], high[boxes])
        keys = (
            np.minimum(distances, 1e38)
            .astype(np.float32)
            .view(np.int32)
            .astype(np.int64)
            << 32
            | boxes
        )
        keys[distances > radius[rows, None]] = _NO_BOX
        best_keys[rows] = np.sort(np.hstack([best_keys[rows], keys]), axis=1)[
            :, :max_boxes
        ]
        max_distance = (best_keys[rows, -1] >> 32).astype(np.int32).view(np.float32)
        radius[rows] = np.minimum(radius[rows], np.nextafter(max_distance, np.inf))
    rows, ranks = np.nonzero(
        (best_keys < _NO_BOX) & (np.arange(max_boxes) < limits[:, None])
    )
    selected_boxes = best_keys[rows, ranks] & 0xFFFFFFFF
    sort_idx = np.argsort(
        selected_boxes.astype(np.min_scalar_type(len(low))), kind="stable"
    )
    offsets = np.flatnonzero(np.diff(selected_boxes[sort_idx], prepend=-1))
    for box, pair_idx in zip(
        selected_boxes[sort_idx[offsets]].tolist(), np.split(sort_idx, offsets[1:])
    ):
        yield box, queries.take(rows[pair_idx]).with_columns(rank=ranks[pair_idx])


def _point_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a slight underestimate of the Euclidean distance from each point to each bounding box."""
    squared_distances = np.zeros((len(low), len(points)))
    for coords, lows, highs in zip(
        points.T.copy(), low.T[:, :, None], high.T[:, :, None]
    ):
        deltas = np.minimum(np.maximum(coords, lows), highs)
        deltas -= coords
        squared_distances += np.square(deltas, out=deltas)
    return np.sqrt(squared_distances).T * (1 - 1e-12)


def approximate_neighbor_graph(
    df: DataFrame, k: int, probes: int = DEFAULT_PROBES
) -> DataFrame:
    """Approximate the Euclidean ``neighbor_graph`` in linear time.

    Reported distances are exact, but a few of the true nearest neighbours may be missed.
    """

    def to_ragged_arrays(block: Block) -> Iterator[Columns]:
        counts = block["neighbor_count"]
        is_valid = np.arange(counts.max()) < counts[:, None]
        yield block | {
            name: RaggedArray(counts, block[name][is_valid])
            for name in ("neighbor_row_id", "neighbor_distance")
        }

    df = df.select("row_id", col("features").cast("array<double>"))
    index = build_knn_index(df, k + 1)
    schema = "row_id bigint, features array<double>, neighbor_row_id array<bigint>, neighbor_distance array<double>"
    neighbors_df = map_nearest(
        index, k + 1, ["row_id"], to_ragged_arrays, schema, probes=probes, precise=True
    )
    if index.blocks.rows < df.count():
        # Only the first k + 1 duplicates of a vector are indexed; the rest share the same neighbours.
        lookup_df = neighbors_df.drop("row_id").dropDuplicates(["features"])
        neighbors_df = skew_safe_lookup_join(
            df, lookup_df, "features", df.groupBy("features").count()
        )
    return to_edges_excluding_self(neighbors_df, k)
