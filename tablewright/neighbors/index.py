"""A spatial join between blocks of points.

Rows are partitioned into cells of feature space. Each block of query points uses bounding boxes to find the blocks that
may contain its neighbours. An equi-join shuffles only those, once per task, and the task scans them for a few query
blocks at a time. In high dimensions that can be most of the table. For a ``SplittableSearch``, a task therefore
receives only its nearest blocks, and replicas of its searches scan the rest in additional tasks, one band per task.

The cells' bounding boxes are broadcast, so the number of cells is capped. In a table too large for one block per cell,
each cell's rows are sorted along a space-filling curve and split into blocks, whose boxes stay in a distributed table.
"""

from __future__ import annotations

import math
import pickle
import tempfile
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby
from typing import BinaryIO, Protocol

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tablewright.blocks import (
    Block,
    BlockTable,
    Columns,
    RaggedArray,
    map_groups,
    map_records,
    apply_vector_udf,
)
from tablewright.neighbors.cells import (
    CellCurves,
    CellTree,
    CellDirectory,
    cell_of_block,
)
from tablewright.neighbors.distances import PointCloud
from tablewright.operators.joins import join_on_groups
from tablewright.operators.ordering import number_rows
from tablewright.operators.splits import sample_rows
from tablewright.runtime import materialize, parallelism, create_small_dataframe

BLOCK_ROWS = 1_536
# These two limit the sample size, and therefore the size of everything that is broadcast.
MAX_CELLS = 1 << 14
SAMPLE_PER_CELL = 32
# Neighbouring query blocks form a search group (the ``team`` column), whose searches are held in memory together.
TEAM_BLOCKS = 16
# Neighbouring groups share a task, and so one copy of each shuffled block. In high dimensions a group can request most
# blocks, so the task count scales with the cluster, not the table, until a task has TASK_BLOCKS query blocks.
TASKS_PER_CORE = 2
TASK_BLOCKS = 512
# Maximum number of blocks sent to one task of a splittable search.
BAND_BLOCKS = 512
# Maximum number of requests that one task serves for a block or a cell, however skewed the requests are.
FAN_OUT = 256


class Region(Protocol):
    def touched(self, low: np.ndarray, high: np.ndarray) -> list[int]: ...


class Search(ABC):
    """One query block's search over the indexed blocks that lie in its ``cells`` and within its search region."""

    cells: set[int]

    def __getstate__(self) -> dict:
        """Drop cached properties and compress blocks when the search is serialized for storage or a shuffle."""
        return {
            name: value.compressed() if isinstance(value, Block) else value
            for name, value in vars(self).items()
            if not isinstance(getattr(type(self), name, None), cached_property)
        }

    @abstractmethod
    def reach_into(self, cell: int) -> Region:
        """Return the queries' search region for one of their cells."""

    @abstractmethod
    def meet(self, other: Block, cloud: PointCloud) -> Iterable[Columns]:
        """Scan one block, whose features are ``cloud``, and return any results that are already final."""

    def finish(self) -> Iterable[Columns]:
        """Return the remaining results after every block in the search region has been scanned."""
        return ()


class SplittableSearch(Search):
    """A search that emits no results before ``finish``, and whose replicas can scan different blocks."""

    @abstractmethod
    def findings(self) -> Iterable[Block]:
        """Return partial results from the blocks that this replica has scanned."""

    @abstractmethod
    def absorb(self, partial_result: Block) -> None:
        """Merge one partial result from a replica."""


# Creates a search from the query block, a nearby indexed block (the seed block) and the directory.
Planner = Callable[[Block, Block, CellDirectory], Search]
# Finalizes a search. Takes the task id, group id, query block id and the search.
_SearchFinalizer = Callable[[int, int, int, Search], Iterable[Columns]]


@dataclass(frozen=True)
class PointIndex:
    """Rows with ``row_id``, finite ``features`` and any other numeric columns, checkpointed as blocks of nearby rows.

    ``curves`` and ``block_boxes`` are set only when cells are larger than blocks.
    """

    blocks: BlockTable
    tree: CellTree
    directory: Broadcast[CellDirectory]
    curves: CellCurves | None = None
    block_boxes: DataFrame | None = None

    @classmethod
    def build(
        cls, rows: DataFrame, total: int | None = None, block_rows: int = BLOCK_ROWS
    ) -> PointIndex:
        """Build an index over ``rows``, which are read more than once. Pass ``total`` to avoid counting them."""
        total = rows.count() if total is None else total
        block_rows = min(block_rows, max(32, math.ceil(total / 5)))
        cell_rows = max(block_rows, total / MAX_CELLS)
        sample_size = max(256, math.ceil(SAMPLE_PER_CELL * total / cell_rows))
        sample = Block.from_arrow(
            sample_rows(rows, sample_size, total).select("features").toArrow()
        )["features"]
        rows_per_point = max(total, 1) / max(len(sample), 1)
        tree = CellTree.fit(sample, cell_rows / rows_per_point)

        curves = CellCurves.fit(tree, sample) if cell_rows > block_rows else None
        sizes = (
            _count_by_cell(rows, tree)
            if curves
            else np.bincount(tree.cell_of(sample)) * rows_per_point
        )
        blocks, first_block = _pack_by_cell(rows, tree, curves, sizes, block_rows)
        blocks = replace(blocks, rows=total).materialize()
        directory = rows.sparkSession.sparkContext.broadcast(
            _build_cell_directory(blocks, first_block)
        )
        return cls(
            blocks,
            tree,
            directory,
            curves,
            _compute_block_bounds(blocks, first_block) if curves else None,
        )

    def with_blocks(self, table: DataFrame) -> PointIndex:
        """Return a copy of the index with updated blocks, which must contain the same points."""
        return replace(self, blocks=replace(self.blocks, table=materialize(table)))

    def search(
        self,
        planner: Planner,
        schema: str,
        queries: DataFrame | None = None,
        team_blocks: int = TEAM_BLOCKS,
        *,
        divisible: bool = False,
    ) -> DataFrame:
        """Run a search for every block of ``queries``, or of the index itself, and return the combined results.

        If ``divisible`` is set, each search must be a ``SplittableSearch``.
        """
        spark = self.blocks.table.sparkSession
        directory = self.directory
        whole_cells = self.block_boxes is None
        if self.blocks.rows == 0:
            return create_small_dataframe(spark, [], schema)
        if queries is None:
            num_blocks, query_blocks = self.blocks.count, self.blocks.table.select(
                "data"
            )
        else:
            num_blocks, query_blocks = self._place(queries)
        num_tasks = max(
            1,
            min(num_blocks, TASKS_PER_CORE * parallelism(spark)),
            math.ceil(num_blocks / TASK_BLOCKS),
        )
        groups_per_task = math.ceil(max(num_blocks, 1) / (num_tasks * team_blocks))
        num_groups = num_tasks * groups_per_task

        def plan_search(
            block: Block, seed_block: Block | None = None
        ) -> Iterator[Columns]:
            seed_block = block if seed_block is None else seed_block
            search = planner(block, seed_block, directory.value)
            requested_ids = {seed_block.number}
            for cell in search.cells if whole_cells else ():
                requested_ids.update(directory.value.blocks_of(cell))
            requested_array = RaggedArray(
                np.array([len(requested_ids)]), np.array(sorted(requested_ids))
            )
            payload = block.number, seed_block.number, search
            yield {
                "team": [block.number * num_groups // num_blocks],
                "wanted": requested_array,
                "data": [payload],
            }

        planned = materialize(
            map_records(
                query_blocks, plan_search, "team int, wanted array<int>, data binary"
            )
        )
        requests = planned.select("team", explode("wanted").alias("block"))
        if not whole_cells:
            requests = requests.union(self._narrow(planned, num_groups))
        task_col = expr(f"int(team div {groups_per_task}) AS task")
        searches = planned.selectExpr("team", "int(NULL) AS scout", "data")
        requests = requests.select(task_col, "*")
        if divisible and self.blocks.count > BAND_BLOCKS:
            partials, requests = self._scout(searches, requests, num_tasks)
            searches = searches.union(partials)
        return self._run(
            searches.select(task_col, "*"), requests, num_tasks, _finish_search, schema
        )

    def _run(
        self,
        searches: DataFrame,
        requests: DataFrame,
        num_tasks: int,
        end: _SearchFinalizer,
        schema: str,
    ) -> DataFrame:
        inputs = searches.unionByName(
            self._deliver(requests, num_tasks), allowMissingColumns=True
        )
        inputs = inputs.select("task", "team", "scout", "takers", "data")
        task_fn = partial(_run_task, self.directory, end)
        # Nulls sort first, so blocks (null ``team``) precede searches (null ``scout``), which precede partial results.
        return map_groups(
            inputs,
            num_tasks,
            task_fn,
            schema,
            order=["team", "scout"],
            groups_per_task=1,
        )

    def _scout(
        self, searches: DataFrame, requests: DataFrame, num_tasks: int
    ) -> tuple[DataFrame, DataFrame]:
        """Run search replicas on blocks beyond each task's nearest band. Return partial results and remaining requests."""
        num_blocks = self.blocks.count
        num_bands = math.ceil(self.blocks.count / BAND_BLOCKS)
        rank = f"dense_rank() OVER (PARTITION BY task ORDER BY abs(block - (task + 0.5D) * {num_blocks} / {num_tasks}), block)"
        banded = materialize(
            requests.distinct().selectExpr(
                "*", f"int(({rank} - 1) div {BAND_BLOCKS}) AS band"
            )
        )
        far_requests = banded.filter("band > 0").selectExpr(
            f"(band - 1) * {num_tasks} + task AS task", "team", "block"
        )
        replicas = (
            far_requests.select("task", "team")
            .distinct()
            .hint("shuffle_hash")
            .join(searches, "team")
        )
        partials = self._run(
            replicas,
            far_requests,
            (num_bands - 1) * num_tasks,
            _emit_partial_results,
            "team int, scout int, data binary",
        )
        return partials, banded.filter("band = 0").drop("band")

    def _narrow(self, planned: DataFrame, num_groups: int) -> DataFrame:
        """Join each search region to the block bounding boxes of its cells and return the blocks it intersects."""
        fan_out = FAN_OUT

        def emit_probes(
            team: int, payload: tuple[int, int, Search]
        ) -> Iterator[Columns]:
            *_, search = payload
            for cell in search.cells:
                yield {
                    "cell": [cell],
                    "lane": [team // fan_out],
                    "team": [team],
                    "data": [search.reach_into(cell)],
                }

        def match_blocks(records: Iterator[tuple]) -> Iterator[Columns]:
            for *_, team, payload in records:
                if team is None:
                    boxes = payload
                else:
                    block_ids = boxes["block"][
                        payload.touched(boxes["low"], boxes["high"])
                    ]
                    yield {"team": np.full(len(block_ids), team), "block": block_ids}

        probes = map_records(
            planned.select("team", "data"),
            emit_probes,
            "cell int, lane int, team int, data binary",
        )
        salted_boxes = self.block_boxes.join(
            probes.select("cell", "lane").distinct(), "cell"
        )
        combined = probes.unionByName(salted_boxes, allowMissingColumns=True)
        grouped = combined.select(
            pmod(F.hash("cell", "lane"), lit(num_groups)).alias("group"), "*"
        )
        return map_groups(
            grouped,
            num_groups,
            match_blocks,
            "team int, block int",
            order=["cell", "lane", "team"],
        )

    def _deliver(self, requests: DataFrame, num_tasks: int) -> DataFrame:
        """Replicate each block once per requesting task, listing the requesting groups in ``takers``."""
        salt_cols = [expr(f"task div {FAN_OUT} AS lane")] if num_tasks > FAN_OUT else []
        salted = requests.select("*", *salt_cols)
        keys = salted.drop("task", "team").columns
        by_task = (
            salted.repartition(*keys)
            .groupBy(*keys, "task")
            .agg(collect_set("team").alias("takers"))
        )
        destinations = by_task.groupBy(*keys).agg(
            collect_list(struct("task", "takers")).alias("orders")
        )
        joined = destinations.hint("shuffle_hash").join(
            self.blocks.map(Block.compressed).table, "block"
        )
        if salt_cols:
            joined = joined.hint("rebalance", "block", "lane")
        return joined.select(inline("orders"), "data").selectExpr(
            "task", "int(NULL) AS team", "takers", "data"
        )

    def _place(self, queries: DataFrame) -> tuple[int, DataFrame]:
        """Pack queries by this index's cells and join each block to the indexed block at the same position in its cell."""
        directory = self.directory
        sizes = _count_by_cell(queries, self.tree)
        packed, first_block = _pack_by_cell(
            queries, self.tree, self.curves, sizes, BLOCK_ROWS
        )

        def assign_seed_block(number: int, block: Block) -> Iterator[Columns]:
            cell = cell_of_block(first_block, number)
            relative_position = (number + 0.5 - first_block[cell]) / (
                first_block[cell + 1] - first_block[cell]
            )
            block_ids = directory.value.blocks_of(cell)
            yield {
                "block": [block_ids[int(relative_position * len(block_ids))]],
                "queries": [block],
            }

        assigned = map_records(
            packed.table, assign_seed_block, "block int, queries binary"
        )
        return packed.count, assigned.join(
            self.blocks.table.hint("merge"), "block"
        ).select("queries", "data")


def _run_task(
    directory: Broadcast[CellDirectory], end: _SearchFinalizer, records: Iterator[tuple]
) -> Iterator[Columns]:
    """Spill the received blocks to a temporary file, then run each search group over the blocks it requested."""
    offsets, requested_ids = {}, defaultdict(list)
    with tempfile.TemporaryFile() as spill_file:
        for (task, team), group in groupby(records, key=lambda record: record[:2]):
            if team is None:
                for *_, requesters, block in group:
                    offsets[block.number] = spill_file.tell()
                    pickle.dump(block, spill_file)
                    for requester in requesters:
                        requested_ids[requester].append(block.number)
                continue
            seed_ids, searches = _merge_search_group(group)
            # Scan blocks roughly nearest first, so that search radii shrink early.
            block_ids = np.sort(requested_ids.pop(team))
            block_ids = block_ids[
                np.argsort(np.abs(block_ids - np.mean(seed_ids)), kind="stable")
            ]
            blocks = (
                _read_block(spill_file, offsets[block_id])
                for block_id in block_ids.tolist()
            )
            yield from _run_search_group(
                directory.value, list(searches.values()), blocks
            )
            while searches:
                yield from end(task, team, *searches.popitem())


def _merge_search_group(
    records: Iterator[tuple],
) -> tuple[list[int], dict[int, Search]]:
    """Return a group's seed block ids and its searches by query block, with all partial results merged in."""
    seed_ids, searches = [], {}
    for *_, replica_task, _, payload in records:
        if replica_task is None:
            block_id, seed_id, search = payload
            seed_ids.append(seed_id)
            searches[block_id] = search
        else:
            block_id, partial_result = payload
            searches[block_id].absorb(partial_result)
    return seed_ids, searches


def _finish_search(
    _task: int, _team: int, _number: int, search: Search
) -> Iterable[Columns]:
    return search.finish()


def _emit_partial_results(
    task: int, team: int, number: int, search: SplittableSearch
) -> Iterator[Columns]:
    for partial_result in search.findings():
        yield {
            "team": [team],
            "scout": [task],
            "data": [(number, partial_result.compressed())],
        }


def _read_block(spill_file: BinaryIO, offset: int) -> Block:
    spill_file.seek(offset)
    return pickle.load(spill_file)


def _run_search_group(
    directory: CellDirectory, searches: list[Search], blocks: Iterable[Block]
) -> Iterator[Columns]:
    for block in blocks:
        cell = directory.cell_of_block(block.number)
        cloud = PointCloud(block["features"])
        for search in searches:
            if cell in search.cells:
                yield from search.meet(block, cloud)


def nearby_blocks(rows: DataFrame, total: int, block_rows: int) -> BlockTable:
    """Partition ``total`` rows into blocks of about ``block_rows`` nearby rows, or a single block if they all fit."""
    if total <= block_rows:
        return BlockTable.pack(rows, lit(0), 1, total)
    return PointIndex.build(rows, total, block_rows).blocks


def _count_by_cell(rows: DataFrame, tree: CellTree) -> np.ndarray:
    counts = dict(
        rows.groupBy(apply_vector_udf(rows.sparkSession, tree.cell_of, "int"))
        .count()
        .collect()
    )
    return np.array([counts.get(cell, 0) for cell in range(tree.cells)])


def _pack_by_cell(
    rows: DataFrame,
    tree: CellTree,
    curves: CellCurves | None,
    sizes: np.ndarray,
    block_rows: int,
) -> tuple[BlockTable, np.ndarray]:
    """Pack cells of the given sizes into blocks of up to about ``block_rows`` rows. Also return each cell's first block."""
    spark = rows.sparkSession
    block_counts = np.ceil(sizes / block_rows - 1e-9).astype(np.int64)
    first_block = np.concatenate([[0], np.cumsum(block_counts)])
    if curves is None:
        # Here a cell exceeds one block only with duplicates of one point, or with far more queries than indexed rows.
        ranges = np.column_stack([first_block[:-1], block_counts])
        block_range = apply_vector_udf(
            spark, lambda points: ranges[tree.cell_of(points)], "array<bigint>"
        )
        assigned = rows.withColumn(
            "block", block_range[0] + pmod(xxhash64("row_id"), block_range[1])
        )
    else:
        curve_position = apply_vector_udf(spark, curves.place_of, "array<bigint>")
        keyed = rows.withColumns(
            {"_cell": curve_position[0], "_key": curve_position[1]}
        )
        layout = np.column_stack(
            [
                np.arange(len(sizes)),
                np.cumsum(sizes) - sizes,
                sizes,
                first_block[:-1],
                block_counts,
            ]
        )
        cells = create_small_dataframe(
            spark,
            layout.tolist(),
            "_cell long, _start long, _size long, _first long, _parts long",
        )
        ranked = join_on_groups(
            number_rows(keyed, ["_cell", "_key", "row_id"], "_rank"), cells, ["_cell"]
        )
        assigned = ranked.select(
            *rows.columns, expr("_first + (_rank - _start) * _parts div _size AS block")
        )
    return (
        BlockTable.pack(
            assigned, col("block"), int(first_block[-1]), round(sizes.sum())
        ),
        first_block,
    )


def _build_cell_directory(blocks: BlockTable, first_block: np.ndarray) -> CellDirectory:
    def compute_stats(block: Block) -> dict[int, tuple]:
        return {
            cell_of_block(first_block, block.number): (
                *PointCloud(block["features"]).box,
                block.size,
            )
        }

    def merge_stats(acc: dict[int, tuple], other: dict[int, tuple]) -> dict[int, tuple]:
        for cell, (low, high, rows) in other.items():
            acc_low, acc_high, acc_rows = acc.get(cell, (low, high, 0))
            acc[cell] = (
                np.minimum(low, acc_low),
                np.maximum(high, acc_high),
                rows + acc_rows,
            )
        return acc

    cell_stats = blocks.aggregate(compute_stats, merge_stats) or {}
    low, high, rows = (
        np.array([cell_stats[cell][field] for cell in range(len(cell_stats))])
        for field in range(3)
    )
    return CellDirectory(low, high, rows, first_block)


def _compute_block_bounds(blocks: BlockTable, first_block: np.ndarray) -> DataFrame:
    """Return one record per cell with the bounding boxes of its blocks."""

    def compute_box(block: Block) -> Columns:
        low, high = PointCloud(block["features"]).box
        box = Block(
            {"block": np.array([block.number]), "low": low[None], "high": high[None]}
        )
        return {"cell": [cell_of_block(first_block, block.number)], "data": [box]}

    def concat_boxes(records: Iterator[tuple]) -> Iterator[Columns]:
        cells, boxes = zip(*records)
        yield {"cell": [cells[0]], "data": [Block.concat(boxes)]}

    schema = "cell int, data binary"
    return materialize(
        map_groups(
            blocks.to_rows(compute_box, schema),
            len(first_block) - 1,
            concat_boxes,
            schema,
        )
    )
