"""Euclidean silhouette scores for cluster labellings.

For each row, a is the mean distance to the other rows with its label, and b is the smallest mean distance to another
label. The score is (b - a) / max(a, b), or 0 if the row is a singleton cluster or both a and b are 0. If there is only
one label, every row scores -1.

A score may require the distance to every row. The rows to score are therefore hash-partitioned into *lanes*, all rows
are range-partitioned into *bands*, and the two are cross-joined into tiles of bounded size. Tiles share one
materialized copy of each band and emit only per-label sums, never individual pairs.

The input must have ``row_id``, finite ``features`` and an integer ``label``. To score several labellings at once,
repeat the rows with IDs 0, 1, ... in a ``labelling`` column. The input is read more than once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, var_pop

from tablewright.blocks import Block, BlockTable, Columns, map_batches, map_streams
from tablewright.neighbors.distances import PointCloud
from tablewright.neighbors.label_bounds import LabelBounds
from tablewright.operators.splits import sample_fraction
from tablewright.runtime import materialize, parallelism

LANE_ROWS = 8_192
BAND_ROWS = 262_144
STRIP_ROWS = 1_024
# Up to this many pairs, computing every distance is cheaper than running the extra jobs needed for pruning.
CHEAP_PAIRS = 1.5e9
# Standard deviation of the scores assumed when sizing the initial sample.
FIRST_DEVIATION = 0.25
STANDARD_ERRORS = 4
_DISTANCE_SUMS_SCHEMA = "labelling int, row_id bigint, label bigint, other bigint, total double, size bigint"


def silhouette_scores(rows: DataFrame) -> DataFrame:
    """Return ``labelling``, ``row_id``, ``label`` and the exact ``score`` per row. Worst-case cost is quadratic."""
    return _Labellings.of(rows).scores(share=1.0)


def mean_silhouettes(rows: DataFrame, tolerance: float) -> dict[int, float]:
    """Estimate the mean score of each labelling to within ``tolerance``, at a cost linear in the number of rows.

    The mean is taken over the exact scores of a sample, which grows until four standard errors are within the
    tolerance. The sample size is driven by the tolerance and the variance of the scores. Use ``silhouette_scores``
    for exact results.
    """
    labellings, means = _Labellings.of(rows), {}
    sample_size = (STANDARD_ERRORS * FIRST_DEVIATION / tolerance) ** 2
    while True:
        scores_df = labellings.scores(
            min(1.0, sample_size / labellings.size), skip=list(means)
        )
        required_sizes = []
        # Round so that identical labellings tie regardless of floating-point summation order.
        stats_df = scores_df.groupBy("labelling").agg(
            F.round(avg("score"), 10), var_pop("score")
        )
        for labelling, mean, variance in stats_df.collect():
            size_with_replacement = variance * (STANDARD_ERRORS / tolerance) ** 2
            if (
                required_size := size_with_replacement
                / (1 + size_with_replacement / labellings.size)
            ) <= sample_size:
                means[labelling] = mean
            else:
                required_sizes.append(required_size)
        if not required_sizes:
            return means
        sample_size = 1.1 * max(required_sizes)


@dataclass(frozen=True)
class _Labellings:
    """Holds ``count`` labellings of ``size`` rows each, as plain ``rows`` and as ``strips`` in ``bands`` partitions."""

    rows: DataFrame
    count: int
    size: float
    strips: DataFrame
    bands: int
    bounds: Broadcast[LabelBounds | None]

    @classmethod
    def of(cls, rows: DataFrame) -> _Labellings:
        labelling_col = col("labelling") if "labelling" in rows.columns else lit(0)
        rows = rows.select(
            labelling_col.cast("int").alias("labelling"),
            col("label").cast("bigint"),
            "row_id",
            col("features").cast("array<double>"),
        )
        row_count, max_labelling = rows.agg(F.count("*"), F.max("labelling")).first()
        num_labellings = (max_labelling or 0) + 1
        num_partitions = max(2, math.ceil(row_count / BAND_ROWS))
        labelling_size = max(row_count / num_labellings, 1)
        strips_df = materialize(_build_strips(rows, num_partitions))
        bounds = (
            LabelBounds.of(BlockTable(strips_df, row_count // STRIP_ROWS, row_count))
            if row_count * labelling_size > CHEAP_PAIRS
            else None
        )
        return cls(
            rows,
            num_labellings,
            labelling_size,
            strips_df,
            num_partitions,
            rows.sparkSession.sparkContext.broadcast(bounds),
        )

    def scores(self, share: float, skip: Sequence[int] = ()) -> DataFrame:
        """Return exact scores for a random fraction (``share``) of the rows, excluding the labellings in ``skip``."""
        key_cols = ["labelling", "row_id", "label"]
        label_sums = self._tile_sums(share, ~col("labelling").isin(*skip)).groupBy(
            *key_cols, "other"
        )
        label_sums = label_sums.agg(
            F.sum("total").alias("total"), F.sum("size").alias("size")
        )
        means_df = label_sums.groupBy(*key_cols).agg(
            expr("max(if(other = label, try_divide(total, size - 1), NULL)) AS a"),
            expr("min(if(other != label, total / size, NULL)) AS b"),
        )
        score_expr = "CASE WHEN b IS NULL THEN -1D WHEN a IS NULL OR a = b THEN 0D ELSE (b - a) / greatest(a, b) END"
        return means_df.selectExpr(*key_cols, f"{score_expr} AS score")

    def _tile_sums(self, share: float, wanted: Column) -> DataFrame:
        sample_size = math.ceil(self.size * share)
        num_tasks = min(
            parallelism(self.rows.sparkSession), sample_size * self.count / 512
        )
        num_lanes = math.ceil(max(sample_size / LANE_ROWS, num_tasks / self.bands))

        lane_id = expr(f"labelling * {num_lanes} + pmod(xxhash64(row_id), {num_lanes})")
        sample_df = BlockTable.pack(
            sample_fraction(self.rows.filter(wanted), share),
            lane_id,
            self.count * num_lanes,
            sample_size,
        ).table
        sample_df = sample_df.toDF("lane", "scored").repartitionById(num_lanes, "lane")
        # A Cartesian product reads the existing partitions. A shuffle join would write every band once per lane.
        strips_df = self.strips.filter(wanted).hint("shuffle_replicate_nl")
        tiles_df = strips_df.join(
            sample_df, expr(f"labelling = lane div {num_lanes}")
        ).select("lane", "scored", "data")
        return map_streams(
            tiles_df, partial(_sum_tiles, self.bounds), _DISTANCE_SUMS_SCHEMA
        )


def _build_strips(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Split rows into small, label-sorted blocks (strips). Only a strip's first and last labels can span strips."""

    def split_batch(batch: Block) -> Columns:
        offsets = np.union1d(
            np.flatnonzero(np.diff(batch["labelling"])) + 1,
            np.arange(0, batch.size, strip_rows),
        )
        strips = [
            batch.take(slice(start, end))
            for start, end in pairwise([*offsets, batch.size])
        ]
        return {
            "labelling": batch["labelling"][offsets],
            "first_row": batch["row_id"][offsets],
            "data": strips,
        }

    strip_rows = STRIP_ROWS
    sort_cols = ["labelling", "label", "row_id"]
    sorted_df = rows.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return map_batches(
        sorted_df, split_batch, "labelling int, first_row bigint, data binary"
    )


def _sum_tiles(
    bounds: Broadcast[LabelBounds | None], records: Iterator[tuple]
) -> Iterator[Columns]:
    for _, lane_records in groupby(records, key=lambda record: record[0]):
        tile = None
        for _, sample_block, strip in lane_records:
            tile = tile or _Tile(sample_block, bounds.value)
            tile.add(strip)
        yield from tile.sums()


class _Tile:
    """Accumulates each scored row's distance sum and row count for the labels that can still affect its score.

    A label fully contained in one strip is kept only if it is the row's own label or the nearest so far, so the output
    stays small regardless of the number of labels.
    """

    def __init__(self, rows: Block, bounds: LabelBounds | None):
        self.rows = rows
        self.contenders = bounds and bounds.for_rows(rows)
        self.own, self.nearest = self._no_sums(), self._no_sums()
        self.nearest_mean = np.full(rows.size, np.inf)
        self.continued: dict[int, Block] = defaultdict(self._no_sums)

    def _no_sums(self) -> Block:
        counts = np.zeros(self.rows.size, np.int64)
        return self.rows.with_columns(
            other=counts.copy(), size=counts, total=np.zeros(self.rows.size)
        )

    def add(self, strip: Block) -> None:
        labels, offsets, sizes = np.unique(
            strip["label"], return_index=True, return_counts=True
        )
        is_candidate = (
            self.contenders.among(labels)
            if self.contenders
            else np.ones((self.rows.size, len(labels)), bool)
        )
        if len(active_idx := np.flatnonzero(is_candidate.any(axis=1))) == 0:
            return
        is_candidate = is_candidate[active_idx]
        chunks = PointCloud(strip["features"]).distances(
            self.rows["features"][active_idx]
        )
        totals = np.concatenate(
            [np.add.reduceat(distances, offsets, axis=1) for _, distances, _ in chunks]
        )

        def accumulate(
            sums: Block, row_idx: np.ndarray, label_idx: np.ndarray | int
        ) -> None:
            sums["other"][active_idx[row_idx]] = labels[label_idx]
            sums["total"][active_idx[row_idx]] += totals[row_idx, label_idx]
            sums["size"][active_idx[row_idx]] += sizes[label_idx]

        for boundary_idx in {0, len(labels) - 1}:
            accumulate(
                self.continued[labels[boundary_idx]],
                np.flatnonzero(is_candidate[:, boundary_idx]),
                boundary_idx,
            )
            is_candidate[:, boundary_idx] = False
        is_own_label = self.rows["label"][active_idx, None] == labels
        accumulate(self.own, *np.nonzero(is_candidate & is_own_label))
        means = np.where(is_candidate & ~is_own_label, totals / sizes, np.inf)
        improved_idx = np.flatnonzero(means.min(axis=1) < self.nearest_mean[active_idx])
        self.nearest_mean[active_idx[improved_idx]] = means[improved_idx].min(axis=1)
        self.nearest["total"][active_idx[improved_idx]] = self.nearest["size"][
            active_idx[improved_idx]
        ] = 0
        accumulate(self.nearest, improved_idx, means[improved_idx].argmin(axis=1))

    def sums(self) -> Iterator[Columns]:
        return (
            sums.take(sums["size"] > 0)
            for sums in (self.own, self.nearest, *self.continued.values())
        )
