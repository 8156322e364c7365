"""Build training batches with minimal padding, using optimal length buckets and a fixed token budget per batch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tablewright.llm.batches import lengths_to_offsets
from tablewright.operators.ordering import number_rows
from tablewright.runtime import Workspace, collect_bounded
from tablewright.settings import require_between, require_positive


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> np.ndarray:
    """Choose at most ``max_buckets`` bucket boundaries from the ascending ``lengths`` to minimize total padding.

    ``cost[j]`` is the minimum token count, including padding, for the ``j`` shortest lengths. The optimal start of the
    last bucket is non-decreasing in ``j``, so each additional bucket is solved by divide and conquer.
    """
    num_lengths = len(lengths)
    cumulative_counts = lengths_to_offsets(counts)
    if num_lengths <= max_buckets:
        return lengths
    cost = np.concatenate([[0], lengths]) * cumulative_counts
    backpointers = []
    for _ in range(max_buckets - 1):
        next_cost = cost.copy()
        best_starts = np.zeros(num_lengths + 1, np.int64)
        stack = [(1, num_lengths, 0, num_lengths - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                starts = slice(min_start, min(max_start, end - 1) + 1)
                totals = cost[starts] + lengths[end - 1] * (
                    cumulative_counts[end] - cumulative_counts[starts]
                )
                next_cost[end], best_starts[end] = (
                    totals.min(),
                    min_start + totals.argmin(),
                )
                stack += [
                    (low, end - 1, min_start, best_starts[end]),
                    (end + 1, high, best_starts[end], max_start),
                ]
        cost = next_cost
        backpointers.append(best_starts)
    ends = [num_lengths]
    for best_starts in reversed(backpointers):
        ends.append(best_starts[ends[-1]])
    return lengths[[end - 1 for end in reversed(ends) if end]]


@dataclass(frozen=True)
class LengthBuckets:
    """Builds batches of at most ``token_budget`` tokens, including padding, with at most ``buckets`` padded lengths.

    A document longer than ``max_length`` is split into chunks, so no token is lost. ``seed`` shuffles each bucket.
    """

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(self, "buckets")
        require_between(self, max_length=(1, self.token_budget))

    def plan(self, token_counts: DataFrame) -> DataFrame:
        """Assign the documents in ``token_counts``, with columns ``doc_id`` and ``n_tokens``, to batches.

        Returns one row per chunk: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``,
        ``batch_id`` and its ``slot`` in the batch. Batch ids are consecutive, and only the last batch of a bucket may
        be partial. A document with a zero or null count gets one empty chunk in the first bucket. Duplicate rows are
        assigned separately.
        """
        return self._place(self._pieces(token_counts.select("doc_id", "n_tokens")))

    def batches(self, tokens: DataFrame, pad_id: int = 0) -> DataFrame:
        """Build batches from ``doc_id`` and ``ids`` with the same layout as ``plan``. Null ``ids`` count as empty.

        Returns each batch's ``batch_id``, ``padded_length`` and, in slot order, ``doc_ids``, ``lengths`` and padded
        ``input_ids``.
        """
        token_ids = coalesce("ids", array())
        chunks = self._pieces(
            tokens.select(
                "doc_id", size(token_ids).alias("n_tokens"), token_ids.alias("ids")
            )
        )
        assigned = self._place(
            chunks.withColumn(
                "ids", expr("slice(ids, int(token_start) + 1, int(n_tokens))")
            )
        )
        padded_ids = concat(
            "ids", array_repeat(lit(pad_id), expr("int(padded_length - n_tokens)"))
        )
        slots = sort_array(
            collect_list(struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids")))
        )
        return (
            assigned.groupBy("batch_id", "padded_length")
            .agg(slots.alias("slots"))
            .selectExpr(
                "*",
                "slots.doc_id AS doc_ids",
                "slots.n_tokens AS lengths",
                "slots.ids AS input_ids",
            )
            .drop("slots")
        )

    def _pieces(self, docs: DataFrame) -> DataFrame:
        total_tokens = greatest(col("n_tokens").cast("bigint"), lit(0))
        starts = sequence(
            lit(0), greatest(total_tokens - 1, lit(0)), lit(self.max_length)
        )
        chunks = docs.select(
            "doc_id", explode(starts).alias("token_start"), *docs.columns[1:]
        )
        return chunks.withColumn(
            "n_tokens", least(total_tokens - col("token_start"), lit(self.max_length))
        )

    def _place(self, chunks: DataFrame) -> DataFrame:
        """Assign each chunk a bucket, batch and slot.

        Only the histogram is collected. One range sort numbers all chunks, so a large bucket spans many tasks.
        """
        length = greatest("n_tokens", lit(1))
        with Workspace(chunks.sparkSession) as work:
            chunks = work.store(chunks)
            histogram = sorted(
                collect_bounded(
                    chunks.groupBy(length).count(), self.max_length, "lengths"
                )
            )
            lengths, counts = np.array(histogram or [(1, 0)], np.int64).T
            boundaries = find_optimal_boundaries(lengths, counts, self.buckets)
            bucket = size(
                F.filter(_array_literal(boundaries), lambda boundary: boundary < length)
            )
            sort_key = xxhash64(lit(self.seed), "doc_id", "token_start")
            bucketed = chunks.withColumns({"bucket": bucket, "draw": sort_key})
            numbered = number_rows(
                bucketed, ["bucket", "draw", *chunks.columns], "number"
            )

        batch_sizes = self.token_budget // boundaries
        row_offsets = lengths_to_offsets(counts)[
            np.searchsorted(lengths, [0, *boundaries], side="right")
        ]
        batch_offsets = lengths_to_offsets(-(-np.diff(row_offsets) // batch_sizes))
        bucket = col("bucket")
        rank = col("number") - _array_literal(row_offsets)[bucket]
        batch_size = _array_literal(batch_sizes)[bucket]
        return numbered.select(
            *chunks.columns,
            bucket,
            _array_literal(boundaries)[bucket].alias("padded_length"),
            (
                _array_literal(batch_offsets)[bucket]
                + call_function("div", rank, batch_size)
            ).alias("batch_id"),
            (rank % batch_size).cast("int").alias("slot"),
        )


def _array_literal(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<bigint>")
