"""Substring deduplication: remove long repeated passages by compacting a De Bruijn graph of word windows.

Every window of ``window`` words is an edge from its first ``window - 1`` words to its last, and a text is a walk.

1. Filter by minimizer. Equal windows have the same minimizer, so only runs whose minimizer also occurs elsewhere enter
   the graph. This filter has no false negatives and keeps most of the corpus out of the shuffles.
2. Aggregate by edge to find the edges that occur more than once, and whether walks merge before or fork after them.
3. Compact the graph by joining those edges back to the walks. The edges of a non-branching path are consecutive in
   every text that contains it, so a single join replaces iterative pointer jumping.
4. Verify each path by re-reading the words at its source positions. Only content that occurs at least twice counts as
   repeated.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tablewright.blocks import Columns
from tablewright.llm.batches import (
    TEXT_SLICE_ROWS,
    build_list_array,
    map_chunks,
    concat_ranges,
)
from tablewright.llm.words import TokenizedTexts, window_hashes, window_minimizers
from tablewright.operators.joins import skew_safe_lookup_join
from tablewright.runtime import Workspace, store
from tablewright.settings import require_positive

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class RepeatedPassages:
    """Finds every word covered by a sequence of ``window`` words that occurs more than once, within or across texts.

    Words are split on ASCII whitespace and compared exactly. ``minimizer_words`` affects only performance.
    """

    window: int = 50
    minimizer_words: int = 8

    def __post_init__(self) -> None:
        require_positive(self, "window", "minimizer_words")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans and the remaining ``text`` per row.

        All occurrences are removed, each word with its trailing whitespace. A null text is treated as empty. Rows with
        identical text count as repeats regardless of their ids, and each produces an output row. Texts shorter than a
        window are left unchanged.
        """
        rows = docs.select("doc_id", "text", _text_digest())
        with Workspace(docs.sparkSession) as work:
            duplicate_counts = work.store(
                rows.groupBy("digest").count().filter("count > 1")
            )
            candidates = work.store(
                self._suspects(rows.drop("doc_id"), duplicate_counts, work)
            )
            verified = _verify_repeats(
                self._compact(candidates, work), candidates, work
            )
            repeats = store(verified.join(duplicate_counts, "digest", "full"))
        annotated = skew_safe_lookup_join(
            rows, repeats, "digest", repeats, "left", TEXT_SLICE_ROWS
        ).drop("digest")
        schema = f"doc_id {rows.dtypes[0][1]}, n_words bigint, n_removed bigint, removed {SPANS_SCHEMA}, text string"
        return map_chunks(annotated, self._cut, schema)

    def _stretches(self, chunk: pa.RecordBatch) -> Columns:
        """Return the runs of consecutive windows that share a minimizer position."""
        words = TokenizedTexts.split(chunk["text"])
        width = min(self.minimizer_words, self.window)
        seeds = window_hashes(words.hashes, width)
        windows = words.window_starts(self.window)
        minimizer_positions = window_minimizers(seeds, self.window - width + 1)[windows]
        run_starts = np.flatnonzero(np.diff(minimizer_positions, prepend=-1))
        text_indices, starts = words.locate(windows[run_starts])
        return {
            "minimizer": seeds[minimizer_positions[run_starts]].view(np.int64),
            "digest": chunk["digest"].take(text_indices),
            "start": starts,
            "end": starts + np.diff(run_starts, append=len(minimizer_positions)),
        }

    def _suspects(
        self, texts: DataFrame, duplicate_counts: DataFrame, work: Workspace
    ) -> DataFrame:
        """Return the distinct candidate texts, each with a ``source`` id and the ``spans`` where a repeat may start."""
        schema = "minimizer bigint, digest binary, start int, end int"
        runs = work.store(map_chunks(texts, self._stretches, schema))
        shared_minimizers = work.store(
            runs.groupBy("minimizer")
            .agg(
                count("*").alias("count"),
                _has_multiple_values(xxhash64("digest", "start")).alias("elsewhere"),
            )
            .filter("elsewhere")
        )
        shared_runs = skew_safe_lookup_join(
            runs, shared_minimizers.select("minimizer"), "minimizer", shared_minimizers
        )
        spans = work.store(_collect_spans(shared_runs, "digest"))
        work.release(runs, shared_minimizers)
        candidates = skew_safe_lookup_join(
            texts, spans, "digest", duplicate_counts, slice_rows=TEXT_SLICE_ROWS
        ).dropDuplicates(["digest"])
        return candidates.withColumn("source", monotonically_increasing_id())

    def _steps(self, chunk: pa.RecordBatch) -> Columns:
        """Return one row per candidate window. The words ``before`` and ``after`` it identify the adjacent edges."""
        words = TokenizedTexts.split(chunk["text"])
        starts, ends = _spans_to_word_ranges(words, chunk["spans"])
        windows = concat_ranges(starts, ends - starts)
        text_indices, positions = words.locate(windows)
        hashes = words.hashes.view(np.int64)
        has_next_word = positions + self.window < words.counts[text_indices]
        return {
            "edge": window_hashes(words.hashes, self.window)[windows].view(np.int64),
            "before": np.where(positions > 0, hashes[windows - 1], 0),
            "after": np.where(
                has_next_word, hashes.take(windows + self.window, mode="clip"), 0
            ),
            "source": chunk["source"].take(text_indices),
            "position": positions,
        }

    def _compact(self, candidates: DataFrame, work: Workspace) -> DataFrame:
        """Return each ``source`` with the word ``spans`` of its maximal non-branching paths of repeated edges."""
        schema = "edge bigint, before bigint, after bigint, source bigint, position int"
        steps = map_chunks(
            candidates.select("source", "text", "spans"), self._steps, schema
        )
        edges = work.store(
            steps.groupBy("edge")
            .agg(
                count("*").alias("count"),
                _has_multiple_values(col("before")).alias("merges"),
                _has_multiple_values(col("after")).alias("forks"),
            )
            .filter("count > 1")
        )
        walks = skew_safe_lookup_join(
            steps.drop("before", "after"), edges.drop("count"), "edge", edges
        )
        source_window = Window.partitionBy("source").orderBy("position")
        is_adjacent = lag("position").over(source_window) == col("position") - 1
        continues_path = (
            is_adjacent & ~lag("forks").over(source_window) & ~col("merges")
        )
        paths = (
            walks.withColumn(
                "opening", when(continues_path, None).otherwise(col("position"))
            )
            .withColumn(
                "start",
                F.max("opening").over(
                    source_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy("source", "start")
            .agg((F.max("position") + self.window).alias("end"))
        )
        return work.store(_collect_spans(paths, "source"))

    def _cut(self, chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.split(chunk["text"])
        starts, ends = _spans_to_word_ranges(words, chunk["spans"])
        n_words = len(words.starts)
        covered = (
            np.cumsum(
                np.bincount(starts, minlength=n_words + 1)
                - np.bincount(ends, minlength=n_words + 1)
            )
            > 0
        )
        is_duplicate = chunk["count"].is_valid().to_numpy(zero_copy_only=False) & (
            words.counts >= self.window
        )
        removed = np.flatnonzero(covered[:-1] | np.repeat(is_duplicate, words.counts))

        text_indices, positions = words.locate(removed)
        run_starts = np.flatnonzero(
            (np.diff(removed, prepend=-2) > 1) | (positions == 0)
        )
        lengths = np.diff(run_starts, append=len(removed))
        spans = pa.StructArray.from_arrays(
            [positions[run_starts], positions[run_starts] + lengths], ["start", "end"]
        )
        return {
            "n_words": words.counts,
            "n_removed": np.bincount(text_indices, minlength=chunk.num_rows),
            "removed": build_list_array(
                np.bincount(text_indices[run_starts], minlength=chunk.num_rows), spans
            ),
            "text": _remove_word_ranges(
                words,
                text_indices[run_starts],
                removed[run_starts],
                removed[run_starts] + lengths,
            ),
        }


def _text_digest() -> Column:
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32)).alias("digest")


def _has_multiple_values(value: Column) -> Column:
    return F.min(value) < F.max(value)


def _collect_spans(df: DataFrame, key: str) -> DataFrame:
    """Collect each text's distinct spans. The set is bounded by the text's length, however many duplicates it has."""
    return df.groupBy(key).agg(collect_set(struct("start", "end")).alias("spans"))


def _spans_to_word_ranges(
    words: TokenizedTexts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to start and end indices into the flattened words of all texts."""
    base_offsets = np.repeat(
        words.firsts[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = spans.flatten().flatten()
    return base_offsets + starts.to_numpy(), base_offsets + ends.to_numpy()


def _hash_path_contents(chunk: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.split(chunk["text"])
    starts, ends = _spans_to_word_ranges(words, chunk["spans"])
    content, offsets = words.single_spaced()
    text_indices, positions = words.locate(starts)
    byte_ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
    return {
        "wording": [
            hashlib.sha256(content[start:end]).digest()[:16]
            for start, end in byte_ranges
        ],
        "digest": chunk["digest"].take(text_indices),
        "start": positions,
        "end": positions + ends - starts,
    }


def _verify_repeats(
    paths: DataFrame, candidates: DataFrame, work: Workspace
) -> DataFrame:
    """Return ``digest`` and ``spans`` for the paths whose words, not just their edge hashes, occur more than once."""
    sources = candidates.drop("spans").join(paths, "source")
    hashed = work.store(
        map_chunks(
            sources,
            _hash_path_contents,
            "wording binary, digest binary, start int, end int",
        )
    )
    repeated = work.store(hashed.groupBy("wording").count().filter("count > 1"))
    return _collect_spans(
        skew_safe_lookup_join(hashed, repeated.select("wording"), "wording", repeated),
        "digest",
    )


def _remove_word_ranges(
    words: TokenizedTexts,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Return the texts with the given word ranges removed."""
    keep_mask = np.ones(len(words.raw), bool)
    keep_mask[words.text_starts - 1] = False
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(keep_mask))[ends],
        words.text_starts[text_indices + 1] - 1,
    )
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False
    sizes = np.diff(words.text_starts) - 1
    np.subtract.at(sizes, text_indices, byte_ends - byte_starts)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(
        len(sizes), pa.py_buffer(offsets), pa.py_buffer(words.raw[keep_mask])
    )
