"""Parallel reader for CSV files with multiline quoted fields.

Spark reads a multiline CSV in a single task because a split starting mid-file cannot tell whether it is inside a quoted
field. A split starts inside quotes if and only if an odd number of quotes precede it. A first pass counts the quotes in
each split. Each task then assembles its lines into records, and only records that span a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lead,
    lit,
    octet_length,
    replace,
    rtrim,
    sort_array,
    struct,
    when,
)

from tablewright.runtime import ship_package

# Patterns for matching a line that ends inside a quoted field.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|[^",][^,]*+|),)*+{_QUOTED_PREFIX_PATTERN}\z'
)
_FRAGMENT_SCHEMA = "file string, split bigint, number bigint, record string, begins boolean, ends boolean"
_BLANK_LINES = ("", "\r")

Split = tuple[str, int]


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any record at ``path`` spans multiple lines."""
    line = col("value")
    return (
        not spark.read.text(path)
        .filter(line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank ``record`` as raw text. Sorting by ``file``, ``split`` and ``number`` restores input order.

    The first record of each file has split 0 and number 0. Raises ``ValueError`` on an unclosed quote.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        "value",
        ((octet_length("value") - octet_length(replace("value", lit('"')))) % 2).alias(
            "odd"
        ),
    )
    window = Window.partitionBy("file").orderBy("split")
    parity_df = lines.groupBy("file", "split").agg(F.sum("odd").alias("odd"))
    parity_df = parity_df.select(
        "file",
        lead("split").over(window),
        (F.sum("odd").over(window) % 2).alias("open"),
    )
    inside_quotes = {
        (file, split) for file, split, _ in parity_df.filter("open = 1").collect()
    }
    if malformed_files := [file for file, split in inside_quotes if split is None]:
        raise ValueError(f"a quote is never closed in {malformed_files[0]}")

    ship_package(spark)
    fragments = lines.mapInArrow(partial(_join_lines, inside_quotes), _FRAGMENT_SCHEMA)
    records = fragments.filter("begins AND ends").drop("begins", "ends")
    if inside_quotes:
        records = records.union(
            _merge_fragments(fragments.filter("NOT (begins AND ends)"))
        )
    return records.withColumn("record", rtrim("record", lit("\r")))


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    window = Window.partitionBy("file").orderBy("split", "number")
    record_start = F.max(when(col("begins"), struct("split", "number"))).over(window)
    parts = sort_array(collect_list(struct("split", "record")))["record"]
    grouped_df = (
        fragments.withColumn("opening", record_start)
        .groupBy("file", "opening")
        .agg(parts.alias("parts"))
    )
    return grouped_df.select("file", "opening.*", array_join("parts", "\n"))


def _join_lines(
    inside_quotes: Container[Split], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def get_split(batch: pa.RecordBatch) -> Split:
        return batch["file"][0].as_py(), batch["split"][0].as_py()

    for split, split_batches in groupby(_slice_batches_by_split(batches), get_split):
        yield from _parse_split_fragments(split, split_batches, split in inside_quotes)


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        file_changed, split_changed = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file", "split")
        )
        boundaries = (
            np.flatnonzero(
                pc.or_(file_changed, split_changed).to_numpy(zero_copy_only=False)
            )
            + 1
        )
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _parse_split_fragments(
    split: Split, batches: Iterable[pa.RecordBatch], in_quote: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the complete records of a split, plus any partial record at its start or end."""
    pending_lines, num_emitted, starts_in_quote = pa.array([], pa.string()), 0, in_quote

    def build_fragments(
        lines: pa.Array, offsets: np.ndarray, ends: bool
    ) -> pa.RecordBatch:
        texts = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), "\n"
        )
        texts = (
            texts.filter(pc.invert(pc.is_in(texts, pa.array(_BLANK_LINES))))
            if ends
            else texts
        )
        record_numbers = np.arange(num_emitted, num_emitted + len(texts))
        file, split_start, ends_record = (
            pa.repeat(value, len(texts)) for value in (*split, ends)
        )
        columns = [
            file,
            split_start,
            record_numbers,
            texts,
            record_numbers >= starts_in_quote,
            ends_record,
        ]
        return pa.record_batch(
            columns, names=["file", "split", "number", "record", "begins", "ends"]
        )

    for batch in batches:
        quote_parity = (np.cumsum(batch["odd"].to_numpy()) + in_quote) % 2
        lines = pa.concat_arrays([pending_lines, batch["value"].cast(pa.string())])
        offsets = np.append(
            0, np.flatnonzero(quote_parity == 0) + 1 + len(pending_lines)
        )
        yield (completed := build_fragments(lines, offsets, ends=True))
        pending_lines, num_emitted, in_quote = (
            lines[offsets[-1] :],
            num_emitted + len(completed),
            bool(quote_parity[-1]),
        )
    if len(pending_lines):
        yield build_fragments(
            pending_lines, np.array([0, len(pending_lines)]), ends=False
        )
