"""Running NumPy and Arrow code over a text column in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.blocks import Columns, spare_imports_from_collection
from tablewright.runtime import ship_package

CHUNK_BYTES = 1 << 20
# Rows that carry whole texts are salted into slices of about this many when they share a key.
TEXT_SLICE_ROWS = 10_000


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``max_bytes`` in ``column``. Only a chunk's last row can take it beyond that."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        firsts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
        )
        for first, last in pairwise([*firsts, batch.num_rows]):
            yield batch.slice(first, last - first)


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for work that yields its columns by name, as lists, NumPy arrays or Arrow arrays."""
    ship_package(rows.sparkSession)
    parsed = StructType.fromDDL(schema)
    fields = to_arrow_schema(parsed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spare_imports_from_collection()
        for columns in work(batches):
            yield pa.record_batch(
                [_as_array(columns[field.name], field.type) for field in fields],
                schema=fields,
            )
        # Workers outlive their tasks, and would carry the peak of this one into the next job.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, parsed)


def map_chunks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``work`` to each of the ``chunks``. Columns of ``schema`` that it does not return are passed through."""

    def each_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, column, max_bytes):
            yield {**dict(zip(chunk.column_names, chunk.columns)), **work(chunk)}

    return map_partitions(rows, each_chunk, schema)


def _as_array(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The runs of consecutive numbers with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """An array column from its values, end to end, and the length of each row."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
