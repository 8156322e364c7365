"""Block-based NumPy operations on DataFrames.

Numeric jobs make many passes over the data, so they pack a few thousand rows into a *block* of arrays stored in a
binary column of a regular DataFrame. Spark still partitions, joins, shuffles, caches and recovers the blocks, while
tasks receive matrices without per-row conversion overhead.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, reduce
from itertools import chain, groupby
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.runtime import materialize, parallelism, ship_package

Partial = TypeVar("Partial")
Columns = Mapping[str, Any]

BLOCK_SCHEMA = "block int, data binary"
# Target number of rows per random block. Small tables are still split into a few blocks, regardless of cluster size,
# so that model fitting is reproducible across clusters.
SHARD_ROWS = 65_536
SMALL_SHARD_ROWS = 1_024
SMALL_SHARDS = 8
# Maximum number of partial results merged by a single task or collect.
FAN_IN = 8
# If the partial results exceed this total size, the executors reduce them to one before it is collected.
COLLECT_BYTES = 16 << 20
GROUPS_PER_TASK = 16
MAX_PARTITIONS = 200_000
# Shorter arrays are not worth downcasting.
MIN_DOWNCAST_SIZE = 64
# Shorter arrays are not worth compressing.
MIN_COMPRESS_SIZE = 512


class Block(dict[str, np.ndarray]):
    """Equal-length arrays keyed by column name. A vector column is a matrix with one row per table row."""

    def __init__(self, columns: Mapping[str, np.ndarray], number: int = 0):
        super().__init__(columns)
        self.number = number

    def __reduce__(self) -> tuple:
        return Block, (
            {name: downcast_array(values) for name, values in self.items()},
            self.number,
        )

    @property
    def size(self) -> int:
        return len(next(iter(self.values())))

    def take(self, rows: np.ndarray | slice) -> Block:
        return Block({name: values[rows] for name, values in self.items()}, self.number)

    def with_columns(self, **columns: np.ndarray) -> Block:
        return Block({**self, **columns}, self.number)

    def compressed(self) -> Block:
        """Return an equivalent block that compresses its arrays when pickled and unpickles as a plain ``Block``."""
        return _CompressedBlock(self, self.number)

    @staticmethod
    def concat(blocks: Sequence[Block]) -> Block:
        return Block(
            {
                name: np.concatenate([block[name] for block in blocks])
                for name in blocks[0]
            },
            blocks[0].number,
        )

    @staticmethod
    def from_arrow(table: pa.Table | pa.RecordBatch, number: int = 0) -> Block:
        return Block(
            {name: _from_arrow(table.column(name)) for name in table.column_names},
            number,
        )


class _CompressedBlock(Block):
    def __reduce__(self) -> tuple:
        return Block, (
            {name: compressed(values) for name, values in self.items()},
            self.number,
        )


@dataclass(frozen=True)
class _DowncastArray:
    values: np.ndarray | _ByteShuffledArray
    kind: np.dtype
    offset: int = 0

    def __reduce__(self) -> tuple:
        return _upcast_array, (self.values, self.kind, self.offset)


def _upcast_array(values: np.ndarray, kind: np.dtype, offset: int) -> np.ndarray:
    return values.astype(kind) + offset if offset else values.astype(kind)


def downcast_array(values: np.ndarray) -> np.ndarray | _DowncastArray:
    """Downcast an array to the smallest lossless dtype for pickling. Unpickling restores the original array."""
    if values.size < MIN_DOWNCAST_SIZE:
        return values
    if values.dtype == np.float64:
        with np.errstate(over="ignore"):
            as_float32 = values.astype(np.float32)
        return (
            _DowncastArray(as_float32, values.dtype)
            if np.array_equal(as_float32, values)
            else values
        )
    if values.dtype.kind == "i":
        min_value = int(values.min())
        if (
            dtype := np.min_scalar_type(int(values.max()) - min_value)
        ).itemsize < values.itemsize:
            return _DowncastArray(
                (values - min_value).astype(dtype), values.dtype, min_value
            )
    return values


@dataclass(frozen=True)
class _ByteShuffledArray:
    values: np.ndarray

    def __reduce__(self) -> tuple:
        bits = np.ascontiguousarray(self.values).view(f"u{self.values.itemsize}")
        min_bits = bits.min(axis=0)
        planes = (bits - min_bits).view(np.uint8).reshape(bits.size, -1).T
        compressed_planes = [
            pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
        ]
        return _decode_byte_shuffled, (
            compressed_planes,
            min_bits,
            self.values.dtype,
            bits.shape,
        )


def _decode_byte_shuffled(
    packed: list[bytes], low: np.ndarray, kind: np.dtype, shape: tuple[int, ...]
) -> np.ndarray:
    planes = [
        np.frombuffer(pa.decompress(plane, math.prod(shape), "zstd"), np.uint8)
        for plane in packed
    ]
    return (np.stack(planes, axis=1).view(low.dtype).reshape(shape) + low).view(kind)


def compressed(values: np.ndarray) -> np.ndarray | _DowncastArray | _ByteShuffledArray:
    """Downcast and compress an array for pickling.

    Smaller but slower than ``downcast_array``, so best for arrays that are shuffled more often than they are read.
    Spark's codecs rely on repeated byte sequences, which are rare in numeric data. The high-order bytes within a column
    tend to be similar, however, so each byte plane is compressed separately.
    """
    downcast = downcast_array(values)
    if values.size < MIN_COMPRESS_SIZE or values.dtype.kind not in "biuf":
        return downcast
    return (
        replace(downcast, values=_ByteShuffledArray(downcast.values))
        if isinstance(downcast, _DowncastArray)
        else _ByteShuffledArray(values)
    )


class RaggedArray(NamedTuple):
    """An array column whose rows differ in length: all values end to end, and the length of each row."""

    lengths: np.ndarray
    values: np.ndarray


def _from_arrow(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not pa.types.is_list(values.type):
        return values.to_numpy(zero_copy_only=False)
    lengths = np.diff(values.offsets.to_numpy())
    width = lengths.max(initial=0)
    if (lengths != width).any():
        raise ValueError("vectors differ in length")
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), width)


def _to_arrow(values: Any, kind: pa.DataType) -> pa.Array:
    if pa.types.is_binary(kind):
        return pa.array([cloudpickle.dumps(value) for value in values], kind)
    if not pa.types.is_list(kind):
        return pa.array(values, kind)
    lengths, flat = (
        values
        if isinstance(values, RaggedArray)
        else (np.full(len(values), values.shape[1]), values.ravel())
    )
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(flat, kind.value_type), type=kind)


@cache
def _parse_schemas(schema: str) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


@cache
def spare_imports_from_collection() -> None:
    """Exclude existing objects, such as imported libraries, from garbage collection. Spark runs a full collection after
    every task, which would otherwise take longer than a short pass over the data."""
    gc.freeze()


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    spare_imports_from_collection()
    return pa.RecordBatch.from_arrays(
        [_to_arrow(columns[field.name], field.type) for field in schema], schema=schema
    )


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    def deserialize(cell: pa.Scalar) -> Any:
        is_pickled = isinstance(cell, pa.BinaryScalar) and cell.is_valid
        return pickle.loads(cell.as_buffer()) if is_pickled else cell.as_py()

    for batch in batches:
        for cells in zip(*batch.columns):
            yield tuple(map(deserialize, cells))


def _map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    ship_package(rows.sparkSession)
    spark_schema, arrow_schema = _parse_schemas(schema)
    return rows.mapInArrow(
        lambda batches: (_to_batch(out, arrow_schema) for out in work(batches)),
        spark_schema,
    )


def map_batches(
    rows: DataFrame, work: Callable[[Block], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to unpacked rows, one Arrow batch at a time."""
    return _map_partitions(
        rows,
        lambda batches: (work(Block.from_arrow(b)) for b in batches if b.num_rows),
        schema,
    )


def map_records(
    df: DataFrame, work: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Call ``work`` with the fields of each record. Binary fields are unpickled on input and pickled on output."""
    return _map_partitions(
        df,
        lambda batches: (out for row in _records(batches) for out in work(*row)),
        schema,
    )


def map_streams(
    df: DataFrame, work: Callable[[Iterator[tuple]], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream the records of each partition through ``work``, without a shuffle."""
    return _map_partitions(df, lambda batches: work(_records(batches)), schema)


def map_groups(
    df: DataFrame,
    groups: int,
    work: Callable[[Iterator[tuple]], Iterable[Columns]],
    schema: str,
    order: Sequence[Column | str] = (),
    groups_per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """Repartition by the first column, a group id below ``groups``, and stream each group through ``work``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groupby(_records(batches), key=lambda record: record[0]):
            yield from work(group)

    key = df.columns[0]
    partitioned_df = repartition_evenly(df, key, groups, groups_per_task)
    return _map_partitions(
        partitioned_df.sortWithinPartitions(key, *order), process_partition, schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    work: Callable[[list[tuple], list[tuple]], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two pre-partitioned DataFrames by their first column and apply ``work`` to groups present in ``left``."""
    return stream_cogroups(
        left, right, lambda first, second: [work(list(first), list(second))], schema
    )


def stream_cogroups(
    left: DataFrame,
    right: DataFrame,
    work: Callable[[Iterator[tuple], Iterator[tuple]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_cogroups``, but for larger groups: records are deserialized lazily as ``work`` consumes them."""
    ship_package(left.sparkSession)
    spark_schema, arrow_schema = _parse_schemas(schema)

    def process_cogroup(first: pa.Table, second: pa.Table) -> pa.Table:
        results = (
            work(_records(first.to_batches()), _records(second.to_batches()))
            if first.num_rows
            else ()
        )
        return pa.Table.from_batches(
            [_to_batch(out, arrow_schema) for out in results], arrow_schema
        )

    left_grouped, right_grouped = (df.groupBy(df.columns[0]) for df in (left, right))
    return left_grouped.cogroup(right_grouped).applyInArrow(
        process_cogroup, spark_schema
    )


def _get_num_partitions(
    spark: SparkSession, groups: int, groups_per_task: int = GROUPS_PER_TASK
) -> int:
    """Choose a partition count that fills whole task waves, since a single extra task costs as much as a full wave."""
    cores = parallelism(spark)
    waves = max(1, math.ceil(groups // groups_per_task / cores))
    return max(1, min(groups, MAX_PARTITIONS, waves * cores))


def repartition_evenly(
    rows: DataFrame, key: str, groups: int, groups_per_task: int = GROUPS_PER_TASK
) -> DataFrame:
    """Repartition evenly by group id. Hash partitioning would cause skew, and Spark would coalesce small partitions."""
    return rows.repartitionById(
        _get_num_partitions(rows.sparkSession, groups, groups_per_task), key
    )


def apply_vector_udf(
    spark: SparkSession,
    work: Callable[[np.ndarray], np.ndarray],
    kind: str,
    vectors: str = "features",
) -> Column:
    """Apply ``work`` to a matrix of vectors as a UDF of type ``kind``. Null or non-finite vectors produce null."""
    ship_package(spark)
    spark_schema, arrow_schema = _parse_schemas(f"result {kind}")
    arrow_type = arrow_schema[0].type

    def apply(values: pa.Array) -> pa.Array:
        matrix = _from_arrow(values.drop_null()).astype(np.float64, copy=False)
        is_finite = np.isfinite(matrix).all(axis=1)
        if not is_finite.any():
            return pa.nulls(len(values), arrow_type)
        is_valid = np.zeros(len(values), bool)
        is_valid[values.is_valid().to_numpy(zero_copy_only=False)] = is_finite
        return _to_arrow(work(matrix[is_finite]), arrow_type).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    return arrow_udf(apply, spark_schema[0].dataType)(vectors)


def hash_keys(keys: np.ndarray, salt: int) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each integer key, for pseudorandom choices that are the same in every task."""
    hashes = keys.astype(np.uint64) + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(multiplier)
    return hashes ^ hashes >> np.uint64(31)


def add(first: Partial, second: Partial) -> Partial:
    """Add two partial results: numbers or arrays, or equally shaped lists and tuples of them."""
    if isinstance(first, list | tuple):
        return [add(*pair) for pair in zip(first, second, strict=True)]
    return first + second


@dataclass(frozen=True)
class BlockTable:
    """A table of ``rows`` rows, packed into blocks with ids in ``[0, count)``.

    If ``relay`` is greater than 1, it is the number of blocks per partition, regardless of cluster size.
    """

    table: DataFrame
    count: int
    rows: int
    relay: int = 1

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        number: Column,
        count: int,
        total: int,
        order: str = "row_id",
        relay: int = 1,
    ) -> BlockTable:
        """Pack rows into blocks by the block id ``number``. Each block is sorted, so input order does not matter."""
        ship_package(rows.sparkSession)
        spark_schema, arrow_schema = _parse_schemas(BLOCK_SCHEMA)

        def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            block = Block.from_arrow(
                table.drop_columns("block").sort_by(order), key[0].as_py()
            )
            return pa.Table.from_batches(
                [_to_batch({"block": [block.number], "data": [block]}, arrow_schema)]
            )

        keyed_df = rows.withColumn("block", number.cast("int"))
        partitioned_df = (
            repartition_evenly(keyed_df, "block", count)
            if relay == 1
            else keyed_df.repartitionById(count // relay, "block")
        )
        return cls(
            partitioned_df.groupBy("block").applyInArrow(pack_group, spark_schema),
            count,
            total,
            relay,
        )

    @classmethod
    def at_random(
        cls,
        rows: DataFrame,
        rows_per_task: int = SMALL_SHARD_ROWS,
        longest_relay: int = 1,
    ) -> BlockTable:
        """Pack rows by a hash of ``row_id``, so that each block is an unbiased sample.

        ``rows_per_task`` is the number of rows that justifies a separate task. Use larger values for cheaper passes.
        """
        num_rows = rows.count()
        num_blocks = max(
            2,
            min(SMALL_SHARDS, math.ceil(num_rows / rows_per_task)),
            math.ceil(num_rows / SHARD_ROWS),
        )
        num_groups = max(
            min(num_blocks, SMALL_SHARDS), math.ceil(num_blocks / longest_relay)
        )
        group_size = math.ceil(num_blocks / num_groups)
        return cls.pack(
            rows,
            pmod(xxhash64("row_id"), lit(num_groups * group_size)),
            num_groups * group_size,
            num_rows,
            relay=group_size,
        )

    def materialize(self) -> BlockTable:
        """Return a checkpointed copy of this table."""
        return replace(self, table=materialize(self.table))

    @contextmanager
    def cached(self) -> Iterator[BlockTable]:
        """Persist the blocks on the executors for multiple passes. Lost blocks are recomputed from their lineage."""
        self.table.persist()
        try:
            yield self
        finally:
            self.table.unpersist()

    def map(self, transform: Callable[[Block], Block]) -> BlockTable:
        """Lazily apply ``transform`` to each block."""
        transformed_df = map_records(
            self.table,
            lambda number, block: [{"block": [number], "data": [transform(block)]}],
            BLOCK_SCHEMA,
        )
        return replace(self, table=transformed_df)

    def to_rows(self, work: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Lazily convert each block to DataFrame rows using ``work``."""
        return map_records(self.table, lambda _, block: [work(block)], schema)

    def aggregate(
        self,
        summarize: Callable[[Block], Partial],
        combine: Callable[[Partial, Partial], Partial] = add,
        summary_bytes: int = 0,
    ) -> Partial | None:
        """Summarize each block and tree-reduce the summaries in a single pass. Return None if the table is empty.

        Each summary must be bounded in size, such as the sums used for a model update. Pass that size as
        ``summary_bytes`` if it can reach megabytes.
        """
        return self._gather(
            lambda blocks: map(summarize, blocks), combine, summary_bytes
        )

    def aggregate_relays(
        self, summarize: Callable[[Iterable[Block]], Partial]
    ) -> Partial | None:
        """Like ``aggregate``, but with one summary per group of ``relay`` blocks, streamed in a deterministic order."""
        if self.relay == 1:
            return self.aggregate(lambda block: summarize([block]))
        return self._gather(
            lambda blocks: (summarize(chain([first], blocks)) for first in blocks),
            add,
            0,
        )

    def _gather(
        self,
        summarize_partition: Callable[[Iterator[Block]], Iterator[Partial]],
        combine: Callable[[Partial, Partial], Partial],
        summary_bytes: int,
    ) -> Partial | None:
        def reduce_partitions(
            df: DataFrame, get_partials: Callable[[Iterator], Iterator[Partial]]
        ) -> DataFrame:
            def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
                partials = get_partials(record[-1] for record in _records(batches))
                for first in partials:
                    yield {"partial": [reduce(combine, partials, first)]}

            return _map_partitions(df, merge_partials, "partial binary")

        partials_df = reduce_partitions(self.table, summarize_partition)
        num_partitions = (
            _get_num_partitions(self.table.sparkSession, self.count)
            if self.relay == 1
            else self.count // self.relay
        )
        while num_partitions > FAN_IN or (
            num_partitions > 1 and num_partitions * summary_bytes > COLLECT_BYTES
        ):
            num_partitions = math.ceil(num_partitions / FAN_IN)
            keyed_df = partials_df.select(
                spark_partition_id().alias("origin"), "partial"
            )
            partials_df = reduce_partitions(
                keyed_df.repartitionById(num_partitions, "origin").sortWithinPartitions(
                    "origin"
                ),
                iter,
            )
        results = [pickle.loads(row.partial) for row in partials_df.collect()]
        return reduce(combine, results) if results else None
