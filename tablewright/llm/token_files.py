"""Binary files of token ids, from which individual documents can be read without decompressing the rest.

A folder holds shards in the Zstandard seekable format and a Parquet manifest with one row per shard. Each document is
one frame of little-endian unsigned ids, two bytes wide if the vocabulary allows and otherwise four. A skippable frame
before the seek table stores that width and each frame's ``doc_id`` as checksummed, compressed JSON.
"""

from __future__ import annotations

import io
import json
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, from_json, lit, row_number, xxhash64

from tablewright.blocks import Columns
from tablewright.llm import task_files
from tablewright.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    build_list_array,
    map_partitions,
    lengths_to_offsets,
)
from tablewright.llm.seekable import SeekableReader, SeekableWriter
from tablewright.llm.tokenizing import ENCODING_CHUNK_BYTES, Vocabulary
from tablewright.runtime import write_table
from tablewright.settings import require_between, require_positive


@dataclass(frozen=True)
class TokenFileWriter:
    """Tokenizes documents, appends ``end_id`` to each, and writes shards of about ``shard_bytes``."""

    vocabulary: Vocabulary
    end_id: int
    shard_bytes: int = 256 << 20
    level: int = 3

    def __post_init__(self) -> None:
        require_positive(self, "shard_bytes")
        require_between(self, end_id=(0, 2**31 - 1))

    def write(self, docs: DataFrame, folder: str) -> DataFrame:
        """Write every row to the new ``folder`` in ascending ``doc_id`` order, and return the manifest.

        A null or empty text is written as just the end id. Null ids sort first, and ties are broken by a hash of the
        text, so the order does not depend on partitioning.
        """
        uri = task_files.resolve_new_folder(docs.sparkSession, folder)
        width = 2 if max(self.vocabulary.highest_id, self.end_id) < 1 << 16 else 4

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            frames = self._frames(batches, width)
            for index, first_frame in enumerate(frames):
                yield self._write_shard(chain([first_frame], frames), uri, index, width)

        sort_keys = ["doc_id", "tie"]
        rows = docs.select(
            col("doc_id").cast("bigint"), xxhash64("text").alias("tie"), "text"
        )
        ordered = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        schema = "name string, run int, number int, first_id bigint, last_id bigint, n_docs bigint, n_tokens bigint"
        return write_table(
            map_partitions(ordered, write_shards, schema),
            f"{folder}/{task_files.MANIFEST}",
        )

    def _frames(
        self, batches: Iterable[pa.RecordBatch], width: int
    ) -> Iterator[tuple[int | None, bytes]]:
        end_token = self.end_id.to_bytes(width, "little")
        for chunk in iter_chunks(batches, "text", ENCODING_CHUNK_BYTES):
            ids = self.vocabulary.encode(chunk["text"])
            content = ids.values.to_numpy().astype(f"<u{width}").tobytes()
            offsets = [width * offset for offset in ids.offsets.to_pylist()]
            for doc_id, start, stop in zip(
                chunk["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                yield doc_id, content[start:stop] + end_token

    def _write_shard(
        self,
        frames: Iterable[tuple[int | None, bytes]],
        uri: str,
        index: int,
        width: int,
    ) -> Columns:
        """Write frames until the shard is full, and return its manifest row."""
        name, stream = task_files.create_file(uri, index, ".tokens.zst")
        doc_ids, n_bytes = [], 0
        with stream:
            writer = SeekableWriter(stream, self.level)
            for doc_id, content in frames:
                writer.add(content)
                doc_ids.append(doc_id)
                n_bytes += len(content)
                if writer.size >= self.shard_bytes:
                    break
            metadata = json.dumps({"width": width, "doc_ids": doc_ids}).encode()
            writer.finish(
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
            )
        row = {
            "name": name,
            "run": TaskContext.get().partitionId(),
            "number": index,
            "first_id": next(
                (doc_id for doc_id in doc_ids if doc_id is not None), None
            ),
            "last_id": doc_ids[-1],
            "n_docs": len(doc_ids),
            "n_tokens": n_bytes // width,
        }
        return {column: [value] for column, value in row.items()}


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``start`` (the token offset across all shards), ``n_tokens`` and ``ids`` per stored document.

    With ``doc_ids``, shards are pruned by id range and only the matching frames are read; unknown ids produce no row.
    ``ids`` is an array, or a binary of little-endian unsigned 32-bit integers if ``packed`` is set. A frame with a
    checksum mismatch fails the job.
    """
    id_filter = None if doc_ids is None else frozenset(doc_ids)
    window = Window.orderBy("run", "number")
    shards = spark.read.parquet(f"{folder}/{task_files.MANIFEST}")
    shards = shards.withColumn(
        "start", F.sum("n_tokens").over(window) - col("n_tokens")
    )
    if id_filter is not None:
        id_array = from_json(lit(json.dumps(sorted(id_filter))), "array<bigint>")
        shards = shards.filter(
            exists(
                id_array, lambda doc_id: doc_id.between(col("first_id"), col("last_id"))
            )
        )
    shard_tasks = shards.select(
        task_files.file_uri(spark, folder),
        "start",
        row_number().over(window).alias("task"),
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shard["uri"], shard["start"], id_filter, packed)

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_partitions(
        shard_tasks.repartitionById(max(shards.count(), 1), "task"), read_shards, schema
    )


def _read_shard(
    uri: str, start: int, id_filter: frozenset[int] | None, packed: bool
) -> Iterator[Columns]:
    buffer_size = CHUNK_BYTES if id_filter is None else io.DEFAULT_BUFFER_SIZE
    with io.BufferedReader(task_files.open_file(uri), buffer_size) as stream:
        reader = SeekableReader(stream)
        metadata = json.loads(zstandard.decompress(reader.note()))
        doc_ids = metadata["doc_ids"]
        lengths = reader.sizes // metadata["width"]
        starts = start + lengths_to_offsets(lengths)
        selected = np.flatnonzero(
            [id_filter is None or doc_id in id_filter for doc_id in doc_ids]
        )
        chunk_boundaries = (
            np.flatnonzero(
                np.diff(lengths_to_offsets(reader.sizes[selected])[:-1] // CHUNK_BYTES)
            )
            + 1
        )
        for frames in np.split(selected, chunk_boundaries):
            ids = np.frombuffer(
                b"".join(map(reader.frame, frames)), f"<u{metadata['width']}"
            ).astype("<u4")
            yield {
                "doc_id": [doc_ids[frame] for frame in frames],
                "start": starts[frames],
                "n_tokens": lengths[frames],
                "ids": (
                    _build_binary_array(4 * lengths[frames], ids)
                    if packed
                    else build_list_array(lengths[frames], ids)
                ),
            }


def _build_binary_array(sizes: np.ndarray, content: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(lengths_to_offsets(sizes)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
