"""Read WARC archives, reassembling segments across files, decoding transfer encodings and resolving revisit records."""

from __future__ import annotations

import base64
import binascii
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    first,
    isnull,
    lit,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)

from tablewright.blocks import Columns
from tablewright.llm import task_files
from tablewright.llm.batches import CHUNK_BYTES, TEXT_SLICE_ROWS, map_partitions
from tablewright.llm.warc_format import (
    FormatError,
    extract_http_body,
    extract_http_payload,
    read_records,
    parse_integer,
)
from tablewright.llm.warc_writer import PAGE_ID_FIELD
from tablewright.operators.joins import skew_safe_lookup_join
from tablewright.runtime import store
from tablewright.sources import files

Record = dict[str, Any]

_HEADER_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "record_type": "string",
    "payload_digest": "string",
}
_CAPTURE_SCHEMA = _HEADER_SCHEMA | {
    "payload": "binary",
    "payload_bytes": "bigint",
    "problem": "string",
}
_PARSED_SCHEMA = _CAPTURE_SCHEMA | {
    "origin": "string",
    "segment": "struct<number: bigint, total_length: bigint, block: binary>",
}
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_BATCH_ROWS = 2_000


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in ``folder`` into one row per response, resource or revisit record.

    If the folder has a manifest, only the archives it lists are read.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_digest`` (hex SHA-1), the full ``payload``,
    ``payload_bytes``, ``problem`` and ``refers_to``. A revisit gets the payload of the response with the same digest,
    and ``refers_to`` is that response's page id, or the highest id if several match.

    Corrupt records are never dropped. A missing segment, a total length or digest mismatch, invalid transfer encoding
    or a missing original produces a row with ``problem`` set and a null payload. The unreadable remainder of a file
    produces one such row. Duplicate segments are counted once.
    """
    parsed = store(
        map_partitions(
            _list_archives(spark, folder), _parse_files, _to_ddl(_PARSED_SCHEMA)
        )
    )
    grouped_segments = (
        parsed.filter("origin IS NOT NULL")
        .groupBy("origin")
        .agg(
            F.max(
                when(col("record_type") != "continuation", struct(*_HEADER_SCHEMA))
            ).alias("head"),
            sort_array(array_distinct(collect_list("segment"))).alias("segments"),
        )
    )
    reassembled = store(
        map_partitions(grouped_segments, _reassemble_batches, _to_ddl(_CAPTURE_SCHEMA))
    )
    return _resolve_revisits(
        parsed.filter("origin IS NULL").select(*_CAPTURE_SCHEMA).union(reassembled)
    )


def _to_ddl(schema: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``uri`` of each archive, repartitioned so that each archive gets its own task."""
    manifest_path = f"{folder}/{task_files.MANIFEST}"
    if files.exists(spark, manifest_path):
        archives = spark.read.parquet(manifest_path).select(
            task_files.file_uri(spark, folder)
        )
    else:
        listing = spark.read.load(
            folder,
            "binaryFile",
            pathGlobFilter="*.{warc,warc.gz}",
            recursiveFileLookup=True,
        )
        archives = listing.select(
            url_decode(replace("path", lit("+"), lit("%2B"))).alias("uri")
        )
    return archives.repartitionByRange(max(archives.count(), 1), "uri")


def _to_column_batches(
    records: Iterable[Record], columns: Iterable[str]
) -> Iterator[Columns]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(
            record["segment"]["block"]
            if "segment" in record
            else record.get("payload", b"")
        )
        if batch_bytes >= CHUNK_BYTES or len(batch) >= _MAX_BATCH_ROWS:
            yield {name: [row.get(name) for row in batch] for name in columns}
            batch, batch_bytes = [], 0
    yield {name: [row.get(name) for row in batch] for name in columns}


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    uris = (uri for batch in batches for uri in batch["uri"].to_pylist())
    return _to_column_batches(
        (record for uri in uris for record in _parse_file(uri)), _PARSED_SCHEMA
    )


def _parse_file(uri: str) -> Iterator[Record]:
    with io.BufferedReader(task_files.open_file(uri), CHUNK_BYTES) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2).startswith(_GZIP_MAGIC)
            else raw
        )
        try:
            for fields, block in read_records(stream):
                if fields.get("warc-type") in (
                    "response",
                    "resource",
                    "revisit",
                    "continuation",
                ):
                    yield _parse_record(fields, block)
        except (FormatError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"url": uri, "record_type": "unreadable", "problem": str(error)}


def _parse_record(fields: dict[str, str], block: bytes) -> Record:
    """Parse a WARC record. Unsegmented records are decoded immediately, so only segments need to be shuffled."""
    record_type = fields["warc-type"]
    header = {
        "page_id": parse_integer(fields.get(PAGE_ID_FIELD.lower())),
        "url": fields.get("warc-target-uri"),
        "record_type": record_type,
        "payload_digest": _parse_sha1_digest(fields.get("warc-payload-digest", "")),
    }
    if record_type != "continuation" and "warc-segment-number" not in fields:
        return _decode_payload(header, block)
    origin_id = fields.get(
        "warc-segment-origin-id" if record_type == "continuation" else "warc-record-id"
    )
    if origin_id is None:
        return header | {"problem": "segment without an origin"}
    number, total_length = (
        parse_integer(fields.get(f"warc-segment-{name}"))
        for name in ("number", "total-length")
    )
    return header | {
        "origin": origin_id,
        "segment": {"number": number, "total_length": total_length, "block": block},
    }


def _parse_sha1_digest(digest: str) -> str | None:
    algorithm, _, value = digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    try:
        return (
            value
            if re.fullmatch("[0-9a-f]{40}", value)
            else base64.b32decode(value.encode(), casefold=True).hex()
        )
    except binascii.Error:
        return None


def _decode_payload(header: Record, block: bytes) -> Record:
    if header["record_type"] == "revisit":
        return header
    try:
        payload = (
            extract_http_payload(block)
            if header["record_type"] == "response"
            else block
        )
    except FormatError as error:
        return header | {"problem": str(error)}
    expected_digest = header["payload_digest"]
    actual_digest = hashlib.sha1(payload).hexdigest()
    # Some writers compute the digest over the raw, transfer-encoded body.
    if (
        expected_digest not in (None, actual_digest)
        and expected_digest != hashlib.sha1(extract_http_body(block)).hexdigest()
    ):
        return header | {"problem": "wrong payload digest"}
    return header | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": expected_digest or actual_digest,
    }


def _reassemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    groups = (
        group for batch in batches for group in zip(batch["head"], batch["segments"])
    )
    return _to_column_batches(
        (
            _reassemble_segments(header.as_py(), segments.as_py())
            for header, segments in groups
        ),
        _CAPTURE_SCHEMA,
    )


def _reassemble_segments(header: Record | None, segments: Sequence[Record]) -> Record:
    """Validate, concatenate and decode the sorted segments of a record.

    Segments must be numbered consecutively from 1, and their lengths must sum to the total declared by the last one.
    """
    if header is None:
        return {"record_type": "continuation", "problem": "missing segment"}
    total_length = segments[-1]["total_length"]
    if total_length is None or [segment["number"] for segment in segments] != list(
        range(1, len(segments) + 1)
    ):
        return header | {"problem": "missing segment"}
    block = b"".join(segment["block"] for segment in segments)
    return (
        _decode_payload(header, block)
        if len(block) == total_length
        else header | {"problem": "wrong total length"}
    )


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    non_revisits = captures.filter("record_type != 'revisit'")
    revisits = captures.filter("record_type = 'revisit'").select(*_HEADER_SCHEMA)
    revisit_counts = store(revisits.groupBy("payload_digest").count())
    originals = (
        non_revisits.filter("problem IS NULL")
        .join(revisit_counts, "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(
            first("payload").alias("payload"),
            first("payload_bytes").alias("payload_bytes"),
            F.max("page_id").alias("refers_to"),
        )
    )
    resolved = skew_safe_lookup_join(
        revisits, originals, "payload_digest", revisit_counts, "left", TEXT_SLICE_ROWS
    )
    resolved = resolved.withColumn(
        "problem", when(isnull("payload_bytes"), "missing original")
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
