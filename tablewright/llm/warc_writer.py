"""Write pages to WARC archives, deduplicating identical payloads and splitting large records into segments."""

from __future__ import annotations

import base64
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, sha1, struct, unhex

from tablewright.blocks import Columns
from tablewright.llm import task_files
from tablewright.llm.batches import TEXT_SLICE_ROWS, iter_chunks, map_partitions
from tablewright.llm.warc_format import format_record, encode_chunked
from tablewright.operators.joins import skew_safe_lookup_join
from tablewright.runtime import Workspace, write_table
from tablewright.settings import require_positive

PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URL = "about:blank"
# The standard WARC profile for a revisit record whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class WarcWriter:
    """Writes WARC files of roughly ``file_bytes`` each, compressing every record as a separate gzip member.

    A block larger than ``segment_bytes`` is split across continuation records, which may roll over into the next file.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a
    response record, and the others as revisit records that refer to it.
    """

    min_revisit_bytes: int = 1000
    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 1 << 30
    level: int = 3

    def __post_init__(self) -> None:
        require_positive(self, "chunk_bytes", "segment_bytes", "file_bytes")

    def write(
        self, pages: DataFrame, folder: str, capture_time: datetime | None = None
    ) -> DataFrame:
        """Write all ``pages`` to archives in a new ``folder`` and return the manifest.

        ``capture_time`` defaults to the current time. The payload is ``html`` encoded as UTF-8, or empty if it is null.
        A null ``url`` becomes ``about:blank``, and characters not allowed in a URI are percent-encoded. Null ids sort
        lowest, and all rows tied for the highest id are written as response records.
        """
        folder_uri = task_files.resolve_new_folder(pages.sparkSession, folder)
        warc_date = (
            (capture_time or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            rows = (
                row
                for chunk in iter_chunks(batches, "payload")
                for row in chunk.to_pylist()
            )
            records = (
                record for row in rows for record in self._records(row, warc_date)
            )
            for file_index, first_record in enumerate(records):
                yield self._write_file(
                    chain([first_record], records), folder_uri, file_index, warc_date
                )

        payload = coalesce("html", lit("")).cast("binary")
        payload_df = pages.select(
            "page_id",
            "url",
            payload.alias("payload"),
            unhex(sha1(payload)).alias("digest"),
        )
        with Workspace(pages.sparkSession) as work:
            originals = work.store(
                payload_df.groupBy("digest")
                .agg(
                    F.max(struct("page_id", "url")).alias("original"),
                    count("*").alias("count"),
                )
                .filter("count > 1")
            )
            joined = skew_safe_lookup_join(
                payload_df,
                originals.drop("count"),
                "digest",
                originals,
                "left",
                TEXT_SLICE_ROWS,
            )
            manifest = map_partitions(
                joined, write_partition, "name string, n_records bigint, n_bytes bigint"
            )
            return write_table(manifest, f"{folder}/{task_files.MANIFEST}")

    def _records(self, page: Mapping[str, Any], warc_date: str) -> Iterator[bytes]:
        common_fields = {
            "WARC-Date": warc_date,
            "WARC-Target-URI": _as_uri(page["url"]),
        }
        record_fields = {
            "WARC-Record-ID": _new_record_id(),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID_FIELD: page["page_id"],
        }
        original = page["original"]
        if (
            original
            and original["page_id"] != page["page_id"]
            and len(page["payload"]) >= self.min_revisit_bytes
        ):
            revisit_fields = {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
                "WARC-Refers-To-Date": warc_date,
            }
            yield format_record(
                {
                    "WARC-Type": "revisit",
                    **common_fields,
                    **record_fields,
                    **revisit_fields,
                },
                _HTTP_HEADER,
            )
            return

        block = _HTTP_HEADER + encode_chunked(page["payload"], self.chunk_bytes)
        first_segment, *remaining_segments = (
            block[start : start + self.segment_bytes]
            for start in range(0, len(block), self.segment_bytes)
        )
        segment_fields = {"WARC-Segment-Number": 1} if remaining_segments else {}
        yield format_record(
            {
                "WARC-Type": "response",
                **common_fields,
                **record_fields,
                **segment_fields,
            },
            first_segment,
        )
        for segment_number, segment in enumerate(remaining_segments, start=2):
            continuation_fields = {
                "WARC-Record-ID": _new_record_id(),
                "WARC-Segment-Origin-ID": record_fields["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number > len(remaining_segments) else None
                ),
            }
            yield format_record(
                {"WARC-Type": "continuation", **common_fields, **continuation_fields},
                segment,
            )

    def _write_file(
        self, records: Iterable[bytes], folder_uri: str, file_index: int, warc_date: str
    ) -> Columns:
        """Write records to a new file until it reaches ``file_bytes``, and return its manifest row."""
        file_name, stream = task_files.create_file(folder_uri, file_index, ".warc.gz")
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _new_record_id(),
            "WARC-Date": warc_date,
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        with stream:
            warcinfo_record = format_record(
                warcinfo_fields,
                b"software: tablewright\r\nformat: WARC File Format 1.1\r\n",
            )
            n_records, n_bytes = 0, stream.write(
                zlib.compress(warcinfo_record, self.level, _GZIP)
            )
            for record in records:
                n_records += 1
                n_bytes += stream.write(zlib.compress(record, self.level, _GZIP))
                if n_bytes >= self.file_bytes:
                    break
        return {"name": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}


def _as_uri(url: str | None) -> str:
    return quote(url or UNKNOWN_URL, safe=string.punctuation)


def _new_record_id() -> str:
    return f"<{uuid.uuid4().urn}>"
