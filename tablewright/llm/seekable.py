"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes and checksums.

Any Zstandard decoder can read such a file sequentially. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tablewright.llm.batches import lengths_to_offsets

# Magic numbers and struct layouts of the format.
_METADATA_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file's seek table is missing or does not match its contents."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class SeekableWriter:
    """Appends frames to a stream. The file is readable once ``finish`` has been called."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self.size = 0

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as an independent frame."""
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` in a skippable frame, followed by the seek table."""
        self._append(_build_skippable_frame(_METADATA_MAGIC, metadata), b"")
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))
        self.size += len(frame)


class SeekableReader:
    """Random-access reader for ``SeekableWriter`` files. ``sizes`` holds each frame's decompressed size."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        size = stream.seek(0, 2)
        n_frames, flags, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, size))
        if magic != _FOOTER_MAGIC or flags != _HAS_CHECKSUMS or not n_frames:
            raise CorruptFileError("the file does not end in a seek table")
        start = size - _FOOTER.size - n_frames * _ENTRY.size
        compressed_sizes, sizes, self._checksums = (
            np.frombuffer(self._read(start, size - _FOOTER.size), "<u4")
            .reshape(-1, 3)
            .T
        )
        self._offsets = lengths_to_offsets(compressed_sizes)
        self.sizes = sizes[:-1].astype(np.int64)
        if self._offsets[-1] != start - _SKIPPABLE_HEADER.size:
            raise CorruptFileError("the frames do not fill the file")

    def note(self) -> bytes:
        """Return the metadata passed to ``SeekableWriter.finish``."""
        return self._read(self._offsets[-2] + _SKIPPABLE_HEADER.size, self._offsets[-1])

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame, verifying its size and checksum."""
        try:
            content = zstandard.decompress(
                self._read(self._offsets[index], self._offsets[index + 1])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if (
            len(content) != self.sizes[index]
            or _checksum(content) != self._checksums[index]
        ):
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short")
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))
