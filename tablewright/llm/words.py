"""Vectorized tokenization of text batches into words and n-grams, represented as byte ranges and 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tablewright.blocks import hash_keys
from tablewright.llm.batches import lengths_to_offsets, concat_ranges

SPACE = 0x20
# Byte translation tables for tokenization. A word is a run of bytes that the table does not map to spaces.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
ASCII_LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts.

    Words are indexed globally across the batch, and ``starts`` and ``ends`` are byte offsets into ``raw``.
    """

    raw: np.ndarray
    translated: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
    ) -> TokenizedTexts:
        """Tokenize each text into words, treating null as empty."""
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        # Prefix each text with a space, and pad the end so that any word can be read eight bytes at a time.
        joined = b" ".join([b"", *encoded, b" " * 8])
        translated = np.frombuffer(joined.translate(translation_table), np.uint8)
        is_word_byte = translated != SPACE
        starts, ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64))
            + 1
        )
        return cls(
            np.frombuffer(joined, np.uint8), translated, text_starts, starts, ends
        )

    @cached_property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return self.hash_bytes(self.starts, self.ends - self.starts)

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each of the given byte ranges of the translated buffer."""
        uint64_view = np.ndarray(
            len(self.translated) - 7, "<u8", self.translated, strides=(1,)
        )
        prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = hash_keys(prefixes, 0) + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            tail_block_counts = (lengths[long_indices] - 1) // 8
            range_indices = np.repeat(long_indices, tail_block_counts)
            offsets = 8 * concat_ranges(1, tail_block_counts)
            tail_blocks = (
                uint64_view[starts[range_indices] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - offsets, 8)]
            )
            hashes[long_indices] += np.add.reduceat(
                hash_keys(tail_blocks ^ hash_keys(offsets, 1), 2),
                lengths_to_offsets(tail_block_counts)[:-1],
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map global word indices to their text indices and their positions within those texts."""
        text_indices = np.searchsorted(self.firsts, word_indices, side="right") - 1
        return text_indices, word_indices - self.firsts[text_indices]

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by a single space, and the word offsets in that buffer."""
        keep_mask = self.translated != SPACE
        keep_mask[self.ends] = True
        return self.translated[keep_mask], lengths_to_offsets(
            self.ends - self.starts + 1
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        hashes = hash_keys(
            hashes[:-step] * _HASH_MULTIPLIER + hashes[step:], current_width
        )
    return hashes


def window_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimizer in every sliding window of ``width`` hashes.

    Hashes are compared by their upper 32 bits, and ties go to the leftmost.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    packed_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
    return (packed_keys & index_mask).astype(np.int64)
