"""Encode full texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tablewright.blocks import Columns
from tablewright.llm.batches import build_list_array, map_chunks

ENCODING_CHUNK_BYTES = 4 << 20
# Size limits for each worker's cache of encoded words.
CACHE_WORDS = 1_000_000
CACHE_BYTES = 64 << 20
_TEXTS_PER_CALL = 512
_WORDS_PER_RUN = 64
# A control character, inserted as a standalone word to separate words that are encoded together.
_SEPARATOR = "\x01"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with the job, so executors do not need a copy of the file.

    Set ``drops_white_space`` if whitespace only separates tokens. Each distinct word is then encoded once per worker,
    which gives the same ids several times faster.
    """

    definition: str
    drops_white_space: bool = False

    def __post_init__(self) -> None:
        if self.drops_white_space:
            sample = pa.array([" One  word,\nand\tanother. "])
            if not self.encode(sample).equals(
                _get_encoder(self.definition).whole_texts(sample)
            ):
                raise ValueError("this tokenizer does not drop white space")

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, *, drops_white_space: bool = False
    ) -> Vocabulary:
        """Load a definition from a local ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"),
            drops_white_space,
        )

    @property
    def highest_id(self) -> int:
        return max(_get_encoder(self.definition).tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text, without adding special tokens. A null text has no tokens."""
        encoder = _get_encoder(self.definition)
        texts = texts.fill_null("").cast(pa.string())
        return (
            encoder.word_by_word(texts)
            if self.drops_white_space
            else encoder.whole_texts(texts)
        )


class _Encoder:
    """A loaded tokenizer with a cache of token ids per word."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._divider_ids = self.tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids

    def whole_texts(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        for offset in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(offset, _TEXTS_PER_CALL).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(parts)

    def word_by_word(self, texts: pa.Array) -> pa.ListArray:
        self._forget_rare_words()
        words = pc.ascii_split_whitespace(texts)
        n_cached = len(self._words)
        # Dictionary indices are assigned in order of appearance, so cached words keep theirs and new words follow.
        dict_array = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._new_words(dict_array.dictionary[n_cached:])]
        )
        self._words = dict_array.dictionary
        ids = self._ids.take(dict_array.indices[n_cached:])
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _new_words(self, words: pa.Array) -> pa.ListArray:
        """Encode the words in separator-delimited runs, then split the ids at the separators.

        This amortizes the per-text overhead, which is half the cost of encoding a single word. Falls back to encoding
        each word individually if the separators cannot be distinguished from the words' own ids.
        """
        if len(self._divider_ids) == 1:
            run_lengths = np.diff(
                np.arange(0, len(words), _WORDS_PER_RUN), append=len(words)
            )
            delimited = pc.binary_join_element_wise(words, _SEPARATOR, " ")
            ids = (
                self.whole_texts(
                    pc.binary_join(build_list_array(run_lengths, delimited), " ")
                )
                .flatten()
                .to_numpy()
            )
            separator_indices = np.flatnonzero(ids == self._divider_ids[0])
            if len(separator_indices) == len(words):
                return build_list_array(
                    np.diff(separator_indices, prepend=-1) - 1,
                    np.delete(ids, separator_indices),
                )
        return self.whole_texts(words)

    def _forget_rare_words(self) -> None:
        """Evict the newer half of the cache until it fits its limits, since frequent words tend to be cached first."""
        while (
            len(self._words) > CACHE_WORDS
            or self._words.nbytes + self._ids.nbytes > CACHE_BYTES
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, schema: str
) -> DataFrame:
    def encode(chunk: pa.RecordBatch) -> Columns:
        ids = vocabulary.encode(chunk["text"])
        return {"ids": ids, "n_tokens": ids.value_lengths()}

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return map_chunks(texts, encode, schema, max_bytes=ENCODING_CHUNK_BYTES)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the token ``ids`` for each row. Null and empty texts have no tokens."""
    return _encode_documents(
        docs, vocabulary, "doc_id bigint, n_tokens bigint, ids array<int>"
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, like ``tokenize`` without the ``ids`` column."""
    return _encode_documents(docs, vocabulary, "doc_id bigint, n_tokens bigint")
