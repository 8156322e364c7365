import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tablewright.llm import queries, tokenizing
from tablewright.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from tablewright.llm.token_files import TokenFileWriter, read_token_files
from tablewright.llm.tokenizing import Vocabulary
from tablewright.sources.parquet import load_table
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

VOCABULARY = queries.word_vocabulary()
TOKENIZER = Tokenizer.from_file(
    str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
)
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "e",
    "́",
    "Σ",
    "İ",
    "'s",
    "'",
    "1",
    ".",
    "𝒳",
    "<|endoftext|>",
]


def encode(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert VOCABULARY.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("odd_word", ["plain", "\x01", "a\x01", "\x01\x01", "\u00a0"])
def test_per_word_encoding_handles_separator_like_words(odd_word):
    texts = [
        f"{generate_text(odd_word, 150)} {odd_word} {generate_text(odd_word * 2, 150)}",
        odd_word,
    ]
    encoder = tokenizing._Encoder(VOCABULARY.definition)
    assert encoder.word_by_word(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_WORDS", 50)
    for seed in range(5):
        assert VOCABULARY.encode(pa.array([generate_text(seed, 200)])).to_pylist() == [
            encode(generate_text(seed, 200))
        ]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.from_file("byte_bpe_50k.json", drops_white_space=True)


def test_seekable_file_is_valid_zstd_and_corruption_is_detected(tmp_path):
    path = tmp_path / "frames.zst"
    with path.open("wb") as stream:
        writer = SeekableWriter(stream)
        for content in (b"first", b"", b"third"):
            writer.add(content)
        writer.finish(b"note")
    file_bytes = path.read_bytes()
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(file_bytes, read_across_frames=True)
        .read()
        == b"firstthird"
    )

    # Simulate corruption in the first frame.
    path.write_bytes(file_bytes.replace(b"first", b"worst"))
    with path.open("rb") as stream:
        reader = SeekableReader(stream)
        assert (reader.frame(2), reader.frame(1), reader.note()) == (
            b"third",
            b"",
            b"note",
        )
        with pytest.raises(CorruptFileError, match="checksum"):
            reader.frame(0)
    for truncated in (file_bytes[:-1], file_bytes[1:], b""):
        path.write_bytes(truncated)
        with path.open("rb") as stream, pytest.raises(CorruptFileError):
            SeekableReader(stream)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_round_trip_over_many_shards(spark, tmp_path, many_partitions, end_id):
    rows = [*((i * 37 % 101, generate_text(i, i)) for i in range(101)), *EDGE_CASE_ROWS]
    output_dir = str(tmp_path / "token files")
    assert (
        TokenFileWriter(VOCABULARY, end_id, shard_bytes=1500)
        .write(create_documents_df(spark, rows), output_dir)
        .count()
        > 10
    )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, str(row.ids)) for row in stored_rows],
        [(i, str([*encode(t), end_id])) for i, t in rows],
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(row.ids) for row in stored_rows]
    ).tolist()


def test_reads_only_requested_frames_of_listed_shards(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(20)]
    output_dir = tmp_path / "tokens"
    TokenFileWriter(VOCABULARY, 2).write(
        create_documents_df(spark, rows), str(output_dir)
    )
    first_shard = min(output_dir.glob("*.zst"))
    # Simulate a corrupt first frame and a partial shard left by a failed task attempt.
    first_shard.write_bytes(b"\0" * 20 + first_shard.read_bytes()[20:])
    (output_dir / "shard-000000-0000-lost.tokens.zst").write_bytes(b"half a shard")

    actual = (
        read_token_files(spark, str(output_dir), [1, 17, 555])
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.ids) for row in actual] == [
        (i, [*encode(rows[i][1]), 2]) for i in (1, 17)
    ]
    assert actual[0].start == len(encode(rows[0][1])) + 1
    with pytest.raises(PythonException, match="frame 0"):
        read_token_files(spark, str(output_dir), [0]).collect()


def test_writer_accepts_empty_table_and_rejects_existing_output(spark, tmp_path):
    writer = TokenFileWriter(VOCABULARY, 2)
    output_dir = str(tmp_path / "tokens")
    writer.write(create_documents_df(spark, []), output_dir)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        writer.write(create_documents_df(spark, []), output_dir)


def test_stored_tokens_report_on_sample_tables(spark, small_dir):
    expected, start = [], 0
    for row in load_table(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*encode(row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, small_dir).collect(), expected)
