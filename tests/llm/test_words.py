import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.batches import iter_chunks
from tablewright.llm.words import TokenizedTexts, window_hashes, window_minimizers
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x00é 𝒳", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.split(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert tokenized.single_spaced()[0].tobytes().decode() == "".join(
        f"{word} " for word in expected
    )
    assert (
        len(set(expected))
        == len(set(tokenized.hashes))
        == len(set(zip(expected, tokenized.hashes)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 11))
def test_window_hashes_and_minimizers_depend_only_on_window_contents(
    values, window_size
):
    hashes = TokenizedTexts.split(pa.array([" ".join(map(str, values))])).hashes
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    hashed_windows = window_hashes(hashes, window_size)
    assert (
        len(set(windows))
        == len(set(hashed_windows))
        == len(set(zip(windows, hashed_windows, strict=True)))
    )
    leftmost_min_positions = [
        start + int(np.argmin(hashes[start : start + window_size]))
        for start in range(len(windows))
    ]
    assert window_minimizers(hashes, window_size).tolist() == leftmost_min_positions


def test_chunks_have_bounded_size_and_do_not_split_rows():
    texts = ["x" * 4, None, "x" * 50, "", *["x" * 3] * 9]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], "text", 10)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) < 10 for chunk in chunks)
