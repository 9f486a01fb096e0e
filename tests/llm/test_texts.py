"""Tests for task-local text splitting and the integer encodings used to serialize counts."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plantwatch.llm import tally
from plantwatch.llm.texts import iter_chunks, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of


def test_splits_words_on_ascii_whitespace_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = split_words(pa.array(["skipped", *texts])[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.vocabulary.take(words.codes).to_pylist() == words_of(" ".join(texts))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 500), max_size=30))
def test_chunks_cover_every_text_once(sizes):
    texts = pa.array(["x" * n for n in sizes], "str")
    chunks = [range(len(sizes))[row_slice] for row_slice in iter_chunks(texts, 200)]
    assert all(chunks)
    assert [index for chunk in chunks for index in chunk] == list(range(len(sizes)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30))
def test_integers_round_trip_through_encoding_and_compression(numbers):
    values = np.array(numbers, np.uint64)
    encoded = tally._encode(values, np.array([0, len(values) // 2, len(values)]))
    assert tally._decode(encoded).tolist() == numbers
    assert (
        tally._decompress_ints(tally._compress_ints(values)).view(np.uint64).tolist()
        == numbers
    )
