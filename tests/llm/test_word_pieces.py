"""Tests that chunked processing, which bounds memory on very long texts, preserves results."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldwatch.llm import excisions, prefix_census
from fieldwatch.llm.words import split_on_whitespace_chunked, window_hashes, word_hashes
from tests.llm.support import spaced_words

TEXTS = st.lists(st.text("ab é\n\xa0", max_size=30), min_size=1, max_size=6)
PIECE_BYTES = st.integers(1, 40)
SPANS = st.lists(
    st.lists(st.integers(0, 9), min_size=2, max_size=2).map(sorted), max_size=3
)


@settings(max_examples=300, deadline=None)
@given(TEXTS, PIECE_BYTES, st.sampled_from([pa.string(), pa.large_string()]))
def test_chunked_split_yields_each_word_once_in_order(texts, chunk_bytes, string_type):
    actual = [[] for _ in texts]
    sliced = pa.array(["not this", *texts, "nor this"], string_type)[1:-1]
    for row_slice, offsets, words in split_on_whitespace_chunked(sliced, chunk_bytes):
        for row_words, offset, chunk_words in zip(
            actual[row_slice], offsets, words.to_pylist(), strict=True
        ):
            assert len(row_words) == offset
            row_words += chunk_words
    assert actual == list(map(spaced_words, texts))


@settings(max_examples=300, deadline=None)
@given(TEXTS, PIECE_BYTES, SPANS)
def test_removes_spans_across_chunk_boundaries(texts, chunk_bytes, spans):
    starts, ends = (
        pa.array(
            [[span[endpoint] for span in spans]] * len(texts), pa.list_(pa.int64())
        )
        for endpoint in range(2)
    )
    with patch.object(excisions, "_PIECE_BYTES", chunk_bytes):
        actual = excisions._remove_spans_from_batch(
            pa.array(texts), starts, ends
        ).to_pylist()
    for row, words in zip(actual, map(spaced_words, texts), strict=True):
        remaining = [
            word
            for i, word in enumerate(words)
            if not any(a <= i < b for a, b in spans)
        ]
        assert list(row.values()) == [
            len(words),
            len(words) - len(remaining),
            " ".join(remaining),
        ]


@settings(max_examples=300, deadline=None)
@given(TEXTS, PIECE_BYTES, st.integers(1, 4))
def test_prefix_hashes_span_chunk_boundaries(texts, chunk_bytes, prefix_words):
    expected = []
    for row_idx, words in enumerate(map(spaced_words, texts)):
        hashes = word_hashes([word.encode() for word in words])
        prev_hashes, prefixes = [0, *hashes.view(np.int64)], window_hashes(
            hashes, prefix_words
        )
        expected += [
            (prefix, prev_hashes[i], row_idx, i) for i, prefix in enumerate(prefixes)
        ]
    batch = pa.record_batch({"row_hash": range(len(texts)), "text": texts})
    with patch.object(prefix_census, "_PIECE_BYTES", chunk_bytes):
        chunks = list(prefix_census._iter_suffixes([batch], prefix_words))
    assert [suffix for chunk in chunks for suffix in zip(*chunk)] == expected
