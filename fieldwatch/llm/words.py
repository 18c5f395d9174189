"""Word tokenisation and hashing.

Normalised words are runs of ASCII letters, ASCII digits and non-ASCII characters. Whitespace
tokenisation splits on ASCII whitespace only.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Lower-cases A-Z and maps every non-alphanumeric ASCII character to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0d]")

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalized_words(text: bytes) -> list[bytes]:
    """Split a UTF-8 text into words, with A-Z lower-cased."""
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace without creating a Python object per word."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return pa.ListArray.from_arrays(word_lists.offsets, word_lists.values)


def split_on_whitespace_chunked(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[slice, np.ndarray, pa.ListArray]]:
    """Apply `split_on_whitespace` in chunks of about `chunk_bytes`, splitting long texts as needed.

    For each chunk, yield the rows it spans, each row's word count in earlier chunks, and the words.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = texts.buffers()[2] or pa.py_buffer(b"")
    start, row, n_prior_words = offsets[0], 0, 0
    while row < len(texts):
        separator = _WHITE_SPACE.search(data, start + chunk_bytes, offsets[-1])
        end = separator.start() if separator else offsets[-1]
        next_row = int(offsets.searchsorted(end, "right")) - 1
        rows = slice(row, min(next_row + 1, len(texts)))
        chunk_offsets = np.r_[start, offsets[row + 1 : rows.stop], end]
        chunk = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
        )
        words = split_on_whitespace(chunk)
        word_offsets = np.pad([n_prior_words], (0, len(chunk) - 1))
        yield rows, word_offsets, words
        start = end
        row = next_row
        n_prior_words = word_offsets[-1] + len(words[-1])


def normalized_word_lists(texts: pa.Array) -> pa.ListArray:
    """Return the `normalized_words` of each text."""
    normalized = [
        text.translate(_BYTE_NORMALIZATION_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return split_on_whitespace(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def word_bounds(text: bytes) -> np.ndarray:
    """Return the start and exclusive end, in code points, of each of the `normalized_words`."""
    return find_true_runs(
        code_points(text.translate(_BYTE_NORMALIZATION_TABLE).decode()) != ord(" ")
    )


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `length` values; empty if too few."""
    n_windows = max(len(hashes) - length + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, length):
        windows *= HASH_MULTIPLIER
        windows += hashes[offset : offset + n_windows]
    return windows
