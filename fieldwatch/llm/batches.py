"""Helpers for running Python over text columns in size-bounded chunks of whole texts."""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fieldwatch.functions.text import or_empty

CHUNK_BYTES = 1024**2
PIECE_CHARS = 250_000


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by '' and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(or_empty(name)).alias(name)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size exceeds `limit` by at most one item."""
    if len(sizes):
        offsets = np.cumsum(sizes) - sizes
        split_points = np.flatnonzero(np.diff(offsets // limit)) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return each item's start offset in a flat array, followed by the last item's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[chunk_slice]
        for chunk_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), CHUNK_BYTES
        )
    )


def pieces_of(text: str, boundary_pattern: re.Pattern) -> Iterator[str]:
    """Split a text into pieces, each ending before the first match past `PIECE_CHARS` characters."""
    start = 0
    while len(text) > start + PIECE_CHARS and (
        match := boundary_pattern.search(text, start + PIECE_CHARS)
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def iter_row_chunks(
    batches: Iterator[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = 2**16,
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows into chunks whose `text` exceeds `max_bytes` by at most one row."""
    pending, n_bytes, n_rows = [], 0, 0
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            byte_limit_end = int(
                offsets.searchsorted(offsets[start] + max_bytes - n_bytes)
            )
            end = min(byte_limit_end, start + max_rows - n_rows, len(batch))
            pending.append(batch[start:end])
            n_bytes = n_bytes + offsets[end] - offsets[start]
            n_rows = n_rows + end - start
            start = end
            if n_bytes >= max_bytes or n_rows >= max_rows:
                yield pa.concat_batches(pending)
                pending, n_bytes, n_rows = [], 0, 0
    if pending:
        yield pa.concat_batches(pending)


def find_group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array | list], return_type: str
) -> Column:
    """Apply `func` to chunks of the `text` column as an Arrow UDF returning `return_type`."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_chunks(texts):
                yield pa.array(func(chunk), arrow_type)

    return F.arrow_udf(apply_to_chunks, data_type)(sanitize_text())


def flatten_with_doc_id(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Select `doc_id` and the fields of a struct column as top-level columns."""
    return docs.select("doc_id", struct_col.alias("findings")).select(
        "doc_id", "findings.*"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
