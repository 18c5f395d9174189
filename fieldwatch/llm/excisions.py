"""Join detected spans back to their source texts and remove them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    slice_by_size,
    sanitize_text,
)
from fieldwatch.llm.survivors import row_hash
from fieldwatch.llm.words import split_on_whitespace_chunked
from fieldwatch.sources.scratch import broadcast_if_small, shuffle_cleanup_enabled

# Join key that identifies a row even if its id is null or not unique. Only identical rows share it.
ROW_KEY = ("id_key", "row_hash")

_MAX_ID = 2**63 - 1
_PIECE_BYTES = 2 * CHUNK_BYTES


def get_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and the `ROW_KEY` columns, which sort in id order with nulls last."""
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return docs.select(
        "doc_id", id_key.alias("id_key"), row_hash().alias("row_hash"), sanitize_text()
    )


def join_findings(texts: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Left join the array column `name` from `findings` onto the output of `get_keyed_texts`.

    Unmatched rows get an empty array.
    """
    with shuffle_cleanup_enabled(texts.sparkSession):
        materialized_df = broadcast_if_small(findings)
    return texts.join(materialized_df, list(ROW_KEY), "left").withColumn(
        name, F.coalesce(name, F.array())
    )


def remove_spans(starts: Column, ends: Column) -> Column:
    """Remove word spans from each text, returning a struct of `n_words`, `n_removed` and `text`.

    Texts are split on whitespace, and the remaining words are joined with single spaces. `starts`
    and `ends` are arrays of word offsets. Ends are exclusive, and spans may overlap.
    """

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch[0]).to_numpy(), CHUNK_BYTES
            ):
                yield _remove_spans_from_batch(*(column[chunk] for column in batch))

    remove_spans_udf = F.arrow_udf(
        process_batches, "n_words long, n_removed long, text string"
    )
    return remove_spans_udf("text", starts, ends)


def _remove_spans_from_batch(
    texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray
) -> pa.StructArray:
    (n_words, n_kept, n_parts), parts = np.zeros((3, len(texts)), np.int64), []
    for rows, n_skipped, words in split_on_whitespace_chunked(texts, _PIECE_BYTES):
        kept_words = _filter_words_outside_spans(
            words, n_skipped, starts[rows], ends[rows]
        )
        lengths = np.diff(kept_words.offsets)
        n_words[rows] += np.diff(words.offsets)
        n_kept[rows] += lengths
        n_parts[rows] += lengths > 0
        parts.append(pc.binary_join(kept_words, " ").filter(lengths > 0))
    parts_by_row = pa.ListArray.from_arrays(
        lengths_to_offsets(n_parts), pa.concat_arrays(parts)
    )
    columns = [n_words, n_words - n_kept, pc.binary_join(parts_by_row, " ")]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])


def _filter_words_outside_spans(
    words: pa.ListArray, n_skipped: np.ndarray, starts: pa.ListArray, ends: pa.ListArray
) -> pa.ListArray:
    """Return the words outside all spans. Each input list starts at word offset `n_skipped`."""
    offsets = words.offsets.to_numpy().astype(np.int64)
    coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
    for boundaries, delta in ((starts, 1), (ends, -1)):
        row_indices = np.arange(len(words)).repeat(pc.list_value_length(boundaries))
        positions = (
            offsets[row_indices]
            + boundaries.flatten().to_numpy()
            - n_skipped[row_indices]
        )
        np.add.at(
            coverage_deltas,
            positions.clip(offsets[row_indices], offsets[row_indices + 1]),
            delta,
        )
    is_kept = np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0
    kept_words = words.values.filter(is_kept).cast(pa.string())
    return pa.ListArray.from_arrays(lengths_to_offsets(is_kept)[offsets], kept_words)
