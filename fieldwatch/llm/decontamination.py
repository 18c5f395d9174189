"""Find and remove passages of training text that overlap a benchmark.

Every window of consecutive words (n-gram) in a benchmark item is added to a broadcast hash set.
Tasks hash all windows of their documents, probe the set, and verify each hit word for word, so the
documents are never shuffled. Matching ignores ASCII case, punctuation and whitespace. An item
shorter than the window size is treated as a single window, and one with no words matches nothing.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.values import digest
from fieldwatch.llm.batches import (
    to_bytes_list,
    lengths_to_offsets,
    map_text_chunks,
    unique_column_name,
    sanitize_text,
)
from fieldwatch.llm.words import (
    normalized_words,
    find_true_runs,
    window_hashes,
    word_bounds,
    word_hashes,
)
from fieldwatch.sources.scratch import broadcast_if_small, materialize

WINDOW_WORDS = 10
MAX_SET_BYTES = 16 * 1024**2

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_OVERLAP_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans` and `item_ids` for each row.

    `benchmark` must have `item_id` and `text` columns. `n_hit` counts the words covered by any
    matching window, and `spans` gives their ranges in words and code points, with exclusive ends.
    `item_ids` are distinct and sorted as strings; an item with a null id matches but is not listed.

    Each broadcast covers at most `max_set_bytes` of benchmark text. A larger benchmark is split
    into chunks, with one pass over the documents per chunk. The result is the same.
    """
    texts = docs.select("doc_id", "text")
    overlap_df = _with_overlap(texts, "overlap", benchmark, window_words, max_set_bytes)
    n_hit = F.aggregate(
        "overlap.spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return overlap_df.select(
        "doc_id",
        "overlap.n_words",
        n_hit.alias("n_hit"),
        "overlap.spans",
        "overlap.item_ids",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that overlap the benchmark, or remove only the overlapping spans.

    Rows without overlap are unchanged, including those with null text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}: choose 'documents' or 'spans'")
    overlap_col = unique_column_name(docs, "overlap")
    overlap_df = _with_overlap(
        docs, overlap_col, benchmark, window_words, max_set_bytes
    )
    spans = F.col(overlap_col)["spans"]
    if remove == "documents":
        return overlap_df.filter(F.size(spans) == 0).drop(overlap_col)
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length("text").cast("long"))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring("text", start + 1, end - start)
    )
    cleaned = F.when(F.size(spans) > 0, F.array_join(clean_segments, "")).otherwise(
        F.col("text")
    )
    return overlap_df.withColumn("text", cleaned).drop(overlap_col)


@dataclass(frozen=True)
class _WindowSet:
    """An array-backed hash table of word windows, bucketed by the top bits of each hash."""

    item_ids: list[str | None]
    lengths: list[int]
    text: bytes
    hashes: np.ndarray
    places: np.ndarray
    is_used: np.ndarray

    @classmethod
    def of(
        cls, items: list[tuple[str | None, bytes]], window_words: int
    ) -> "_WindowSet":
        """Build the set. `places` holds each window's item index and its byte range in `text`."""
        lengths = set()
        hashes = [np.empty(0, np.uint64)]
        locations = [np.empty((0, 3), np.int32)]
        item_starts = lengths_to_offsets([len(text) for _, text in items])
        for item_index, (_, text) in enumerate(items):
            words = text.split()
            lengths.add(length := min(window_words, len(words)))
            hashes.append(window_hashes(word_hashes(words), length))
            word_offsets = item_starts[item_index] + lengths_to_offsets(
                [len(word) + 1 for word in words]
            )
            columns = np.broadcast_arrays(
                item_index, word_offsets[:-length], word_offsets[length:] - 1
            )
            locations.append(np.column_stack(columns).astype(np.int32))
        hashes = np.concatenate(hashes)
        locations = np.concatenate(locations)
        order = np.argsort(hashes)
        is_used = np.zeros(2 ** max(20, len(hashes).bit_length() + 3), bool)
        is_used[_bucket_indices(hashes, is_used)] = True
        item_ids, text = [item_id for item_id, _ in items], b"".join(
            text for _, text in items
        )
        return cls(
            item_ids, sorted(lengths), text, hashes[order], locations[order], is_used
        )

    def scan(self, texts: list[bytes]) -> list[tuple]:
        """Return the overlap of each text, verifying each distinct window only once."""
        lookup_items = cache(self._items_with)
        return [self._overlap(text, lookup_items) for text in texts]

    def _overlap(
        self, text: bytes, lookup_items: Callable[[bytes, int, int], frozenset]
    ) -> tuple[int, list[tuple[int, ...]], list[str]]:
        words = normalized_words(text)
        hashes = word_hashes(words)
        is_hit = np.zeros(len(words), bool)
        items_by_window = {}
        for length in self.lengths:
            for position, low, high in self._probe(window_hashes(hashes, length)):
                window = b" ".join(words[position : position + length])
                if items := lookup_items(window, low, high):
                    is_hit[position : position + length] = True
                    items_by_window[window] = items
        if not items_by_window:
            return len(words), [], []
        bounds = word_bounds(text)
        spans = [
            (start, end, bounds[start, 0], bounds[end - 1, 1])
            for start, end in find_true_runs(is_hit)
        ]
        return (
            len(words),
            spans,
            sorted(set().union(*items_by_window.values()) - {None}),
        )

    def _items_with(self, window: bytes, low: int, high: int) -> frozenset[str | None]:
        """Return the item ids of the entries in `[low, high)` that match `window` exactly."""
        locations = self.places[low:high].tolist()
        return frozenset(
            self.item_ids[item]
            for item, start, end in locations
            if self.text[start:end] == window
        )

    def _probe(self, hashes: np.ndarray) -> list[list[int]]:
        """Return the index and entry range of each window whose hash is in the set."""
        candidates = np.flatnonzero(self.is_used[_bucket_indices(hashes, self.is_used)])
        if not len(candidates):
            return []
        low, high = (
            self.hashes.searchsorted(hashes[candidates], side)
            for side in ("left", "right")
        )
        return np.column_stack([candidates, low, high])[low < high].tolist()


def _bucket_indices(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(table).bit_length())).view(np.int64)


def _chunk_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield normalized items in chunks of up to `max_bytes`; one empty chunk if there are none."""
    items = benchmark.select(F.col("item_id").cast("string"), sanitize_text())
    chunk, chunk_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        if normalized := b" ".join(normalized_words(text.encode())):
            if chunk and chunk_bytes + len(normalized) > max_bytes:
                yield chunk
                chunk, chunk_bytes = [], 0
            chunk.append((item_id, normalized))
            chunk_bytes += len(normalized)
    yield chunk


def _with_overlap(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    window_words: int,
    max_set_bytes: int,
) -> DataFrame:
    """Add the overlap as `output_col`. For all chunks but the last, only hits are materialized."""

    def build_overlap_column(
        items: list[tuple[str | None, bytes]],
    ) -> tuple[Column, Broadcast]:
        broadcast_set = docs.sparkSession.sparkContext.broadcast(
            vars(_WindowSet.of(items, window_words))
        )

        def scan_texts(texts: pa.Array) -> list:
            return _WindowSet(**broadcast_set.value).scan(to_bytes_list(texts))

        return map_text_chunks(scan_texts, _OVERLAP_SCHEMA), broadcast_set

    join_key = unique_column_name(docs, "row_digest")
    previous_col = unique_column_name(docs, "earlier_overlaps")
    chunks = _chunk_benchmark(benchmark, max_set_bytes)
    hit_dfs = []
    overlap, broadcast_set = build_overlap_column(next(chunks))
    for chunk in chunks:
        overlap_df = docs.select(
            digest("doc_id", "text").alias(join_key), overlap.alias("overlap")
        )
        hit_dfs.append(
            materialize(overlap_df.filter(F.size("overlap.spans") > 0).distinct())
        )
        broadcast_set.destroy()
        overlap, broadcast_set = build_overlap_column(chunk)
    if not hit_dfs:
        return docs.withColumn(output_col, overlap)
    overlap_list = F.collect_list("overlap").alias(previous_col)
    hits_by_row = broadcast_if_small(
        reduce(DataFrame.union, hit_dfs).groupBy(join_key).agg(overlap_list)
    )
    joined_df = docs.withColumn(join_key, digest("doc_id", "text")).join(
        hits_by_row, join_key, "left"
    )
    combined = F.coalesce(
        F.aggregate(previous_col, F.col(output_col), _merge_overlaps), output_col
    )
    return (
        joined_df.withColumn(output_col, overlap)
        .withColumn(output_col, combined)
        .drop(join_key, previous_col)
    )


def _merge_overlaps(one: Column, other: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span
        for field in ("end_word", "end"):
            extended_span = extended_span.withField(
                field, F.greatest(last_span[field], span[field])
            )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        is_contiguous = span["first_word"] <= last_span["end_word"]
        return F.when(is_contiguous, merged_spans).otherwise(F.array_append(acc, span))

    spans = F.sort_array(F.concat(one["spans"], other["spans"]))
    return F.struct(
        one["n_words"].alias("n_words"),
        F.aggregate(spans, F.array().cast(_SPANS_TYPE), merge_span).alias("spans"),
        F.sort_array(F.array_union(one["item_ids"], other["item_ids"])).alias(
            "item_ids"
        ),
    )
