"""Count suffixes by their leading words to decide which suffix subtrees need to be built.

A maximal repeat is an internal suffix tree node whose leaves are preceded by different words. None
can occur below a prefix with a single suffix, or below one whose suffixes are all preceded by the
same word, since the suffixes starting one word earlier cover the same match. The remaining prefixes
are left-diverse. Only suffixes with a left-diverse prefix are needed, and each only until the next
one takes over. A repeated passage therefore enters the trees about once per copy, not once per word.

Prefixes are counted by hash. A collision only marks a prefix as left-diverse unnecessarily.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.llm.batches import (
    to_bytes_list,
    find_group_starts,
    concat_ranges,
    iter_row_chunks,
)
from fieldwatch.llm.words import (
    HASH_MULTIPLIER,
    split_on_whitespace_chunked,
    window_hashes,
    word_hashes,
)
from fieldwatch.session import get_shuffle_partitions
from fieldwatch.sources.scratch import materialize, scratch_table

# Prefixes are counted in multiple passes, which reduces peak disk usage by the same factor.
N_PASSES = 3
MAX_HOT_PREFIXES = 1_000_000

_CHUNK_BYTES = 4 * 1024**2
# A chunk is only split into multiple pieces if it ends in a very long text.
_PIECE_BYTES = _CHUNK_BYTES * 9 // 8
# Above this many buckets, a chunk's arrays are so short that exploded rows take less space.
_MAX_LISTED_BUCKETS = 30_000
# A prefix is a hot key if it fills at least this fraction of a bucket.
_HOT_SHARE = 1 / 16
# Sentinels for the preceding word: the suffix starts its text, or its prefix is hot.
_FIRST, _HOT = 0, 1
# Shared suffixes that are not left-diverse are only marked at this interval. That locates the end
# of a shared span closely enough, since a suffix that is a few words too long is harmless.
_CHECKPOINT_INTERVAL = 6

_ENTRY_SCHEMA = "bucket long, tags array<int>, before array<long>, rows array<long>, starts array<int>"


class _SuffixBatch(NamedTuple):
    prefix: np.ndarray
    before: np.ndarray
    row_hash: np.ndarray
    start: np.ndarray


def find_candidate_suffixes(
    texts: DataFrame, prefix_words: int, min_words: int, suffixes_per_bucket: int
) -> DataFrame:
    """Return suffix `starts` and `ends` per `row_hash` that may contain a repeat of `min_words`.

    For any two equal passages of that length, two of these suffixes contain them at the same offset
    and match up to that point. An end may slightly exceed the length of its text. Each task counts
    about `suffixes_per_bucket` suffixes at a time.
    """
    spark = texts.sparkSession
    n_suffixes, hot_prefixes = _estimate_prefix_stats(
        texts, prefix_words, suffixes_per_bucket * _HOT_SHARE
    )
    n_buckets = max(
        -(-n_suffixes // (N_PASSES * suffixes_per_bucket)),
        get_shuffle_partitions(spark),
    )
    hot_prefixes = spark.sparkContext.broadcast(hot_prefixes)
    marks = [
        materialize(
            _bucket_suffixes(texts, prefix_words, hot_prefixes, part, n_buckets)
            .repartition(n_buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(_mark_shared_positions, "row_hash long, mark int")
        )
        for part in range(N_PASSES)
    ]
    hot_prefixes.destroy()

    def compute_extents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_suffix_extents(batch, prefix_words, min_words) for batch in batches
        )

    return (
        reduce(DataFrame.union, marks)
        .groupBy("row_hash")
        .agg(F.collect_set("mark").alias("marks"))
        .mapInArrow(
            compute_extents, "row_hash long, starts array<int>, ends array<int>"
        )
    )


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], prefix_words: int
) -> Iterator[_SuffixBatch]:
    """Yield a partition's suffixes, each in the batch for the piece where its prefix ends."""
    for chunk in iter_row_chunks(batches, _CHUNK_BYTES):
        hashes = np.zeros(prefix_words, np.uint64)
        row_hashes = chunk["row_hash"].to_numpy()
        for rows, n_skipped, words in split_on_whitespace_chunked(
            chunk["text"], _PIECE_BYTES
        ):
            offsets = words.offsets.to_numpy()
            words = words.values.dictionary_encode()
            vocab_hashes = word_hashes(to_bytes_list(words.dictionary))
            hashes = np.concatenate(
                [hashes[-prefix_words:], vocab_hashes[words.indices.to_numpy()]]
            )
            n_carried = np.minimum(n_skipped, prefix_words - 1)
            counts = np.maximum(n_carried + np.diff(offsets) - prefix_words + 1, 0)
            start = concat_ranges(n_skipped - n_carried, counts).astype(np.int32)
            positions = concat_ranges(prefix_words + offsets[:-1] - n_carried, counts)
            prev_word = np.where(
                start > 0, hashes[positions - 1].view(np.int64), _FIRST
            )
            prefix = window_hashes(hashes, prefix_words)[positions]
            yield _SuffixBatch(
                prefix, prev_word, row_hashes[rows].repeat(counts), start
            )


def _estimate_prefix_stats(
    texts: DataFrame, prefix_words: int, hot_threshold: float
) -> tuple[int, np.ndarray]:
    """Return the suffix count and the hottest prefixes. Both are only used for load balancing."""

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffixes(batches, prefix_words):
            prefixes, counts = np.unique(suffixes.prefix, return_counts=True)
            is_rare = counts < 4
            frequent = pa.array(
                [*prefixes[~is_rare].view(np.int64).tolist(), None], pa.int64()
            )
            counts = np.append(counts[~is_rare], counts[is_rare].sum())
            yield pa.record_batch({"prefix": frequent, "n": counts})

    counts = texts.select("row_hash", "text").mapInArrow(
        count_prefixes, "prefix long, n long"
    )
    totals = scratch_table(
        counts.groupBy("prefix").agg(F.sum("n").alias("n")), n=F.sum("n")
    )
    hot_prefixes = (
        totals.rows.dropna().filter(F.col("n") >= hot_threshold).orderBy(F.desc("n"))
    )
    prefixes = hot_prefixes.limit(MAX_HOT_PREFIXES).toArrow()["prefix"].to_numpy()
    totals.drop()
    return totals.metrics["n"] or 0, np.sort(prefixes.view(np.uint64))


def _bucket_suffixes(
    texts: DataFrame,
    prefix_words: int,
    hot_prefixes: Broadcast,
    part: int,
    n_buckets: int,
) -> DataFrame:
    """Assign one pass's suffixes to a `bucket`, salting hot prefixes across all buckets."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffixes(batches, prefix_words):
            pass_idx = np.flatnonzero((suffixes.prefix >> 32) % N_PASSES == part)
            prefix, prev_word, row_hash, start = (
                column[pass_idx] for column in suffixes
            )
            is_hot = hot_prefixes.value.searchsorted(
                prefix, "right"
            ) > hot_prefixes.value.searchsorted(prefix)
            prev_word[is_hot] = _HOT
            prefix[is_hot] = (row_hash[is_hot] ^ start[is_hot]).view(
                np.uint64
            ) * HASH_MULTIPLIER
            bucket = ((prefix >> 32) // N_PASSES % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(bucket, kind="stable")
            yield _collect_lists_by_key(
                "bucket",
                bucket[order].astype(np.int64),
                tags=prefix[order].astype(np.int32),
                before=prev_word[order],
                rows=row_hash[order],
                starts=start[order],
            )

    bucketed = texts.select("row_hash", "text").mapInArrow(
        assign_buckets, _ENTRY_SCHEMA
    )
    if n_buckets <= _MAX_LISTED_BUCKETS:
        return bucketed
    return bucketed.select("bucket", F.inline(F.arrays_zip(*bucketed.columns[1:])))


def _mark_shared_positions(bucket: pa.Table) -> pa.Table:
    """Mark shared suffixes that are left-diverse or start at a checkpoint.

    Each mark is encoded as `2 * start`, plus 1 if the suffix's prefix is left-diverse.
    """
    tags, prev_word, row_hashes, starts = (
        (
            pc.list_flatten(column) if pa.types.is_list(column.type) else column
        ).to_numpy()
        for column in bucket.select(["tags", "before", "rows", "starts"]).columns
    )
    order = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags))) & 0xFFFFFFFF
    group_starts = find_group_starts(tags[order])
    prev_word = prev_word[order]
    sizes = np.diff(group_starts, append=len(order))
    differs = (
        (prev_word != prev_word[group_starts].repeat(sizes))
        | (prev_word == _FIRST)
        | (prev_word == _HOT)
    )
    is_left_diverse = np.logical_or.reduceat(differs, group_starts).repeat(sizes)
    is_shared = (sizes > 1).repeat(sizes) | (prev_word == _HOT)
    is_marked = is_shared & (
        is_left_diverse | (starts % _CHECKPOINT_INTERVAL == 0)[order]
    )
    marked_idx = order[is_marked]
    return pa.table(
        {
            "row_hash": row_hashes[marked_idx],
            "mark": 2 * starts[marked_idx] + is_left_diverse[is_marked],
        }
    )


def _compute_suffix_extents(
    batch: pa.RecordBatch, prefix_words: int, min_words: int
) -> pa.RecordBatch:
    """Compute the start and end of each left-diverse suffix.

    A suffix covers the passages that start before the next left-diverse position and do not reach
    an unshared checkpoint.
    """
    row_idx = np.arange(len(batch)).repeat(np.diff(batch["marks"].offsets))
    marks = np.sort(row_idx << 33 | batch["marks"].flatten().to_numpy())
    pos = marks >> 1
    diverse_idx = np.flatnonzero(marks & 1)
    to_checkpoint = -(pos & 0xFFFFFFFF) % _CHECKPOINT_INTERVAL
    next_checkpoint = pos + np.where(to_checkpoint, to_checkpoint, _CHECKPOINT_INTERVAL)
    unshared = next_checkpoint[
        pos.take(pos.searchsorted(next_checkpoint), mode="clip") != next_checkpoint
    ]
    limit = unshared[unshared.searchsorted(pos[diverse_idx])] - (
        min_words - prefix_words
    )
    n_passages = (
        np.minimum(limit, np.append(pos[diverse_idx[1:]], limit[-1:]))
        - pos[diverse_idx]
    )
    diverse_idx = diverse_idx[n_passages > 0]
    n_passages = n_passages[n_passages > 0]
    starts = pos[diverse_idx].astype(np.int32)
    ends = (starts + n_passages - 1 + min_words).astype(np.int32)
    row_hashes = batch["row_hash"].to_numpy()[row_idx[diverse_idx]]
    return _collect_lists_by_key("row_hash", row_hashes, starts=starts, ends=ends)


def _collect_lists_by_key(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Collect each column into lists, with one row per group of consecutive equal keys."""
    group_starts = find_group_starts(keys)
    offsets = np.append(group_starts, len(keys))
    lists = {
        column: pa.ListArray.from_arrays(offsets, values)
        for column, values in columns.items()
    }
    return pa.record_batch({name: keys[group_starts]} | lists)
