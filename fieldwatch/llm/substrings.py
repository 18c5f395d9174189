"""Exact substring deduplication of a corpus using prefix-partitioned suffix trees.

The full word-level suffix tree is never built. As in ERA (Mansour et al., 2011), suffixes are
partitioned by prefix, and a prefix is extended while its group exceeds a task's memory.
Each group is one subtree. Its leaves are sorted, and the common prefixes of adjacent leaves give
its internal nodes bottom-up. A sufficiently deep node is a repeat: its earliest leaf is the
original, and the earliest leaf of each other branch is a duplicate with no longer earlier match.

A prefix-counting pass runs first and prunes subtrees that cannot contain a maximal repeat. The
trees compare the actual words, so a hash collision never causes text to be removed.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.llm.batches import (
    find_group_starts,
    lengths_to_offsets,
    concat_ranges,
    iter_row_chunks,
    slice_by_size,
)
from fieldwatch.llm.excisions import (
    ROW_KEY,
    get_keyed_texts,
    join_findings,
    remove_spans,
)
from fieldwatch.llm.prefix_census import find_candidate_suffixes
from fieldwatch.llm.words import split_on_whitespace
from fieldwatch.operators.lookups import skew_join
from fieldwatch.session import get_shuffle_partitions
from fieldwatch.sources.scratch import (
    broadcast_if_small,
    shuffle_cleanup_enabled,
    frees_scratch,
    materialize,
    scratch_table,
)

MIN_WORDS = 20
GROUP_BYTES = 32 * 1024**2

# Minimum prefix length. Shorter prefixes often match by chance, creating unnecessary subtrees.
_PREFIX_WORDS = 8
_CENSUS_ENTRY_BYTES = 24
_CHUNK_BYTES = 8 * 1024**2
_WORDS_PER_BATCH = 2_000_000
_ROWS_PER_BATCH = 50_000

_POSITION_COLUMNS = (*ROW_KEY, "start")
_REPEAT_SCHEMA = "id_key long, row_hash long, start long, end long"

type Place = tuple[int, ...]


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return `doc_id`, `spans`, `n_words`, `n_removed` and the deduplicated `text` per row.

    Text is split on ASCII whitespace. A word is removed if it lies in a run of `min_words` words
    that also starts earlier, either under a smaller id or in the same text. `spans` holds the
    removed word ranges as [`start`, `end`); the remaining words are joined by single spaces.

    Null or empty text yields ''. Null ids sort last, and different texts with the same id are
    ordered by hash. Duplicate rows count as one document and each receives its result.
    `group_bytes` limits the total suffix size of a subtree and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    texts = get_keyed_texts(docs)
    with shuffle_cleanup_enabled(docs.sparkSession):
        with_spans = join_findings(
            texts, _find_repeated_spans(texts, min_words, group_bytes), "spans"
        )
    remainder = remove_spans(F.col("spans.start"), F.col("spans.end")).alias("rest")
    return with_spans.select("doc_id", "spans", remainder).select(
        "doc_id", "spans", "rest.*"
    )


def find_later_occurrences(
    leaves: Iterable[tuple[bytes, Place]], min_words: int
) -> Iterator[tuple[Place, int]]:
    """Traverse the suffix tree of sorted leaves, in which every word ends with a space.

    Yields the position and longest match length of each leaf that shares a prefix of at least
    `min_words` words with a leaf at an earlier position.
    """
    # Open nodes on the path from the root to the last leaf, as (depth, earliest position).
    path: list[tuple[int, Place]] = []
    previous, earliest = b"", ()
    for suffix, position in chain(leaves, [(b"", ())]):
        n_shared = _common_prefix_words(previous, suffix)
        while path and path[-1][0] >= n_shared:
            depth, node_earliest = path.pop()
            if node_earliest != earliest:
                yield max(node_earliest, earliest), depth
                earliest = min(node_earliest, earliest)
        if n_shared >= min_words:
            path.append((n_shared, earliest))
        previous, earliest = suffix, position


def _common_prefix_words(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    xor_diff = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return left.count(b" ", 0, size - (xor_diff.bit_length() + 7) // 8)


@frees_scratch
def _find_repeated_spans(
    texts: DataFrame, min_words: int, group_bytes: int
) -> DataFrame:
    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, _CHUNK_BYTES):
            yield from _build_leaves(chunk, min_words)

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = chain.from_iterable(map(_iter_suffix_positions, batches))
        for matches in batched(
            find_later_occurrences(leaves, min_words), _ROWS_PER_BATCH
        ):
            columns = np.array(
                [(*position, position[-1] + length) for position, length in matches]
            ).T
            yield pa.record_batch(list(columns), [*_POSITION_COLUMNS, "end"])

    prefix_words = min(_PREFIX_WORDS, min_words)
    candidates = find_candidate_suffixes(
        texts, prefix_words, min_words, group_bytes // _CENSUS_ENTRY_BYTES + 1
    )
    candidate_texts = texts.drop("doc_id").join(
        broadcast_if_small(candidates), "row_hash"
    )
    suffixes = candidate_texts.mapInArrow(
        extract_suffixes, f"{_REPEAT_SCHEMA}, suffix string"
    )
    suffixes = scratch_table(suffixes, size=F.sum(F.octet_length("suffix")))
    n_groups = (suffixes.metrics["size"] or 0) // group_bytes
    repeats = (
        _assign_prefix_groups(
            suffixes.rows.dropna(), prefix_words, min_words, group_bytes
        )
        .repartition(
            max(n_groups, get_shuffle_partitions(texts.sparkSession)), "prefix"
        )
        .sortWithinPartitions("prefix", "suffix")
        .select(*_POSITION_COLUMNS, F.col("suffix").cast("binary"))
        .mapInArrow(find_repeats, _REPEAT_SCHEMA)
    )
    duplicate_spans = suffixes.rows.filter(F.isnull("suffix")).drop("suffix")
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    spans_by_row = repeats.union(duplicate_spans).groupBy(*ROW_KEY).agg(sorted_spans)
    return spans_by_row.mapInArrow(
        lambda batches: map(_merge_spans, batches), spans_by_row.schema
    )


def _iter_suffix_positions(leaves: pa.RecordBatch) -> Iterator[tuple[bytes, Place]]:
    positions = zip(*(leaves[name].to_numpy().tolist() for name in _POSITION_COLUMNS))
    return zip(leaves["suffix"].to_pylist(), positions)


def _build_leaves(chunk: pa.RecordBatch, min_words: int) -> Iterator[pa.RecordBatch]:
    """Extract the candidate suffixes. Only the earliest of identical suffixes becomes a leaf.

    Its duplicates are repeats over their full length, and are emitted with a null `suffix`.
    """
    chunk = chunk.sort_by([(name, "ascending") for name in ROW_KEY])
    chunk = chunk.take(find_group_starts(chunk["row_hash"].to_numpy()))
    words = split_on_whitespace(chunk["text"])
    row = np.arange(len(chunk)).repeat(np.diff(chunk["starts"].offsets))
    start, end = (
        chunk[name].flatten().to_numpy().astype(np.int64) for name in ("starts", "ends")
    )
    end = np.minimum(end, np.diff(words.offsets)[row])
    row, start, end = np.stack([row, start, end])[:, end - start >= min_words]

    def to_record_batch(
        spans: Sequence[np.ndarray], suffix: pa.Array
    ) -> pa.RecordBatch:
        keys = {name: chunk[name].take(spans[0]) for name in ROW_KEY}
        return pa.record_batch(
            keys | {"start": spans[1], "end": spans[2], "suffix": suffix}
        )

    for batch in slice_by_size(end - start, _WORDS_PER_BATCH):
        spans, lengths = (
            np.stack([row[batch], start[batch], end[batch]]),
            end[batch] - start[batch],
        )
        word_offsets = words.offsets.to_numpy()[row[batch]] + start[batch]
        suffix_words = words.values.take(concat_ranges(word_offsets, lengths))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), suffix_words), " "
        )
        encoded = joined.dictionary_encode()
        _, first_indices = np.unique(encoded.indices.to_numpy(), return_index=True)
        yield to_record_batch(
            spans[:, first_indices],
            pc.binary_join_element_wise(encoded.dictionary, "", " "),
        )
        duplicate_spans = _merge_intervals(*np.delete(spans, first_indices, axis=1))
        yield to_record_batch(
            duplicate_spans, pa.nulls(len(duplicate_spans[0]), pa.string())
        )


def _assign_prefix_groups(
    leaves: DataFrame, prefix_words: int, min_words: int, group_bytes: int
) -> DataFrame:
    """Add `prefix`, the hash of each leaf's shortest prefix whose group fits in `group_bytes`.

    A shared prefix of `min_words` is itself a repeat, so extending it would separate duplicates.
    If its group is still too large, all its suffixes are split at the same offsets and the segments
    are regrouped by their own prefixes. At worst this leaves groups of identical leaves, one from
    each chunk of texts.
    """
    lengths = [*range(prefix_words, min_words, max(prefix_words // 2, 1)), min_words]
    steps = [
        *((length, None) for length in lengths),
        *((min_words, n) for n in (256, 16, 1)),
    ]
    groups = []
    for length, stride in steps:
        leaves = _pieces(leaves, stride, min_words) if stride else leaves
        leaves = leaves.withColumn(
            "prefix", F.xxhash64(F.substring_index("suffix", " ", length))
        )
        if stride == 1:
            break
        sizes = leaves.groupBy("prefix").agg(
            F.sum(F.octet_length("suffix")).alias("size")
        )
        oversized = scratch_table(sizes.filter(F.col("size") > group_bytes))
        if not oversized.n_rows:
            break
        sized_leaves = materialize(
            skew_join(leaves, oversized, "prefix", spread_by="row_hash")
        )
        groups.append(sized_leaves.filter(F.isnull("size")).drop("size"))
        leaves = sized_leaves.filter(F.isnotnull("size")).drop("size")
    return reduce(DataFrame.unionByName, groups, leaves)


def _pieces(leaves: DataFrame, stride: int, min_words: int) -> DataFrame:
    """Split leaves into segments `stride` words apart, overlapping to keep every `min_words` run."""
    offsets = F.sequence(F.lit(0), F.size("words") - min_words, F.lit(stride))
    segments = F.transform(
        offsets, lambda offset: F.slice("words", offset + 1, stride + min_words - 1)
    )
    tokenized = leaves.select(
        *_POSITION_COLUMNS, F.split(F.rtrim("suffix"), " ").alias("words")
    )
    start = F.col("start") + stride * F.col("pos")
    return tokenized.select(*_POSITION_COLUMNS, F.posexplode(segments)).select(
        *ROW_KEY,
        start.alias("start"),
        (start + F.size("col")).alias("end"),
        F.concat(F.array_join("col", " "), F.lit(" ")).alias("suffix"),
    )


def _merge_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    spans = rows["spans"].flatten()
    row = np.arange(len(rows)).repeat(np.diff(rows["spans"].offsets))
    row, *bounds = _merge_intervals(
        row, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    merged = pa.StructArray.from_arrays(bounds, fields=list(spans.type))
    offsets = lengths_to_offsets(np.bincount(row, minlength=len(rows)))
    span_lists = pa.ListArray.from_arrays(offsets, merged, rows["spans"].type)
    return pa.record_batch(
        [*(rows[name] for name in ROW_KEY), span_lists], schema=rows.schema
    )


def _merge_intervals(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans. The input must be sorted by row and start."""
    running_max_end = np.maximum.accumulate(row << 32 | end)
    group_starts = np.flatnonzero((row << 32 | start) > np.r_[-1, running_max_end][:-1])
    return (
        row[group_starts],
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    )
