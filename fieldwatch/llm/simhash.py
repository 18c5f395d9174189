"""Near-duplicate grouping based on SimHash fingerprints.

Fingerprints that differ in at most `d` bits agree in at least `8 - d` of their eight bytes.
Candidate pairs come from an inverted index on (position, byte). Each fingerprint probes its `d + 1`
shortest posting lists, which together contain all of its matches. Candidates are filtered by their
number of shared bytes, then verified by Hamming distance.

A global index would have only 2,048 posting lists, so it is built per block. A pair that passes the
count filter has at least half of its matching bytes in one half of the fingerprint, so it shares a
block keyed by that many bytes of one half. Tasks emit spanning forests, which are then merged.

Exact duplicates share a fingerprint and are indexed once. Large clusters of near-duplicates are
not collapsed this way, and nearly all of their pairs would pass the count filter. A fingerprint
already connected to its block's centre therefore skips probing: any edge it could still add is
found from the other endpoint. Blocks too large for one task are split on additional bytes, and as
a last resort into tiles. None of this loses connectivity.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from fieldwatch.llm.batches import (
    to_bytes_list,
    find_group_starts,
    map_text_chunks,
    concat_ranges,
)
from fieldwatch.llm.survivors import filter_kept_rows, row_hash
from fieldwatch.operators.components import connected_components
from fieldwatch.operators.lookups import skew_join
from fieldwatch.session import get_shuffle_partitions
from fieldwatch.sources.scratch import (
    ScratchTable,
    frees_scratch,
    materialize,
    scratch_table,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 32_768

_SEED = 42
_SHINGLES_PER_BATCH = 60_000
_TALLIES_PER_BATCH = 250_000
_EDGES_PER_MERGE = 1_000_000
_BATCHES_PER_MERGE = 100
_EDGE_SCHEMA = "a long, b long"


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of `text`: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text shorter than `shingle_words` forms a single shingle, and one without words hashes to zero.
    """
    return map_text_chunks(
        lambda texts: [_simhash(t, shingle_words) for t in to_bytes_list(texts)], "long"
    )


@frees_scratch
def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `group_size`, `kept` and `row_hash` per row.

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    `max_distance`. `component_id` is its smallest id (null only if all ids are null), and that row
    is marked `kept`. Null or wordless texts have fingerprint zero and are grouped like any other.
    """
    doc_fingerprints = docs.select(
        "doc_id",
        row_hash().alias("row_hash"),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    doc_fingerprints = materialize(doc_fingerprints)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_hash"
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    # Materialize first, or each task would hold a second Python worker for connected components.
    edges = materialize(
        near_duplicate_edges(distinct.select("fingerprint"), max_distance, tile_size)
    )
    labels = connected_components(edges).toDF("fingerprint", "component")
    labelled = materialize(
        distinct.join(labels, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    groups = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("group_size")
    )
    duplicates = skew_join(
        labelled.select("fingerprint", "component"),
        groups.filter(F.col("group_size") > 1),
        "component",
        spread_by="fingerprint",
        how="inner",
    )
    canonical = F.coalesce("first", sort_key)
    return skew_join(
        doc_fingerprints,
        duplicates.drop("component"),
        "fingerprint",
        spread_by="doc_id",
    ).select(
        "doc_id",
        "fingerprint",
        canonical["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical == sort_key).alias("kept"),
        "row_hash",
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns; see `filter_kept_rows`."""
    return filter_kept_rows(docs, near_copy_groups(docs, shingle_words, max_distance))


def near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges `(a, b)` between distinct fingerprints, as connected as all near pairs would be."""
    if not 0 <= max_distance < 8:
        raise ValueError("near fingerprints must share a byte: max_distance is 0 to 7")
    min_shared_bytes = 8 - max_distance
    n_key_bytes = (min_shared_bytes + 1) // 2
    keys = [
        key
        for half in (range(4), range(4, 8))
        for key in combinations(half, n_key_bytes)
    ]

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(tile_ids, hashes, max_distance)
            for tile_ids, hashes in _rebatch_by_tile(batches)
        )

    entries = _assign_blocks(fingerprints, F.array([_byte_mask(*key) for key in keys]))
    tile_dfs = []
    oversized = _find_oversized_blocks(entries, tile_size)
    while oversized.n_rows and n_key_bytes + len(tile_dfs) < min_shared_bytes:
        sized_entries = materialize(
            skew_join(entries, oversized, "block", spread_by="fingerprint")
        )
        tile_dfs.append(_tiles(sized_entries.filter("n_slices IS NULL")))
        # A near pair matches on at least one of any `max_distance + 1` bytes, so it shares a longer key.
        extended_keys = F.array(
            [_byte_mask(pos).bitwiseOR(F.col("key")) for pos in range(8)]
        )
        next_keys = F.slice(
            F.array_remove(extended_keys, F.col("key")), 1, max_distance + 1
        )
        entries = materialize(
            _assign_blocks(sized_entries.dropna(), next_keys).distinct()
        )
        oversized = _find_oversized_blocks(entries, tile_size)
    last_tiles = _tiles(skew_join(entries, oversized, "block", spread_by="fingerprint"))
    tiles = reduce(DataFrame.union, tile_dfs, last_tiles)
    n_partitions = get_shuffle_partitions(last_tiles.sparkSession)
    sorted_tiles = tiles.repartition(n_partitions, "tile").sortWithinPartitions("tile")
    n_merge_partitions = fingerprints.count() * len(keys) // _EDGES_PER_MERGE + 1
    forests = sorted_tiles.mapInArrow(build_forests, _EDGE_SCHEMA)
    return forests.repartition(n_merge_partitions, "a").mapInArrow(
        _merge_forests, _EDGE_SCHEMA
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    length = min(shingle_words, len(words))
    n_shingles = len(words) - length + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted = (
            words[start + i : start + i + _SHINGLES_PER_BATCH] for i in range(length)
        )
        digests = b"".join(
            map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _byte_mask(*positions: int) -> Column:
    mask = bytes(0xFF * (pos in positions) for pos in range(8))
    return F.lit(int.from_bytes(mask, "little", signed=True)).cast("long")


def _assign_blocks(fingerprints: DataFrame, keys: Column) -> DataFrame:
    """Emit one row per fingerprint and `key` (a byte mask), with a `block` id from the masked bytes."""
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("key"))
    masked_bytes = F.col("fingerprint").bitwiseAND(F.col("key"))
    return keyed.withColumn("block", F.xxhash64("key", masked_bytes))


def _find_oversized_blocks(entries: DataFrame, tile_size: int) -> ScratchTable:
    sizes = entries.groupBy("block").agg(
        F.ceil(F.count("*") / tile_size).alias("n_slices")
    )
    return scratch_table(sizes.filter("n_slices > 2"))


def _tiles(sized_entries: DataFrame) -> DataFrame:
    """Hash each block into slices and assign a `tile` per slice pair. Most blocks have one tile."""
    n_slices = F.coalesce("n_slices", F.lit(2))
    slice_pairs = sized_entries.select(
        "block",
        "fingerprint",
        F.pmod(F.xxhash64("fingerprint", "block"), n_slices).alias("own"),
        F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("other"),
    )
    tile_id = F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other"))
    return slice_pairs.filter("own != other").select(
        tile_id.alias("tile"), "fingerprint"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (tile, fingerprint) rows so that no tile spans two batches."""
    rows = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
        if last_tile_start := find_group_starts(rows[0])[-1]:
            yield rows[:, :last_tile_start]
            rows = rows[:, last_tile_start:]
    if rows.size:
        yield rows


def _build_spanning_forest(
    tile_ids: np.ndarray, hashes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build one spanning forest over the near pairs of several tiles.

    Within a tile, the entries with the most frequent bytes are probed first.
    """
    sizes = np.diff(find_group_starts(tile_ids), append=len(tile_ids))
    hashes = hashes[(sizes > 1).repeat(sizes)]
    sizes = sizes[sizes > 1]
    tile_ids = np.arange(len(sizes)).repeat(sizes)
    postings, starts, lengths = _build_byte_index(tile_ids, hashes)
    by_frequency = np.lexsort([-np.log(lengths).sum(axis=1), tile_ids])
    centre = by_frequency[np.cumsum(sizes) - sizes][tile_ids]
    shortest = np.argsort(lengths, axis=1)[:, : max_distance + 1]
    starts, lengths = (
        np.take_along_axis(array, shortest, 1) for array in (starts, lengths)
    )

    nodes, node_ids = np.unique(hashes, return_inverse=True)
    root = np.arange(len(nodes))
    n_candidates = lengths.sum(axis=1)
    pending = by_frequency
    while len(pending):
        batch_size = (
            np.cumsum(n_candidates[pending]).searchsorted(_TALLIES_PER_BATCH) + 1
        )
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        a = batch.repeat(n_candidates[batch])
        b = postings[concat_ranges(starts[batch].ravel(), lengths[batch].ravel())]
        matches = _is_near_pair(hashes[a] ^ hashes[b], max_distance)
        root = _union_sets(root, node_ids[a[matches]], node_ids[b[matches]])
        pending = pending[root[node_ids[pending]] != root[node_ids[centre[pending]]]]
    return _star_edges(nodes, root)


def _merge_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the forests of different blocks, since a fingerprint may have an edge in each."""
    for batch_group in batched(batches, _BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(batch_group)
        nodes, node_ids = np.unique(np.concatenate(edges.columns), return_inverse=True)
        yield _star_edges(
            nodes, _union_sets(np.arange(len(nodes)), *np.split(node_ids, 2))
        )


def _star_edges(nodes: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    is_child = nodes != nodes[root]
    return pa.record_batch({"a": nodes[is_child], "b": nodes[root][is_child]})


def _build_byte_index(
    tile_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build an inverted index on (tile, position, byte).

    Returns the postings, and the starts and lengths of each entry's eight posting lists.
    """
    terms = (
        tile_ids[:, None] << 11
        | np.arange(8) << 8
        | hashes.view(np.uint8).reshape(-1, 8)
    )
    order = np.argsort(terms, axis=None)
    starts = find_group_starts(terms.ravel()[order])
    sizes = np.diff(starts, append=len(order))
    term_ids = np.empty_like(terms)
    term_ids.flat[order] = np.arange(len(starts)).repeat(sizes)
    return order >> 3, starts[term_ids], sizes[term_ids]


def _is_near_pair(xor_diffs: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the indices of pairs that pass the shared-byte count filter and the Hamming check."""
    n_shared_bytes = np.bitwise_count((xor_diffs.view(np.uint8) == 0).view(np.uint64))
    candidates = np.flatnonzero(n_shared_bytes >= 8 - max_distance)
    return candidates[
        np.bitwise_count(xor_diffs[candidates].view(np.uint64)) <= max_distance
    ]


def _union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of `a` and `b` in a union-find forest with fully compressed paths."""
    while (disjoint := root[a] != root[b]).any():
        a, b = root[a[disjoint]], root[b[disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root
