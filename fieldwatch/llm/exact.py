"""Exact deduplication using a tree merge of sorted digest runs.

Tasks sort their digests into runs with one entry per distinct text. The runs then go through a
multi-level binomial exchange between numbered nodes. At each level, nodes whose ids differ in one
digit exchange the run partitions whose digests match the receiver in that digit, and each node
merges what it receives into a single run. Every digest range therefore has its own merge tree with
its own root node, and no level has less parallelism than the first. A text takes one entry per run,
regardless of how many duplicates it has.

Entries are merged only if their SHA-256, length and an independent second hash all match. As a
final check, the texts in each group are also compared.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from fieldwatch.llm.batches import to_bytes_list, map_text_chunks, sanitize_text
from fieldwatch.llm.survivors import filter_kept_rows, row_hash
from fieldwatch.operators.lookups import skew_join
from fieldwatch.session import get_shuffle_partitions
from fieldwatch.sources.scratch import broadcast_if_small, frees_scratch, scratch_table

ROWS_PER_RUN = 250_000

_WHITESPACE = " \t\n\v\f\r"
_RADIX_BITS = 3

# Layout of a run entry. Entries sort bytewise by fingerprint, then by priority, so the row to keep
# comes first: longest text, then non-null id, then smallest id. Signed values have their sign bit
# flipped to preserve their order.
_ENTRY_DTYPE = np.dtype(
    [
        ("identity", "V44"),
        ("shortness", ">u4"),
        ("lacks_id", "u1"),
        ("doc_id", ">u8"),
        ("row_hash", ">u8"),
        ("n_rows", ">i8"),
    ]
)
_SIGN_BIT = np.uint64(1 << 63)
_RUNS_SCHEMA = "node long, run binary"
_GROUPS_SCHEMA = "identity binary, keep_id long, keep_hash long, group_size long"


@frees_scratch
def exact_copy_groups(
    docs: DataFrame, run_rows: int = ROWS_PER_RUN, compare_texts: bool = True
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_hash` for each row.

    Texts are duplicates if they are equal after removing ASCII whitespace; null counts as empty.
    The row with the most code points is kept, with ties broken by smallest id, nulls last.
    Identical rows each count toward `group_size` and share the same `kept` value.

    Each node merges about `run_rows` entries. `compare_texts` raises an error on a hash collision;
    this check rereads the texts, and shuffles them if there are many duplicates.
    """
    digests = scratch_table(
        docs.select(
            F.col("doc_id").cast("long"),
            row_hash().alias("row_hash"),
            map_text_chunks(_compute_fingerprints, "binary").alias("identity"),
            F.length(sanitize_text()).alias("n_chars"),
        )
    )
    n_nodes = max(
        get_shuffle_partitions(docs.sparkSession), -(-digests.n_rows // run_rows), 2
    )
    groups = _tree_merge(digests.rows, (n_nodes - 1).bit_length(), run_rows)
    joined_df = skew_join(digests.rows, groups, "identity", spread_by="doc_id")
    is_unique = F.col("group_size").isNull()
    if compare_texts:
        _check_hash_collisions(docs, joined_df.filter(~is_unique))
    is_canonical = F.expr("doc_id <=> keep_id AND row_hash = keep_hash")
    return joined_df.select(
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | is_canonical).alias("kept"),
        F.lower(F.hex(F.substring("identity", 1, 32))).alias("text_sha256"),
        "row_hash",
    )


def drop_exact_copies(docs: DataFrame, compare_texts: bool = True) -> DataFrame:
    """Keep exactly one row per `exact_copy_groups` group, with all columns.

    See `filter_kept_rows`.
    """
    return filter_kept_rows(docs, exact_copy_groups(docs, compare_texts=compare_texts))


def _compute_fingerprints(texts: pa.Array) -> list[bytes]:
    """Return each normalized text's SHA-256, followed by its length and XXH3 for verification."""
    normalized = (
        text.translate(None, _WHITESPACE.encode()) for text in to_bytes_list(texts)
    )
    return [
        sha256(t).digest() + len(t).to_bytes(4) + xxh3_64_digest(t) for t in normalized
    ]


def _tree_merge(digests: DataFrame, node_bits: int, run_rows: int) -> DataFrame:
    """Return the row to keep and the group size for every group of two or more rows."""
    bit_ranges = list(pairwise([*range(0, node_bits, _RADIX_BITS), node_bits]))

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for run_index, run in enumerate(_build_sorted_runs(batches, run_rows)):
            node = (
                partition_id + xxh3_64_intdigest(run_index.to_bytes(8))
            ) % 2**node_bits
            yield from _partition_run(run, node, bit_ranges[0], node_bits).to_batches()

    def merge_and_repartition(runs: DataFrame, bit_range: tuple[int, int]) -> DataFrame:
        def merge_at_node(table: pa.Table) -> pa.Table:
            return _partition_run(
                _merge(_unpack_runs(table)),
                table["node"][0].as_py(),
                bit_range,
                node_bits,
            )

        return runs.groupBy("node").applyInArrow(merge_at_node, _RUNS_SCHEMA)

    def merge_at_root(table: pa.Table) -> pa.Table:
        run = _merge(_unpack_runs(table))
        run = run[run["n_rows"] > 1]
        return pa.table(
            {
                "identity": pa.array(run["identity"].tolist(), pa.binary()),
                "keep_id": pa.array(
                    _to_signed(run["doc_id"]), mask=run["lacks_id"] > 0
                ),
                "keep_hash": _to_signed(run["row_hash"]),
                "group_size": run["n_rows"].astype(np.int64),
            }
        )

    runs = digests.mapInArrow(build_leaf_runs, _RUNS_SCHEMA)
    for bit_range in bit_ranges[1:]:
        runs = merge_and_repartition(runs, bit_range)
    return runs.groupBy("node").applyInArrow(merge_at_root, _GROUPS_SCHEMA)


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_rows: int
) -> Iterator[np.ndarray]:
    pending: list[np.ndarray] = []
    for batch in batches:
        entries = np.empty(len(batch), _ENTRY_DTYPE)
        entries["identity"] = np.frombuffer(
            b"".join(batch["identity"].to_pylist()), _ENTRY_DTYPE[0]
        )
        entries["shortness"] = ~batch["n_chars"].to_numpy().astype(np.uint32)
        entries["lacks_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        for name in ("doc_id", "row_hash"):
            entries[name] = (
                batch[name].fill_null(0).to_numpy().view(np.uint64) ^ _SIGN_BIT
            )
        entries["n_rows"] = 1
        pending.append(entries)
        if sum(map(len, pending)) >= run_rows:
            yield _merge(pending)
            pending = []
    if pending:
        yield _merge(pending)


def _merge(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run with the highest-priority row and total count per text."""
    # A stable sort of byte strings detects presorted runs and only has to merge them.
    entries = np.sort(
        np.frombuffer(b"".join(runs), f"S{_ENTRY_DTYPE.itemsize}"), kind="stable"
    )
    entries = entries.view(_ENTRY_DTYPE)
    group_starts = np.flatnonzero(
        np.r_[True, entries["identity"][1:] != entries["identity"][:-1]]
    )
    merged = entries[group_starts]
    merged["n_rows"] = np.add.reduceat(entries["n_rows"], group_starts)
    return merged


def _partition_run(
    run: np.ndarray, node: int, bit_range: tuple[int, int], node_bits: int
) -> pa.Table:
    """Partition a run by the digest bits in `bit_range`, assigning each part to its target node."""
    start_bit, end_bit = bit_range
    mask = (1 << end_bit - start_bit) - 1 << node_bits - end_bit
    prefixes = (
        np.ndarray(len(run), ">u4", run, strides=_ENTRY_DTYPE.itemsize)
        >> 32 - node_bits
    )
    target_nodes, starts = np.unique(prefixes & mask | node & ~mask, return_index=True)
    parts = [part.tobytes() for part in np.split(run, starts[1:])]
    return pa.table({"node": target_nodes.astype(np.int64), "run": parts})


def _unpack_runs(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(run, _ENTRY_DTYPE) for run in table["run"].to_pylist()]


def _to_signed(unsigned: np.ndarray) -> np.ndarray:
    return (unsigned ^ _SIGN_BIT).astype(np.int64)


def _check_hash_collisions(docs: DataFrame, duplicates: DataFrame) -> None:
    join_keys = [F.coalesce("doc_id", F.lit(0)).alias("id_key"), "row_hash"]
    duplicate_keys = broadcast_if_small(
        duplicates.select(*join_keys, "identity").distinct()
    )
    texts = docs.select("doc_id", "text", row_hash().alias("row_hash")).select(
        *join_keys, "text"
    )
    normalized = F.regexp_replace(sanitize_text(), f"[{_WHITESPACE}]+", "")
    distinct_texts = (
        texts.join(duplicate_keys, ["id_key", "row_hash"])
        .select("identity", normalized)
        .distinct()
    )
    if not distinct_texts.groupBy("identity").count().filter("count > 1").isEmpty():
        raise RuntimeError("different texts have the same digests")
